"""Streaming jobs end with the same rows as their batch counterparts.

The catalog is cut, in stored order, into files that arrive one per micro-batch.
The cut keeps the tables' repeated rows and late arrivals.
"""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from table_compare import ODD, SMALL, assert_same_rows, spark_rows

from catalogmend import jobs
from catalogmend.streaming.header_table import HeaderTable

PIECES = 4


def release(folder: str, pieces: range, arrivals: str, name: str = "file_catalog") -> str:
    """Write the given pieces of a table into ``arrivals``, one file each, in order."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    step = -(-table.num_rows // PIECES)
    os.makedirs(arrivals, exist_ok=True)
    for i in pieces:
        pq.write_table(table.slice(i * step, step), os.path.join(arrivals, f"piece-{i:03d}.parquet"))
        time.sleep(0.05)
    return os.path.join(arrivals, "*.parquet")


def forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit mark, as if the query stopped before committing its last batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


ALL = range(PIECES)


def test_header_table_reads_only_the_buckets_it_needs(spark, scratch_dir):
    table = HeaderTable(spark, os.path.join(scratch_dir, "headers"), buckets=16)
    blobs = spark.range(200).selectExpr("concat('vol/', id) location", "encode(concat('content of ', id), 'utf-8') content")
    table.extend(blobs.limit(120).unionAll(blobs.limit(5)))
    table.extend(blobs)
    assert table.rows().count() == 200
    rows = spark.createDataFrame([("vol/7",), (None,), ("elsewhere",)], "location string")
    near = table.covering(rows)
    assert [bytes(r["content"]) for r in near.where("location = 'vol/7'").collect()] == [b"content "]
    assert near.count() < 60 and "PartitionFilters: [bucket" in near._jdf.queryExecution().executedPlan().toString()


def test_joins_do_not_shuffle_the_kept_headers(spark, scratch_dir):
    """Also when another session wrote them, whose catalog is gone."""
    blobs = spark.range(300).selectExpr("concat('vol/', id) location", "encode(concat('content of ', id), 'utf-8') content")
    folder = os.path.join(scratch_dir, "it's kept")
    first = HeaderTable(spark, folder).extend(blobs.where("id < 200"))
    spark.sql(f"DROP TABLE {first._table()}")
    table = HeaderTable(spark, folder).extend(blobs)
    assert table.rows().count() == 300
    rows = blobs.where("id % 3 = 0").select("location")
    joined = rows.join(table.covering(rows).hint("merge"), "location")
    assert joined.where("content = encode('content ', 'utf-8')").count() == 100
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
