"""Repairs from stored files, of a catalog given as a DataFrame, and of a list of documents."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from table_compare import SMALL, assert_same_rows, spark_rows

from catalogmend import jobs
from catalogmend.operators.scope import saved_search_scope
from catalogmend.plans.rename import build_rename_plan

COLUMNS = ["workspace_id", "job_id", "file_id", "filename", "header_hex", "extension", "new_filename", "outcome"]


@pytest.fixture
def stored(spark, scratch_dir):
    """The catalog with locations of real files, which hold what the blob table says."""
    blobs = pq.read_table(os.path.join(SMALL, "file_blobs.parquet"))
    for location, content in zip(blobs["location"].to_pylist(), blobs["content"].to_pylist()):
        with open(os.path.join(scratch_dir, hashlib.sha256(location.encode()).hexdigest()), "wb") as handle:
            handle.write(content)
    files = jobs.open_tables(spark, SMALL).files
    moved = files.withColumn("location", F.concat(F.lit(f"file://{scratch_dir}/"), F.sha2("location", 256)))
    moved.coalesce(1).write.parquet(f"{scratch_dir}/catalog")
    return f"{scratch_dir}/catalog"


def test_repair_of_listed_documents(spark):
    tables, request = jobs.open_tables(spark, SMALL), jobs.DEFAULT_REQUEST
    whole = saved_search_scope(tables.documents, tables.searches, request.workspace_id, request.search_id)
    listed = whole.where("document_id % 2 = 0").select("workspace_id", "document_id")
    of_document = tables.files.select("workspace_id", "file_id", "document_id").distinct()
    expected = jobs.run_rename_plan(spark, SMALL).join(of_document, ["workspace_id", "file_id"]).where("document_id % 2 = 0")
    assert_same_rows(spark_rows(build_rename_plan(tables, request, scope=listed), COLUMNS), spark_rows(expected, COLUMNS))
