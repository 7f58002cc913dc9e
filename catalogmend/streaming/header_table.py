"""First bytes of stored files, kept by location, so that streams read few of them and move none.

A stream needs the first bytes of the files behind each micro-batch. The table of stored files
is large and read in full by a join; this table holds eight bytes a file in one folder for each
bucket, and a micro-batch opens only the folders of its own locations. Spark knows that the rows
are placed by location, so a join brings the micro-batch to them and does not shuffle them again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.operators.headers import blob_headers
from catalogmend.sources.tables import CatalogTables, _path_exists

SCHEMA = "location STRING, content BINARY, bucket INT"


def kept_headers(tables: CatalogTables, root: str) -> HeaderTable | None:
    """The header table of a stream whose state is under ``root``; none if files are read at their paths."""
    return None if tables.blobs is None else HeaderTable(tables.spark, f"{root}/headers").extend(tables.blobs)


@dataclass
class HeaderTable:
    """Kept first bytes under ``folder``: ``location, content``; ``content`` is cut to eight bytes.

    The session's catalog lists it as an external table, since only a table can tell Spark how its
    rows are placed. A new session lists it anew; dropping it there leaves the files.
    """

    spark: SparkSession
    folder: str
    buckets: int = 64

    def _bucket(self) -> Column:
        # As Spark places rows in buckets, so that each folder holds one bucket.
        return F.pmod(F.hash("location"), F.lit(self.buckets)).cast("int")

    def _table(self) -> str:
        """The table's name in the session's catalog, where it is listed if it was not."""
        # The number of buckets is part of the path: files placed for another number would join wrongly.
        folder = f"{self.folder}/placed-{self.buckets}"
        name = f"kept_headers_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(name):
            path = folder.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({SCHEMA}) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (bucket) "
                f"CLUSTERED BY (location) INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            if _path_exists(self.spark, folder):
                self.spark.catalog.recoverPartitions(name)
        return name

    def rows(self) -> DataFrame:
        return self.spark.table(self._table())

    def extend(self, blobs: DataFrame) -> HeaderTable:
        """Add the stored files that the table lacks; those it has are neither changed nor written again."""
        heads = blob_headers(blobs).toDF("location", "content").repartition(self.buckets, "location")
        lacking = heads.join(self.rows().select("location"), "location", "left_anti")
        lacking.select("location", "content", self._bucket().alias("bucket")).write.insertInto(self._table())
        return self

    def covering(self, rows: DataFrame) -> DataFrame:
        """The part of the table that can hold the locations of ``rows``; at most ``buckets`` numbers are collected."""
        located = rows.where(F.col("location").isNotNull()).select(self._bucket().alias("bucket"))
        wanted = [r["bucket"] for r in located.distinct().collect()]
        return self.rows().where(F.col("bucket").isin(wanted)).select("location", "content")
