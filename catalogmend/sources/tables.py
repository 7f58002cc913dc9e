"""Readers of the repair's tables under declared schemas, and snapshot writers.

Parquet tables are immutable here: a changed table is written as a new snapshot
at a fresh path and read back, never written over the path it was read from.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogmend.schemas import CATALOG_SCAN_COLUMNS, TABLE_SCHEMAS


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf).exists(jpath)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False) -> DataFrame:
    """Read a Parquet table under a declared schema.

    With ``missing_ok`` an absent path reads as an empty table of that schema, which
    is how a work list that was never created behaves.
    """
    if missing_ok and not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass
class CatalogTables:
    """The six tables a repair reads, lazily loaded from one folder.

    With ``headers_from_paths`` there is no blob table: jobs open each candidate's file at its
    location and read its first bytes.
    """

    spark: SparkSession
    tables_dir: str
    headers_from_paths: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark,
                table_path(self.tables_dir, name),
                TABLE_SCHEMAS[name],
                missing_ok=(name == "worklist"),
            )
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> CatalogTables:
        """The same tables, but some given by name, such as ``file_catalog`` read from a database."""
        return replace(self, _cache={**self._cache, **tables})

    @property
    def files(self) -> DataFrame:
        return self.table("file_catalog")

    @property
    def documents(self) -> DataFrame:
        return self.table("case_documents")

    @property
    def blobs(self) -> DataFrame | None:
        return None if self.headers_from_paths else self.table("file_blobs")

    @property
    def worklist(self) -> DataFrame:
        return self.table("worklist")

    @property
    def searches(self) -> DataFrame:
        return self.table("saved_searches")

    @property
    def requests(self) -> DataFrame:
        return self.table("repair_requests")

    def input_paths(self) -> list[str]:
        return [table_path(self.tables_dir, n) for n in TABLE_SCHEMAS]


def load_tables(spark: SparkSession, tables_dir: str) -> CatalogTables:
    return CatalogTables(spark, tables_dir)


def catalog_scan(files: DataFrame, workspace_id: int) -> DataFrame:
    """Catalog rows of one workspace, with the columns a repair uses, as stored.

    The workspace filter and the column list reach the Parquet scan as a pushed
    filter and a pruned read schema.
    """
    return files.where(F.col("workspace_id") == F.lit(workspace_id)).select(*CATALOG_SCAN_COLUMNS)


def blob_scan(blobs: DataFrame) -> DataFrame:
    """One leading-bytes value per stored location.

    Rows equal in location are exact copies, so a hash-aggregated distinct
    collapses them, map-side first.
    """
    return blobs.select("location", "content").distinct()


def _normalize(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:") :]
        while p.startswith("//"):
            p = p[1:]
    if "://" not in p:
        p = os.path.abspath(p)
    return p


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    inputs: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    Refuses a path equal to one of the inputs: Spark clears an overwritten folder
    before it reads it, which would lose the table. The write fails if the path
    already exists, so no earlier snapshot is replaced. Snapshots are compressed with Zstandard:
    storage paths, most of a catalog's bytes, take about a third less room than by default.
    """
    target = _normalize(path)
    for src in inputs:
        if _normalize(src) == target:
            raise ValueError(f"refusing to write a snapshot over its input {src!r}")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    schema = df.schema
    reader = df.sparkSession.read.schema(schema)
    out = reader.parquet(path)
    # Partition columns come back last; restore the written column order.
    return out.select(*schema.fieldNames())
