"""Checks of a catalog around its repairs: orphans, conflicts and wrong extensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.functions import detect_format, header_hex
from catalogmend.operators.candidates import dedupe_catalog, filter_file_types
from catalogmend.operators.headers import attach_headers
from catalogmend.schemas import CATALOG_KEY


def worklist_orphans(worklist: DataFrame, files: DataFrame) -> DataFrame:
    """Work-list rows whose (workspace_id, file_id) is not in the catalog, repeats kept."""
    return worklist.join(files.select(*CATALOG_KEY), CATALOG_KEY, "left_anti").select(*worklist.columns)


def location_conflicts(plan: DataFrame) -> DataFrame:
    """Files of one workspace that share a stored file but would get different new names.

    ``plan`` has one row per file. Names are compared exactly.
    """
    renamed = plan.where("new_filename IS NOT NULL AND location IS NOT NULL").select(
        *CATALOG_KEY, "location", "filename", "new_filename"
    )
    place = ["workspace_id", "location"]
    names = renamed.groupBy(*place).agg(F.min("new_filename").alias("_first"), F.max("new_filename").alias("_last"))
    return renamed.join(names.where("_first != _last").select(*place), place, "left_semi").select(*renamed.columns)


def wrong_extensions(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Image files whose name claims JPEG or TIFF while their first bytes show the other."""
    ending = F.lower(F.substring_index("filename", ".", -1))
    claimed = F.when(ending.isin("jpg", "jpeg"), "jpg").when(ending.isin("tif", "tiff"), "tif")
    named = filter_file_types(files).where(F.col("filename").contains(".")).withColumn("claimed", claimed)
    named = named.where("claimed IS NOT NULL").select(*CATALOG_KEY, "filename", "location", "claimed")
    shown = attach_headers(dedupe_catalog(named), blobs).withColumn("detected", detect_format(header_hex("header")))
    return shown.where("detected IN ('jpg', 'tif') AND detected != claimed").drop("header")


def storage_reconciliation(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Locations that only the catalog or only the storage knows.

    ``problem`` is ``missing`` for a stored file that catalog rows name but that does not exist,
    and ``unlisted`` for one that no row names; ``files`` counts the catalog files that name it.
    """
    named = files.where("location IS NOT NULL").select("location", *CATALOG_KEY).distinct()
    named = named.groupBy("location").agg(F.count(F.lit(1)).alias("files"))
    stored = blobs.where("location IS NOT NULL").select("location").distinct().withColumn("_stored", F.lit(True))
    return (
        named.join(stored, "location", "full")
        .where("files IS NULL OR _stored IS NULL")
        .select("location", F.when(F.isnull("files"), "unlisted").otherwise("missing").alias("problem"), F.coalesce("files", F.lit(0)).cast("long").alias("files"))
    )
