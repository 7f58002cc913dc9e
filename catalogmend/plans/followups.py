"""Work on a catalog after its repair: complete names left with a dot, or take a job back."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.operators.candidates import dedupe_catalog, filter_file_types
from catalogmend.operators.headers import attach_headers
from catalogmend.operators.outcomes import plan_columns
from catalogmend.schemas import CATALOG_KEY, IMAGE_FILE_TYPES, MAX_NAME_LENGTH, UNKNOWN


def dotted_names_plan(
    files: DataFrame,
    blobs: DataFrame | None,
    signatures: Iterable[Sequence[str]],
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    max_name_length: int = MAX_NAME_LENGTH,
) -> DataFrame:
    """The plan that completes names ending in a dot, with a longer list of signatures.

    A repair leaves such names where it does not know the format. One row per file of any
    workspace; ``new_filename`` is NULL where the name stays.
    """
    dotted = filter_file_types(files.where(F.col("filename").endswith(".")), file_types)
    picked = dedupe_catalog(dotted.select(*CATALOG_KEY, "filename", "location"))
    # The stem and a dot give the stored name, so the usual naming rules apply to the stem.
    stem = F.expr("left(filename, char_length(filename) - 1)")
    plan = plan_columns(attach_headers(picked.withColumn("filename", stem), blobs), signatures, "dot", max_name_length)
    return plan.select(
        *CATALOG_KEY,
        F.concat("filename", F.lit(".")).alias("filename"),
        "header_hex",
        "extension",
        F.when(F.col("outcome") != UNKNOWN, F.col("new_filename")).alias("new_filename"),
        "outcome",
    )


def undo_job(catalog: DataFrame, plan: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """``catalog`` with the names that one job gave taken back.

    A file gets its earlier name only if it still has exactly the name that the job gave it,
    so later edits and other jobs' names stay. ``plan`` is the written rename plan, with one
    row per file. Undoing a job again changes nothing.
    """
    given = plan.where((F.col("workspace_id") == workspace_id) & (F.col("job_id") == job_id) & F.col("new_filename").isNotNull())
    given = given.select(*CATALOG_KEY, F.col("filename").alias("_earlier"), F.col("new_filename").alias("_given"))
    name = F.when(F.col("filename") == F.col("_given"), F.col("_earlier")).otherwise(F.col("filename"))
    return catalog.join(given, CATALOG_KEY, "left").withColumn("filename", name).select(*catalog.columns)
