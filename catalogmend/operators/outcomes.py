"""Per-candidate outcome columns, and applying new names to a catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.functions import DEFAULT_SIGNATURES, append_extension, detect_format, header_hex, outcome
from catalogmend.operators.candidates import dedupe_by_key
from catalogmend.schemas import CATALOG_KEY, MAX_NAME_LENGTH, REJECT_OUTCOMES


def plan_columns(
    rows: DataFrame,
    signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES,
    on_unknown: str = "dot",
    max_name_length: int = MAX_NAME_LENGTH,
    header: str = "header",
) -> DataFrame:
    """Add header_hex, extension, new_filename and outcome to rows carrying a header.

    new_filename is NULL when the name must not change (unreadable, name_too_long).
    """
    hexed = rows.withColumn("header_hex", header_hex(header))
    return name_columns(hexed.withColumn("extension", detect_format("header_hex", signatures)), on_unknown, max_name_length)


def name_columns(rows: DataFrame, on_unknown: str = "dot", max_name_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Add new_filename and outcome to rows whose extension is known; see ``plan_columns``."""
    out = rows.withColumn("outcome", outcome("filename", "extension", max_name_length))
    return out.withColumn(
        "new_filename",
        F.when(F.col("outcome").isin(*REJECT_OUTCOMES), F.lit(None).cast("string")).otherwise(
            append_extension("filename", "extension", on_unknown)
        ),
    )


def renames(plan: DataFrame) -> DataFrame:
    """(workspace_id, file_id, new_filename) of the files whose name changes."""
    return plan.where(F.col("new_filename").isNotNull()).select(*CATALOG_KEY, "new_filename")


def rename_files(files: DataFrame, plan: DataFrame) -> DataFrame:
    """All catalog rows, copies included, with the plan's new names applied.

    ``plan`` must hold at most one row per (workspace_id, file_id).
    """
    cols = files.columns
    new = renames(plan).withColumnRenamed("new_filename", "_new_filename")
    joined = files.join(new, CATALOG_KEY, "left")
    return joined.withColumn("filename", F.coalesce(F.col("_new_filename"), F.col("filename"))).select(*cols)


def apply_plan(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Catalog rows, one per key, with the plan's new names applied.

    Copies of a row collapse where they lie before anything is shuffled, so a row with very many
    copies is no load for the task that joins it.
    """
    return rename_files(dedupe_by_key(files), plan)
