"""The rename plan and everything derived from it.

The plan has one row per candidate: its leading bytes as hex, the detected
extension, the new name and the outcome. Reading headers is not repeatable (the
stored files can change), so a job writes the plan once and derives the repaired
catalog, the reject report and the counts from that written copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.functions import DEFAULT_SIGNATURES, utf16_units
from catalogmend.functions.naming import proposed_name
from catalogmend.operators.candidates import dedupe_catalog, find_candidates
from catalogmend.operators.headers import attach_headers
from catalogmend.operators.outcomes import plan_columns
from catalogmend.operators.scope import RepairRequest, saved_search_scope
from catalogmend.schemas import (
    CATALOG_KEY,
    IMAGE_FILE_TYPES,
    MAX_NAME_LENGTH,
    REJECT_OUTCOMES,
    RENAME_PLAN,
    UNKNOWN,
)
from catalogmend.sources.tables import CatalogTables

PLAN_COLUMNS = RENAME_PLAN.fieldNames()


def build_rename_plan(
    tables: CatalogTables,
    request: RepairRequest,
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES,
    on_unknown: str = "dot",
    max_name_length: int = MAX_NAME_LENGTH,
    worklist: DataFrame | None = None,
    scope: DataFrame | None = None,
) -> DataFrame:
    """The (unwritten) rename plan of one request.

    ``scope`` lists the documents to repair (``workspace_id, document_id``); by default the
    request's saved search picks them.

    With a ``worklist``, files already listed for the job are left out, as when
    new candidates are added to a resumed job.
    """
    if scope is None:
        scope = saved_search_scope(tables.documents, tables.searches, request.workspace_id, request.search_id)
    cands = find_candidates(
        tables.files, scope, worklist, request.workspace_id, request.job_id, file_types
    )
    with_headers = attach_headers(cands, tables.blobs)
    return plan_columns(with_headers, signatures, on_unknown, max_name_length).select(*PLAN_COLUMNS)


def reject_report(plan: DataFrame) -> DataFrame:
    """Candidates that cannot be repaired, with the outcome as the reason."""
    return plan.where(F.col("outcome").isin(*REJECT_OUTCOMES)).select(
        "workspace_id", "job_id", "file_id", "filename", "location", F.col("outcome").alias("reason")
    )


def outcome_counts(plan: DataFrame) -> DataFrame:
    """Distinct files per (workspace_id, job_id, outcome); the plan has one row per file."""
    return plan.groupBy("workspace_id", "job_id", "outcome").agg(F.count(F.lit(1)).alias("files"))


def unknown_header_profile(plan: DataFrame) -> DataFrame:
    """Files of unknown format per leading 4 bytes (8 hex digits) of their header."""
    return (
        plan.where(F.col("outcome") == UNKNOWN)
        .groupBy(F.substring("header_hex", 1, 8).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("files"))
    )


def name_length_check(plan: DataFrame, max_name_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """UTF-16 length of each readable candidate's proposed name, and whether it fits."""
    units = utf16_units(proposed_name("filename", "extension"))
    return plan.where(F.col("extension").isNotNull()).select(
        *CATALOG_KEY, units.alias("units"), (units <= max_name_length).alias("fits")
    )


def catalog_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files whose name differs between two catalogs (NULL equals NULL)."""
    old = dedupe_catalog(before.select(*CATALOG_KEY, F.col("filename").alias("old_filename")))
    new = after.select(*CATALOG_KEY, F.col("filename").alias("new_filename"))
    return old.join(new, CATALOG_KEY).where(~F.col("old_filename").eqNullSafe(F.col("new_filename")))
