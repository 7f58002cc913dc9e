"""Candidate selection: dotless names, image types, scope and work-list exclusion.

A candidate is a catalog file of the job's workspace whose name is not NULL and
has no '.' anywhere (an empty name qualifies), whose type is an image type (unless
that filter is off), whose document is in the job's scope, and which is not yet on
the job's work list in any status. Filters come first so that they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.schemas import CATALOG_KEY, DOCUMENT_KEY, IMAGE_FILE_TYPES, PENDING

WORKLIST_ROW_COLUMNS = ["workspace_id", "job_id", "file_id", "filename", "location", "status"]


def missing_extension(filename: str = "filename"):
    """Condition: the name is not NULL and contains no U+002E anywhere."""
    c = F.col(filename)
    return c.isNotNull() & ~c.contains(".")


def filter_missing_extension(df: DataFrame, filename: str = "filename") -> DataFrame:
    return df.where(missing_extension(filename))


def filter_file_types(df: DataFrame, file_types: Iterable[int] | None = IMAGE_FILE_TYPES) -> DataFrame:
    """Keep rows whose file_type is in ``file_types``; ``None`` switches the filter off."""
    if file_types is None:
        return df
    return df.where(F.col("file_type").isin(*list(file_types)))


def dedupe_catalog(files: DataFrame) -> DataFrame:
    """One row per (workspace_id, file_id).

    Catalog rows equal in the key are exact copies, so a distinct over the row
    leaves one per key. It runs as a hash aggregation that drops copies map-side
    before the shuffle; a keyed drop of duplicates would keep the first of every
    column with a sort-based aggregation instead.
    """
    return files.distinct()


def dedupe_by_key(files: DataFrame) -> DataFrame:
    """The rows of ``dedupe_catalog``, placed by their key: a join by key does not shuffle them again.

    Copies collapse map-side here too. A catalog is much larger than the names that change, so
    moving its rows once instead of twice saves most of what such a join shuffles.
    """
    others = [c for c in files.columns if c not in CATALOG_KEY]
    contents = files.groupBy(*CATALOG_KEY).agg(F.collect_set(F.struct(*others)).alias("_contents"))
    rows = contents.select(*CATALOG_KEY, F.explode("_contents").alias("_content"))
    return rows.select(*(c if c in CATALOG_KEY else F.col("_content")[c].alias(c) for c in files.columns))


def project_worklist(files: DataFrame, job_id: int) -> DataFrame:
    """Catalog rows as pending work-list rows of a job."""
    return files.select(
        "workspace_id",
        F.lit(job_id).cast("int").alias("job_id"),
        "file_id",
        "filename",
        "location",
        F.lit(PENDING).cast("int").alias("status"),
    )


def job_listed_files(worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """(workspace_id, file_id) listed for the job in any status."""
    return worklist.where((F.col("workspace_id") == workspace_id) & (F.col("job_id") == job_id)).select(*CATALOG_KEY)


def exclude_listed(rows: DataFrame, worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """Drop rows whose file is on the job's work list in any status."""
    return rows.join(job_listed_files(worklist, workspace_id, job_id), CATALOG_KEY, "left_anti").select(*rows.columns)


def scope_semi_join(files: DataFrame, scope: DataFrame) -> DataFrame:
    """Files whose (workspace_id, document_id) is in ``scope``; repeated ids add no rows.

    One document can own a large share of the files. Adaptive execution splits its rows
    over several tasks, as long as nothing after the join needs its partitioning.
    """
    return files.join(scope, DOCUMENT_KEY, "left_semi").select(*files.columns)


def dotless_files(files: DataFrame, workspace_id: int | None, file_types: Iterable[int] | None) -> DataFrame:
    """Catalog rows (of one workspace, or all when None) of the types, without a dot."""
    if workspace_id is not None:
        files = files.where(F.col("workspace_id") == F.lit(workspace_id))
    return filter_file_types(filter_missing_extension(files), file_types)


def find_candidates(
    files: DataFrame,
    scope: DataFrame,
    worklist: DataFrame | None,
    workspace_id: int,
    job_id: int,
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
) -> DataFrame:
    """The job's new candidates as pending work-list rows, one per file."""
    picked = dotless_files(files, workspace_id, file_types).select(
        "workspace_id", "file_id", "document_id", "filename", "location"
    )
    in_scope = scope_semi_join(dedupe_catalog(picked), scope)
    rows = project_worklist(in_scope, job_id)
    if worklist is None:
        return rows
    return exclude_listed(rows, worklist, workspace_id, job_id)
