"""Work-list operators: pick, mark, stage, apply and retire.

A work list holds the files listed for a job and how far each got: 0 pending,
1 taken into a batch, 3 new name staged, 4 applied, 5 parked (cannot be
repaired). Parquet tables are not updated in place; each operator returns new rows
and the caller writes them as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.functions import DEFAULT_SIGNATURES
from catalogmend.operators.headers import attach_headers
from catalogmend.operators.outcomes import apply_plan, plan_columns
from catalogmend.operators.ranking import rank_within
from catalogmend.schemas import (
    APPLIED,
    CATALOG_KEY,
    DEFAULT_BATCH_SIZE,
    IN_BATCH,
    JOB_KEY,
    MAX_NAME_LENGTH,
    PARKED,
    PENDING,
    REJECT_OUTCOMES,
    STAGED,
    WORKLIST_KEY,
)

WORKLIST_COLUMNS = ["workspace_id", "job_id", "file_id", "filename", "location", "status"]
BATCH_COLUMNS = ["workspace_id", "job_id", "file_id", "filename", "location"]


def job_rows(worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    return worklist.where((F.col("workspace_id") == workspace_id) & (F.col("job_id") == job_id))


def filter_by_status(worklist: DataFrame, status: int = PENDING) -> DataFrame:
    """Rows at one status, unchanged, repeats kept."""
    return worklist.where(F.col("status") == status)


def one_row_per_file(rows: DataFrame) -> DataFrame:
    """One row per (workspace_id, job_id, file_id): the row with the highest status.

    Among rows of equal status the largest (filename, location) wins, so the choice
    is deterministic. A grouped max of a struct reduces repeats map-side.
    """
    best = rows.groupBy(*WORKLIST_KEY).agg(F.max(F.struct("status", "filename", "location")).alias("_best"))
    return best.select(
        *WORKLIST_KEY,
        F.col("_best.filename").alias("filename"),
        F.col("_best.location").alias("location"),
        F.col("_best.status").alias("status"),
    )


def _pending_files(rows: DataFrame) -> DataFrame:
    return filter_by_status(rows, PENDING).select(*BATCH_COLUMNS).dropDuplicates(WORKLIST_KEY)


def batch_cutoff(pending: DataFrame, n: int) -> int | None:
    """The n-th lowest file_id of ``pending`` (the highest if fewer), or None if it is empty.

    A distributed top-k over the id column alone: every partition keeps its n
    lowest ids and one task merges them, so only 8-byte ids meet in that task.
    """
    if n < 1:
        raise ValueError("batch size must be at least 1")
    lowest = pending.select("file_id").orderBy("file_id").limit(n)
    return lowest.agg(F.max("file_id")).collect()[0][0]


def next_batch(worklist: DataFrame, workspace_id: int, job_id: int, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The job's n pending files with the lowest file ids (each file once).

    File ids are unique within a job's pending files, so the files up to the
    n-th lowest id are exactly the batch; the rows themselves are never sorted.
    """
    pending = _pending_files(job_rows(worklist, workspace_id, job_id))
    cutoff = batch_cutoff(pending, n)
    if cutoff is None:
        return pending.limit(0)
    return pending.where(F.col("file_id") <= F.lit(cutoff))


def next_batch_per_job(worklist: DataFrame, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """For every (workspace_id, job_id), its n pending files with the lowest file ids."""
    ranked = rank_within(_pending_files(worklist), JOB_KEY, "file_id", "_rank")
    return ranked.where(F.col("_rank") <= n).select(*BATCH_COLUMNS)


def mark_batch(worklist: DataFrame, workspace_id: int, job_id: int, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The job's rows with its next batch's pending rows moved to status 1."""
    rows = job_rows(worklist, workspace_id, job_id)
    batch = next_batch(worklist, workspace_id, job_id, n).select(*WORKLIST_KEY).withColumn("_hit", F.lit(True))
    marked = rows.join(batch, WORKLIST_KEY, "left")
    status = F.when(F.col("_hit") & (F.col("status") == PENDING), F.lit(IN_BATCH)).otherwise(F.col("status"))
    return marked.withColumn("status", status.cast("int")).select(*WORKLIST_COLUMNS)


def stage_results(
    worklist: DataFrame,
    blobs: DataFrame | None,
    workspace_id: int,
    job_id: int,
    signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES,
    on_unknown: str = "dot",
    max_name_length: int = MAX_NAME_LENGTH,
) -> DataFrame:
    """The job's rows with every status-1 row's outcome staged.

    Renamable rows get filename + '.' + extension at status 3; unreadable and
    too-long rows keep their name at status 5. Other rows are unchanged.
    """
    rows = job_rows(worklist, workspace_id, job_id)
    in_batch = rows.where(F.col("status") == IN_BATCH)
    planned = plan_columns(attach_headers(in_batch, blobs), signatures, on_unknown, max_name_length)
    rejected = F.col("outcome").isin(*REJECT_OUTCOMES)
    staged = planned.select(
        "workspace_id",
        "job_id",
        "file_id",
        F.when(rejected, F.col("filename")).otherwise(F.col("new_filename")).alias("filename"),
        "location",
        F.when(rejected, F.lit(PARKED)).otherwise(F.lit(STAGED)).cast("int").alias("status"),
    )
    others = rows.where(~(F.col("status") == IN_BATCH) | F.col("status").isNull()).select(*WORKLIST_COLUMNS)
    return others.unionByName(staged)


def staged_names(worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """(workspace_id, file_id, new_filename) staged at status 3 for the job, one per file."""
    staged = filter_by_status(job_rows(worklist, workspace_id, job_id), STAGED)
    return staged.groupBy(*CATALOG_KEY).agg(F.max("filename").alias("new_filename"))


def apply_renames(files: DataFrame, worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """The catalog, one row per key, with the job's staged names written in."""
    return apply_plan(files, staged_names(worklist, workspace_id, job_id))


def retire_applied(worklist: DataFrame) -> DataFrame:
    """Rows whose status is neither 3 nor 4, unchanged."""
    return worklist.where(~F.col("status").isin(STAGED, APPLIED))


def recover_rows(worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """The job's list after a stop: one row per file, staged and applied rows dropped,
    rows stranded in a batch back at pending. Parked rows stay parked."""
    files = one_row_per_file(job_rows(worklist, workspace_id, job_id))
    kept = files.where(~F.col("status").isin(STAGED, APPLIED))
    status = F.when(F.col("status") == IN_BATCH, F.lit(PENDING)).otherwise(F.col("status")).cast("int")
    return kept.withColumn("status", status).select(*WORKLIST_COLUMNS)


def staged_of_job(worklist: DataFrame, workspace_id: int, job_id: int) -> DataFrame:
    """(workspace_id, file_id, new_filename) of files whose highest status is 3."""
    files = one_row_per_file(job_rows(worklist, workspace_id, job_id))
    return files.where(F.col("status") == STAGED).select(*CATALOG_KEY, F.col("filename").alias("new_filename"))


def latest_rows(worklist: DataFrame) -> DataFrame:
    """One row per (workspace_id, job_id, file_id) of all jobs: the one with the highest status.

    Among equals the smallest filename, then location, counts.
    """
    order = F.struct((-F.col("status")).alias("down"), "filename", "location")
    best = worklist.groupBy(*WORKLIST_KEY).agg(F.min(order).alias("_best"))
    status = (-F.col("_best.down")).cast("int").alias("status")
    return best.select(*WORKLIST_KEY, "_best.filename", "_best.location", status)


def worklist_status_counts(worklist: DataFrame) -> DataFrame:
    """Files per (workspace_id, job_id, status), each file under its highest status,
    with the number of raw rows at that status."""
    files = one_row_per_file(worklist).groupBy(*JOB_KEY, "status").agg(F.count(F.lit(1)).alias("files"))
    rows = worklist.groupBy(*JOB_KEY, "status").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(rows, [*JOB_KEY, "status"], "left").select(
        *JOB_KEY, "status", "files", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )


def number_batches(pending: DataFrame, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Batch number of each pending file: files ranked by file_id within their job,
    batch = floor((rank - 1) / n) + 1."""
    ranked = rank_within(pending.select(*WORKLIST_KEY), JOB_KEY, "file_id", "_rank")
    return ranked.select(*WORKLIST_KEY, (F.floor((F.col("_rank") - 1) / n) + 1).cast("int").alias("batch"))
