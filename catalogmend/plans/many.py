"""Repair of every admitted request at once, across all workspaces.

One scan of the document table resolves all requests: each document row is
tested against the predicates of its own workspace's requests, giving the jobs
that want it. A file wanted by several jobs is credited to the job whose request
came first (smallest created_on, then job_id). Crediting happens per document,
before files are joined, so the file-level join matches each file to one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.functions import DEFAULT_SIGNATURES
from catalogmend.operators.candidates import dedupe_catalog, dotless_files
from catalogmend.operators.headers import attach_headers
from catalogmend.operators.outcomes import apply_plan, plan_columns
from catalogmend.operators.scope import (
    RunnableRequest,
    collect_runnable,
    document_owners,
    rejected_requests,
    request_scope,
)
from catalogmend.operators.worklist import WORKLIST_COLUMNS, next_batch_per_job
from catalogmend.plans.rename import PLAN_COLUMNS, outcome_counts
from catalogmend.schemas import (
    CATALOG_KEY,
    DEFAULT_BATCH_SIZE,
    DOCUMENT_KEY,
    IMAGE_FILE_TYPES,
    MAX_NAME_LENGTH,
    PARKED,
    PENDING,
    REJECT_OUTCOMES,
    WORKLIST_KEY,
)
from catalogmend.session import RunArea
from catalogmend.sources.tables import CatalogTables, write_snapshot


def _workspaces(runnable: list[RunnableRequest]) -> list[int]:
    return sorted({r.workspace_id for r in runnable})


def credited_files(
    tables: CatalogTables,
    runnable: list[RunnableRequest],
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    files: DataFrame | None = None,
) -> DataFrame:
    """Candidate files of all runnable requests, one per file, with the credited job.

    Columns: workspace_id, file_id, job_id, jobs, filename, location.
    """
    spark = tables.spark
    if not runnable:
        return spark.createDataFrame(
            [], "workspace_id INT, file_id BIGINT, job_id INT, jobs INT, filename STRING, location STRING"
        )
    owners = document_owners(request_scope(tables.documents, runnable), runnable)
    source = files if files is not None else tables.files
    picked = dotless_files(source.where(F.col("workspace_id").isin(_workspaces(runnable))), None, file_types).select(
        "workspace_id", "file_id", "document_id", "filename", "location"
    )
    # Copies go first: a step after the join would keep Spark from splitting a hot document.
    return dedupe_catalog(picked).join(owners, DOCUMENT_KEY).select("workspace_id", "file_id", "job_id", "jobs", "filename", "location")


def assign_shared_files(tables: CatalogTables) -> DataFrame:
    """(workspace_id, file_id, job_id, jobs): each wanted file credited to one job."""
    runnable = collect_runnable(tables.requests, tables.searches)
    return credited_files(tables, runnable).select(*CATALOG_KEY, "job_id", "jobs")


def build_many_plan(
    tables: CatalogTables,
    runnable: list[RunnableRequest],
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES,
    on_unknown: str = "dot",
    max_name_length: int = MAX_NAME_LENGTH,
) -> DataFrame:
    """The (unwritten) rename plan over all runnable requests, one row per file."""
    cands = credited_files(tables, runnable, file_types)
    with_headers = attach_headers(cands, tables.blobs)
    return plan_columns(with_headers, signatures, on_unknown, max_name_length).select(*PLAN_COLUMNS)


@dataclass
class ManyResult:
    plan: DataFrame
    rejected_requests: DataFrame
    counts: DataFrame
    catalog: DataFrame


def all_workspace_catalog(files: DataFrame, plan: DataFrame) -> DataFrame:
    """The catalog of all workspaces with the plan's names, one row per file.

    Its rows are shuffled once. Each task that writes them has a part of every workspace.
    """
    return apply_plan(files, plan)


def repair_many(
    tables: CatalogTables,
    area: RunArea,
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES,
    on_unknown: str = "dot",
    max_name_length: int = MAX_NAME_LENGTH,
) -> ManyResult:
    """Run all admitted requests in one job.

    Requests naming an unknown search are written to their own output instead of
    failing the job. The plan is written once; counts and one repaired catalog
    covering all workspaces are derived from it.
    """
    inputs = tables.input_paths()
    rejected = write_snapshot(rejected_requests(tables.requests, tables.searches), area.path("rejected_requests"),
                              inputs=inputs)
    runnable = collect_runnable(tables.requests, tables.searches)
    plan_df = build_many_plan(tables, runnable, file_types, signatures, on_unknown, max_name_length)
    plan = write_snapshot(plan_df, area.path("plan"), inputs=inputs)
    counts = write_snapshot(outcome_counts(plan), area.path("counts"), inputs=inputs)
    catalog = write_snapshot(all_workspace_catalog(tables.files, plan), area.path("catalog"), ["workspace_id"],
                             inputs)
    return ManyResult(plan, rejected, counts, catalog)


def repair_many_batched(
    tables: CatalogTables,
    area: RunArea,
    n: int = DEFAULT_BATCH_SIZE,
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    signatures: Iterable[Sequence[str]] = DEFAULT_SIGNATURES,
    max_name_length: int = MAX_NAME_LENGTH,
    max_rounds: int | None = None,
) -> DataFrame:
    """Run all admitted requests in capped rounds of n files per job, until none is pending.

    Work lists start empty. Each round lists new credited candidates, repairs each
    job's n lowest pending files, parks rejects, and writes the catalog of all
    workspaces and then the work list. Returns the final catalog.
    """
    inputs = tables.input_paths()
    runnable = collect_runnable(tables.requests, tables.searches)
    catalog = write_snapshot(
        dedupe_catalog(tables.files).repartitionByRange("workspace_id", "file_id"), area.path("catalog-0"),
        ["workspace_id"], inputs,
    )
    worklist = tables.spark.createDataFrame([], tables.worklist.schema)
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"jobs still have pending files after {max_rounds} rounds")
        listed = credited_files(tables, runnable, file_types, files=catalog)
        new_rows = listed.join(worklist.select(*WORKLIST_KEY), WORKLIST_KEY, "left_anti").select(
            "workspace_id", "job_id", "file_id", "filename", "location", F.lit(PENDING).cast("int").alias("status")
        )
        worklist = write_snapshot(worklist.unionByName(new_rows), area.path(f"listed-{rounds}"), inputs=inputs)
        batch = next_batch_per_job(worklist, n)
        planned = plan_columns(attach_headers(batch, tables.blobs), signatures, "dot", max_name_length)
        done = write_snapshot(planned.select(*WORKLIST_KEY, "new_filename", "outcome"), area.path(f"batch-{rounds}"),
                              inputs=inputs)
        catalog = write_snapshot(
            all_workspace_catalog(catalog, done.select(*CATALOG_KEY, "new_filename")),
            area.path(f"catalog-{rounds}"), ["workspace_id"], inputs,
        )
        rejected = F.col("outcome").isin(*REJECT_OUTCOMES)
        remaining = (
            worklist.join(done.select(*WORKLIST_KEY, "outcome"), WORKLIST_KEY, "left")
            .where(F.col("outcome").isNull() | rejected)
            .withColumn("status", F.when(rejected, F.lit(PARKED)).otherwise(F.col("status")).cast("int"))
            .select(*WORKLIST_COLUMNS)
        )
        worklist = write_snapshot(remaining, area.path(f"worklist-{rounds}"), inputs=inputs)
        if worklist.where(F.col("status") == PENDING).limit(1).count() == 0:
            return catalog
