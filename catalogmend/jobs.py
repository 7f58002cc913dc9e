"""Ready-to-run jobs over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds one Parquet file per table (file_catalog.parquet,
case_documents.parquet, file_blobs.parquet, worklist.parquet,
saved_searches.parquet, repair_requests.parquet). Jobs that need a request run
``default_request`` unless given another; jobs that write go to a fresh folder under
the session's shared checkpoint folder and return what reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.functions import append_extension, detect_format, header_hex
from catalogmend.operators import estimates, validation
from catalogmend.operators.candidates import (
    dedupe_catalog,
    dotless_files,
    exclude_listed,
    filter_file_types,
    filter_missing_extension,
    find_candidates,
    project_worklist,
    scope_semi_join,
)
from catalogmend.operators.headers import attach_headers, blob_headers
from catalogmend.operators.outcomes import apply_plan, plan_columns
from catalogmend.operators.scope import (
    RepairRequest,
    collect_runnable,
    request_admission,
    request_scope,
    request_scope_rows,
    request_validation,
    runnable_frame,
    saved_search_scope,
)
from catalogmend.operators.search_index import matching_searches
from catalogmend.operators.worklist import (
    apply_renames,
    filter_by_status,
    mark_batch,
    next_batch,
    next_batch_per_job,
    retire_applied,
    stage_results,
    worklist_status_counts,
)
from catalogmend.plans import audits, batches, followups, history, many
from catalogmend.plans.rename import (
    build_rename_plan,
    catalog_audit,
    name_length_check,
    outcome_counts,
    reject_report,
    unknown_header_profile,
)
from catalogmend.plans.repair import repair_catalog
from catalogmend.schemas import CATALOG_KEY, DEFAULT_BATCH_SIZE, IMAGE_FILE_TYPES, JOB_KEY, PENDING
from catalogmend.session import RunArea, ship_package
from catalogmend.sources.tables import CatalogTables, blob_scan, catalog_scan, load_tables, write_snapshot

# The request the bundled jobs run by default where its saved search exists: the first job
# of the largest workspace, whose work list was left behind by an interrupted run.
DEFAULT_REQUEST = RepairRequest(workspace_id=1048603, job_id=1053065, search_id=1048405)

# Signature list of the custom-detection job, as (hex prefix, extension), in match
# order: JFIF, EXIF and quantization-table JPEG, little- and big-endian TIFF, PNG, PDF.
EXTENDED_SIGNATURES = (
    ("FFD8FFE0", "jpg"),
    ("FFD8FFE1", "jpg"),
    ("FFD8FFDB", "jpg"),
    ("49492A00", "tif"),
    ("4D4D002A", "tif"),
    ("89504E470D0A1A0A", "png"),
    ("25504446", "pdf"),
)

# Fraction of candidates whose headers the dry run reads, and its sampling seed.
DRY_RUN_FRACTION = 0.2
DRY_RUN_SEED = 7


def open_tables(spark: SparkSession, tables_dir: str) -> CatalogTables:
    """The tables of ``tables_dir``, with the session clock on UTC.

    Saved-search predicates write timestamp literals in UTC, like the data.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return load_tables(spark, tables_dir)


def default_request(tables: CatalogTables) -> RepairRequest:
    """``DEFAULT_REQUEST`` if the tables have its saved search, else the logged request with most to do.

    That is the one whose search selects the most documents; of several, the one whose job left the
    longest work list behind. A job requested again with another search can run with either.
    """
    known = DEFAULT_REQUEST
    same = (F.col("workspace_id") == known.workspace_id) & (F.col("search_id") == known.search_id)
    if not tables.searches.where(same).isEmpty():
        return known
    searches = tables.searches.select("workspace_id", "search_id", "predicate").distinct()
    selected = matching_searches(tables.documents, searches).groupBy("workspace_id", "search_id").agg(F.count(F.lit(1)).alias("documents"))
    listed = tables.worklist.groupBy(*JOB_KEY).agg(F.count(F.lit(1)).alias("listed"))
    logged = tables.requests.join(selected, ["workspace_id", "search_id"]).join(listed, JOB_KEY, "left")
    most = logged.orderBy(F.desc("documents"), F.desc_nulls_last("listed"), "created_on", *JOB_KEY, "search_id").first()
    return RepairRequest(most["workspace_id"], most["job_id"], most["search_id"]) if most else known


def _run(spark: SparkSession, tables_dir: str, label: str) -> tuple[CatalogTables, RunArea]:
    return open_tables(spark, tables_dir), RunArea.fresh(spark, label)


def _scope(tables: CatalogTables, request: RepairRequest) -> DataFrame:
    return saved_search_scope(tables.documents, tables.searches, request.workspace_id, request.search_id)


def _candidates(tables: CatalogTables, request: RepairRequest, file_types=IMAGE_FILE_TYPES) -> DataFrame:
    return find_candidates(
        tables.files, _scope(tables, request), tables.worklist, request.workspace_id, request.job_id, file_types
    )


def _written_plan(tables: CatalogTables, area: RunArea, request: RepairRequest, **kwargs) -> DataFrame:
    return write_snapshot(build_rename_plan(tables, request, **kwargs), area.path("plan"), inputs=tables.input_paths())


# --- plans and one-pass repairs ---------------------------------------------------


def run_rename_plan(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """One row per candidate of the request: header, extension, new name and outcome."""
    tables, area = _run(spark, tables_dir, "rename-plan")
    request = request or default_request(tables)
    return _written_plan(tables, area, request)


def run_repair_catalog(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The workspace catalog with repaired names; plan, rejects and counts are written too."""
    tables, area = _run(spark, tables_dir, "repair-catalog")
    request = request or default_request(tables)
    return repair_catalog(tables, request, area).catalog


def run_repair_catalog_all_types(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None
) -> DataFrame:
    """As run_repair_catalog with the image-type filter off: dotless files of every type."""
    tables, area = _run(spark, tables_dir, "repair-catalog-all-types")
    request = request or default_request(tables)
    return repair_catalog(tables, request, area, file_types=None).catalog


def run_reject_report(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """Candidates that cannot be repaired (unreadable, name_too_long), with the reason.

    Derived from the written plan and written as their own output; no catalog is written.
    """
    tables, area = _run(spark, tables_dir, "reject-report")
    request = request or default_request(tables)
    plan = _written_plan(tables, area, request)
    return write_snapshot(reject_report(plan), area.path("rejects"), inputs=tables.input_paths())


def run_catalog_audit(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """Old and new name of every catalog file the repair renames."""
    tables, area = _run(spark, tables_dir, "catalog-audit")
    request = request or default_request(tables)
    repaired = repair_catalog(tables, request, area).catalog
    before = tables.files.where(F.col("workspace_id") == request.workspace_id)
    return catalog_audit(before, repaired)


def run_unknown_header_profile(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None
) -> DataFrame:
    """Unknown-format candidates per leading 4 bytes of their header."""
    tables, area = _run(spark, tables_dir, "unknown-profile")
    request = request or default_request(tables)
    return unknown_header_profile(_written_plan(tables, area, request))


def run_catalog_write(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The whole catalog, repaired in the request's workspace, written as a new snapshot
    laid out by workspace and read back."""
    tables, area = _run(spark, tables_dir, "catalog-write")
    request = request or default_request(tables)
    plan = _written_plan(tables, area, request)
    return write_snapshot(
        many.all_workspace_catalog(tables.files, plan), area.path("catalog"), ["workspace_id"],
        tables.input_paths(),
    )


# --- building blocks --------------------------------------------------------------


def run_catalog_scan(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """Catalog rows of the request's workspace, repair columns, as stored."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return catalog_scan(tables.files, request.workspace_id)


def run_saved_search_scope(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None
) -> DataFrame:
    """Documents the request's saved search selects."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return _scope(tables, request)


def run_blob_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One content value per distinct stored location."""
    return blob_scan(open_tables(spark, tables_dir).blobs)


def run_header_hex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16 upper-case hex digits of each location's first 8 bytes, zero-padded."""
    return blob_headers(open_tables(spark, tables_dir).blobs).select("location", header_hex("header").alias("header_hex"))


def run_detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """jpg, tif or '' per stored location, from the two fixed signatures."""
    heads = blob_headers(open_tables(spark, tables_dir).blobs)
    return heads.select("location", detect_format(header_hex("header")).alias("extension"))


def run_detect_format_custom(spark: SparkSession, tables_dir: str, signatures=EXTENDED_SIGNATURES) -> DataFrame:
    """Extension per stored location from an ordered signature list; first match wins."""
    heads = blob_headers(open_tables(spark, tables_dir).blobs)
    return heads.select("location", detect_format(header_hex("header"), signatures).alias("extension"))


def run_filter_missing_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose name is not NULL and has no dot anywhere."""
    return filter_missing_extension(open_tables(spark, tables_dir).files)


def run_filter_file_types(spark: SparkSession, tables_dir: str, file_types=IMAGE_FILE_TYPES) -> DataFrame:
    """Catalog rows of image types 1 and 3 (or all rows with file_types=None)."""
    return filter_file_types(open_tables(spark, tables_dir).files, file_types)


def run_filter_by_status(spark: SparkSession, tables_dir: str, status: int = PENDING) -> DataFrame:
    """Work-list rows at one status (pending by default)."""
    return filter_by_status(open_tables(spark, tables_dir).worklist, status)


def run_project_worklist(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """Dotless image files of the workspace as pending work-list rows of the job."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    files = tables.files
    picked = dotless_files(files, request.workspace_id, IMAGE_FILE_TYPES)
    return project_worklist(picked, request.job_id).distinct()


def run_exclude_listed(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """Projected work-list rows minus files already on the job's list in any status."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    rows = run_project_worklist(spark, tables_dir, request)
    return exclude_listed(rows, tables.worklist, request.workspace_id, request.job_id)


def run_scope_semi_join(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """Catalog files of the workspace whose document is in the search's scope, one per file."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    files = tables.files.where(F.col("workspace_id") == request.workspace_id)
    return dedupe_catalog(scope_semi_join(files, _scope(tables, request)))


def run_find_candidates(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The job's new candidates: in scope, image type, no dot, not yet listed."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return _candidates(tables, request)


def run_find_candidates_all_types(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None
) -> DataFrame:
    """As run_find_candidates for every file type."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return _candidates(tables, request, file_types=None)


def run_header_scan(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The job's candidates with the first 8 bytes of their stored file."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return attach_headers(_candidates(tables, request), tables.blobs).select(
        "workspace_id", "job_id", "file_id", "filename", "location", "header"
    )


def _named(tables: CatalogTables, request: RepairRequest, on_unknown: str) -> DataFrame:
    planned = plan_columns(attach_headers(_candidates(tables, request), tables.blobs), on_unknown=on_unknown)
    return planned.select(
        *CATALOG_KEY, "filename", "extension", append_extension("filename", "extension", on_unknown).alias(
            "new_filename"
        )
    )


def run_append_extension(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """New name of each candidate: name + '.' + extension, a bare dot when unknown."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return _named(tables, request, "dot")


def run_append_extension_keep(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None
) -> DataFrame:
    """New names with unknown-format files keeping their name."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return _named(tables, request, "keep")


def run_name_length_check(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """UTF-16 length of each readable candidate's new name against the 200-unit limit."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    planned = plan_columns(attach_headers(_candidates(tables, request), tables.blobs))
    return name_length_check(planned)


# --- requests ---------------------------------------------------------------------


def run_request_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first request per (workspace, job)."""
    return request_admission(open_tables(spark, tables_dir).requests)


def run_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request row: admitted, repeat or unknown_search."""
    tables = open_tables(spark, tables_dir)
    return request_validation(tables.requests, tables.searches)


def run_request_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(workspace_id, job_id, document_id) of every runnable request."""
    tables = open_tables(spark, tables_dir)
    return request_scope(tables.documents, collect_runnable(tables.requests, tables.searches))


def run_assign_shared_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file wanted by several jobs credited to the earliest request's job."""
    return many.assign_shared_files(open_tables(spark, tables_dir))


def run_scope_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, files and candidates in scope of each runnable request.

    Files are counted per document first (a partial aggregation that also absorbs a
    hot document), so the join to the request scope matches one row per document.
    """
    tables = open_tables(spark, tables_dir)
    runnable = collect_runnable(tables.requests, tables.searches)
    scope = request_scope(tables.documents, runnable)
    workspaces = sorted({r.workspace_id for r in runnable})
    is_candidate = F.col("file_type").isin(*IMAGE_FILE_TYPES) & F.col("filename").isNotNull() & ~F.col(
        "filename"
    ).contains(".")
    # Only the key, the document and the candidate flag are shuffled to drop copies.
    files = (
        tables.files.where(F.col("workspace_id").isin(workspaces))
        .select("workspace_id", "file_id", "document_id", is_candidate.alias("_candidate"))
        .distinct()
    )
    per_doc = files.groupBy("workspace_id", "document_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.col("_candidate").cast("int")).alias("candidates")
    )
    per_job = (
        scope.join(per_doc, ["workspace_id", "document_id"], "left")
        .groupBy("workspace_id", "job_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.coalesce(F.sum("files"), F.lit(0)).alias("files"),
            F.coalesce(F.sum("candidates"), F.lit(0)).alias("candidates"),
        )
    )
    requests = runnable_frame(spark, runnable).select("workspace_id", "job_id", "search_id")
    return requests.join(per_job, ["workspace_id", "job_id"], "left").select(
        "workspace_id",
        "job_id",
        "search_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("documents", "files", "candidates")],
    )


def run_repair_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rows of all admitted requests, each file credited to one job."""
    tables, area = _run(spark, tables_dir, "repair-many")
    return many.repair_many(tables, area).plan


def run_repair_many_all_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rows of all admitted requests for files of every type."""
    tables, area = _run(spark, tables_dir, "repair-many-all")
    return many.repair_many(tables, area, file_types=None).plan


def run_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that share a stored file but would get different new names from the admitted requests."""
    tables, area = _run(spark, tables_dir, "location-conflicts")
    runnable = collect_runnable(tables.requests, tables.searches)
    return audits.location_conflicts(
        write_snapshot(many.build_many_plan(tables, runnable), area.path("plan"), inputs=tables.input_paths())
    )


def run_worklist_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-list rows of all jobs whose file is no longer in the catalog."""
    tables = open_tables(spark, tables_dir)
    return audits.worklist_orphans(tables.worklist, tables.files)


def run_wrong_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image files named as one image format that hold the other."""
    tables = open_tables(spark, tables_dir)
    return audits.wrong_extensions(tables.files, tables.blobs)


def run_storage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that are missing, and stored files that no catalog row names."""
    tables = open_tables(spark, tables_dir)
    return audits.storage_reconciliation(tables.files, tables.blobs)


def run_catalog_as_of_job(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The workspace's catalog right after the request's job, rebuilt from the history of all its jobs."""
    tables, area = _run(spark, tables_dir, "catalog-as-of-job")
    request = request or default_request(tables)
    kept = history.repair_in_order(tables, request.workspace_id, area, EXTENDED_SIGNATURES)
    return history.catalog_as_of_job(tables, kept, request.workspace_id, request.job_id)


def run_finish_dotted_names(spark: SparkSession, tables_dir: str, signatures=EXTENDED_SIGNATURES) -> DataFrame:
    """The plan that completes names left with a bare dot; the catalog of all workspaces is written too."""
    tables, area = _run(spark, tables_dir, "finish-dotted-names")
    inputs = tables.input_paths()
    plan = write_snapshot(followups.dotted_names_plan(tables.files, tables.blobs, signatures), area.path("plan"), inputs=inputs)
    write_snapshot(many.all_workspace_catalog(tables.files, plan), area.path("catalog"), ["workspace_id"], inputs)
    return plan


def run_recover_all_worklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work lists of all interrupted jobs after recovery."""
    tables, area = _run(spark, tables_dir, "recover-all")
    return batches.recover_all_worklists(tables, area)


def run_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per (workspace_id, job_id, outcome) over all admitted requests.

    Counts come from the written multi-request plan; no catalog is written.
    """
    tables, area = _run(spark, tables_dir, "outcome-counts")
    runnable = collect_runnable(tables.requests, tables.searches)
    plan = write_snapshot(many.build_many_plan(tables, runnable), area.path("plan"), inputs=tables.input_paths())
    return write_snapshot(outcome_counts(plan), area.path("counts"), inputs=tables.input_paths())


def run_repair_many_batched(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Final catalog of all workspaces after capped rounds over all admitted requests."""
    tables, area = _run(spark, tables_dir, "repair-many-batched")
    return many.repair_many_batched(tables, area, n)


# --- work lists -------------------------------------------------------------------


def run_worklist_append(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The work list with the job's new candidates appended at status 0, as a new snapshot."""
    tables, area = _run(spark, tables_dir, "worklist-append")
    request = request or default_request(tables)
    appended = tables.worklist.unionByName(_candidates(tables, request))
    return write_snapshot(appended, area.path("worklist"), inputs=tables.input_paths())


def run_next_batch(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None, n: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The job's n pending files with the lowest file ids."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return next_batch(tables.worklist, request.workspace_id, request.job_id, n)


def run_next_batch_per_job(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Every job's n pending files with the lowest file ids."""
    return next_batch_per_job(open_tables(spark, tables_dir).worklist, n)


def run_mark_batch(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None, n: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The job's rows with its next batch marked as taken (status 1)."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return mark_batch(tables.worklist, request.workspace_id, request.job_id, n)


def run_stage_results(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The job's rows with status-1 outcomes staged (3) or parked (5)."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    return stage_results(tables.worklist, tables.blobs, request.workspace_id, request.job_id)


def run_apply_renames(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The whole catalog with the job's staged names applied, as a new snapshot."""
    tables, area = _run(spark, tables_dir, "apply-renames")
    request = request or default_request(tables)
    applied = apply_renames(tables.files, tables.worklist, request.workspace_id, request.job_id)
    return write_snapshot(applied, area.path("catalog"), ["workspace_id"], tables.input_paths())


def run_retire_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work list without status 3 and 4 rows, written after the catalog holds
    every job's staged names."""
    tables, area = _run(spark, tables_dir, "retire-applied")
    staged = filter_by_status(tables.worklist, 3).groupBy("workspace_id", "file_id").agg(
        F.max("filename").alias("new_filename")
    )
    write_snapshot(apply_plan(tables.files, staged), area.path("catalog"), ["workspace_id"], tables.input_paths())
    return write_snapshot(retire_applied(tables.worklist), area.path("worklist"), inputs=tables.input_paths())


def run_worklist_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files and rows per (workspace_id, job_id, status)."""
    return worklist_status_counts(open_tables(spark, tables_dir).worklist)


def run_recover_worklist(spark: SparkSession, tables_dir: str, request: RepairRequest | None = None) -> DataFrame:
    """The interrupted job's cleaned list, after its staged names were written to the catalog."""
    tables, area = _run(spark, tables_dir, "recover-worklist")
    request = request or default_request(tables)
    return batches.recover_worklist(tables, request, area).job_list


def run_repair_batch(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None, n: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The job's list after one capped, resumed batch."""
    tables, area = _run(spark, tables_dir, "repair-batch")
    request = request or default_request(tables)
    return batches.repair_batch(tables, request, area, n).job_list


def run_repair_until_done(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None, n: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The workspace catalog after capped rounds until nothing is pending."""
    tables, area = _run(spark, tables_dir, "repair-until-done")
    request = request or default_request(tables)
    return batches.repair_until_done(tables, request, area, n).catalog


def run_batch_plan(
    spark: SparkSession, tables_dir: str, request: RepairRequest | None = None, n: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The batch number in which each pending file of the resumed job would be repaired."""
    tables, area = _run(spark, tables_dir, "batch-plan")
    request = request or default_request(tables)
    return batches.batch_plan(tables, request, area, n)


# --- validation and estimates -----------------------------------------------------


def run_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems per catalog key; clean and quarantined rows are written apart."""
    tables, area = _run(spark, tables_dir, "catalog-validation")
    clean, quarantined = validation.split_catalog(tables.files)
    write_snapshot(clean, area.path("clean"), inputs=tables.input_paths())
    write_snapshot(quarantined, area.path("quarantine"), inputs=tables.input_paths())
    return validation.catalog_validation(tables.files)


def run_scope_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct documents each runnable request selects."""
    tables = open_tables(spark, tables_dir)
    runnable = collect_runnable(tables.requests, tables.searches)
    rows = request_scope_rows(tables.documents, runnable, distinct=False)
    est = estimates.scope_size_estimate(rows)
    requests = runnable_frame(spark, runnable).select("workspace_id", "job_id")
    return requests.join(est, ["workspace_id", "job_id"], "left").select(
        "workspace_id", "job_id", F.coalesce(F.col("documents_est"), F.lit(0.0)).alias("documents_est")
    )


def run_candidate_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct dotless image files per workspace."""
    return estimates.candidate_estimate(open_tables(spark, tables_dir).files)


def run_outcome_share_estimate(
    spark: SparkSession,
    tables_dir: str,
    request: RepairRequest | None = None,
    fraction: float = DRY_RUN_FRACTION,
    seed: int = DRY_RUN_SEED,
) -> DataFrame:
    """Dry run: outcome counts estimated from the headers of a sampled fraction of candidates."""
    tables = open_tables(spark, tables_dir)
    request = request or default_request(tables)
    cands = find_candidates(tables.files, _scope(tables, request), None, request.workspace_id, request.job_id)
    sampled = estimates.hash_sample(cands, fraction, seed, CATALOG_KEY)
    planned = plan_columns(attach_headers(sampled, tables.blobs))
    return estimates.scale_counts(planned, fraction)


