"""Repair while documents and files both arrive, in any order and however far apart.

Documents and catalog rows are two streams. Each is kept in state until its counterpart comes:
there is no watermark, so nothing is dropped for lateness. A document is credited to the earliest
request that wants it when it arrives; a file is planned once both are known.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.operators.candidates import dotless_files
from catalogmend.operators.headers import attach_headers
from catalogmend.operators.outcomes import plan_columns
from catalogmend.operators.scope import RunnableRequest, collect_runnable, matching_jobs
from catalogmend.plans.rename import PLAN_COLUMNS
from catalogmend.schemas import CASE_DOCUMENTS, CATALOG_KEY, DOCUMENT_KEY, IMAGE_FILE_TYPES, RENAME_PLAN
from catalogmend.sources.tables import CatalogTables
from catalogmend.streaming.header_table import kept_headers
from catalogmend.streaming.repair import StreamOutputs, batch_folder, read_batches, start

#: Slices of each document's files. One document can own a tenth of the catalog; its state is spread over so many keys.
SLICES = 8


def document_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The document files arriving in ``folder`` (or a glob), oldest first, as a stream."""
    reader = spark.readStream.schema(CASE_DOCUMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def live_candidates(
    files: DataFrame,
    documents: DataFrame,
    runnable: list[RunnableRequest],
    file_types: Iterable[int] | None = IMAGE_FILE_TYPES,
    slices: int = SLICES,
) -> DataFrame:
    """``workspace_id, job_id, file_id, filename, location`` of each file, once its document is known.

    Repeated rows of either stream add nothing: both sides drop keys that they have seen.
    """
    earliest_first = sorted(runnable, key=lambda r: (r.created_us, r.job_id))
    jobs = F.filter(matching_jobs(earliest_first), lambda job: job.isNotNull())
    workspaces = sorted({r.workspace_id for r in runnable})
    wanted = (
        documents.where(F.col("workspace_id").isin(workspaces))
        .select(*DOCUMENT_KEY, F.try_element_at(jobs, F.lit(1)).alias("job_id"))
        .where(F.col("job_id").isNotNull())
        .dropDuplicates(DOCUMENT_KEY)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    )
    picked = (
        dotless_files(files.where(F.col("workspace_id").isin(workspaces)), None, file_types)
        .select(*CATALOG_KEY, "document_id", "filename", "location")
        .dropDuplicates(CATALOG_KEY)
        .withColumn("slice", F.pmod("file_id", F.lit(slices)).cast("int"))
    )
    return picked.join(wanted, [*DOCUMENT_KEY, "slice"]).select(*PLAN_COLUMNS[:5])


def run_repair_live(tables: CatalogTables, files: DataFrame, documents: DataFrame, root: str) -> DataFrame:
    """Repair what has arrived of both streams for all admitted requests; returns all plan rows so far.

    Calling it again with the same ``root`` goes on from the checkpoint. Each micro-batch writes
    its plan rows to a folder of its own, which a replay overwrites.
    """
    spark, plan = tables.spark, StreamOutputs(root).plan
    runnable = collect_runnable(tables.requests, tables.searches)
    headers = kept_headers(tables, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            found = attach_headers(batch, headers and headers.covering(batch), reuse_rows=False)
            planned = plan_columns(found).select(*PLAN_COLUMNS)
            planned.write.mode("overwrite").parquet(batch_folder(plan, batch_id))
        finally:
            batch.unpersist()

    if runnable:
        start(live_candidates(files, documents, runnable), write, f"{root}/checkpoint").awaitTermination()
    return read_batches(spark, plan, RENAME_PLAN).select(*PLAN_COLUMNS)
