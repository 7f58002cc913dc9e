"""A kept history of name changes, and the catalog as it was after any job.

Every job appends its renames under a step number of its own; nothing is ever changed or removed.
The catalog after a job is the first catalog with each file's latest change up to that step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.operators.candidates import dedupe_catalog
from catalogmend.operators.outcomes import rename_files, renames
from catalogmend.operators.scope import collect_runnable
from catalogmend.plans.followups import dotted_names_plan
from catalogmend.plans.many import build_many_plan
from catalogmend.schemas import CATALOG_KEY
from catalogmend.session import RunArea
from catalogmend.sources.tables import CatalogTables, _path_exists, write_snapshot

#: Changes of one step; a row without a file says that the step ran, even if it renamed nothing.
CHANGES = "workspace_id INT, file_id BIGINT, new_filename STRING, job_id INT, step INT"


@dataclass
class NameHistory:
    """The history under ``folder``, one sub-folder for each step."""

    spark: SparkSession
    folder: str

    def changes(self) -> DataFrame:
        if not _path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(self.folder)

    def last_step(self) -> int:
        return self.changes().agg(F.coalesce(F.max("step"), F.lit(0))).first()[0]

    def append(self, plan: DataFrame, workspace_id: int, job_id: int | None = None) -> int:
        """Add the renames of ``plan`` as the next step and return its number.

        ``job_id`` is NULL for changes that belong to no job. A step that exists is never written again.
        """
        step = self.last_step() + 1
        ran = self.spark.createDataFrame([(workspace_id, None, None)], "workspace_id INT, file_id BIGINT, new_filename STRING")
        rows = renames(plan).unionByName(ran).withColumn("job_id", F.lit(job_id).cast("int"))
        rows.write.mode("errorifexists").parquet(f"{self.folder}/step={step}")
        return step

    def step_of(self, workspace_id: int, job_id: int) -> int:
        """The step of a job's own renames; raises if the job is not in the history."""
        same = (F.col("workspace_id") == workspace_id) & (F.col("job_id") == job_id) & F.col("file_id").isNull()
        step = self.changes().where(same).agg(F.max("step")).first()[0]
        if step is None:
            raise LookupError(f"job {job_id} of workspace {workspace_id} is not in the history")
        return step

    def catalog_at(self, first: DataFrame, step: int | None = None) -> DataFrame:
        """``first``, one row per file, with the names that its files had after ``step`` (by default the last)."""
        changes = self.changes().where(F.col("file_id").isNotNull())
        if step is not None:
            changes = changes.where(F.col("step") <= step)
        latest = changes.groupBy(*CATALOG_KEY).agg(F.max_by("new_filename", "step").alias("new_filename"))
        return rename_files(dedupe_catalog(first), latest)


def repair_in_order(tables: CatalogTables, workspace_id: int, area: RunArea, signatures: Iterable[Sequence[str]]) -> NameHistory:
    """Run the workspace's requests one after another, each with a pass that completes dotted names.

    A file wanted by several jobs is renamed by the earliest. Returns the history of all changes.
    """
    history = NameHistory(tables.spark, area.path("history"))
    runnable = collect_runnable(tables.requests, tables.searches)
    own = sorted((r for r in runnable if r.workspace_id == workspace_id), key=lambda r: (r.created_us, r.job_id))
    plan = write_snapshot(build_many_plan(tables, own), area.path("plan"), inputs=tables.input_paths())
    first = tables.files.where(F.col("workspace_id") == workspace_id)
    for request in own:
        history.append(plan.where(F.col("job_id") == request.job_id), workspace_id, request.job_id)
        history.append(dotted_names_plan(history.catalog_at(first), tables.blobs, signatures), workspace_id)
    return history


def catalog_as_of_job(tables: CatalogTables, history: NameHistory, workspace_id: int, job_id: int) -> DataFrame:
    """The workspace's catalog right after a job's own renames, from the first catalog and the history alone."""
    first = tables.files.where(F.col("workspace_id") == workspace_id)
    return history.catalog_at(first, history.step_of(workspace_id, job_id))
