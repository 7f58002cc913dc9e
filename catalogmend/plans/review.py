"""Rename plans that people look through first: what changed since the last plan, and a careful application."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.operators.candidates import dedupe_by_key
from catalogmend.operators.scope import collect_runnable
from catalogmend.plans.many import all_workspace_catalog, build_many_plan
from catalogmend.plans.rename import PLAN_COLUMNS
from catalogmend.schemas import CATALOG_KEY
from catalogmend.session import RunArea
from catalogmend.sources.tables import CatalogTables, write_snapshot


def plan_changes(last: DataFrame, plan: DataFrame) -> DataFrame:
    """The files whose rows differ between two plans, each with one row per file.

    ``change`` is ``added``, ``removed`` or ``changed``. The other columns are those of ``plan``, or
    of ``last`` for removed files, and ``old_outcome`` is the outcome in ``last``. NULL equals NULL.
    """
    old, new = (p.select(*CATALOG_KEY, F.struct(*PLAN_COLUMNS).alias(name)) for p, name in ((last, "old"), (plan, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = new.join(old, CATALOG_KEY, "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
    rows = differing.select(change.alias("change"), F.coalesce("new", "old").alias("row"), F.col("old.outcome").alias("old_outcome"))
    first = ["workspace_id", "job_id", "file_id"]
    return rows.select(*(f"row.{c}" for c in first), "change", *(f"row.{c}" for c in PLAN_COLUMNS if c not in first), "old_outcome")


def refresh_plan(tables: CatalogTables, last: DataFrame, area: RunArea) -> DataFrame:
    """Plan all admitted requests anew and return the changes since ``last``.

    The full new plan is written to ``plan`` in the run's folder; the next refresh starts from it.
    """
    runnable = collect_runnable(tables.requests, tables.searches)
    plan = write_snapshot(build_many_plan(tables, runnable), area.path("plan"), inputs=tables.input_paths())
    return write_snapshot(plan_changes(last, plan), area.path("changes"), inputs=tables.input_paths())


@dataclass
class AppliedPlan:
    results: DataFrame
    catalog: DataFrame


def apply_reviewed_plan(files: DataFrame, plan: DataFrame, area: RunArea, inputs: list[str] | tuple[str, ...] = ()) -> AppliedPlan:
    """Give files the names of a plan that is older than the catalog, but only where nothing changed since.

    ``results`` has one row for each plan row with a new name. ``result`` is

    - ``gone``: the file is no longer in the catalog;
    - ``already``: it has the new name;
    - ``applied``: it had the name and location of the plan, and now has the new name;
    - ``changed``: its name or location is another one, and stays.

    ``catalog`` is the catalog of all workspaces afterwards. Applying the plan to it changes nothing.
    """
    current = dedupe_by_key(files.select(*CATALOG_KEY, F.struct("filename", "location").alias("now")))
    same = F.col("now.filename").eqNullSafe(F.col("filename")) & F.col("now.location").eqNullSafe(F.col("location"))
    result = (
        F.when(F.col("now").isNull(), "gone")
        .when(F.col("now.filename") == F.col("new_filename"), "already")
        .when(same, "applied")
        .otherwise("changed")
    )
    checked = plan.where(F.col("new_filename").isNotNull()).join(current, CATALOG_KEY, "left").withColumn("result", result)
    name = F.when(F.col("result") == "applied", F.col("new_filename")).otherwise(F.col("now.filename"))
    columns = ["workspace_id", "job_id", "file_id", "filename", "new_filename", "result"]
    results = write_snapshot(checked.select(*columns, name.alias("current_filename")), area.path("results"), inputs=inputs)
    renamed = all_workspace_catalog(files, results.where(F.col("result") == "applied"))
    return AppliedPlan(results, write_snapshot(renamed, area.path("catalog"), ["workspace_id"], inputs))
