"""Catalogs rebuilt from the history of name changes equal the ones written at the time."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from table_compare import ODD, assert_same_rows, spark_rows

from catalogmend import jobs
from catalogmend.operators.outcomes import apply_plan
from catalogmend.operators.scope import collect_runnable
from catalogmend.plans.followups import dotted_names_plan
from catalogmend.plans.history import NameHistory, catalog_as_of_job, repair_in_order
from catalogmend.plans.many import build_many_plan
from catalogmend.session import RunArea, materialize


def test_catalog_after_each_job_equals_the_snapshot_written_then(spark):
    tables = jobs.open_tables(spark, ODD)
    runnable = collect_runnable(tables.requests, tables.searches)
    workspace = Counter(r.workspace_id for r in runnable).most_common(1)[0][0]
    own = sorted((r for r in runnable if r.workspace_id == workspace), key=lambda r: (r.created_us, r.job_id))
    history = repair_in_order(tables, workspace, RunArea.fresh(spark, "history"), jobs.EXTENDED_SIGNATURES)
    plan = materialize(build_many_plan(tables, own))
    current = tables.files.where(F.col("workspace_id") == workspace).distinct()
    assert len(own) > 1
    for request in own:
        current = materialize(apply_plan(current, plan.where(F.col("job_id") == request.job_id)))
        assert_same_rows(spark_rows(catalog_as_of_job(tables, history, workspace, request.job_id)), spark_rows(current))
        current = materialize(apply_plan(current, dotted_names_plan(current, tables.blobs, jobs.EXTENDED_SIGNATURES)))
    assert history.last_step() == 2 * len(own)


def test_history_only_grows(spark):
    history = NameHistory(spark, RunArea.fresh(spark, "history").path("changes"))
    plan = "workspace_id int, file_id long, new_filename string"
    assert history.last_step() == 0 and history.changes().count() == 0
    assert history.append(spark.createDataFrame([(1, 1, "a.jpg"), (1, 2, None)], plan), 1, 7) == 1
    assert history.append(spark.createDataFrame([], plan), 1, 8) == 2
    assert history.append(spark.createDataFrame([(1, 1, "b.jpg")], plan), 1) == 3
    first = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 3, None)], "workspace_id int, file_id long, filename string")
    names = [{r["file_id"]: r["filename"] for r in history.catalog_at(first, step).collect()} for step in (0, 1, history.step_of(1, 8), None)]
    assert names == [{1: "a", 3: None}, {1: "a.jpg", 3: None}, {1: "a.jpg", 3: None}, {1: "b.jpg", 3: None}]
    with pytest.raises(LookupError):
        history.step_of(2, 7)
