"""Physical plans: filters reach the Parquet scan, and the blob path stays on the JVM."""

from __future__ import annotations

import pytest
from table_compare import SMALL

from catalogmend import jobs
from catalogmend.operators.candidates import dedupe_by_key
from catalogmend.operators.outcomes import apply_plan
from catalogmend.plans.many import all_workspace_catalog

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_scan_strings(spark):
    """Show whole filter lists in scan nodes instead of their first 100 characters."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_candidate_filters_reach_the_scan(spark):
    plan = executed_plan(jobs.run_find_candidates(spark, SMALL))
    assert "Not(StringContains(filename,.))" in plan
    assert "In(file_type, [1,3])" in plan
    assert "EqualTo(workspace_id," in plan


def test_catalog_scan_prunes_columns(spark):
    plan = executed_plan(jobs.run_catalog_scan(spark, SMALL))
    assert "file_size" not in plan and "created_on" not in plan
    assert "PushedFilters: [IsNotNull(workspace_id), EqualTo(workspace_id," in plan


def test_blob_path_has_no_python(spark):
    for df in (jobs.run_header_scan(spark, SMALL), jobs.run_append_extension(spark, SMALL)):
        plan = executed_plan(df)
        assert not [node for node in PYTHON_NODES if node in plan], plan


def test_copies_collapse_in_hash_aggregates(spark):
    plan = executed_plan(jobs.run_blob_scan(spark, SMALL))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_only_first_bytes_are_shuffled(spark):
    for job in (jobs.run_header_hex, jobs.run_detect_format, jobs.run_detect_format_custom):
        plan = executed_plan(job(spark, SMALL))
        shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
        assert shuffled and not [line for line in shuffled if "content" in line], plan


def test_copies_of_catalog_rows_collapse_before_the_shuffle(spark):
    tables = jobs.open_tables(spark, SMALL)
    plan = spark.createDataFrame([], "workspace_id int, file_id long, new_filename string")
    lines = executed_plan(apply_plan(tables.files, plan)).splitlines()
    scan = next(n for n, line in enumerate(lines) if "file_catalog" in line)
    above = [line for line in lines[:scan] if "HashAggregate" in line or "Exchange hash" in line]
    assert "HashAggregate" in above[-1]


def test_catalog_rows_are_shuffled_once_for_a_snapshot(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = jobs.open_tables(spark, SMALL)
    plan = spark.range(5).selectExpr("INT(id) workspace_id", "id file_id", "'a.jpg' new_filename")
    lines = executed_plan(all_workspace_catalog(tables.files, plan)).splitlines()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([line for line in lines if "Exchange" in line]) == 2, lines  # the catalog and the new names


def test_rows_placed_by_key_are_the_distinct_rows(spark):
    rows = [(1, 1, "a", None), (1, 1, "a", None), (1, 1, None, None), (1, None, "b", 2), (1, None, "b", 2), (2, 1, "a", 3)]
    files = spark.createDataFrame(rows, "workspace_id int, file_id long, filename string, file_size long")
    assert sorted(map(str, dedupe_by_key(files).collect())) == sorted(map(str, files.distinct().collect()))
