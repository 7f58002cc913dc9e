"""Hot keys are split over tasks, and distributed ranking equals the plain form."""

from __future__ import annotations

import pytest
from table_compare import SMALL, assert_same_rows, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from catalogmend import jobs
from catalogmend.operators import estimates
from catalogmend.operators.candidates import find_candidates
from catalogmend.operators.headers import attach_headers
from catalogmend.operators.ranking import rank_within


@pytest.fixture
def small_skew(spark):
    """Settings under which a few thousand rows of one key count as skewed, and no join is broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_split(df) -> bool:
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_hot_document_is_split(spark, small_skew):
    """One document owns a large share of the files; its rows go to several tasks of the join."""
    files = spark.range(200_000).selectExpr(
        "1 workspace_id", "id file_id", "IF(id % 10 < 7, 0, id) document_id", "1 file_type", "uuid() filename", "uuid() location"
    )
    scope = files.select("workspace_id", "document_id").distinct()
    found = find_candidates(files.repartition(16), scope, None, 1, 1)
    assert len(found.collect()) == 200_000
    assert is_split(found)


def test_hot_location_is_split(spark, small_skew):
    """Very many catalog rows share one stored file; their join with its first bytes uses several tasks."""
    rows = spark.range(200_000).selectExpr("id file_id", "IF(id % 10 < 7, 'hot', concat('vol/', id)) location", "uuid() filename")
    blobs = rows.select("location", F.encode(F.lit("some content"), "utf-8").alias("content"))
    found = attach_headers(rows.repartition(16), blobs)
    assert len(found.where("header IS NOT NULL").collect()) == 200_000
    found.collect()
    assert is_split(found)


def test_rank_within_equals_row_number(spark):
    wl = jobs.open_tables(spark, SMALL).worklist.dropDuplicates(["workspace_id", "job_id", "file_id"])
    ranked = rank_within(wl, ["workspace_id", "job_id"], "file_id", "rank", num_partitions=5)
    w = Window.partitionBy("workspace_id", "job_id").orderBy("file_id")
    expected = wl.withColumn("rank", F.row_number().over(w).cast("long"))
    assert_same_rows(spark_rows(ranked, expected.columns), spark_rows(expected))


def test_hash_sample_is_stable_and_near_its_fraction(spark):
    ids = spark.range(200_000).withColumnRenamed("id", "file_id").withColumn("workspace_id", F.lit(1))
    a = estimates.hash_sample(ids, 0.2, 7, ["workspace_id", "file_id"])
    b = estimates.hash_sample(ids.repartition(13), 0.2, 7, ["workspace_id", "file_id"])
    assert a.count() == b.count()
    assert abs(a.count() - 40_000) < 1_000
    assert a.join(b, ["workspace_id", "file_id"], "left_anti").count() == 0


def test_outcome_share_estimate_reads_only_the_sample(spark):
    est = {r["outcome"]: r["files_est"] for r in jobs.run_outcome_share_estimate(spark, SMALL, fraction=1.0).collect()}
    plan = {r["outcome"]: r["count"] for r in jobs.run_rename_plan(spark, SMALL).groupBy("outcome").count().collect()}
    assert est == {k: float(v) for k, v in plan.items()}
