"""The search index against predicates evaluated one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_compare import ODD, SMALL, assert_same_rows, spark_rows

from catalogmend import jobs
from catalogmend.operators import scope, search_index
from catalogmend.operators.search_index import matching_searches, scope_changes, search_coverage, shape_and_values

PREDICATES = [
    "lang = 'en' AND n_pages > 5",
    "lang = 'de' AND n_pages > 9",
    "lang='en' or collected_on >= TIMESTAMP '2025-01-01 00:00:00'",
    "lang = 'de' or collected_on >= timestamp '2024-06-01 00:00:00'",
    "title LIKE '%a = 5%' AND lang <> 'en'",
    "n_pages BETWEEN 1 AND 5 AND (lang = 'en')",
    "n_pages BETWEEN 1 AND 5 AND (lang = 'fr')",
    "custodian <=> NULL",
    "n_pages + 1 = 3 + 1",
    r"title = 'it\'s' OR title = 'it''s' OR lang = 'en'",
    "collected_on < DATE '2024-01-01'",
    "n_pages = 2.5 OR n_pages = -1 OR n_pages = 7",
    "FALSE",
]


def test_shapes_take_out_values_only():
    shape = "lang = CAST(_values[0] AS STRING) AND n_pages > CAST(_values[1] AS BIGINT)"
    assert shape_and_values("lang = 'en' AND n_pages > 5") == (shape, ["en", "5"])
    assert shape_and_values(r"a = 'it\'s' OR a = 'x''y'")[1] == ["it's", "x'y"]
    for unchanged in ("a LIKE '%b = 5%'", "n BETWEEN 1 AND 5", "n = 2.5", "a = 'x' || b", "n = 1 + m", r"a = '\n'", '"x = 5"', "`c = 1` IS NULL", "TRUE"):
        assert shape_and_values(unchanged) == (unchanged, [])


@pytest.mark.parametrize("compiled", [0, 1, 20])
def test_equals_single_predicates(spark, monkeypatch, compiled):
    monkeypatch.setattr(search_index, "COMPILED_PER_SHAPE", compiled)
    documents = jobs.open_tables(spark, ODD).documents
    workspace = documents.groupBy("workspace_id").count().orderBy(F.desc("count")).first()[0]
    searches = spark.createDataFrame([(workspace, n, p) for n, p in enumerate(PREDICATES)] + [(-1, 0, "TRUE")], "workspace_id int, search_id int, predicate string")
    found = spark_rows(matching_searches(documents, searches).select("search_id", "document_id"))
    own = documents.where(F.col("workspace_id") == workspace)
    expected = [own.where(F.expr(p)).select(F.lit(n).cast("long").alias("search_id"), "document_id") for n, p in enumerate(PREDICATES)]
    for n, one in enumerate(expected[1:]):
        expected[0] = expected[0].unionAll(one)
    assert_same_rows(found, spark_rows(expected[0]))


def test_requests_through_the_index_have_the_same_scope(spark, monkeypatch):
    tables = jobs.open_tables(spark, SMALL)
    runnable = scope.collect_runnable(tables.requests, tables.searches)
    compiled = spark_rows(scope.request_scope(tables.documents, runnable))
    monkeypatch.setattr(scope, "MOST_COMPILED", 0)
    assert_same_rows(spark_rows(scope.request_scope(tables.documents, runnable)), compiled)


def test_plan_does_not_grow_with_searches(spark):
    documents = jobs.open_tables(spark, SMALL).documents
    sizes = []
    for count in (100, 20_000):
        predicate = F.format_string("lang = '%d' AND n_pages >= %d", F.col("id") % 7, "id")
        searches = spark.range(count).select(F.lit(1).alias("workspace_id"), F.col("id").alias("search_id"), predicate.alias("predicate"))
        plan = matching_searches(documents, searches)._jdf.queryExecution().optimizedPlan().toString()
        sizes.append(len(plan.splitlines()))
        assert "lang" in plan.split("Join Inner, ")[1].split("\n")[0]
    assert sizes[0] == sizes[1]


def test_matches_of_one_group_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(search_index, "DOCUMENTS_PER_SLICE", 50)
    documents = spark.range(1000).select(F.lit(1).alias("workspace_id"), F.col("id").alias("document_id"), F.lit("en").alias("lang"), F.col("id").alias("n_pages"))
    more = spark.createDataFrame([(2, 5, "en", 7), (None, 6, "en", 7), (1, None, "en", 0)], "workspace_id int, document_id long, lang string, n_pages long")
    documents = documents.unionAll(more)
    predicate = F.format_string("lang = 'en' AND n_pages >= %d", "id")
    searches = spark.range(100).select(F.lit(1).alias("workspace_id"), F.col("id").alias("search_id"), predicate.alias("predicate"))
    found = matching_searches(documents, searches).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == sum(min(n + 1, 100) for n in range(1000)) + 1
    assert max(r["count"] for r in found) <= 1000 * 100 / 3


def test_coverage_counts_documents_without_searches(spark):
    documents = jobs.open_tables(spark, ODD).documents
    searches = spark.createDataFrame([(w, n, "n_pages > 3") for n, w in enumerate([1] + [r[0] for r in documents.select("workspace_id").distinct().collect()] * 2)], "workspace_id int, search_id int, predicate string")
    got = spark_rows(search_coverage(documents, searches))
    once = documents.distinct().select("workspace_id", "document_id", F.when(F.col("n_pages") > 3, 2).otherwise(0).cast("long").alias("searches"))
    assert_same_rows(got, spark_rows(once))


def test_changes_turn_the_old_scope_into_the_new_one(spark):
    tables = jobs.open_tables(spark, SMALL)
    before = tables.documents.where("document_id % 3 != 0")
    after = tables.documents.where("document_id % 5 != 0").withColumn("lang", F.lower("lang")).unionAll(tables.documents.limit(0))
    searches = tables.searches

    def scopes(documents):
        return set(spark_rows(matching_searches(documents, searches).select("workspace_id", "search_id", "document_id")))

    old, new = scopes(before), scopes(after)
    expected = {(*key, "left") for key in old - new} | {(*key, "entered") for key in new - old}
    changes = scope_changes(before, after, searches)
    assert expected and set(spark_rows(changes)) == expected and changes.count() == len(expected)
    assert scope_changes(before, before.unionAll(before), searches).count() == 0
