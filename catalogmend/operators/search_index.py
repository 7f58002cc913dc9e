"""Which documents each of very many saved searches selects.

A stored predicate is text, so thousands of them cannot all be compiled into one plan. Most differ
in their values only: ``lang = 'en' AND n_pages > 5`` and ``lang = 'de' AND n_pages > 9`` have the
same shape. The values become columns, and all searches of a shape become one join with the
documents. Spark takes the equality conditions of that join as its keys and tests the rest of a
predicate on matching rows alone. So the plan grows with the number of shapes, not of searches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmend.schemas import DOCUMENT_KEY
from catalogmend.session import RunArea, ship_package
from catalogmend.sources.tables import write_snapshot

#: Searches of a shape up to which their predicates are compiled; all of these share one scan.
COMPILED_PER_SHAPE = 20

#: Documents of one workspace that a task tests with the searches of a shape; larger workspaces are cut into slices.
DOCUMENTS_PER_SLICE = 10_000

_STRING = r"'(?:[^'\\]|\\.|'')*'"
# A value right after a comparison, or any other string, quoted name or word, which stay as they are.
_PART = re.compile(
    rf"(?P<compare><=>|[<>!=]=|<>|[=<>])\s*(?:(?P<type>TIMESTAMP|DATE)\s*)?(?:(?P<string>{_STRING})|(?P<number>-?\d{{1,18}})(?![\w.]))(?P<after>\s*(?:AND\b|OR\b|\)|$))"
    rf"|{_STRING}|\"(?:[^\"\\]|\\.)*\"|`[^`]*`|\w+",
    re.I,
)


def shape_and_values(predicate: str) -> tuple[str, list[str]]:
    """The predicate with ``_values[n]`` for each value that it compares with, and these values.

    Only plain values at the end of a condition are taken out: strings, whole numbers, dates and
    timestamps. All else stays in the shape, so a predicate means the same in both forms.
    """
    values: list[str] = []

    def placed(match: re.Match) -> str:
        text = match["string"]
        if match["compare"] is None or text and re.search(r"\\[^'\\]", text) or match["type"] and not text:
            return match[0]
        kind = "BIGINT" if text is None else match["type"] or "STRING"
        values.append(match["number"] if text is None else re.sub(r"''|\\(.)", lambda m: m[1] or "'", text[1:-1]))
        return f"{match['compare']} CAST(_values[{len(values) - 1}] AS {kind.upper()}){match['after']}"

    return _PART.sub(placed, predicate), values


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, values = zip(*map(shape_and_values, batch.column(2).to_pylist())) if batch.num_rows else ((), ())
        columns = [*batch.columns, pa.array(shapes, pa.string()), pa.array(values, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, names=["_workspace_id", "_id", "_predicate", "_shape", "_values"])


def _slice_counts(documents: DataFrame) -> tuple[Callable[[str], Column], int]:
    """How many slices the documents of a workspace form, given its column; and a number of partitions for all slices.

    Only workspaces of several slices are collected, so at most one for every ``DOCUMENTS_PER_SLICE`` documents.
    """
    sizes = documents.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("documents"))
    large = F.when(F.col("documents") > DOCUMENTS_PER_SLICE, F.struct("workspace_id", "documents"))
    known = sizes.agg(F.sum("documents").alias("documents"), F.collect_list(large).alias("large")).first()
    parts = [F.lit(x) for ws, count in known["large"] if ws is not None for x in (ws, -(-count // DOCUMENTS_PER_SLICE))]
    partitions = max(documents.sparkSession.sparkContext.defaultParallelism, 2 * (known["documents"] or 0) // DOCUMENTS_PER_SLICE)
    return lambda workspace: F.coalesce(F.try_element_at(F.create_map(*parts), F.col(workspace)), F.lit(1)) if parts else F.lit(1), partitions


def matching_searches(documents: DataFrame, searches: DataFrame, id_col: str = "search_id") -> DataFrame:
    """``workspace_id, document_id`` and ``id_col`` for each document row and search that selects it.

    ``searches`` has ``workspace_id``, ``predicate`` and an id. Searches are tested on documents of
    their own workspace; NULL counts as false. Repeated rows of either side repeat the result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = searches.select("workspace_id", F.col(id_col).cast("long"), "predicate").where(F.col("predicate").isNotNull())
    schema = "_workspace_id int, _id long, _predicate string, _shape string, _values array<string>"
    index = write_snapshot(rows.mapInArrow(_shapes, schema), RunArea.fresh(spark, "search-index").path("searches"))
    sizes = {r["_shape"]: r["count"] for r in index.groupBy("_shape").count().collect()}
    few = [shape for shape, count in sizes.items() if count <= COMPILED_PER_SHAPE]
    compiled = index.where(F.col("_shape").isin(few)).select("_workspace_id", "_id", "_predicate").collect()
    found = []
    if compiled:
        ids = [F.when((F.col("workspace_id") == ws) & F.expr(f"({text})"), F.lit(search)) for ws, search, text in compiled]
        of_workspaces = documents.where(F.col("workspace_id").isin(sorted({ws for ws, *_ in compiled})))
        found.append(of_workspaces.select(*DOCUMENT_KEY, F.explode(F.array(*ids)).alias("_id")).where("_id IS NOT NULL"))
    if many := sorted(set(sizes).difference(few)):
        # A few rows of either side can match very often. So the partitions follow the number of documents, not of
        # bytes, and are given by number, which keeps adaptive execution from merging them.
        slices, partitions = _slice_counts(documents)
        sliced = documents.withColumn("_slice", F.pmod(F.xxhash64("document_id"), slices("workspace_id")).cast("int"))
        sliced = sliced.repartition(partitions, "workspace_id", "_slice")
    for shape in many:
        same = index.where(F.col("_shape") == shape).select("_workspace_id", "_id", "_values")
        copied = same.withColumn("_of_slice", F.explode(F.sequence(F.lit(0), slices("_workspace_id") - 1)))
        copied = copied.repartition(partitions, "_workspace_id", "_of_slice")
        matches = F.expr(f"workspace_id = _workspace_id AND _slice = _of_slice AND ({shape})")
        found.append(sliced.join(copied, matches).select(*DOCUMENT_KEY, "_id"))
    nothing = documents.limit(0).select(*DOCUMENT_KEY, F.lit(0).cast("long").alias("_id"))
    return reduce(DataFrame.unionAll, found or [nothing]).withColumnRenamed("_id", id_col)


def search_coverage(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """``workspace_id, document_id, searches``: how many searches select each document, 0 included.

    Repeated document rows count once. Each row of ``searches`` counts as a search of its own.
    """
    documents = documents.distinct()
    none = documents.select(*DOCUMENT_KEY, F.lit(0).alias("found"))
    hits = matching_searches(documents, searches).select(*DOCUMENT_KEY, F.lit(1).alias("found"))
    return none.unionAll(hits).groupBy(*DOCUMENT_KEY).agg(F.sum("found").alias("searches"))


def scope_changes(before: DataFrame, after: DataFrame, searches: DataFrame) -> DataFrame:
    """Documents that entered or left the scope of each search between two versions of the documents.

    Only rows that differ between the versions are tested with the searches: a row counts 1 if
    new and -1 if gone. Returns ``workspace_id, search_id, document_id, change``, where change is
    ``entered`` or ``left``; the old scope with these changes made is the new scope. Versions hold
    one content for each document, however often its row is repeated.
    """
    signed = before.distinct().withColumn("_sign", F.lit(-1)).unionAll(after.distinct().withColumn("_sign", F.lit(1)))
    differing = signed.groupBy(*before.columns).agg(F.sum("_sign").alias("_sign")).where("_sign != 0")
    found = [
        matching_searches(differing.where(F.col("_sign") == sign), searches.select("workspace_id", "search_id", "predicate").distinct())
        .withColumn("_sign", F.lit(sign))
        for sign in (-1, 1)
    ]
    changes = found[0].unionAll(found[1]).groupBy("workspace_id", "search_id", "document_id").agg(F.sum("_sign").alias("_sign"))
    word = F.when(F.col("_sign") > 0, "entered").otherwise("left")
    return changes.where("_sign != 0").select("workspace_id", F.col("search_id").cast("int").alias("search_id"), "document_id", word.alias("change"))
