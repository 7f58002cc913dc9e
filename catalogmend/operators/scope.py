"""Saved searches, repair requests and the document scope they resolve to.

A saved search stores a Spark SQL boolean expression over the document table. Its
scope is the set of documents of its workspace for which the expression is true
(NULL counts as false). Requests are a log of "start job" clicks; only the first
request of each (workspace, job) runs.

The search and request tables are small configuration tables; the predicates of
the requests that run are collected to compile them into column expressions, and
nothing else is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, LongType

from catalogmend.operators.search_index import matching_searches
from catalogmend.schemas import DOCUMENT_KEY, JOB_KEY

#: Requests up to which all predicates are compiled into one expression.
MOST_COMPILED = 200

class UnknownSearchError(LookupError):
    """A (workspace, search) pair names no saved search."""


@dataclass(frozen=True)
class RepairRequest:
    """One repair job: fix the files of the documents a saved search selects."""

    workspace_id: int
    job_id: int
    search_id: int


@dataclass(frozen=True)
class RunnableRequest:
    """An admitted request whose saved search exists, with its predicate.

    ``created_us`` is the instant in microseconds since 1970. As an integer it keeps its
    order on a machine whose local clock repeats an hour in autumn.
    """

    workspace_id: int
    job_id: int
    search_id: int
    created_us: int
    predicate: str


def search_predicate(searches: DataFrame, workspace_id: int, search_id: int) -> str:
    """The stored predicate of search (workspace_id, search_id); raises if there is none."""
    rows = (
        searches.where((F.col("workspace_id") == workspace_id) & (F.col("search_id") == search_id))
        .select("predicate")
        .distinct()
        .limit(2)
        .collect()
    )
    if not rows:
        raise UnknownSearchError(f"workspace {workspace_id} has no saved search {search_id}")
    if len(rows) > 1:
        raise ValueError(f"saved search ({workspace_id}, {search_id}) has several predicates")
    predicate = rows[0][0]
    if predicate is None or not predicate.strip():
        raise ValueError(f"saved search ({workspace_id}, {search_id}) has an empty predicate")
    return predicate


def scope_from_predicate(documents: DataFrame, workspace_id: int, predicate: str) -> DataFrame:
    """Distinct (workspace_id, document_id) of one workspace where the predicate is true.

    A predicate naming an unknown column fails here, when the plan is analysed.
    Repeated document rows give one row.
    """
    return (
        documents.where(F.col("workspace_id") == F.lit(workspace_id))
        .where(F.expr(predicate))
        .select(*DOCUMENT_KEY)
        .distinct()
    )


def saved_search_scope(documents: DataFrame, searches: DataFrame, workspace_id: int, search_id: int) -> DataFrame:
    """Documents of the workspace that saved search (workspace_id, search_id) selects."""
    return scope_from_predicate(documents, workspace_id, search_predicate(searches, workspace_id, search_id))


def request_admission(requests: DataFrame) -> DataFrame:
    """The first request per (workspace_id, job_id): earliest created_on, then smallest search_id.

    A grouped minimum of a struct, so repeats are reduced map-side before the shuffle.
    """
    first = requests.groupBy(*JOB_KEY).agg(F.min(F.struct("created_on", "search_id")).alias("_first"))
    return first.select(
        "workspace_id", "job_id", F.col("_first.search_id").alias("search_id"), F.col("_first.created_on").alias("created_on")
    )


def request_validation(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """Status of every distinct request row: admitted, repeat or unknown_search."""
    kept = request_admission(requests).select(
        *JOB_KEY, F.col("search_id").alias("_kept_search"), F.col("created_on").alias("_kept_on")
    )
    known = searches.select("workspace_id", "search_id").distinct().withColumn("_known", F.lit(True))
    rows = requests.select("workspace_id", "job_id", "search_id", "created_on").distinct()
    checked = rows.join(kept, JOB_KEY).join(known, ["workspace_id", "search_id"], "left")
    status = (
        F.when(~((F.col("created_on") == F.col("_kept_on")) & (F.col("search_id") == F.col("_kept_search"))), "repeat")
        .when(F.col("_known").isNull(), "unknown_search")
        .otherwise("admitted")
    )
    return checked.select("workspace_id", "job_id", "search_id", "created_on", status.alias("status"))


def runnable_requests_frame(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """Admitted requests whose search exists, with its predicate."""
    preds = searches.select("workspace_id", "search_id", "predicate").distinct()
    return request_admission(requests).join(preds, ["workspace_id", "search_id"])


def rejected_requests(requests: DataFrame, searches: DataFrame) -> DataFrame:
    """Admitted requests that name a search their workspace does not have."""
    known = searches.select("workspace_id", "search_id").distinct()
    return request_admission(requests).join(known, ["workspace_id", "search_id"], "left_anti").select(
        "workspace_id", "job_id", "search_id", "created_on"
    )


def collect_runnable(requests: DataFrame, searches: DataFrame) -> list[RunnableRequest]:
    """The runnable requests, collected to compile their predicates.

    One row per admitted (workspace, job) of the request log, a configuration table.
    """
    frame = runnable_requests_frame(requests, searches).withColumn("created_us", F.unix_micros("created_on"))
    rows = frame.drop("created_on").orderBy("workspace_id", "job_id").collect()
    return [
        RunnableRequest(r["workspace_id"], r["job_id"], r["search_id"], r["created_us"], r["predicate"]) for r in rows
    ]


_RUNNABLE_SCHEMA = StructType(
    [
        StructField("workspace_id", IntegerType()),
        StructField("job_id", IntegerType()),
        StructField("search_id", IntegerType()),
        StructField("created_us", LongType()),
    ]
)


def runnable_frame(spark, runnable: list[RunnableRequest]) -> DataFrame:
    """The collected requests as a small DataFrame (without predicates)."""
    return spark.createDataFrame(
        [(r.workspace_id, r.job_id, r.search_id, r.created_us) for r in runnable], _RUNNABLE_SCHEMA
    )


def matching_jobs(runnable: list[RunnableRequest]) -> Column:
    """Per document row, the array of job ids whose predicate holds for it.

    A CASE on the workspace first, so a row is tested only against its own
    workspace's predicates; a job whose predicate is false or NULL gives NULL.
    """
    by_ws: dict[int, list[RunnableRequest]] = {}
    for r in runnable:
        by_ws.setdefault(r.workspace_id, []).append(r)
    expr = None
    ws = F.col("workspace_id")
    for workspace_id, reqs in sorted(by_ws.items()):
        jobs = F.array(*[F.when(F.expr(r.predicate), F.lit(r.job_id)) for r in reqs])
        expr = F.when(ws == workspace_id, jobs) if expr is None else expr.when(ws == workspace_id, jobs)
    return expr


def request_scope_rows(documents: DataFrame, runnable: list[RunnableRequest], distinct: bool = True) -> DataFrame:
    """(workspace_id, job_id, document_id) for every runnable request.

    Each document row is tested against its own workspace's predicates, all in one scan.
    With ``distinct`` repeated document rows give one row. Very many requests go through the
    search index, so that the plan does not grow with them.
    """
    if len(runnable) > MOST_COMPILED:
        rows = [(r.workspace_id, r.job_id, r.predicate) for r in runnable]
        searches = documents.sparkSession.createDataFrame(rows, "workspace_id INT, job_id INT, predicate STRING")
        found = matching_searches(documents, searches, "job_id").select("workspace_id", F.col("job_id").cast("int").alias("job_id"), "document_id")
        return found.distinct() if distinct else found
    if not runnable:
        return documents.sparkSession.createDataFrame([], "workspace_id INT, job_id INT, document_id BIGINT")
    workspaces = sorted({r.workspace_id for r in runnable})
    jobs = F.filter(matching_jobs(runnable), lambda j: j.isNotNull())
    rows = (
        documents.where(F.col("workspace_id").isin(workspaces))
        .select("workspace_id", "document_id", F.explode(jobs).alias("job_id"))
        .select("workspace_id", "job_id", "document_id")
    )
    return rows.distinct() if distinct else rows


def request_scope(documents: DataFrame, runnable: list[RunnableRequest]) -> DataFrame:
    """Distinct (workspace_id, job_id, document_id) of every runnable request."""
    return request_scope_rows(documents, runnable, distinct=True)


def document_owners(scope: DataFrame, runnable: list[RunnableRequest]) -> DataFrame:
    """Per in-scope document: the job of the earliest (created_on, job_id) request wanting it.

    ``scope`` is request_scope output (distinct rows), so ``jobs`` counts distinct jobs.
    """
    spark = scope.sparkSession
    order = runnable_frame(spark, runnable).select("workspace_id", "job_id", "created_us")
    ranked = scope.join(order, JOB_KEY)
    owners = ranked.groupBy(*DOCUMENT_KEY).agg(
        F.min(F.struct("created_us", "job_id")).alias("_first"), F.count(F.lit(1)).alias("jobs")
    )
    return owners.select(*DOCUMENT_KEY, F.col("_first.job_id").alias("job_id"), F.col("jobs").cast("int").alias("jobs"))
