"""Jobs over all admitted requests, against a brute force that runs one request at a time.

The brute force evaluates each admitted request's rename plan with its reference
SQL on DuckDB, then credits every file to the request with the smallest
(created_on, job_id) in plain Python.
"""

from __future__ import annotations

import os
import time

import pytest
from table_compare import ODD, SMALL, assert_same_rows, duck, spark_rows

from catalogmend import jobs, reference_sql
from catalogmend.operators.scope import collect_runnable, document_owners, request_scope

PLAN_COLUMNS = ["workspace_id", "job_id", "file_id", "filename", "location", "header_hex", "extension",
                "new_filename", "outcome"]


def admitted(con):
    """{(workspace_id, job_id): (created_on, search_id)} of the first request per job."""
    first = {}
    for ws, job, search, created in con.execute(
        "SELECT workspace_id, job_id, search_id, created_on FROM repair_requests"
    ).fetchall():
        key = (ws, job)
        if key not in first or (created, search) < first[key]:
            first[key] = (created, search)
    return first


def runnable(con):
    """[(workspace_id, job_id, search_id, created_on, predicate)] of admitted requests with a known search."""
    searches = {(ws, s): p for ws, s, p in con.execute(
        "SELECT DISTINCT workspace_id, search_id, predicate FROM saved_searches").fetchall()}
    out = []
    for (ws, job), (created, search) in sorted(admitted(con).items()):
        if (ws, search) in searches:
            out.append((ws, job, search, created, searches[(ws, search)]))
    return out


def brute_force(con):
    """Plan rows credited to one job per file, the number of wanting jobs, and scopes per job."""
    wanted: dict = {}
    scopes = {}
    for ws, job, _search, created, predicate in runnable(con):
        params = {"workspace_id": ws, "job_id": job, "search_predicate": predicate}
        rel = con.execute(reference_sql.load("catalogmend.plans", "rename_plan", **params))
        names = [d[0] for d in rel.description]
        for row in rel.fetchall():
            rec = dict(zip(names, row))
            wanted.setdefault((ws, rec["file_id"]), []).append(((created, job), rec))
        scope_sql = reference_sql.load("catalogmend.operators", "saved_search_scope", **params)
        scopes[(ws, job)] = {r[1] for r in con.execute(scope_sql).fetchall()}
    credited = {}
    for key, options in wanted.items():
        options.sort(key=lambda o: o[0])
        credited[key] = (options[0][1], len({o[0][1] for o in options}))
    return credited, scopes


@pytest.fixture(scope="module", params=[SMALL, ODD], ids=["sf0.001", "odd"])
def case(request):
    con = duck(request.param)
    credited, scopes = brute_force(con)
    return request.param, con, credited, scopes


def test_earliest_request_in_a_repeated_hour(spark):
    """In autumn New York's clock shows 01:30 twice; the order of instants decides."""
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        requests = spark.sql(
            "SELECT 1 workspace_id, job_id, 1 search_id, timestamp_micros(us) created_on FROM VALUES"
            " (7, 1730611800000000), (3, 1730614200000000) AS t(job_id, us)"  # 05:30 and 06:10 UTC
        )
        searches = spark.sql("SELECT 1 workspace_id, 1 search_id, 'true' predicate")
        runnable = collect_runnable(requests, searches)
        documents = spark.sql("SELECT 1 workspace_id, 5L document_id")
        owner = document_owners(request_scope(documents, runnable), runnable).first()
        assert (owner["job_id"], owner["jobs"]) == (7, 2)
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
