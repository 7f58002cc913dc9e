"""Conflicts, repairs of all types and recovery of all lists, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from table_compare import ODD, SMALL, assert_same_rows, duck, spark_rows

from catalogmend import jobs


def test_location_conflicts_on_small_rows(spark):
    from catalogmend.plans.audits import location_conflicts

    plan = spark.createDataFrame(
        [
            (1, 1, "a", "x", "x.jpg"), (1, 2, "a", "x", "x.jpg"), (1, 3, "a", "y", "y.jpg"),
            (1, 4, "b", "x", "x.jpg"), (2, 5, "b", "z", "z.jpg"), (1, 6, None, "p", "p."), (1, 7, None, "q", "q."),
            (1, 8, "c", "x", "x.jpg"), (1, 9, "c", "w", None),
        ],
        "workspace_id INT, file_id BIGINT, location STRING, filename STRING, new_filename STRING",
    )
    assert {r["file_id"] for r in location_conflicts(plan).collect()} == {1, 2, 3}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_all_types_hold_the_images(spark, folder):
    types = {(ws, f): t for ws, f, t in duck(folder).execute("SELECT workspace_id, file_id, file_type FROM file_catalog").fetchall()}
    every = jobs.run_repair_many_all_types(spark, folder)
    images = {k: n for k, n in spark_rows(every).items() if types[k[0], k[2]] in (1, 3)}
    assert_same_rows(type(spark_rows(every))(images), spark_rows(jobs.run_repair_many(spark, folder), every.columns))


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_recover_all_worklists(spark, folder):
    listed = defaultdict(list)
    for ws, job, f, name, place, status in duck(folder).execute(
        "SELECT workspace_id, job_id, file_id, filename, location, status FROM worklist"
    ).fetchall():
        listed[ws, job, f].append((-status, name, place))
    best = {k: min(v, key=lambda r: (r[0], (r[1] is not None, r[1]), (r[2] is not None, r[2]))) for k, v in listed.items()}
    expected = {(*k, name, place, 0 if down == -1 else -down) for k, (down, name, place) in best.items() if -down not in (3, 4)}
    assert set(map(tuple, jobs.run_recover_all_worklists(spark, folder).collect())) == expected
