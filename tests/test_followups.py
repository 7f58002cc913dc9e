"""Taking back a job's names, on small rows."""

from __future__ import annotations

from catalogmend.plans.followups import undo_job


def test_undo_leaves_other_names_alone(spark):
    catalog = spark.createDataFrame(
        [(1, 1, "a.jpg"), (1, 2, "R_b.jpg"), (1, 3, "c.jpg"), (2, 1, "a.jpg"), (1, 4, "D.jpg"), (1, 5, None), (1, 6, "f")],
        "workspace_id INT, file_id BIGINT, filename STRING",
    )
    plan = spark.createDataFrame(
        [
            (1, 1, 10, "a", "a.jpg"), (1, 2, 10, "b", "b.jpg"), (1, 3, 11, "c", "c.jpg"), (2, 1, 10, "a", "a.jpg"),
            (1, 4, 10, "d", "d.jpg"), (1, 5, 10, "e", "e."), (1, 6, 10, "f", None),
        ],
        "workspace_id INT, file_id BIGINT, job_id INT, filename STRING, new_filename STRING",
    )
    once = undo_job(catalog, plan, 1, 10)
    expected = {(r[0], r[1]): r[2] for r in catalog.collect()} | {(1, 1): "a"}
    assert {(r[0], r[1]): r[2] for r in once.collect()} == expected
    assert {(r[0], r[1]): r[2] for r in undo_job(once, plan, 1, 10).collect()} == expected
