"""Changes between two plans, and an older plan applied to a catalog that has changed. All rows are made up."""

from __future__ import annotations

from catalogmend.plans.review import apply_reviewed_plan, plan_changes
from catalogmend.schemas import FILE_CATALOG, RENAME_PLAN
from catalogmend.session import RunArea


def _planned(file_id, name="a", location="x", extension="jpg", outcome="renamed"):
    new = None if extension is None else f"{name}.{extension}"
    return (1, 7, file_id, name, location, None if extension is None else "FF" * 8, extension, new, outcome)


def test_changes_turn_the_last_plan_into_the_new_one(spark):
    last = [_planned(1), _planned(2), _planned(3, location=None, extension=None, outcome="unreadable"), _planned(4)]
    new = [_planned(1), _planned(2, name="A"), _planned(3, location=None, extension=None, outcome="unreadable"), _planned(5)]
    old_plan, new_plan = (spark.createDataFrame(rows, RENAME_PLAN) for rows in (last, new))
    changes = plan_changes(old_plan, new_plan).collect()
    assert {(r["file_id"], r["change"], r["old_outcome"]) for r in changes} == {
        (2, "changed", "renamed"), (4, "removed", "renamed"), (5, "added", None)
    }
    kept = {r[2]: r for r in last if r[2] not in {c["file_id"] for c in changes}}
    kept |= {c["file_id"]: tuple(c[name] for name in RENAME_PLAN.fieldNames()) for c in changes if c["change"] != "removed"}
    assert sorted(kept.values()) == sorted(new)
    assert plan_changes(new_plan, new_plan).count() == 0
    assert plan_changes(old_plan.limit(0), new_plan).count() == len(new)


def test_reviewed_plan_leaves_later_changes_alone(spark):
    plan = spark.createDataFrame([_planned(n) for n in range(1, 7)] + [_planned(8, extension=None, outcome="unreadable")], RENAME_PLAN)
    now = {1: ("a", "x"), 2: ("a.jpg", "y"), 3: ("A", "x"), 4: ("a", "moved"), 5: (None, None), 7: ("other", "x"), 8: ("a", "x")}
    rows = [(1, n, 1, 1, name, location, 10, None) for n, (name, location) in now.items()]
    files = spark.createDataFrame(rows + rows[:2], FILE_CATALOG)
    done = apply_reviewed_plan(files, plan, RunArea.fresh(spark, "reviewed"))
    assert {r["file_id"]: (r["result"], r["current_filename"]) for r in done.results.collect()} == {
        1: ("applied", "a.jpg"), 2: ("already", "a.jpg"), 3: ("changed", "A"), 4: ("changed", "a"), 5: ("changed", None), 6: ("gone", None)
    }
    after = sorted(tuple(r) for r in done.catalog.collect())
    assert {r[1]: r[4] for r in after} == {n: name for n, (name, _) in now.items()} | {1: "a.jpg"}
    again = apply_reviewed_plan(done.catalog, plan, RunArea.fresh(spark, "reviewed"))
    assert {r["file_id"]: r["result"] for r in again.results.collect()} == {1: "already", 2: "already", 3: "changed", 4: "changed", 5: "changed", 6: "gone"}
    assert sorted(tuple(r) for r in again.catalog.collect()) == after
