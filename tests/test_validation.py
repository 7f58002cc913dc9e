"""Catalog validation against a count in plain Python, and the clean/quarantine split."""

from __future__ import annotations

from collections import Counter

from table_compare import ODD, assert_same_rows, duck, spark_rows

from catalogmend import jobs


def _units(text):
    return None if text is None else len(text.encode("utf-16-le")) // 2


def test_catalog_validation_matches_count(spark):
    con = duck(ODD)
    per_key = {}
    for ws, fid, ftype, name, loc in con.execute(
        "SELECT workspace_id, file_id, file_type, filename, location FROM file_catalog"
    ).fetchall():
        c = per_key.setdefault((ws, fid), Counter())
        c["_copies"] += 1
        c["null_filename"] += name is None
        c["null_location"] += loc is None
        c["null_file_type"] += ftype is None
        c["filename_too_long"] += name is not None and _units(name) > 200
        c["location_too_long"] += loc is not None and _units(loc) > 2000
    expected = Counter()
    for (ws, fid), c in per_key.items():
        c["repeated_row"] = c.pop("_copies") - 1
        for problem, n in c.items():
            if n > 0:
                expected[(ws, fid, problem, n)] += 1
    got = jobs.run_catalog_validation(spark, ODD)
    assert_same_rows(spark_rows(got, ["workspace_id", "file_id", "problem", "rows"]), expected)
