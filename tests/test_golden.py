"""Edge cases of a repair, one catalog row each, with the outcome and final name expected.

The rows are made up for the test: names, paths and file contents are invented.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from catalogmend import jobs
from catalogmend.operators.scope import RepairRequest, UnknownSearchError
from catalogmend.schemas import CASE_DOCUMENTS, FILE_BLOBS, FILE_CATALOG, SAVED_SEARCHES, WORKLIST

W, J, S = 1, 9001, 101
REQUEST = RepairRequest(W, J, S)
T0 = dt.datetime(2024, 1, 1)

# (filename, file_type, content hex or None for a missing file, outcome or None when skipped, final name)
CASES = [
    ("a", 1, "FFD8FFE000104A464946", "jpg", "a.jpg"),
    ("b", 3, "49492A0008000000", "tif", "b.tif"),
    ("c", 1, "FFD8FFE100184578", "unknown", "c."),
    ("d", 1, "4D4D002A00000008", "unknown", "d."),
    ("e", 1, "49492A68656C6C6F", "tif", "e.tif"),
    ("f", 1, "49492A", "tif", "f.tif"),
    ("g", 1, "FFD8FF", "unknown", "g."),
    ("h", 1, "", "unknown", "h."),
    ("", 1, "FFD8FFE0", "jpg", ".jpg"),
    ("i.tif", 1, "FFD8FFE0", None, "i.tif"),
    ("VOL.001", 1, "FFD8FFE0", None, "VOL.001"),
    ("j.", 1, "FFD8FFE0", None, "j."),
    (".hidden", 1, "FFD8FFE0", None, ".hidden"),
    (None, 1, "FFD8FFE0", None, None),
    ("k", 0, "FFD8FFE0", None, "k"),
    ("l", None, "FFD8FFE0", None, "l"),
    ("m", 1, None, "unreadable", "m"),
    ("O'Brien", 1, "FFD8FFE0", "jpg", "O'Brien.jpg"),
    ("文書", 1, "49492A00", "tif", "文書.tif"),
    ("x" * 196, 1, "FFD8FFE0", "jpg", "x" * 196 + ".jpg"),
    ("x" * 197, 1, "FFD8FFE0", "name_too_long", "x" * 197),
    ("x" * 195 + "\U0001F600", 1, "FFD8FFE0", "name_too_long", "x" * 195 + "\U0001F600"),
    (" padded\t", 1, "FFD8FFE0", "jpg", " padded\t.jpg"),
    ("zero\u200bwidth", 3, "49492A2A", "tif", "zero\u200bwidth.tif"),
]


def _catalog_rows():
    rows = []
    for i, (name, ftype, _content, _outcome, _final) in enumerate(CASES):
        rows.append((W, 100 + i, 10, ftype, name, f"vol/{i}", 1000, T0))
    return rows


def _blob_rows():
    rows = []
    for i, (_name, _ftype, content, _outcome, _final) in enumerate(CASES):
        if content is not None:
            rows.append((f"vol/{i}", bytes.fromhex(content)))
    return rows


def write_tables(spark, folder, catalog_rows, extra_files=(), worklist_rows=None):
    docs = [(W, 10, "WKZ1", None, "en", 3, T0, "t"), (W, 11, "WKZ2", None, "de", 1, T0, None),
            (2, 10, "WKZ1", None, "de", 3, T0, "t")]
    searches = [(W, S, "English", "lang = 'en'"), (2, S, "English", "lang = 'en'")]
    tables = {
        "file_catalog": (list(catalog_rows) + list(extra_files), FILE_CATALOG),
        "case_documents": (docs, CASE_DOCUMENTS),
        "file_blobs": (_blob_rows() + _blob_rows()[:2], FILE_BLOBS),
        "saved_searches": (searches, SAVED_SEARCHES),
        "repair_requests": ([(W, J, S, T0)], "workspace_id INT, job_id INT, search_id INT, created_on TIMESTAMP"),
    }
    if worklist_rows is not None:
        tables["worklist"] = (worklist_rows, WORKLIST)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# Files of another workspace with the same ids, and a file of an out-of-scope document.
OTHER = [
    (2, 100, 10, 1, "a", "vol/0", 1000, T0),
    (2, 101, 10, 1, "b", "vol/1", 1000, T0),
    (W, 500, 11, 1, "outside", "vol/0", 1000, T0),
]


@pytest.fixture
def golden_dir(spark, scratch_dir):
    rows = _catalog_rows()
    # An exact repeat of the first row (overlapping exports).
    return write_tables(spark, scratch_dir, rows + [rows[0]], OTHER)


def test_rename_plan_outcomes(spark, golden_dir):
    plan = jobs.run_rename_plan(spark, golden_dir, REQUEST)
    got = {r["file_id"]: (r["outcome"], r["new_filename"], r["job_id"]) for r in plan.collect()}
    expected = {}
    for i, (name, _ftype, _content, outcome, final) in enumerate(CASES):
        if outcome is not None:
            new = final if outcome not in ("unreadable", "name_too_long") else None
            expected[100 + i] = (outcome, new, J)
    assert got == expected
    assert plan.count() == len(expected)


def test_header_hex_is_padded(spark, golden_dir):
    plan = {r["file_id"]: r for r in jobs.run_rename_plan(spark, golden_dir, REQUEST).collect()}
    assert plan[105]["header_hex"] == "49492A0000000000"
    assert plan[107]["header_hex"] == "0" * 16
    assert plan[107]["extension"] == ""
    assert plan[116]["header_hex"] is None and plan[116]["extension"] is None


def test_repaired_catalog(spark, golden_dir):
    catalog = jobs.run_repair_catalog(spark, golden_dir, REQUEST)
    got = {r["file_id"]: r["filename"] for r in catalog.collect()}
    expected = {100 + i: final for i, (*_rest, final) in enumerate(CASES)}
    expected[500] = "outside"
    assert got == expected
    assert catalog.count() == len(expected)
    assert {r["workspace_id"] for r in catalog.collect()} == {W}


def test_second_run_changes_nothing(spark, golden_dir, scratch_dir):
    first = jobs.run_repair_catalog(spark, golden_dir, REQUEST)
    again_dir = os.path.join(scratch_dir, "again")
    os.makedirs(again_dir)
    first.write.parquet(os.path.join(again_dir, "file_catalog.parquet"))
    for name in ("case_documents", "file_blobs", "saved_searches", "repair_requests"):
        spark.read.parquet(os.path.join(golden_dir, f"{name}.parquet")).write.parquet(
            os.path.join(again_dir, f"{name}.parquet")
        )
    second = jobs.run_repair_catalog(spark, again_dir, REQUEST)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))
    plan = jobs.run_rename_plan(spark, again_dir, REQUEST)
    assert {r["outcome"] for r in plan.collect()} <= {"unreadable", "name_too_long"}


def test_keep_option_leaves_unknown_names(spark, golden_dir):
    named = {r["file_id"]: r["new_filename"] for r in jobs.run_append_extension_keep(spark, golden_dir, REQUEST).collect()}
    assert named[102] == "c"
    assert named[100] == "a.jpg"


def test_unknown_search_raises(spark, golden_dir):
    with pytest.raises(UnknownSearchError):
        jobs.run_rename_plan(spark, golden_dir, RepairRequest(W, J, 999))


def test_other_workspace_untouched(spark, golden_dir):
    written = jobs.run_catalog_write(spark, golden_dir, REQUEST)
    other = {r["file_id"]: r["filename"] for r in written.where("workspace_id = 2").collect()}
    assert other == {100: "a", 101: "b"}
