"""Jobs without a given request, over tables that have other workspaces and searches than the usual ones."""

from __future__ import annotations

import tempfile
from datetime import datetime
from functools import partial

import pytest

from catalogmend import jobs
from catalogmend.operators.scope import RepairRequest
from catalogmend.schemas import TABLE_SCHEMAS

DAY = datetime(2024, 5, 1)
LATER = datetime(2024, 5, 2)

# Rows made up for the test. Job 71 left a work list, and its first request selects nothing.
ROWS = {
    "saved_searches": [(7, 5, "English", "lang = 'en'"), (7, 6, "None", "lang = 'xx'")],
    "repair_requests": [(7, 70, 5, DAY), (7, 71, 6, DAY), (7, 71, 5, LATER)],
    "case_documents": [(7, d, f"C{d}", None, lang, 1, None, None) for d, lang in ((1, "en"), (2, "en"), (3, "de"))],
    "file_catalog": [
        (7, 1, 1, 1, "a", "jpg", 10, DAY),
        (7, 2, 1, 3, "b", "gone", 10, DAY),
        (7, 3, 2, 1, "c", "tif", 10, DAY),
        (7, 4, 2, 2, "d", "jpg", 10, DAY),
        (7, 5, 3, 1, "e", "jpg", 10, DAY),
    ],
    "file_blobs": [("jpg", bytearray.fromhex("FFD8FFE000104A46")), ("tif", bytearray.fromhex("49492A0008000000"))],
    "worklist": [(7, 71, 3, "c", "tif", 0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    made = tempfile.mkdtemp(prefix="catalogmend-test-")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{made}/{name}.parquet")
    return made


def test_request_with_most_to_do(spark, folder):
    assert jobs.default_request(jobs.open_tables(spark, folder)) == RepairRequest(7, 71, 5)


# Job and its number of rows.
CASES = {
    "append_extension": (jobs.run_append_extension, 2),
    "append_extension_keep": (jobs.run_append_extension_keep, 2),
    "batch_plan": (jobs.run_batch_plan, 3),
    "catalog_as_of_job": (jobs.run_catalog_as_of_job, 5),
    "catalog_audit": (jobs.run_catalog_audit, 2),
    "catalog_write": (jobs.run_catalog_write, 5),
    "find_candidates": (jobs.run_find_candidates, 2),
    "find_candidates_all_types": (jobs.run_find_candidates_all_types, 3),
    "header_scan": (jobs.run_header_scan, 2),
    "name_length_check": (jobs.run_name_length_check, 1),
    "next_batch": (jobs.run_next_batch, 1),
    "outcome_share_estimate": (partial(jobs.run_outcome_share_estimate, fraction=1.0), 3),
    "reject_report": (jobs.run_reject_report, 1),
    "rename_plan": (jobs.run_rename_plan, 3),
    "repair_batch": (jobs.run_repair_batch, 1),
    "repair_catalog": (jobs.run_repair_catalog, 5),
    "repair_catalog_all_types": (jobs.run_repair_catalog_all_types, 5),
    "repair_until_done": (jobs.run_repair_until_done, 5),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_finds_its_request(spark, folder, name):
    job, rows = CASES[name]
    assert job(spark, folder).count() == rows
