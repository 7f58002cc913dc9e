"""Header reads from real files and catalog reads from a relational database.

File contents and names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid

import pytest

from catalogmend.functions import MaskedSignature
from catalogmend.operators.headers import attach_headers
from catalogmend.schemas import FILE_BLOBS
from catalogmend.sources.paths import attach_path_formats, attach_path_headers, first_match

CONTENTS = {
    "plain.jpg": bytes.fromhex("FFD8FFE000104A4649460001"),
    "empty": b"",
    "_underscore": bytes.fromhex("49492A0008000000"),
    ".dotfile": bytes.fromhex("49492A"),
    "with space": b"%PDF-1.7 more text here",
}


def test_path_reader_matches_blob_reader(spark, scratch_dir):
    for name, content in CONTENTS.items():
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(content)
    names = [*CONTENTS, "missing"]
    rows = [(i, os.path.join(scratch_dir, n)) for i, n in enumerate(names)] + [(99, None)]
    files = spark.createDataFrame(rows, "file_id BIGINT, location STRING")

    by_path = {r["file_id"]: (r["header"], r["read_error"])
               for r in attach_path_headers(files, "location").collect()}
    blobs = spark.createDataFrame([(os.path.join(scratch_dir, n), c) for n, c in CONTENTS.items()], FILE_BLOBS)
    by_blob = {r["file_id"]: r["header"] for r in attach_headers(files, blobs).collect()}

    for i, name in enumerate(names):
        header, error = by_path[i]
        if name == "missing":
            assert header is None and error
        else:
            assert bytes(header) == CONTENTS[name][:8] and not error
        assert (None if by_blob[i] is None else bytes(by_blob[i])) == (None if header is None else bytes(header))
    assert by_path[99] == (None, True)
    # Files are opened read-only and left as they were.
    for name, content in CONTENTS.items():
        with open(os.path.join(scratch_dir, name), "rb") as handle:
            assert handle.read() == content


MARKS = (
    MaskedSignature.parse(0, "FFD8FFE0", "jpg", mask="FFFFFFF0"),
    MaskedSignature.parse(0, "49492A", "tif"),
    MaskedSignature.parse(4, "66747970", "mp4"),
    MaskedSignature.parse(300, "0000", "zeros"),
)


@pytest.mark.parametrize(
    ("content", "extension", "read"),
    [
        (bytes.fromhex("FFD8FFEF") + b"x" * 500, "jpg", [(0, 4)]),
        (b"II*", "tif", [(0, 3)]),
        (b"\0\0\0\1ftypisom" + b"x" * 500, "mp4", [(0, 4), (4, 4)]),
        (b"x" * 500, "", [(0, 4), (4, 4), (300, 2)]),
        (b"x" * 301, "", [(0, 4), (4, 4), (300, 1)]),
        (b"", "zeros", []),
    ],
)
def test_marks_inside_a_file(content, extension, read):
    class Recorded(io.BytesIO):
        ranges = []

        def read(self, n=-1):
            self.ranges.append((self.tell(), n))
            return super().read(n)

    stream = Recorded(content)
    stream.ranges = []
    assert first_match(stream, MARKS) == extension
    # Only ranges of signatures that were still open are read, each once and never past the end.
    assert stream.ranges == read


def test_formats_of_files(spark, scratch_dir):
    contents = {"a": bytes.fromhex("FFD8FFE1") + b"x" * 400, "b#1": b"1234ftyp" + b"x" * 400, "c": b"text" * 100}
    for name, content in contents.items():
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(content)
    places = [os.path.join(scratch_dir, n) for n in (*contents, "a", "missing")]
    uris = [f"file://{p}" for p in places]
    rows = spark.createDataFrame([*enumerate([*places, *uris]), (99, None)], "file_id BIGINT, path STRING")
    found = {r["file_id"]: r["extension"] for r in attach_path_formats(rows, MARKS).collect()}
    assert found == dict(enumerate(["jpg", "mp4", "", "jpg", None] * 2)) | {99: None}
    assert attach_path_formats(rows.limit(0), MARKS).count() == 0


def test_signature_needs_a_whole_mask():
    with pytest.raises(ValueError):
        MaskedSignature.parse(0, "FFD8", "jpg", mask="FF")


def _derby_url() -> str:
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:10]};create=true"


def test_path_reader_with_uris(spark, scratch_dir):
    for name, content in CONTENTS.items():
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(content)
    uris = [(i, f"file://{scratch_dir}/{n}") for i, n in enumerate(CONTENTS)] + [(98, f"file://{scratch_dir}/none")]
    files = spark.createDataFrame(uris, "file_id BIGINT, location STRING").repartition(1)
    got = {r["file_id"]: (r["header"], r["read_error"]) for r in attach_path_headers(files, "location").collect()}
    for i, name in enumerate(CONTENTS):
        assert bytes(got[i][0]) == CONTENTS[name][:8] and not got[i][1]
    assert got[98] == (None, True)


def test_uri_names_are_taken_literally(spark, scratch_dir):
    names = ["scan", "scan#2", "q?x", "p%20q", "with space", "_hidden", ".dot", "a.b"]
    for name in names:
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(name.encode().ljust(8, b"-"))
    groups = [[n] for n in names] + [names]
    for group in groups:
        rows = spark.createDataFrame([(n, f"file://{scratch_dir}/{n}") for n in group], "name STRING, location STRING")
        got = {r["name"]: bytes(r["header"]) for r in attach_path_headers(rows.coalesce(1), "location").collect()}
        assert got == {n: n.encode().ljust(8, b"-")[:8] for n in group}
