"""Fingerprints of texts from closed syncmers.

A run of characters is a closed syncmer if the smallest of its inner substrings is its first
or its last. That depends on the run alone, so the same passage gives the same anchors
wherever it stands. ``document_anchors`` lists them all with their places, so that shared
passages can be matched by place. The fingerprint is a digest of them: for each of a number of
bins it keeps the smallest hash of the anchors in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogmend.llm.words import _Powers, mix, segment_hashes, sliding
from catalogmend.session import ship_package

#: Characters of a syncmer and of its inner substrings; bins of a fingerprint, one byte each.
LENGTH, INNER, BINS = 14, 5, 128

_POWERS = _Powers(0xD6E8FEB86659FD93)
_PIECE = 1 << 18


def _runs(codes: np.ndarray, length: int) -> np.ndarray:
    starts = np.arange(len(codes) - length + 1)
    return mix(segment_hashes(codes, starts, starts + length, _POWERS))


def anchors(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of every closed syncmer, in pieces. A shorter text is one anchor itself."""
    if 0 < len(text) < LENGTH:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        yield np.zeros(1, dtype=np.int64), _runs(codes + np.uint64(1), len(text))
    for start in range(0, len(text) - LENGTH + 1, _PIECE):
        piece = text[start : start + _PIECE + LENGTH - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        inner = _runs(codes, INNER)
        span = LENGTH - INNER + 1
        lowest = sliding(inner, span)
        at = np.flatnonzero((inner[: len(lowest)] == lowest) | (inner[span - 1 :] == lowest))
        yield at + start, _runs(codes, LENGTH)[at]


def fingerprint(text: str | None) -> str:
    """Two hex digits per bin, ``00`` for an empty one. An empty text has only empty bins."""
    lowest = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for _, hashes in anchors(text or ""):
        np.minimum.at(lowest, (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    filled = lowest != np.iinfo(np.uint64).max
    return np.where(filled, mix(lowest) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes().hex()


def likeness_of(a: str, b: str) -> float:
    """Estimated share of common anchors (Dice), 0 to 1; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(v), dtype=np.uint8) for v in (a, b))
    used = np.count_nonzero((x > 0) | (y > 0))
    equal = np.count_nonzero((x == y) & (x > 0)) / used
    common = max(0.0, (equal - 1 / 255) / (1 - 1 / 255))  # bins can agree by chance
    return 2 * common / (1 + common)


def likeness(a: Column, b: Column) -> Column:
    """``likeness_of`` for two columns of fingerprints."""

    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype="float64")

    return F.pandas_udf(run, "double")(a, b)


def add_fingerprints(documents: DataFrame, text_cols: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep``, and a fingerprint for each text column, under the names given.

    ``text_cols`` maps new names to text columns. A NULL text is empty.
    """
    ship_package(documents.sparkSession)
    texts = [F.col(c).cast("string").alias(f"text_{n}") for n, c in enumerate(text_cols.values())]
    rows = documents.select(*keep, *texts)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)]] + [f"`{n}` string" for n in text_cols])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([fingerprint(t.as_py()) for t in c], pa.string()) for c in batch.columns[len(keep) :]]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *prints], names=[*keep, *text_cols])

    return rows.mapInArrow(run, schema)


def document_anchors(documents: DataFrame, text_col="text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``anchor, place``: one row per anchor of each text.

    ``anchor`` is the hash of its characters and ``place`` its first character, from 0. Texts that
    share a passage of ``LENGTH`` characters or more share the anchors in it, at places that differ
    by the same number. NULL and empty texts have no rows, and repeated rows keep theirs.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(*keep, F.col(text_col).cast("string").alias("_text_to_anchor"))
    schema = T.StructType(rows.schema.fields[:-1]).add("anchor", "long").add("place", "long")

    def rows_of(batch: pa.RecordBatch, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        owners, places, hashes = zip(*found)
        at = pa.array(np.repeat(owners, [len(p) for p in places]))
        columns = [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places).astype(np.int64))]
        return pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns[:-1]), *columns], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for n, text in enumerate(batch.column(batch.num_columns - 1)):
                for places, hashes in anchors(text.as_py() or ""):
                    found.append((n, places, hashes))
                    size += len(places)
                    if size >= _PIECE:
                        yield rows_of(batch, found)
                        found, size = [], 0
            if found:
                yield rows_of(batch, found)

    return rows.mapInArrow(run, schema)
