"""Removal of passages that an earlier document already holds.

Spark finds the phrases that recur in several documents. Groups of documents then
get an Aho-Corasick automaton each, built from the phrases that occur in the group,
and every document streams through the automaton of its group to locate every
occurrence. Only word windows around an occurrence can repeat elsewhere; these
windows are compared exactly by their hashes over all documents.

No step holds more than one group's phrases, and no list of documents per phrase is
ever built: a phrase or window that a third of the corpus shares is reduced to one
row per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.tables import written
from catalogmend.llm.words import batched, gram_hashes, hash_texts, sliding, word_hashes
from catalogmend.session import ship_package

#: Words in a phrase of the automata.
PHRASE_WORDS = 16

# In the automata each word is one ASCII character, so that a phrase is a short string.
# Words can share a character; the exact comparison of windows removes such hits.
_CHARACTERS = 127

_NO_GRAM = np.iinfo(np.uint64).max

# Kinds of rows that a group of documents receives, in the order in which they arrive.
_PHRASE, _COPY, _TEXT = 0, 1, 2

#: In place of the starts of repeated windows: every window is repeated.
_ALL = -1


def _as_characters(hashes: np.ndarray) -> str:
    return (hashes % np.uint64(_CHARACTERS) + np.uint64(1)).astype(np.uint8).tobytes().decode("ascii")


def _phrases(window: int):
    """Phrases of each text such that any ``window`` words hold one, the same in every text.

    Of the phrases inside a window the one with the smallest hash is taken, so texts that
    share a window share that phrase.
    """
    span = window - PHRASE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            done = 0
            for texts in batched(batch.column(1).cast(pa.binary()).to_pylist()):
                hashes, offsets = hash_texts(texts)
                chunk_ids, done = ids[done : done + len(texts)], done + len(texts)
                grams = gram_hashes(hashes, PHRASE_WORDS)
                if len(grams) < span:
                    continue
                owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
                inside = owner[: len(grams)] == owner[PHRASE_WORDS - 1 :]
                long_enough = np.diff(offsets)[owner[: len(grams)]] >= window
                grams = np.where(inside, grams, _NO_GRAM)
                lowest = np.concatenate([np.zeros(span - 1, np.uint64), sliding(grams, span), np.zeros(span - 1, np.uint64)])
                at = np.flatnonzero((grams == sliding(lowest, span, np.maximum)) & inside & long_enough)
                characters = _as_characters(hashes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([characters[i : i + PHRASE_WORDS] for i in at.tolist()], pa.string()),
                        pa.array(chunk_ids[owner[at]], pa.int64()),
                    ],
                    names=["phrase", "doc_id"],
                )

    return run


def _windows_near_phrases(window: int):
    """Stream each group's texts through the automaton of the group's phrases.

    Rows come sorted by group and kind: phrases, ids of exact copies, texts. Copies are
    skipped, since an earlier document holds all of their windows. Returns one row per word window whose own
    phrase, the one with the smallest hash, recurs, with a 96-bit hash of the window.
    """
    import ahocorasick

    span = window - PHRASE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, automaton, copies = None, None, set()
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4).cast(pa.binary()).to_pylist())
            found = []
            for shard, kind, doc_id, text_key, value in rows:
                if shard != group:
                    group, automaton, copies = shard, ahocorasick.Automaton(ahocorasick.STORE_LENGTH), set()
                if kind == _PHRASE:
                    automaton.add_word(value.decode())
                elif kind == _COPY:
                    copies.add((doc_id, text_key))
                if kind != _TEXT or (doc_id, text_key) in copies:
                    continue
                if automaton.kind == ahocorasick.TRIE:
                    automaton.make_automaton()
                if automaton.kind != ahocorasick.AHOCORASICK:
                    continue  # no phrase of this group recurs
                hashes = word_hashes(value)
                ends = np.fromiter((end for end, _ in automaton.iter(_as_characters(hashes))), dtype=np.int64)
                if len(hashes) < window or not len(ends):
                    continue
                grams = gram_hashes(hashes, PHRASE_WORDS)
                recurring = np.full(len(grams), _NO_GRAM)
                recurring[ends + 1 - PHRASE_WORDS] = grams[ends + 1 - PHRASE_WORDS]
                starts = np.flatnonzero(sliding(recurring, span) == sliding(grams, span))
                if not len(starts):
                    continue
                high, low = (gram_hashes(hashes, window, family)[starts] for family in (0, 1))
                found.append((np.full(len(starts), doc_id), np.full(len(starts), text_key), starts, high, low))
                if sum(len(x[0]) for x in found) > 200_000:
                    yield _window_rows(found)
                    found = []
            if found:
                yield _window_rows(found)

    return run


def _window_rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    ids, keys, starts, high, low = (np.concatenate(x) for x in zip(*found))
    columns = [ids.astype(np.int64), keys.astype(np.int64), starts.astype(np.int32), high.view(np.int64), low.astype(np.uint32).view(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "text_key", "start", "high", "low"])


def _kept_words(window: int):
    """Drop the words covered by the windows that start at the given words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                words = (text or b"").split()
                counts.append(len(words))
                if starts == [_ALL]:
                    words = words if len(words) < window else []
                elif starts:
                    change = np.zeros(len(words) + 1, dtype=np.int32)
                    at = np.asarray(starts)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    texts_per_automaton: int = 1000,
) -> DataFrame:
    """Remove each word inside a ``window`` of consecutive words that an earlier document holds.

    Earlier means a smaller id. Windows are judged on the input, not on what is left of it.
    Returns ``doc_id, n_words, n_removed, kept_text``: one row per input row, with the kept
    words joined by one space. A NULL text has no words. A row without an id keeps all its
    words and takes none from others. Rows with the same id never take words from each other.
    Other input columns are ignored.

    ``texts_per_automaton`` bounds the phrases that one task holds at a time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    usable = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    groups = max(1, usable.count() // texts_per_automaton)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")

    def rows(of: DataFrame, kind: int, value: str, doc_id="doc_id", text_key="text_key", shard=shard) -> DataFrame:
        nothing = F.lit(None).cast("long")
        columns = {"shard": shard, "kind": F.lit(kind), "doc_id": doc_id or nothing, "text_key": text_key or nothing, "value": F.expr(value)}
        return of.select(*(F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()))

    phrases = (
        usable.select("doc_id", "text")
        .mapInArrow(_phrases(window), "phrase string, doc_id long")
        .groupBy("phrase")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.collect_set(shard).alias("shards"))
        .where("first < last")
        .select("phrase", F.explode("shards").alias("shard"))
    )
    content = usable.select("doc_id", "text_key", F.md5("text").alias("content"))
    originals = content.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = content.join(originals, "content").where("doc_id > first").select("doc_id", "text_key").distinct()
    near = written(
        rows(phrases, _PHRASE, "phrase", doc_id=None, text_key=None, shard="shard")
        .unionAll(rows(copies, _COPY, "CAST(NULL AS STRING)"))
        .unionAll(rows(usable, _TEXT, "text"))
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(_windows_near_phrases(window), "doc_id long, text_key long, start int, high long, low int"),
        "repeated-passages",
    )
    # Written first, so that the join below has plain shuffles on both sides and adaptive
    # execution can split a window that occurs in very many documents.
    owners = written(
        near.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"),
        "repeated-passages",
    )
    repeated = (
        near.join(owners, ["high", "low"])
        .where("doc_id > first")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("start").alias("starts"))
        .unionByName(copies.select("doc_id", "text_key", F.array(F.lit(_ALL)).alias("starts")))
    )
    return (
        docs.join(repeated, ["doc_id", "text_key"], "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(_kept_words(window), "doc_id long, n_words long, n_removed long, kept_text string")
    )
