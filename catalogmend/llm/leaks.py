"""Benchmark passages inside training documents, found even with some words replaced.

Spaced seeds are hashes over a window of words that ignore some positions, so a replaced
word at such a position does not hide a hit. A small bit filter made from the benchmark's
seeds lets only suspicious documents pass; these join the benchmark on the seed, and the
texts are then compared word by word around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.tables import written
from catalogmend.llm.words import batched, hash_texts, mix, word_hashes
from catalogmend.session import ship_package

#: Word positions that count (1) and are ignored (0).
MASKS = ("11101011", "110110111", "1110010111")

#: Items of fewer words get masks of their own; at most one of their words may differ.
SHORT_ITEM = 10

#: Bits of the filter that every task gets: 8 MB, whatever the size of the benchmark.
FILTER_BITS = 1 << 26


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed at every start position of ``mask`` over an array of word hashes."""
    n = len(hashes) - len(mask) + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, len(mask), dtype=np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9FB21C651E98DF25) + hashes[at : at + n]
    return mix(total)


def short_masks(n_words: int) -> list[str]:
    """Masks that find every passage of an item of so many words: all of them, or all but each one.

    Four fifths of the words must be equal, so below five words none may differ.
    """
    if not 0 < n_words < SHORT_ITEM:
        return []
    every = "1" * n_words
    return [every] if n_words < 5 else [every[1:], *(every[:n] + "0" + every[n + 1 :] for n in range(1, n_words - 1))]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, found, places = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            hashes = word_hashes(text.lower())
            per_mask = [seeds(hashes, m) for m in (*MASKS, *short_masks(len(hashes)))]
            words.append(hashes.view(np.int64))
            found.append(np.concatenate(per_mask).view(np.int64))
            places.append(np.concatenate([np.arange(len(s), dtype=np.int32) for s in per_mask]))
        longs = pa.list_(pa.int64())
        columns = [batch.column(0), pa.array(words, longs), pa.array(found, longs), pa.array(places, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "words", "seeds", "places"])


def _filter_bits(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seed & np.uint64(FILTER_BITS - 1), (seed >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def _benchmark_filter(seed_rows: DataFrame) -> np.ndarray:
    """The bit filter, put together by Spark; at most ``FILTER_BITS / 64`` numbers reach the driver."""
    last = FILTER_BITS - 1
    bits = F.explode(F.array(F.expr(f"seed & {last}L"), F.expr(f"shiftrightunsigned(seed, 32) & {last}L")))
    rows = seed_rows.select(bits.alias("bit")).groupBy(F.expr("shiftright(bit, 6)").alias("slot"))
    table = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    for slot, value in rows.agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))")).collect():
        table[slot] = np.uint64(value & (1 << 64) - 1)
    return table


def _suspicious(shared_filter, masks: list[str]):
    """Texts with a seed that may be in the benchmark, with these seeds and their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_filter.value
        for batch in batches:
            done, keep, found, places = 0, [], [], []
            for texts in batched(batch.column(1).cast(pa.binary()).to_pylist()):
                hashes, offsets = hash_texts([t.lower() for t in texts])
                hits, starts = [], []
                for mask in masks:
                    values = seeds(hashes, mask)
                    known = np.ones(len(values), dtype=bool)
                    for bit in _filter_bits(values):
                        known &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                    at = np.flatnonzero(known)
                    owner = np.searchsorted(offsets, at, side="right") - 1
                    at = at[at + len(mask) <= offsets[owner + 1]]
                    hits.append(values[at])
                    starts.append(at)
                at, values = np.concatenate(starts), np.concatenate(hits)
                owner = np.searchsorted(offsets, at, side="right") - 1
                for n in np.unique(owner).tolist():
                    keep.append(done + n)
                    found.append(values[owner == n].view(np.int64))
                    places.append((at[owner == n] - offsets[n]).astype(np.int32))
                done += len(texts)
            if keep:
                rows = batch.take(pa.array(keep))
                columns = [*rows.columns, pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "text_key", "seeds", "places"])

    return run


def best_stretch(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the most equal words, at least four fifths of them equal.

    This is the longest stretch whose sum is not negative if an equal word counts 1 and another
    one -4: a stretch with more equal words could be made longer still. It ends at equal words.
    """
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    highest_after = np.maximum.accumulate(total[::-1])[::-1]
    ends = np.searchsorted(-highest_after, -total, side="right") - 1
    start = int(np.argmax(ends - np.arange(len(total))))
    equal = np.flatnonzero(same[start : ends[start]])
    return (start + int(equal[0]), start + int(equal[-1]) + 1) if len(equal) else (0, 0)


def _compare(min_words: int, min_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text_key, text, candidates in zip(*(c.to_pylist() for c in batch.columns)):
                hashes, best = word_hashes(text.encode().lower()).view(np.int64), {}
                for candidate in candidates:
                    item, shift = np.asarray(candidate["words"]), candidate["shift"]
                    low, high = max(0, -shift), min(len(item), len(hashes) - shift)
                    same = item[low:high] == hashes[shift + low : shift + high]
                    start, end = best_stretch(same)
                    equal = int(same[start:end].sum())
                    if equal >= min(min_words, min_share * len(item)):
                        found = (equal, len(item), shift + low + start, shift + low + end)
                        # Of equally good passages the first one, whatever the order of the candidates.
                        best[candidate["item_id"]] = max(best.get(candidate["item_id"], found), found, key=lambda f: (f[0], -f[2], f[1]))
                out += [(doc_id, text_key, item_id, *found) for item_id, found in best.items()]
            names = ["doc_id", "text_key", "item_id", "equal_words", "item_words", "start_word", "end_word"]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_col="doc_id", text_col="text", item_col="item_id", min_words=12, min_share=0.8
) -> DataFrame:
    """Documents that hold a passage of a benchmark item; clean documents have no row.

    A passage is a stretch of words in the same order as in the item, at least four fifths of
    them equal apart from the case of A-Z. It counts from ``min_words`` equal words, or
    ``min_share`` of a shorter item. Returns one row per document and item: ``doc_id, text_key``
    (a hash of the text), ``item_id, equal_words, item_words, start_word, end_word`` of the best
    passage. NULL texts and items without words match nothing. An item of a single word matches
    every document that has the word.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    items = written(
        items.mapInArrow(_item_seeds, "item_id long, words array<long>, seeds array<long>, places array<int>").withColumn(
            "item_key", F.xxhash64("item_id", "words")
        ),
        "benchmark-seeds",
    )
    known = items.select("item_key", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("places").alias("item_place"))))
    known = known.toDF("item_key", "seed", "item_place")
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    table = spark.sparkContext.broadcast(_benchmark_filter(known))
    short = items.select(F.size("words").alias("n")).where(F.col("n") < SHORT_ITEM).distinct().collect()
    masks = sorted({*MASKS, *(mask for (n,) in short for mask in short_masks(n))})
    suspicious = written(
        docs.where("text IS NOT NULL").mapInArrow(
            _suspicious(table, masks), "doc_id long, text string, text_key long, seeds array<long>, places array<int>"
        ),
        "benchmark-suspects",
    )
    hits = suspicious.select("text_key", F.inline(F.arrays_zip("seeds", "places"))).toDF("text_key", "seed", "place")
    # Written, so that adaptive execution can split a leaked text that has very many copies.
    candidates = written(
        hits.join(known, "seed")
        .select("text_key", "item_key", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
        .join(items.select("item_key", "item_id", "words"), "item_key")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("candidates")),
        "benchmark-candidates",
    )
    return (
        suspicious.select("doc_id", "text_key", "text")
        .join(candidates, "text_key")
        .select("doc_id", "text_key", "text", "candidates")
        .mapInArrow(
            _compare(min_words, min_share),
            "doc_id long, text_key long, item_id long, equal_words long, item_words long, start_word long, end_word long",
        )
        .distinct()
    )
