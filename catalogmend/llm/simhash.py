"""Near copies by SimHash: 64-bit fingerprints, linked when few bits differ.

Fingerprints are cut into eight segments that form a ring. If two fingerprints differ in
at most ``max_bits`` bits, then from some segment on every chain of consecutive segments
stays within its proportional share of these bits (the pigeonring principle). Chains give
the join keys, so only fingerprints that pass the first chains meet, and the whole ring is
checked before the Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.llm.components import connected
from catalogmend.llm.tables import written
from catalogmend.session import ship_package

SEGMENTS, SEGMENT_BITS = 8, 8


def fingerprint(text: bytes | None, shingle_words: int, seed: int) -> int:
    """SimHash of a text's word shingles; repeats count, and a text without words gives 0.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - width + 1
    spans = zip(starts[:n].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def _fingerprints(shingle_words: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words, seed) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            signed = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(signed)], names=["doc_id", "text_key", "fingerprint"])

    return run


def simhash_fingerprints(documents: DataFrame, id_col="doc_id", text_col="text", shingle_words=3, seed=42) -> DataFrame:
    """``doc_id, text_key, fingerprint`` for every row; a NULL text has no words.

    ``text_key`` is ``xxhash64`` of the text, and tells rows with the same id apart. The 64 bits
    of the fingerprint are a BIGINT.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"), F.xxhash64(text_col))
    return texts.mapInArrow(_fingerprints(shingle_words, seed), "doc_id long, text_key long, fingerprint long")


def _budget(max_bits: int, segments: int) -> int:
    """Bits that may differ in a chain of so many consecutive segments."""
    return max_bits * segments // SEGMENTS


def _keys(max_bits: int) -> list[tuple[int, int]]:
    """``(start segment, mask of segments that must agree)`` for the first chains of the ring.

    The chains that may not differ at all have to agree. In the next ones a single bit may
    differ, so all of their segments but one agree; there is a key for each choice.
    """
    exact = max(n for n in range(SEGMENTS) if _budget(max_bits, n) == 0)
    single = max(n for n in range(SEGMENTS + 1) if _budget(max_bits, n) <= 1)
    keys = []
    for start in range(SEGMENTS):
        for same in combinations(range(exact, single), max(0, single - exact - 1)):
            places = [(start + n) % SEGMENTS for n in (*range(exact), *same)]
            mask = sum(0xFF << (SEGMENT_BITS * p) for p in places)
            keys.append((start, mask - (1 << 64) if mask >> 63 else mask))
    return keys


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a, b`` of different values in ``fingerprint`` that differ in ``max_bits`` bits or fewer.

    ``max_bits`` is 1 to 7. Each pair is found, and comes once.
    """
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 1 to {SEGMENTS - 1}")
    keys = F.array(
        *(
            F.struct(F.lit(n).alias("key"), F.lit(start).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("part"))
            for n, (start, mask) in enumerate(_keys(max_bits))
        )
    )
    keyed = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(keys))
    keyed = written(keyed, "simhash-keys")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.select("key", "part", F.col("fingerprint").alias("b"))
    # The differing bits, turned so that the chain starts at the lowest byte.
    turned = "(shiftrightunsigned(a ^ b, 8 * start) | shiftleft(a ^ b, 64 - 8 * start))"
    chains = " AND ".join(
        f"bit_count({turned} & {(1 << SEGMENT_BITS * n) - 1 if n < SEGMENTS else -1}L) <= {_budget(max_bits, n)}"
        for n in range(SEGMENTS, 0, -1)
    )
    return left.join(right, ["key", "part"]).where(f"a < b AND {chains}").select("a", "b").distinct()


def simhash_groups(
    documents: DataFrame, id_col="doc_id", text_col="text", shingle_words=3, seed=42, max_bits=3
) -> DataFrame:
    """``doc_id, text_key, fingerprint, component, component_id`` for every row.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or fewer. A
    component is named by its smallest id. Equal fingerprints are handled as one, so a text
    copied many times costs one comparison. A row without an id is grouped like any other, but
    never names a component; ``component_id`` of a group without any id is NULL. ``component`` is
    the smallest fingerprint of the group; it tells groups apart even if ids repeat.
    """
    prints = written(simhash_fingerprints(documents, id_col, text_col, shingle_words, seed), "simhash")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    links = near_fingerprints(first, max_bits)
    groups = connected(links)
    # Components of fingerprints are named by a fingerprint; rename them to their smallest id.
    members = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(members.join(names, "component").select("fingerprint", "component", "component_id"), "simhash")
    return prints.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")
