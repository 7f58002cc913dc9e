"""Mixing of sources to target weights, in exact amounts of words.

Each source gets a target number of words. A hash puts its documents in a random but fixed
order, which is cut into blocks; the target says how many blocks the mix draws, and a source
with a target above its size is gone through again. A splitting tree hands these quotas out
to the output shards: at every node the multivariate hypergeometric distribution says how
many blocks of each source go left. Every shard then draws its own blocks, and a document is
taken as often as its block is drawn. No block goes to two shards in one pass, and the
driver holds a few numbers for each source, however many shards, blocks or documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.llm.tables import written
from catalogmend.session import ship_package

#: Blocks of one pass through a source, for each output shard.
BLOCKS_PER_SHARD = 16

#: NumPy draws from fewer things than this at once; with very many shards and sources, blocks get larger.
MOST_BLOCKS = 10**9


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, max_repeat: float) -> dict[str | None, float]:
    """Target words per source.

    Sources in code-point order, NULL last, take the weights in turn, over and over. Together
    they get ``share`` times all words. A target stops at ``max_repeat`` times its source's
    size, and what is over goes to the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), dict.fromkeys(names, 0.0)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= max_repeat * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: max_repeat * sizes[s] for s in full}
        left = max(0.0, left - sum(targets[s] for s in full))
        open_ -= full
    return targets


@lru_cache(maxsize=1024)
def _left_blocks(seed: int, low: int, high: int, quotas: tuple[int, ...]) -> np.ndarray:
    """Blocks of each source that go to the left half of the shards ``low`` to ``high``.

    Each node has a random generator of its own, so every task finds the same split.
    """
    total = sum(quotas) * ((high - low) // 2) // (high - low)
    return np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quotas, total, method="marginals")


def shard_blocks(quotas: tuple[int, ...], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source that ``shard`` draws.

    Walks down the splitting tree from the root, which holds ``quotas``, to the shard.
    """
    low, high, own, first = 0, shards, np.asarray(quotas, dtype=np.int64), np.zeros(len(quotas), dtype=np.int64)
    while high - low > 1:
        left, middle = _left_blocks(seed, low, high, tuple(own.tolist())), low + (high - low) // 2
        if shard < middle:
            high, own = middle, left
        else:
            low, own, first = middle, own - left, first + left
    return first, own


def _draws(spark: SparkSession, quotas: tuple[int, ...], shards: int, bits: int, seed: int) -> DataFrame:
    """``source_no, block, drawn``: for each drawn block, in which passes and by which shards."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, own = shard_blocks(quotas, shards, shard, seed)
                columns = [np.arange(len(own)), np.full(len(own), shard), first, own]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["source_no", "shard", "first", "n"])

    parts = spark.range(shards).mapInArrow(draw, "source_no long, shard long, first long, n long").where("n > 0")
    blocks = parts.select("source_no", F.col("shard").cast("int"), F.explode(F.sequence("first", F.expr("first + n - 1"))).alias("at"))
    turn, block = F.shiftright("at", bits).cast("int"), F.col("at").bitwiseAND((1 << bits) - 1)
    drawn = F.sort_array(F.collect_list(F.struct(turn.alias("turn"), "shard")))
    return blocks.groupBy("source_no", block.alias("block")).agg(drawn.alias("drawn"))


def _digit(level: int) -> Column:
    """The ``level``-th byte of the hash that orders a source's documents, highest first."""
    return F.expr(f"CAST(shiftrightunsigned(place, {56 - 8 * level}) & 255 AS INT)")


def _cuts(sized: DataFrame, words: dict[str | None, int]) -> dict[str | None, tuple[int, int]]:
    """Per source the hash value at which the first ``words`` words end, and the words to take there.

    Sums the words per value of the hash's first byte, picks the byte in which the amount is
    reached, and goes on inside it with the next byte. Only 256 sums per source reach the driver.
    """
    at = {s: (0, w) for s, w in words.items()}
    for level in range(8):
        if not at:
            break
        prefix = F.expr(f"shiftrightunsigned(place, {64 - 8 * level})") if level else F.lit(0).cast("long")
        wanted = sized.sparkSession.createDataFrame([(s, p) for s, (p, _) in at.items()], "of string, head long")
        inside = sized.withColumn("prefix", prefix).join(
            F.broadcast(wanted), F.col("source").eqNullSafe(F.col("of")) & (F.col("prefix") == F.col("head"))
        )
        sums: dict[str | None, dict[int, int]] = {}
        for source, digit, size in inside.groupBy("source", _digit(level)).agg(F.sum("size")).collect():
            sums.setdefault(source, {})[digit] = size
        for source, (head, left) in at.items():
            for digit, size in sorted(sums.get(source, {}).items()):
                if size > left:
                    break
                left -= size
            else:
                digit = 255
            at[source] = (head << 8 | digit, left)
    return at


def mix_sources(
    documents: DataFrame,
    id_col="doc_id",
    text_col="text",
    source_col="source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeat: int = 2,
    shards: int = 64,
    seed: int = 7,
) -> DataFrame:
    """How often each document goes into the mix, and where.

    Returns one row per input row: ``doc_id, source, text, size`` (words), ``source_size, target``
    (its source's), ``taken`` (words the mix takes, repeats counted) and ``copies``, an array of
    ``shard, place, words``. Sorting a shard by ``place`` shuffles it. One document per source
    may be taken in part, from its start, so that the source's words meet the target exactly.
    A NULL text has no words. Rows with equal id and size share a place in the order.

    The sources are a small set: for each of them the driver holds a few numbers. The table of
    drawn blocks grows with the shards; Spark joins it by its measured size.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    sized = docs.select("doc_id", "source", size.alias("size"))
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    sizes_only = written(sized.withColumn("place", place), "mix-sizes")
    sizes = {r[0]: r[1] for r in sizes_only.groupBy("source").agg(F.sum("size")).collect()}
    targets = share_targets(sizes, weights, share, max_repeat)

    whole = {s: min(int(targets[s] // sizes[s]), max_repeat) if sizes[s] else 0 for s in sizes}
    rest = {s: round(targets[s]) - whole[s] * sizes[s] for s in sizes}
    cuts = _cuts(sizes_only, {s: max(0, w) for s, w in rest.items()})
    ties = _tied(sizes_only, cuts)

    bits = min((shards * BLOCKS_PER_SHARD - 1).bit_length(), (MOST_BLOCKS // (max_repeat + 1) // max(1, len(sizes))).bit_length() - 1)
    # Blocks to draw: all of them in each whole pass, and those up to the cut in the last one.
    quotas = tuple((whole[s] << bits) + (cuts[s][0] >> (64 - bits)) + 1 for s in sizes)
    draws = written(_draws(spark, quotas, shards, bits, seed), "mix-draws")
    per_source = []
    for n, source in enumerate(sizes):
        cut, left = cuts[source]
        signed = cut - (1 << 64) if cut >> 63 else cut
        per_source.append((source, n, sizes[source], float(targets[source]), whole[source], signed, left // max(1, ties.get(source, 1))))
    plan = spark.createDataFrame(
        per_source, "of string, source_no long, source_size long, target double, whole int, cut long, cut_words long"
    )
    rows = docs.withColumn("size", size).withColumn("place", place)
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")), "left")
    rows = rows.withColumn("block", F.shiftrightunsigned("place", 64 - bits)).join(draws, ["source_no", "block"], "left")
    # Hashes are compared as unsigned numbers: flipping the top bit keeps their order.
    flip = F.lit(-(1 << 63))
    own, cut = F.col("place").bitwiseXOR(flip), F.col("cut").bitwiseXOR(flip)
    # The last block drawn from a source counts up to the cut only.
    last = F.when(own < cut, F.col("size")).when(own == cut, F.least("size", "cut_words")).otherwise(F.lit(0).cast("long"))

    def copy(draw: Column) -> Column:
        words = F.when(draw["turn"] < F.col("whole"), F.col("size")).otherwise(last)
        return F.struct(draw["shard"].alias("shard"), F.xxhash64(F.lit(seed + 1), "place", draw["turn"]).alias("place"), words.alias("words"))

    drawn = F.coalesce("drawn", F.array().cast(draws.schema["drawn"].dataType))
    copies = F.filter(F.transform(drawn, copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return rows.withColumn("copies", copies).select(
        "doc_id", "source", "text", "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def _tied(sized: DataFrame, cuts: dict[str | None, tuple[int, int]]) -> dict[str | None, int]:
    """Rows that share the place where their source's words end; nearly always one."""
    at = [(s, c - (1 << 64) if c >> 63 else c) for s, (c, _) in cuts.items()]
    wanted = F.broadcast(sized.sparkSession.createDataFrame(at, "of string, cut long"))
    found = sized.join(wanted, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("cut")))
    return {r[0]: r[1] for r in found.groupBy("source").agg(F.count("*")).collect()}


def mixed_rows(mix: DataFrame) -> DataFrame:
    """The training rows of a mix, shard by shard and shuffled inside each shard.

    Returns ``shard, place, doc_id, source, text, words``. A document taken in part is cut after
    so many words, which are then joined by one space.
    """
    rows = mix.select("doc_id", "source", "text", "size", F.inline("copies"))
    part = F.array_join(F.slice(F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+"), F.lit(1), F.col("words").cast("int")), " ")
    text = F.when(F.col("words") < F.col("size"), part).otherwise(F.col("text")).alias("text")
    return rows.select("shard", "place", "doc_id", "source", text, "words").repartition("shard").sortWithinPartitions("shard", "place")
