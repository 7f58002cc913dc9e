"""A sparse document-term matrix of a whole corpus, with one dictionary for all documents.

Each task keeps its documents as compressed sparse rows whose entries point into a word list of
their own. These lists are far shorter than the texts, so only they are shuffled, into the
dictionary of all words. A word's number in it is a hash of the word, so that shards need no join
to be encoded; the few words that share a hash get other numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogmend.llm.tables import written
from catalogmend.session import ship_package

#: Bytes of text in one shard; a longer text has a shard of its own.
SHARD_BYTES = 1 << 24

SHARD = "rows array<long>, row_starts array<int>, entries array<int>, counts array<int>, words array<string>"


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``SHARD_BYTES`` of text each."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + SHARD_BYTES, side="right")))
        yield batch.slice(first, end - first)
        first = end


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words are separated by space, tab, line feed, vertical tab, form feed and carriage return."""
    row = TaskContext.get().partitionId() << 33
    for part in (part for batch in batches for part in _parts(batch)):
        found = pc.ascii_split_whitespace(part.column(1).fill_null(""))
        words, owners = found.flatten(), pc.list_parent_indices(found)
        is_word = pc.not_equal(words, "")
        coded = words.filter(is_word).dictionary_encode()
        # One number for each pair of a document and a word, sorted by document.
        pairs = owners.filter(is_word).to_numpy().astype(np.int64) << 32 | coded.indices.to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        size = part.num_rows
        starts = np.searchsorted(pairs, np.arange(size + 1) << 32)
        numbers = [pa.array(n.astype(np.int32)) for n in (starts, pairs & 0xFFFFFFFF, counts)]
        columns = [part.column(0), pa.array(np.arange(row, row + size)), *numbers, coded.dictionary]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        yield pa.RecordBatch.from_arrays(lists, names=["documents", "rows", "row_starts", "entries", "counts", "words"])
        row += size


def _hashed(word: Column, bits: int) -> Column:
    """An odd number from a hash of the word; even ones are left for words that share it."""
    return F.shiftrightunsigned(F.xxhash64(word), 64 - bits) * 2 + 1


def term_matrix(documents: DataFrame, text_col: str = "text", keep: tuple = ("doc_id",), bits: int = 62) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(rows, shards, dictionary)`` of all documents; a NULL text has no words.

    ``rows`` has ``row``, the number of each document in the matrix, and the columns ``keep``.
    ``dictionary`` has ``word, word_id`` for every distinct word. ``shards`` has the columns
    ``SHARD`` and ``word_ids``: entries from ``row_starts[n]`` up to ``row_starts[n + 1]`` belong to
    ``rows[n]``, and an entry is a place in ``words`` and ``word_ids``. ``bits`` of the hash make
    an id; with 62 of them, a dictionary of ten billion words has about ten pairs to renumber.
    """
    ship_package(documents.sparkSession)
    kept = documents.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string"))
    schema = T.StructType().add("documents", T.ArrayType(kept.schema["kept"].dataType))
    shards = written(kept.mapInArrow(_build_shards, T.StructType([*schema, *T._parse_datatype_string(SHARD)])), "term-matrix")
    words = written(shards.select(F.explode("words").alias("word")).distinct().withColumn("hashed", _hashed(F.col("word"), bits)), "dictionary")
    shared = words.groupBy("hashed").count().where("count > 1").select("hashed")
    renumbered = [r[0] for r in words.join(shared, "hashed", "left_semi").select("word").collect()]
    others = F.create_map(*(F.lit(x) for n, word in enumerate(sorted(renumbered)) for x in (word, 2 * n)))

    def word_id(word: Column) -> Column:
        own = _hashed(word, bits)
        return F.coalesce(F.try_element_at(others, word).cast("long"), own) if renumbered else own

    rows = shards.select(F.explode(F.arrays_zip("rows", "documents")).alias("each")).select(F.col("each.rows").alias("row"), "each.documents.*")
    return rows, shards.drop("documents").withColumn("word_ids", F.transform("words", word_id)), words.select("word", word_id(F.col("word")).alias("word_id"))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, counts in zip(*batch.columns):
            starts, before = starts.values.to_numpy(), np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
            columns = [rows.values, pa.array(np.diff(before[starts])), pa.array(np.diff(starts).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "words", "distinct_words"])


def row_totals(shards: DataFrame) -> DataFrame:
    """``row, words, distinct_words``: the sum and the number of the entries of every row."""
    return shards.select("rows", "row_starts", "counts").mapInArrow(_sums, "row long, words long, distinct_words long")
