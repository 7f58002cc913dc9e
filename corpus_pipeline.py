"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns a DataFrame; ``run``
writes each result to the shared folder and reads it again for the next stage. All stages but
the last return the columns of ``documents``:

1. languages: documents without a recognisable language go; missing languages are filled in;
2. near copies: of each group of near copies the document with the smallest id stays;
3. benchmark leaks: documents that hold a benchmark passage go;
4. secrets: secrets are masked, and every document stays;
5. mix: documents are drawn, some twice or in part, so that sources meet their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.llm import languages, leaks, mixing, secrets, simhash
from catalogmend.llm.tables import read, written


#: Fewer words in a row are often equal by chance, such as an answer that is just "yes".
LEAKED_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; a NULL ``lang`` becomes the predicted language."""
    model = languages.fit_languages(docs)
    # One struct column, so that no column of the documents can clash with the new ones.
    rows = docs.select(F.struct("*").alias("document"))
    found = languages.detect_languages(rows, model, text_col="document.text", keep=("document",))
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select(*(lang if c == "lang" else f"document.`{c}`" for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Documents without an id come last. Exact repeats of a row count as one, and different texts
    under one id are judged each by its own group.
    """
    groups = simhash.simhash_groups(docs)
    first = groups.groupBy("component").agg(F.min_by("text_key", F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("text_key"), F.min("doc_id").alias("doc_id"))
    first = written(first.select(F.xxhash64("doc_id", "text_key").alias("_row_key")).distinct(), "first-copies")
    row_key = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))
    kept = docs.withColumn("_row_key", row_key).join(first, "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document whose text holds a benchmark passage of at least ``LEAKED_WORDS`` equal words."""
    found = leaks.benchmark_leaks(docs, read(spark, sf_dir, "benchmark")).where(F.col("equal_words") >= LEAKED_WORDS)
    leaked = written(found.select(F.col("text_key").alias("_leaked")).distinct(), "leaked-texts")
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_leaked"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in all texts; ``n_chars`` follows the new text."""
    clean, _ledger = secrets.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training rows in as many shards as the session has shuffle partitions."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixing.mixed_rows(mixing.mix_sources(docs, shards=shards))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
