"""Corpus jobs over a folder of tables, each as a function of (spark, tables_dir).

Every job reads its whole table and returns digest columns where the operator itself
returns texts, so that results stay small and can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmend.llm import filter_audit, languages, leaks, main_text, mixing, passages, personal_data, quality, secrets, simhash
from catalogmend.llm.tables import read


def _fold(folds: int):
    """A fixed fold number per document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words removed as repeats, and a digest of what is kept."""
    return passages.remove_repeated_passages(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash in hex, and the smallest id among its near copies."""
    groups = simhash.simhash_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the secrets found, counted by kind and listed as ``kind:start:end``."""
    found, _ledger = secrets.find_secrets(read(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the personal data found, counted by kind and listed as ``kind:start:end``, with scores."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in personal_data.ALWAYS),
        F.sha2(listed(of_kind(*personal_data.ALWAYS)), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
        F.transform("personal_data", lambda s: s["score"]).alias("scores"),
    )


def run_filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, order of five filters and step: what the step removes, and what it would have removed alone."""
    return filter_audit.filter_interactions(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the mix takes, beside its source's size and target."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language. One fold in four is held out of the training."""
    documents = read(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = languages.fit_languages(documents.where(~held_out))
    return languages.detect_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the place of the passage."""
    return leaks.benchmark_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("text_key")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score. One fold in five is held out of the training."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = read(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    network = quality.fit_quality(documents, labels)
    return quality.score_quality(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its main text."""
    pages = read(spark, tables_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_tag_weights(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
