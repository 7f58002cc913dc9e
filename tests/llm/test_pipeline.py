"""The corpus pipeline stage by stage on odd rows, and as a whole."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
#: Columns with names that the operators use themselves.
CLASHING = "score DOUBLE, spans STRING, lang_pred STRING, text_key INT, fingerprint INT, component_id INT, secrets INT, content_id INT, size INT, place INT, document INT"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = _words(rng, 40)
    texts = {n: _words(rng, 80) for n in range(1, 20)}
    rows = [(n, t, "xx" if n % 2 else None, "web", len(t)) for n, t in texts.items()]
    rows += [
        (30, texts[3], "xx", "web", 1),  # an exact copy
        (31, texts[4].upper(), "xx", None, 1),  # a copy but for its case
        rows[4], rows[4],  # repeated rows
        (6, _words(rng, 70), "xx", "web", 1),  # another text under a known id
        (None, _words(rng, 60), None, None, None), (None, texts[7], None, None, None),
        (40, _words(rng, 30) + " " + passage, "xx", "books", 1),  # holds a benchmark passage
        (41, _words(rng, 50) + " password=madeup123456", "xx", "books", 1),  # a made-up credential
        (42, None, "xx", "web", 0), (43, "", "xx", "web", 0), (44, " 12 !? ", None, "web", 7),
        (45, _words(rng, 60_000), "xx", "books", 1),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    # Items as short as a word or three are no proof of a leak.
    items = [(1, passage), (2, None), (3, ""), (4, texts[5].split()[0]), (5, " ".join(texts[9].split()[:3]))]
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda n: (n is None, n))


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = stages["languages"](spark, docs, tables)
    assert known.columns == docs.columns and known.where("lang IS NULL").count() == 0
    assert _ids(known) == [n for n in _ids(docs) if n not in (42, 43, 44)]

    single = stages["near copies"](spark, known, tables)
    assert _ids(single) == sorted([*range(1, 20), 6, 40, 41, 45]) + [None]

    clean = stages["benchmark leaks"](spark, single, tables)
    assert _ids(clean) == [n for n in _ids(single) if n != 40]

    masked = stages["secrets"](spark, clean, tables)
    assert _ids(masked) == _ids(clean) and masked.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    found = {r["doc_id"]: r for r in masked.collect()}
    assert "madeup" not in found[41]["text"] and found[41]["n_chars"] == len(found[41]["text"])
    before = {r["doc_id"]: r["text"] for r in clean.where("doc_id NOT IN (6, 41)").collect()}
    assert all(found[n]["text"] == text for n, text in before.items())


def test_whole_run(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert rows and all(r["words"] == len(r["text"].split()) for r in rows)
    assert not {r["doc_id"] for r in rows} & {30, 31, 40, 42, 43, 44}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables_nulls_and_clashing_names(spark, tables, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty = spark.createDataFrame([], SCHEMA)
    assert stage(spark, empty, tables).count() == 0
    schema = f"{SCHEMA}, {CLASHING}"
    width = len(schema.split(","))
    rows = [(1, "some words of a text") + (None,) * (width - 2), (None,) * width]
    docs = spark.createDataFrame(rows, schema)
    got = stage(spark, docs, tables)
    assert 1 in [r["doc_id"] for r in got.collect()]
    if name != "mix":
        assert got.columns == docs.columns
