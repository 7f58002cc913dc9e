"""The term matrix and the filter audit, against reference SQL and plain counts."""

from __future__ import annotations

from collections import Counter

import pytest

import table_compare as tc
from catalogmend import reference_sql
from catalogmend.llm import jobs
from catalogmend.llm.filter_audit import filter_interactions
from catalogmend.llm.tables import read
from catalogmend.llm.term_matrix import row_totals, term_matrix


@pytest.mark.parametrize("folder", [tc.SMALL, tc.ODD])
def test_equals_reference_sql(spark, folder):
    got = jobs.run_filter_interactions(spark, folder)
    expected = tc.duck_rows(tc.duck(folder), reference_sql.load("catalogmend.llm", "filter_interactions"), got.columns)
    tc.assert_same_rows(tc.spark_rows(got), expected)


@pytest.mark.parametrize("bits", [62, 1])
def test_matrix_holds_every_word_of_every_document(spark, bits):
    texts = ["a b a", "", None, "b ü ü", "a b a", " \v\f a\u00a0b\r\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows, shards, dictionary = term_matrix(docs, bits=bits)
    doc_of = {r["row"]: r["doc_id"] for r in rows.collect()}
    assert sorted(doc_of.values()) == list(range(6))
    word_of = {r["word_id"]: r["word"] for r in dictionary.collect()}
    assert len(word_of) == dictionary.count() == 4
    found = Counter()
    for shard in shards.collect():
        for n, row in enumerate(shard["rows"]):
            for at in range(shard["row_starts"][n], shard["row_starts"][n + 1]):
                entry = shard["entries"][at]
                found[doc_of[row], word_of[shard["word_ids"][entry]]] += shard["counts"][at]
                assert word_of[shard["word_ids"][entry]] == shard["words"][entry]
    assert found == {(0, "a"): 2, (0, "b"): 1, (4, "a"): 2, (4, "b"): 1, (3, "b"): 1, (3, "ü"): 2, (5, "a\u00a0b"): 1}
    totals = {doc_of[r["row"]]: (r["words"], r["distinct_words"]) for r in row_totals(shards).collect()}
    assert totals == {0: (3, 2), 1: (0, 0), 2: (0, 0), 3: (3, 2), 4: (3, 2), 5: (1, 1)}


def test_odd_rows(spark):
    docs = [(1, "x", None), (1, "x", None), (2, "x", ""), (None, "x", "en"), (3, None, "en"), (4, "", "en")]
    documents = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, row string")
    labels = spark.createDataFrame([(1, 0, None), (1, 1, 0), (2, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_interactions(documents, labels)
    assert got.count() == 2 * 600
    first = {r["part"]: r.asDict() for r in got.where("filter_order = 'EABCD' AND step = 1").collect()}
    # Of the part without a language only document 2 repeats an earlier text; of the other one document 4.
    assert (first[""]["kept"], first[""]["removed"], first[""]["toxic_lost"], first[""]["good_lost"]) == (2, 1, 1, 0)
    assert (first["en"]["kept"], first["en"]["removed"], first["en"]["toxic_lost"]) == (2, 1, 0)
    second = {r["part"]: r["good_lost"] for r in got.where("filter_order = 'EABCD' AND step = 2").collect()}
    assert second == {"": 2, "en": 0}
    assert filter_interactions(documents.limit(0), labels).count() == 0
