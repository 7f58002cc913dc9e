"""Repeated passages against a brute force over all word windows."""

from __future__ import annotations

import random

from catalogmend.llm.passages import remove_repeated_passages


def brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for n in range(len(words) - window + 1):
            key = tuple(words[n : n + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = set()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for n in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[n : n + window])] < doc_id:
                gone.update(range(n, n + window))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        out.add((doc_id, len(words), len(gone), kept))
    return out


def test_same_as_brute_force(spark):
    rng = random.Random(3)
    words = [f"wörd{n}" for n in range(400)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (49, 50, 51, 120, 300)]
    rows = []
    for doc_id in range(120):
        parts = [" ".join(rng.choices(words, k=rng.randrange(80))), rng.choice(shared), " x\t\x0b\n" * rng.randrange(3)]
        rng.shuffle(parts)
        rows.append((doc_id, " ".join(parts)))
    rows += [(500, rows[7][1]), (501, rows[7][1]), (502, None), (503, ""), (504, "la " * 500), (505, "la " * 500), (None, shared[4]), (7, rows[7][1])]
    # An extra column with a name that the operator uses itself.
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id BIGINT, text STRING, starts INT")
    got = [tuple(r) for r in remove_repeated_passages(df, texts_per_automaton=30).collect()]
    assert len(got) == len(rows)
    assert set(got) == brute_force(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
