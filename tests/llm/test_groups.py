"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import random

from catalogmend.llm.components import connected
from catalogmend.llm.simhash import fingerprint, near_fingerprints, simhash_groups


def test_every_near_pair_is_found_once(spark):
    rng = random.Random(1)
    values = []
    for _ in range(60):
        base = rng.getrandbits(64)
        values += [base] + [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)]
    values += [0, (1 << 64) - 1]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint BIGINT")
    for bits in (1, 3, 5):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        got = [tuple(r) for r in near_fingerprints(df, bits).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(200, 200)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 130)}


def test_groups_of_odd_rows(spark):
    text = "One two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (7, " \t"), (3, text), (None, text), (20, "something else entirely here now")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in got) == sorted(
        [("5", 3), ("3", 3), ("9", 7), ("8", 7), ("7", 7), ("3", 3), ("None", 3), ("20", 20)]
    )
    assert fingerprint(b"a b", 3, 42) == fingerprint(b" A\nb ", 3, 42) != 0
    assert simhash_groups(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
