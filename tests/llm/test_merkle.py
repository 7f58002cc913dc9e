"""Merkle manifests: against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogmend.llm.merkle import ARITY, build_trees, dataset_proofs, folded_root, log_positions, proof_digest, row_digest
from catalogmend.llm.tables import written


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][n : n + ARITY])) for n in range(0, len(levels[-1]), ARITY)])
    return levels


def _siblings(levels: list[list[str]], n: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        run = n - n % ARITY
        found.append(("".join(level[run:n]), "".join(level[n + 1 : run + ARITY])))
        n //= ARITY
    return found


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 511, 512, 513, 4097])
def test_positions_follow_completion(leaves):
    sizes = [len(level) for level in _levels([""] * leaves)]
    written = []

    def write(level: int, place: int) -> None:
        if level:
            for child in range(ARITY * place, min(ARITY * (place + 1), sizes[level - 1])):
                write(level - 1, child)
        written.append((level, place))

    write(len(sizes) - 1, 0)
    for level, size in enumerate(sizes):
        places = np.arange(size)
        expected = [written.index(node) for node in ((level, int(p)) for p in places[-20:])]
        ends = np.minimum((places + 1) * ARITY**level, leaves)
        assert log_positions(level, places, ends)[-20:].tolist() == expected


def test_proofs_equal_plain_trees(spark):
    sizes = {None: 1, "": 3, "b": 64, "a": 600, "é": 4200}
    rows = [(part, n, _hash(f"{part} {n}")) for part, size in sizes.items() for n in range(size)]
    got = {(r["part"], r["doc_id"]): r for r in _checked(spark.createDataFrame(rows, "part string, doc_id long, leaf string"), ["part"]).collect()}
    trees = {part: _levels([leaf for p, _, leaf in rows if p == part]) for part in sizes}
    names = [None, "", "a", "b", "é"]
    top = _levels([trees[p][-1][0] for p in names])
    assert len(got) == len(rows)
    for part, n, leaf in rows:
        siblings = _siblings(trees[part], n) + _siblings(top, names.index(part))
        row = got[part, n]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf, trees[part][-1][0], top[-1][0])
        assert row["proof_sha256"] == _hash("".join(b + a for b, a in siblings)) and row["folded"] == row["root"]


def _checked(rows, keep=()):
    proof = F.col("proof")
    return dataset_proofs(rows, keep).withColumns({"proof_sha256": proof_digest(proof), "folded": folded_root(F.col("leaf"), proof)})


def test_log_holds_every_node_once_in_order(spark):
    leaves = spark.range(5000).select(F.lit("t").alias("tree"), F.col("id").alias("place"), F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.struct("id").alias("kept"))
    log = [(r["position"], r["digest"]) for r in build_trees(written(leaves, "leaves")).log.orderBy("position").collect()]
    levels = _levels([_hash(str(n)) for n in range(5000)])
    assert [p for p, _ in log] == list(range(sum(map(len, levels))))
    assert log[-1][1] == levels[-1][0] and sorted(d for _, d in log) == sorted(d for level in levels for d in level)


def test_row_digest(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "x:y")], "a int, b string, c string")
    assert [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()] == [_hash("1:12:é-"), _hash("-0:3:x:y")]


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = spark.range(100).select(F.lit("x").alias("part"), F.col("id").alias("doc_id"), row_digest("id").alias("leaf"))
    proofs = dataset_proofs(rows)
    assert proofs.where(folded_root(F.sha2(F.col("leaf"), 256), F.col("proof")) == F.col("root")).count() == 0


def test_odd_rows(spark):
    schema = "part string, doc_id long, leaf string, place string"
    a, b, c = map(_hash, "abc")
    rows = [("x", 1, a, "clash"), ("x", 1, a, None), ("x", None, b, None), (None, None, c, None)]
    found = _checked(spark.createDataFrame(rows, schema), ["place"])
    assert [r["folded"] == r["root"] for r in found.collect()] == [True] * 4
    assert found.where("place = 'clash'").count() == 1
    assert _checked(spark.createDataFrame([], schema)).count() == 0
    alone = _checked(spark.createDataFrame(rows[3:], schema)).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded"] == c and alone["proof"] == []
