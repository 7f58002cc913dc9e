"""A manifest of a dataset as Merkle trees, and proofs that a row belongs to it.

Every part of the dataset has a tree over its rows in order of their ids, and one more tree
joins the roots of all parts. Runs of eight nodes become one node above them. Trees are built by
tasks that each own an aligned block of leaves, and nodes go to an append log as they are
completed, children before their parent. A node's place in that log follows from its level and
number alone, so a proof finds the siblings of a node without searching for them.

Digests are SHA-256 in lower-case hex, of the digests below joined as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogmend.llm.tables import written
from catalogmend.operators.ranking import rank_within
from catalogmend.session import ship_package

#: Children of a node as a power of two, levels that one task builds, and leaves of its block as a power of two.
ARITY_BITS, BLOCK_LEVELS = 3, 3
ARITY, BLOCK_BITS = 1 << ARITY_BITS, ARITY_BITS * BLOCK_LEVELS
DIGEST_CHARS = 64

_STEP = T.StructType().add("before", "string").add("after", "string")
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def log_positions(level: int, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in the log of nodes ``places`` of a level whose last leaves come before ``ends``.

    A node is preceded by all nodes below it and to its left. On its own and lower levels these
    reach up to its end; on higher levels only nodes that are complete at its start count.
    """
    position = sum(-(-ends // ARITY**below) for below in range(level + 1)) - 1
    above = places // ARITY
    while above.any():
        position, above = position + above, above // ARITY
    return position


def _builder(base: int, names: list[str]):
    """Nodes above those of one block, by aligned runs; on level 0 the leaves go to the log as well."""

    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        places, ends, digests = nodes["place"].to_numpy(), nodes["end"].to_numpy(), nodes["digest"].to_pylist()
        grown = [(base, places, ends, digests)]
        # The first block of a tree ends with the root if no other block exists.
        while len(grown) <= BLOCK_LEVELS and (places[0] or len(places) > 1):
            firsts = range(0, len(digests), ARITY)
            digests = [hashlib.sha256("".join(digests[n : n + ARITY]).encode()).hexdigest() for n in firsts]
            places, ends = places[::ARITY] // ARITY, ends[np.minimum(np.array(firsts) + ARITY, len(ends)) - 1]
            grown.append((base + len(grown), places, ends, digests))
        new = grown if base == 0 else grown[1:]
        if not new:  # the root of a tree needs no further node
            nothing = nodes.slice(0, 0).append_column("level", pa.array([], pa.int32()))
            return nothing.append_column("position", pa.array([], pa.int64())).select(names)
        joined = [np.concatenate([level[n] for level in new]) for n in (1, 2)]
        positions = np.concatenate([log_positions(level, places, ends) for level, places, ends, _ in new])
        kept = nodes["kept"].combine_chunks() if base == 0 else nodes["kept"].combine_chunks().slice(0, 0)
        columns = {
            "tree": pa.array([nodes["tree"][0].as_py()] * len(positions), pa.string()),
            "level": pa.array(np.repeat([level[0] for level in new], [len(level[3]) for level in new]), pa.int32()),
            "place": joined[0],
            "end": joined[1],
            "position": positions,
            "digest": pa.array([d for level in new for d in level[3]], pa.string()),
            "kept": pa.concat_arrays([kept, pa.nulls(len(positions) - len(kept), kept.type)]),
        }
        return pa.table(columns).take(np.argsort(positions)).select(names)

    return build


@dataclass
class Trees:
    """The log of all nodes: ``tree, level, place, end, position, digest, kept``; and how many rounds built it."""

    log: DataFrame
    rounds: int

    def roots(self) -> DataFrame:
        return self.log.groupBy("tree").agg(F.max_by("digest", "position").alias("digest"))


def build_trees(leaves: DataFrame) -> Trees:
    """Trees over ``tree, place, digest, kept``; places count from 0 in each tree without gaps."""
    ship_package(leaves.sparkSession)
    nodes, log, base = leaves.withColumn("end", F.col("place") + 1), None, 0
    fields = [(c, leaves.schema[c].dataType) for c in ("tree", "digest", "kept")]
    schema = T.StructType([T.StructField(c, t) for c, t in fields]).add("level", "integer").add("place", "long").add("end", "long").add("position", "long")
    while True:
        blocks = nodes.select("tree", "place", "end", "digest", "kept", F.shiftright("place", BLOCK_BITS).alias("block")).groupBy("tree", "block")
        new = written(blocks.applyInArrow(_builder(base, schema.fieldNames()), schema), "merkle-log")
        log = new if log is None else log.unionAll(new)
        base += BLOCK_LEVELS
        nodes = new.where(F.col("level") == base)
        if not nodes.where("place > 0").limit(1).count():
            return Trees(log, base // BLOCK_LEVELS)


def _proofs(base: int, names: list[str]):
    """Proofs of the nodes at level ``base`` in one block, from its nodes and the proof of its top."""

    def extract(nodes: pa.Table, above: pa.Table) -> pa.Table:
        top = above.to_pylist()[0]
        if not nodes.num_rows:  # a tree that ends below this level
            own = {c: pa.nulls(1, nodes.schema.field(c).type) for c in ("digest", "kept")} | {"place": [0], "proof": [top["proof"]]}
        else:
            nodes = nodes.sort_by("position")
            positions, digests, levels = nodes["position"].to_numpy(), nodes["digest"].to_pylist(), nodes["level"].to_numpy()
            proofs = [top["proof"]]
            for level in range(int(levels.max()), base - 1, -1):
                of_level = nodes.filter(levels == level)
                places, ends = of_level["place"].to_numpy(), of_level["end"].to_numpy()
                if len(places) == 1 and not places[0]:
                    continue
                # Siblings are addressed by their positions in the log.
                found = np.searchsorted(positions, log_positions(level, places, ends)).tolist()
                parents, proofs = proofs, []
                for run in range(0, len(found), ARITY):
                    joined = "".join(digests[n] for n in found[run : run + ARITY])
                    for cut in range(0, len(joined), DIGEST_CHARS):
                        step = {"before": joined[:cut], "after": joined[cut + DIGEST_CHARS :]}
                        proofs.append([step, *parents[run // ARITY]])
            lowest = nodes.filter(levels == base)
            own = {"place": lowest["place"], "digest": lowest["digest"], "kept": lowest["kept"], "proof": proofs}
        columns = {c: pa.array([top[c]] * len(own["proof"]), pa.string()) for c in ("tree", "subroot", "root")}
        return pa.table({**columns, **own, "proof": pa.array(own["proof"], _STEPS)}).select(names)

    return extract


def leaf_proofs(trees: Trees, tops: DataFrame) -> DataFrame:
    """``tree, subroot, root, place, digest, kept, proof`` of every leaf.

    ``tops`` has the proof of each tree's own root in a larger tree: ``tree, subroot, root, proof``.
    A proof lists, from the leaf upwards, the siblings' digests ``before`` and ``after`` the node.
    """
    kept = trees.log.schema["kept"].dataType
    schema = T.StructType([tops.schema[c] for c in ("tree", "subroot", "root")]).add("place", "long").add("digest", "string").add("kept", kept).add("proof", T.ArrayType(_STEP))
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for number in reversed(range(trees.rounds)):
        base = number * BLOCK_LEVELS
        inside = trees.log.where(F.col("level").between(base, base + BLOCK_LEVELS - 1))
        block = F.expr(f"shiftright(place, {BLOCK_BITS} - {ARITY_BITS} * (level - {base}))").alias("block")
        segments = inside.select("tree", "level", "place", "end", "position", "digest", "kept", block).groupBy("tree", "block")
        proofs = segments.cogroup(above.groupBy("tree", "block")).applyInArrow(_proofs(base, schema.fieldNames()), schema)
        if number:
            above = written(proofs.withColumn("block", F.col("place")).select(*above.columns), "merkle-proofs")
    return proofs


def dataset_proofs(rows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Manifest of ``rows`` (``part, doc_id, leaf``) with a proof for each of them.

    Returns ``doc_id, leaf, subroot, root, proof`` and the columns ``keep``. Parts are ordered by
    their text, NULL first, and rows by ``doc_id``, NULL first, then by ``leaf``; repeated rows
    are leaves of their own. Without rows there is no tree and no proof.
    """
    # A part's name gets a sign in front, so that NULL and '' differ; the order stays.
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("")).alias("tree")
    named = rows.select(tree, F.struct("doc_id", "leaf").alias("order"), F.struct("doc_id", *keep).alias("kept"))
    ranked = rank_within(written(named, "merkle-leaves"), ["tree"], "order", "place")
    trees = build_trees(ranked.select("tree", (F.col("place") - 1).alias("place"), F.col("order.leaf").alias("digest"), "kept"))
    parts = trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.struct(F.col("tree").alias("name")).alias("kept"), "digest")
    parts = rank_within(parts, ["tree"], "order", "place").withColumn("place", F.col("place") - 1)
    whole = build_trees(parts.select("tree", "place", "digest", "kept"))
    top = whole.roots().select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.lit([]).cast(T.ArrayType(_STEP)).alias("proof"))
    tops = leaf_proofs(whole, top).select(F.col("kept.name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return leaf_proofs(trees, written(tops, "merkle-tops")).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
