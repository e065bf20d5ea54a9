"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof for each.

Every row becomes a leaf. Per source the leaves stand in the order of their ids,
and every 16 neighbours make the node above them until one is left; the sources'
nodes make the root in the same way. A row's proof is what its leaf is hashed
with on its way to the root, so a copied row can be checked without the others.

No task sees a whole tree. Superblocks of 4096 neighbours are folded on their
own, their roots are folded in the same way, and so on upwards. On the way back
down, the nodes of each superblock meet the outer nodes that their proofs need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.tables import materialize

FAN = 16
#: Levels of the tree that one superblock folds.
LEVELS = 3
SUPERBLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64
_NODE = "tree string, position long, size long, digest string"
_OUTER = "tree string, position long, before array<string>, after array<string>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of some values: each as its length in UTF-8 bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a superblock of a tree of ``size`` nodes, its own nodes first."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + FAN])) for k in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def neighbours(levels: list[list[str]]) -> Iterator[tuple[list[str], list[str]]]:
    """For each node of a superblock, what stands before and after it on each level that is hashed."""
    runs = [["".join(level[k : k + FAN]) for k in range(0, len(level), FAN)] for level in levels[:-1]]
    for node in range(len(levels[0])):
        before, after = [], []
        for level in runs:
            run, at = level[node // FAN], _HEX * (node % FAN)
            before.append(run[:at])
            after.append(run[at + _HEX :])
            node //= FAN
        yield before, after


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, from 0, and the tree's ``size``.

    The rows are dealt by ranges, so a large tree lies on many tasks; what is
    summed is one row per task and tree.
    """
    ordered = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    rows = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33))
    spans = rows.groupBy("task", "tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = spans.select("task", "tree", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(places, ["task", "tree"]).withColumn("position", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _superblock() -> Column:
    return F.floor(F.col("position") / SUPERBLOCK).alias("superblock")


def _roots(nodes: DataFrame) -> DataFrame:
    """The nodes of the next higher superblocks: the root of each superblock of ``nodes``."""

    def root(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("position")
        size, first = int(group["size"].iloc[0]), int(group["position"].iloc[0])
        top = fold(group["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "position": first // SUPERBLOCK, "size": -(-size // SUPERBLOCK), "digest": top})

    return materialize(nodes.select("tree", "position", "size", "digest").groupBy("tree", _superblock()).applyInPandas(root, _NODE))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all superblocks, level by level, until each tree has one node."""
    steps, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        steps.append(_roots(steps[-1]))
        size = -(-size // SUPERBLOCK)
    return steps


def _with_outer(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Cogroup the nodes of each superblock with the outer nodes of its root."""
    above = outer.withColumnRenamed("position", "superblock").groupBy("tree", "superblock")
    return nodes.groupBy("tree", _superblock()).cogroup(above).applyInPandas(finish, schema)


def _descend(steps: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The outer nodes of the lowest superblocks' roots, from those of the trees' roots."""

    def pass_on(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("position")
        found = list(neighbours(fold(group["digest"].tolist(), int(group["size"].iloc[0]))))
        group["before"] = [[*b, *above["before"].iloc[0]] for b, _ in found]
        group["after"] = [[*a, *above["after"].iloc[0]] for _, a in found]
        return group[["tree", "position", "before", "after"]]

    for nodes in reversed(steps[1:-1]):
        outer = _with_outer(nodes.select("tree", "position", "size", "digest"), outer, pass_on, _OUTER)
    return outer


def manifest(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    A leaf covers ``doc_id, source, lang, n_chars, text``; other columns don't
    count. ``subroot`` is the source's node, ``proof_sha256`` digests the row's
    proof. ``received`` names, for some of these fields, the column with the value
    that a copy of the row has: ``folded_root`` is the root that follows from the
    copy and the row's proof, and ``verified`` tells whether it is the true one.
    Null sources form the first source, null ids come first, and rows that repeat
    an id are ordered by their leaves. An empty table gives no rows.
    """
    received = received or {}
    kind = docs.schema["doc_id"].dataType
    own = leaf_digest(*[F.col(f) for f in FIELDS])
    copied = leaf_digest(*[F.col(received.get(f, f)) for f in FIELDS])
    changed = F.lit(False)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    # null sorts before every name, and no name is equal to it
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = materialize(docs.select(tree.alias("tree"), "doc_id", own.alias("digest"), F.when(changed, copied).alias("copy")))
    rows = materialize(_numbered(leaves, "doc_id", "digest").withColumn("doc_id", F.col("doc_id").cast("string")))

    sources = _climb(rows)
    subroots = sources[-1].select(F.col("tree").alias("source"), F.col("digest"), F.lit("").alias("tree"))
    numbered = materialize(_numbered(subroots, "source"))
    whole = _climb(numbered)
    top = whole[-1].first()
    root = top["digest"] if top else ""

    def outer_of_subroots(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("position")
        found = list(neighbours(fold(group["digest"].tolist(), int(group["size"].iloc[0]))))
        return pd.DataFrame({
            "tree": group["source"], "position": 0, "subroot": group["digest"],
            "before": [[*b, *above["before"].iloc[0]] for b, _ in found], "after": [[*a, *above["after"].iloc[0]] for _, a in found],
        })

    nothing = F.array().cast("array<string>")
    apex = whole[-1].select("tree", "position", nothing.alias("before"), nothing.alias("after"))
    outer = materialize(_with_outer(numbered, _descend(whole, apex), outer_of_subroots, f"{_OUTER}, subroot string"))

    def prove(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("position")
        outer_before, outer_after = above["before"].iloc[0], above["after"].iloc[0]
        proofs, folded = [], []
        for leaf, copy, (before, after) in zip(group["digest"], group["copy"], neighbours(fold(group["digest"].tolist(), int(group["size"].iloc[0]))), strict=True):
            node, proof = copy or leaf, []
            for b, a in zip([*before, *outer_before], [*after, *outer_after], strict=True):
                proof += (b, a)
                node = _hash(b + node + a)
            proofs.append(_hash("".join(proof)))
            folded.append(node)
        return pd.DataFrame({"tree": group["tree"], "doc_id": group["doc_id"], "leaf": group["digest"], "proof_sha256": proofs, "folded_root": folded})

    proven = _with_outer(rows, _descend(sources, outer.drop("subroot")), prove, "tree string, doc_id string, leaf string, proof_sha256 string, folded_root string")
    return proven.join(outer.select("tree", "subroot"), "tree").select(
        F.col("doc_id").cast(kind).alias("doc_id"), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
