"""Hard negatives: for an anchor and a row like it, the rows of other labels that score just below.

All scores are whole numbers: vectors are scaled and cut to integers, and a score
is an inner product of two of them. Anchors meet all rows in cells of bounded
size, once to find their best rows of the same label and once to find negatives.

In the second pass a cell joins its anchors to trees whose edges are short. If a
row x has the score s with an anchor, its score with a neighbour at distance d
lies within d * |x| of s. So only rows whose bounds reach into the window of
wanted scores are scored again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.tables import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score in percent of the positive's, at least and at most.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Rows and anchors of one cell.
CELL_ROWS = 1 << 15
#: Fewer rows than this are not worth a cell of their own.
SMALL_CELL = 1 << 11
TREE_ANCHORS = 256
#: Sums of products up to this size are exact in floating point.
_EXACT = 2.0**53


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with whole components ``floor(scale * x)``, for rows that can be scored.

    Rows with a null label, id or vector, or a component that is null or not
    finite, are left out. Of rows that repeat an id, the least by label and vector counts.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    return one.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


class Vectors:
    """Whole-numbered vectors of a cell, with exact inner products."""

    def __init__(self, whole: np.ndarray):
        self.whole = whole
        self.real = whole.astype(np.float64)
        self.norm = np.sqrt((self.real**2).sum(axis=1))

    def scores(self, others: Vectors, rows=slice(None), columns=slice(None)) -> np.ndarray:
        """Inner products of some rows with some of the others. No partial sum exceeds the product of the norms."""
        if self.norm.max(initial=0) * others.norm.max(initial=0) < _EXACT:
            return (self.real[rows] @ others.real[columns].T).astype(np.int64)
        return self.whole[rows] @ others.whole[columns].T


def _read(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, Vectors]:
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), Vectors(_matrix(table["vector"], width))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores, ties by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def spanning_tree(anchors: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that joins all anchors: an order with parents first, each one's parent and its distance."""
    n = len(anchors.norm)
    order, parent = np.zeros(n, dtype=np.int64), np.full(n, -1)
    distance = np.full(n, np.inf)
    outside = np.ones(n, dtype=bool)
    at = 0
    for step in range(n):
        order[step], outside[at] = at, False
        gap = np.sqrt(((anchors.real - anchors.real[at]) ** 2).sum(axis=1))
        nearer = outside & (gap < distance)
        distance[nearer], parent[nearer] = gap[nearer], at
        at = int(np.argmin(np.where(outside, distance, np.inf)))
    return order, parent, distance


def _positives_in_cell(rows: pa.Table, anchors: pa.Table, width: int) -> pa.Table:
    """Each anchor's best rows of its label in one cell."""
    ids, labels, vectors = _read(rows, width)
    anchor_ids, anchor_labels, anchor_vectors = _read(anchors, width)
    found = []
    for label in np.unique(anchor_labels):
        mine, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
        for start in range(0, len(mine), TREE_ANCHORS):
            part = mine[start : start + TREE_ANCHORS]
            scores = anchor_vectors.scores(vectors, part, same)
            for anchor, line in zip(part, scores, strict=True):
                others = ids[same] != anchor_ids[anchor]
                near = _best(line[others], ids[same][others], POSITIVES)
                found += [(anchor_ids[anchor], i, s) for i, s in zip(ids[same][others][near], line[others][near], strict=True)]
    columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns, strict=True)))


def _negatives_in_cell(rows: pa.Table, anchors: pa.Table, width: int) -> pa.Table:
    """For each anchor and positive score, the best rows of other labels in the window below it."""
    ids, labels, vectors = _read(rows, width)
    anchors = anchors.sort_by([("label", "ascending"), ("vec_id", "ascending")])
    found = []
    for start in range(0, len(anchors), TREE_ANCHORS):
        part = anchors.slice(start, TREE_ANCHORS)
        anchor_ids, anchor_labels, anchor_vectors = _read(part, width)
        # in whole numbers: from the least score to the greatest
        windows = [[(s, -(-LEAST_PERCENT * s // 100), MOST_PERCENT * s // 100) for s in scores] for scores in part["scores"].to_pylist()]
        order, parent, distance = spanning_tree(anchor_vectors)
        low, high = np.empty((2, len(part), len(ids)))
        for at in order:
            if parent[at] < 0:
                near = np.arange(len(ids))
                low[at], high[at] = -np.inf, np.inf
            else:
                # a little wider than the true bounds, for what rounding may take
                reach = vectors.norm * (distance[at] * (1 + 1e-9)) + 1
                low[at], high[at] = low[parent[at]] - reach, high[parent[at]] + reach
                wanted = np.zeros(len(ids), dtype=bool)
                for _, least, most in windows[at]:
                    wanted |= (high[at] >= least) & (low[at] <= most)
                near = np.flatnonzero(wanted)
            exact = anchor_vectors.scores(vectors, slice(at, at + 1), near)[0]
            low[at, near] = high[at, near] = exact
            other = labels[near] != anchor_labels[at]
            for score, least, most in windows[at]:
                inside = np.flatnonzero(other & (exact >= least) & (exact <= most))
                best = inside[_best(exact[inside], ids[near[inside]], NEGATIVES)]
                found += [(anchor_ids[at], score, i, s) for i, s in zip(ids[near[best]], exact[best], strict=True)]
    columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
    return pa.table(dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"), columns, strict=True)))


def _in_cells(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search, width: int, schema: str) -> DataFrame:
    """Let every anchor meet every row once, in cells of bounded size; ``search`` looks into one cell."""
    spread = 4 * rows.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(n_rows / CELL_ROWS), min(spread, math.ceil(n_rows / SMALL_CELL)), 1)
    groups = max(math.ceil(n_anchors / CELL_ROWS), 1)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.withColumn("part", dealt(parts)).withColumn("group", all_of(groups))
    # toDF gives the anchors columns of their own, as they stem from the same rows
    right = anchors.toDF(*anchors.columns).withColumn("group", dealt(groups)).withColumn("part", all_of(parts))
    cells = left.groupBy("part", "group").cogroup(right.groupBy("part", "group"))
    return cells.applyInArrow(lambda a, b: search(a, b, width), schema)


def _top(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(score).desc(), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its 5 best rows of the same label, the 3 best rows of other labels
    that score 50 to 95 percent of it: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` picks the anchors
    by these columns. Ties go to the smaller id. Rows that cannot be scored take
    no part (see ``scaled_vectors``), shorter vectors count as if they ended in
    zeros, and scores must fit a BIGINT. Anchors without positives or negatives
    have no rows.
    """
    picked = vectors.where(is_anchor).select("vec_id").distinct()
    rows = materialize(scaled_vectors(vectors, scale))
    anchors = materialize(rows.join(picked, "vec_id", "left_semi"))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    n_anchors = anchors.count()

    best = _in_cells(rows, anchors, size["n"], n_anchors, _positives_in_cell, size["width"], "anchor_id long, positive_id long, positive_score long")
    positives = materialize(_top(best, ["anchor_id"], "positive_score", "positive_id", POSITIVES).drop("rank"))
    wanted = positives.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores")).withColumnRenamed("anchor_id", "vec_id")
    below = _in_cells(
        rows, anchors.join(wanted, "vec_id"), size["n"], n_anchors, _negatives_in_cell, size["width"],
        "anchor_id long, positive_score long, negative_id long, negative_score long",
    )
    negatives = _top(below, ["anchor_id", "positive_score"], "negative_score", "negative_id", NEGATIVES)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
