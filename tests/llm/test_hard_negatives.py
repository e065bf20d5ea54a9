"""Hard negatives against a search in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, part int"


def plain_search(rows, step):
    kept = {}
    for i, label, x, *_ in rows:
        if i is None or label is None or x is None or any(v is None or not math.isfinite(v) for v in x):
            continue
        row = (label, [math.floor(256 * float(np.float32(v))) for v in x])
        kept[i] = min(row, kept.get(i, row))

    def score(a, b):
        return sum(p * q for p, q in zip(a, b, strict=False))

    found = set()
    for a, (label, x) in kept.items():
        if a % step:
            continue
        scored = sorted((-score(x, y), i, other) for i, (other, y) in kept.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][: hn.POSITIVES]:
            below = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(below[: hn.NEGATIVES], 1)}
    return found


def made_up_rows(n, width, size=1.0):
    rng = random.Random(n)
    centres = [[rng.gauss(0, size) for _ in range(width)] for _ in range(6)]
    rows = [(i, rng.choice([0, 1, 1, 1, 2]), [v + rng.gauss(0, size / 3) for v in centres[i % 6]], "", 0) for i in range(n)]
    return rows + [(n + i, i % 4, rows[7][2], "", 1) for i in range(30)]


@pytest.mark.parametrize("size", [0.3, 3e5])
def test_like_plain_search(spark, monkeypatch, size):
    """Small cells and trees, so that many of them meet; very large components need exact whole numbers."""
    monkeypatch.setattr(hn, "SMALL_CELL", 64)
    monkeypatch.setattr(hn, "CELL_ROWS", 100)
    monkeypatch.setattr(hn, "TREE_ANCHORS", 17)
    rows = made_up_rows(500, 8, size)
    result = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 4 == 0)
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == plain_search(rows, 4)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, None, [1.0] * 4, None, None), (4, 1, None, None, None), (8, 1, [1.0, None], None, None), (12, 1, [nan], None, None), (16, 0, [inf], None, None)]
    odd += [(None, 1, [1.0], None, None), (20, 1, [], None, None), (24, 1, [0.5], None, None), (28, 2, [0.5, 0.25], None, None)]
    rows = made_up_rows(60, 4) + odd
    rows += rows[:9]
    found = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 4 == 0).collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == plain_search(rows, 4)
    nothing = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(nothing, F.col("vec_id") % 4 == 0).count() == 0


def test_tree_joins_all_anchors():
    points = hn.Vectors(np.array([[0, 0], [10, 0], [11, 0], [0, 9], [0, 0]]))
    order, parent, distance = hn.spanning_tree(points)
    assert sorted(order.tolist()) == [0, 1, 2, 3, 4] and order[0] == 0
    assert parent.tolist() == [-1, 0, 1, 0, 0] or parent[4] in (0, 3)
    assert sorted(distance[1:].tolist()) == [0, 1, 9, 10]
