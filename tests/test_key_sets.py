"""Counting the holders of key lists against plain Python."""

from __future__ import annotations

import random

from marquee.operators import key_sets as ks


def test_sums_like_plain_python(spark, monkeypatch):
    """Several cells; common, rare, unknown and no keys; amounts of either sign."""
    monkeypatch.setattr(ks, "CELL_ROWS", 700)
    monkeypatch.setattr(ks, "CELL_LISTS", 100)
    rng = random.Random(5)
    names = [f"k{i}" for i in range(300)]
    rows = [(i, sorted({*rng.sample(names[:8], 4), *rng.sample(names, 3)}), rng.randrange(-3, 4), i % 2) for i in range(2500)]
    lists = {" ".join(sorted(rng.sample(r[1], rng.randrange(0, 5)))) for r in rows[:400]} | {"", "k0 unknown", "unknown", *names}
    table = spark.createDataFrame([(i, " ".join(keys), a, b) for i, keys, a, b in rows], "id long, keys string, a int, b int").repartition(3)
    wanted = spark.createDataFrame([(w,) for w in [*lists, None, ""]], "wanted string")
    found = {r.wanted: (r.a, r.b) for r in ks.sum_holders(table, wanted, "id", ["a", "b"]).collect()}
    assert set(found) == lists
    for text, sums in found.items():
        holders = [r for r in rows if set(text.split()) <= set(r[1])]
        assert sums == (sum(r[2] for r in holders), sum(r[3] for r in holders))


def test_no_rows_or_no_lists(spark):
    table = spark.createDataFrame([(1, "x", 1)], "id long, keys string, a int")
    wanted = spark.createDataFrame([("x",)], "wanted string")
    assert ks.sum_holders(table, wanted.limit(0), "id", ["a"]).count() == 0
    assert ks.sum_holders(table.limit(0), wanted, "id", ["a"]).count() == 0


def test_keys_may_hold_other_white_space(spark):
    table = spark.createDataFrame([(1, "a\tb c", 1), (2, "a b c", 1)], "id long, keys string, a int")
    wanted = spark.createDataFrame([("a\tb",), ("c",)], "wanted string")
    assert {r.wanted: r.a for r in ks.sum_holders(table, wanted, "id", ["a"]).collect()} == {"a\tb": 1, "c": 2}
