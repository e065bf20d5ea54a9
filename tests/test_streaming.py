"""Streams and incremental merges end in the same catalog as one batch build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marquee.plans import catalog_jobs as cj
from marquee.plans import catalog_sql as cs
from marquee.sources import tables as tb
from marquee.streaming.incremental import CatalogStore
from marquee.streaming.line_streams import run_catalog_stream
from oracle import assert_same


def _split(df, folder, parts):
    """Write a table as ``parts`` Parquet files, in arrival order."""
    order = Window.orderBy(*[c for c in ("arrived_at", "asked_at", "value", "request_id") if c in df.columns])
    ordered = df.withColumn("_part", F.ntile(parts).over(order))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def test_line_streams_in_batches_with_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    movies_all, ratings_all = f"{scratch}/all_movies", f"{scratch}/all_ratings"
    _split(cj.movie_lines(spark, odd), movies_all, 4)
    _split(cj.rating_lines(spark, odd), ratings_all, 4)
    movies_in, ratings_in = f"{scratch}/movies_in", f"{scratch}/ratings_in"
    os.makedirs(movies_in)
    os.makedirs(ratings_in)

    def deliver(parts):
        for p in parts:
            for src, dst in ((movies_all, movies_in), (ratings_all, ratings_in)):
                for name in os.listdir(f"{src}/part-{p:03d}"):
                    if name.endswith(".parquet"):
                        os.link(f"{src}/part-{p:03d}/{name}", f"{dst}/p{p:03d}-{name}")

    store_root, checkpoint = f"{scratch}/store", f"{scratch}/checkpoint"
    deliver([1, 2])
    run_catalog_stream(spark, (movies_in, "*.parquet"), (ratings_in, "*.parquet"), store_root, checkpoint, max_files=1)
    deliver([3, 4])
    store = run_catalog_stream(
        spark, (movies_in, "*.parquet"), (ratings_in, "*.parquet"), store_root, checkpoint, max_files=1
    )
    assert store.ledger.entries().count() >= 3
    assert_same(store.catalog(), odd, cs.CATALOG_SQL)
    # A batch delivered again is recognised and not merged twice.
    assert store.apply(spark.createDataFrame([], "value string, arrived_at timestamp"),
                       spark.createDataFrame([], "value string, arrived_at timestamp"), unit=0) is False
    assert_same(store.catalog(), odd, cs.CATALOG_SQL)


def test_incremental_windows_equal_catalog_as_of(spark, odd):
    store = CatalogStore(spark, f"{tb.new_workspace(spark, 'merge-test')}/store")
    mlines, rlines = cj.movie_lines(spark, odd), cj.rating_lines(spark, odd)
    cuts = ["2024-06-01 00:00:00", "2025-03-01 00:00:00", "2025-09-01 00:00:00", "2026-06-01 00:00:00"]
    store.merge_window(mlines, rlines, None, cuts[0])
    for a, b in zip(cuts, cuts[1:]):
        assert store.merge_window(mlines, rlines, a, b)
        assert_same(store.catalog(), odd, cs.catalog_as_of_sql(b))
    # The same window again changes nothing.
    assert not store.merge_window(mlines, rlines, cuts[-2], cuts[-1])
    assert_same(store.catalog(), odd, cs.catalog_as_of_sql(cuts[-1]))


def test_a_gap_between_windows_is_an_error(spark, odd):
    store = CatalogStore(spark, f"{tb.new_workspace(spark, 'merge-test')}/store")
    mlines, rlines = cj.movie_lines(spark, odd), cj.rating_lines(spark, odd)
    store.merge_window(mlines, rlines, None, "2024-06-01 00:00:00")
    with pytest.raises(ValueError, match="not been merged"):
        store.merge_window(mlines, rlines, "2025-03-01 00:00:00", "2025-09-01 00:00:00")


def test_the_catalog_follows_new_lines(spark, odd):
    folder = tempfile.mkdtemp(prefix="growing-tables-test-")
    for name in ("movie_lines", "rating_lines"):
        spark.read.parquet(tb.table_path(odd, name)).write.parquet(f"{folder}/{name}.parquet")
    before = cj.catalog_table(spark, folder).count()
    for name, line in (("movie_lines", "9999999::A New One (2020)::Drama"), ("rating_lines", "1::9999999::8::1700000000")):
        spark.sql(f"SELECT '{line}' AS value, TIMESTAMP '2026-01-01' AS arrived_at").write.mode("append").parquet(f"{folder}/{name}.parquet")
    assert cj.catalog_table(spark, folder).count() == before + 1
