"""The site's answers and result, stored tables, and whole text records."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from marquee.plans import catalog_jobs as cj
from marquee.plans import site_jobs as site
from marquee.sources.stored import StoredTable


def test_a_stored_table_has_one_current_version(spark):
    table = StoredTable(spark, "/made/up", f"numbers-{tempfile.mkdtemp()[-8:]}")
    assert table.current() is None
    first = table.replace(spark.range(3))
    table.replace(spark.range(5), text=F.col("id").cast("string"))
    again = StoredTable(spark, "/made/up/", table.root.rsplit("/", 1)[1])
    assert again.rows().count() == 5
    assert spark.read.text(f"{again.current()}/text").count() == 5
    assert first.count() == 3  # readers of the version before keep their rows


def test_the_catalog_is_kept_while_its_lines_are_unchanged(spark, odd):
    build = cj.build_catalog_tables(spark, odd)
    assert cj.build_catalog_tables(spark, odd) == build
    assert cj.build_catalog_tables(spark, odd, refresh=True) != build


def test_stored_answers_take_little_space_for_repeated_texts(spark):
    texts = [F.sha2(F.concat(F.lit(str(k)), F.col("id").cast("string")), 256).alias(f"text{k}") for k in range(2)]
    answers = spark.range(3000).repartition(1).select(*texts, F.explode(F.sequence(F.lit(1), F.lit(200))).alias("request_id"))
    folder = tempfile.mkdtemp()
    stored = StoredTable(spark, folder, "answers").replace(answers)
    assert stored.count() == 600_000
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles()) < 2_000_000
