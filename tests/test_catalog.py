"""Catalog jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog_jobs as cj
from marquee.plans import catalog_sql as cs
from marquee.sources import lines as ln
from oracle import assert_same

CASES = [
    (cj.parse_movie_lines_job, cs.PARSED_MOVIES_SQL),
    (cj.parse_movie_lines_corrected_job, cs.PARSED_MOVIES_CORRECTED_SQL),
    (cj.parse_rating_lines_job, cs.PARSED_RATINGS_SQL),
    (cj.build_catalog_job, cs.CATALOG_SQL),
    (cj.build_catalog_corrected_job, cs.CATALOG_CORRECTED_SQL),
    (cj.quarantine_movie_lines_job, cs.QUARANTINED_MOVIE_LINES_SQL),
    (cj.quarantine_rating_lines_job, cs.QUARANTINED_RATING_LINES_SQL),
    (cj.rating_totals_job, cs.RATING_TOTALS_SQL),
    (cj.rating_means_job, cs.RATING_MEANS_SQL),
    (cj.repeated_movie_ids_job, cs.REPEATED_MOVIE_IDS_SQL),
    (cj.orphan_rating_ids_job, cs.ORPHAN_RATING_IDS_SQL),
    (cj.unrated_movies_job, cs.UNRATED_MOVIES_SQL),
    (cj.repeated_rating_lines_job, cs.REPEATED_RATING_LINES_SQL),
    (cj.ingest_summary_job, cs.INGEST_SUMMARY_SQL),
    (cj.catalog_as_of_job, cs.catalog_as_of_sql(cj.AUDIT_CUTOFF_LATE)),
    (cj.catalog_changes_job, cs.catalog_changes_sql(cj.AUDIT_CUTOFF_EARLY, cj.AUDIT_CUTOFF_LATE)),
    (cj.year_parse_differences_job, cs.YEAR_PARSE_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_catalog_as_of_after_last_arrival_equals_catalog(spark, sf001):
    late = cj.catalog_as_of(spark, sf001, "2100-01-01 00:00:00")
    assert_same(late, sf001, cs.CATALOG_SQL)


def test_plain_rating_lines_are_told_by_one_look(spark):
    """The short look comes first and judges no line otherwise than its fields do."""
    reasons = {
        "1::2::7::99": None, "1::2::7": None, "::::7": None, "1::2::7::": None, "1::2::7:::9": None, "1::2:: +7 ::9": None, "1:x::2::7": None,
        "1::2:::7": "bad_rating", "1:::2::7": None, "1::2::7:5::9": "bad_rating", "1::2::7\n": None, "1::2::7.5::9": "bad_rating", "1::2::::9": "bad_rating",
        "1::2::2147483647": None, "1::2::2147483648": "bad_rating", "1::2::000000000007": None, "1::2": "too_few_fields", "": "too_few_fields", "1::2::x::3::7": "bad_rating",
    }
    lines = spark.createDataFrame([(line,) for line in reasons], "value string").withColumn("reason", ln.rating_line_reason(F.col("value")))
    assert {r.value: r.reason for r in lines.collect()} == reasons
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("RLIKE(value") < plan.find("replace(value")
