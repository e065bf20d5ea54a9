"""The movie site as one job: every request answered from one prepared catalog.

The site keeps a single result, the record of the request it answered last.
Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.formatting import double_text
from marquee.operators import predict as pr
from marquee.operators import recommend as rc
from marquee.operators import search as sr
from marquee.operators.reports import site_record
from marquee.plans.catalog_jobs import catalog_table, title_index
from marquee.sources import tables as tb
from marquee.sources.stored import StoredTable

RECORD = ["title", "year", "genre", "rating"]


def site_result(spark: SparkSession, data_dir: str) -> StoredTable:
    """The one place that holds the site's latest result record."""
    return StoredTable(spark, data_dir, "site_result")


def movie_fields() -> list[Column]:
    """A catalog row as the site's record."""
    return site_record(F.col("title"), F.col("year_raw"), F.col("genres"), double_text(F.col("avg_rating")))


def best_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id`` and the record of the best movie for every recommendation request that can be read."""
    one = tb.read_recommend_requests(spark, tb.table_path(data_dir, "recommend_requests")).withColumn("k", F.lit(1))
    best = rc.recommend_batch(catalog_table(spark, data_dir), one, rc.COMPAT, titles=title_index(spark, data_dir))
    return best.select("request_id", *movie_fields())


def recommend_best_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's single recommendation for every request that can be read, as a record of four texts."""
    return StoredTable(spark, data_dir, "recommend_best_answers").replace(best_records(spark, data_dir))


def site_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request of any kind with the record the site stores for it, or nulls where it stores nothing.

    The answers replace those stored before, and the record of the latest
    request (the greatest ``asked_at``, then ``request_id``) replaces the site's result.
    Request ids are unique within each request table.
    """
    catalog, titles = catalog_table(spark, data_dir), title_index(spark, data_dir)
    search = tb.read_search_requests(spark, tb.table_path(data_dir, "search_requests"))
    recommend = tb.read_recommend_requests(spark, tb.table_path(data_dir, "recommend_requests"))
    predict = tb.read_predict_requests(spark, tb.table_path(data_dir, "predict_requests"))
    rating = double_text(F.col("predicted_rating"))
    answered = [
        ("search", search, sr.search_first_hit_batch(catalog, search, titles).select("request_id", *movie_fields())),
        ("recommend", recommend, best_records(spark, data_dir)),
        ("predict", predict, pr.predict_batch(catalog, predict, pr.COMPAT, titles).select("request_id", *site_record(rating, rating, rating, rating))),
    ]
    rows = None
    for kind, requests, records in answered:
        part = requests.select(F.lit(kind).alias("kind"), "request_id", "asked_at").join(records, "request_id", "left")
        part = part.select("kind", "request_id", "asked_at", *RECORD)
        rows = part if rows is None else rows.unionByName(part)
    answers = StoredTable(spark, data_dir, "site_answers").replace(rows)
    last = answers.orderBy(F.col("asked_at").desc(), F.col("request_id").desc()).limit(1)
    site_result(spark, data_dir).replace(last.where(F.col("title").isNotNull()).select(*RECORD))
    return answers


def site_result_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's stored result after it has answered every request in time order."""
    site_answers_job(spark, data_dir)
    return site_result(spark, data_dir).rows()
