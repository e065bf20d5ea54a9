"""Prediction jobs over the written catalog; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import predict as pr
from marquee.operators import reports as rp
from marquee.plans.catalog_jobs import catalog_table, rating_totals_job, title_index
from marquee.sources import lines as ln
from marquee.sources import tables as tb
from marquee.sources.stored import StoredTable

# The proposed movie of the single-request jobs: title and genres.
SAMPLE_TITLE = "Red Night Star"
SAMPLE_GENRES = "drama comedy"


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_predict_requests(spark, tb.table_path(data_dir, "predict_requests"))


def _catalog(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    return catalog_table(spark, data_dir, ln.COMPAT if mode == pr.COMPAT else ln.CORRECTED)


def _titles(spark: SparkSession, data_dir: str, mode: str):
    return title_index(spark, data_dir, ln.COMPAT if mode == pr.COMPAT else ln.CORRECTED)


def predict_rating(spark: SparkSession, data_dir: str, title: str | None, genres: str | None, mode: str = pr.COMPAT) -> DataFrame:
    """One row: ``predicted_rating, n_similar`` for a proposed title and genres."""
    req = spark.createDataFrame([(0, title, genres)], "request_id BIGINT, title STRING, genres STRING")
    return pr.predict_batch(_catalog(spark, data_dir, mode), req, mode, _titles(spark, data_dir, mode)).select("predicted_rating", "n_similar")


def predict_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_rating(spark, data_dir, SAMPLE_TITLE, SAMPLE_GENRES, pr.COMPAT)


def predict_rating_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_rating(spark, data_dir, SAMPLE_TITLE, SAMPLE_GENRES, pr.CORRECTED)


def predict_rating_batch(spark: SparkSession, data_dir: str, mode: str = pr.COMPAT) -> DataFrame:
    """Answers for the whole request table, written as a table."""
    answers = pr.predict_batch(_catalog(spark, data_dir, mode), predict_requests(spark, data_dir), mode, _titles(spark, data_dir, mode))
    return StoredTable(spark, data_dir, f"predict_answers_{mode}").replace(answers)


def predict_rating_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_rating_batch(spark, data_dir, pr.COMPAT)


def predict_rating_batch_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_rating_batch(spark, data_dir, pr.CORRECTED)


def predict_rating_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal's prediction message per request, also written to a text folder."""
    answers = predict_rating_batch(spark, data_dir, pr.COMPAT)
    messages = answers.select("request_id", rp.prediction_message(F.col("predicted_rating")).alias("message"))
    return StoredTable(spark, data_dir, "predict_messages").replace(messages, text=F.col("message"))


def predict_mode_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = predict_rating_batch(spark, data_dir, pr.COMPAT).select(
        "request_id", F.col("predicted_rating").alias("original_rating"), F.col("n_similar").alias("original_n")
    )
    b = predict_rating_batch(spark, data_dir, pr.CORRECTED).select(
        "request_id", F.col("predicted_rating").alias("corrected_rating"), F.col("n_similar").alias("corrected_n")
    )
    same = F.when(
        F.col("corrected_rating").isNotNull(),
        (F.col("original_rating") == F.col("corrected_rating")) & (F.col("original_n") == F.col("corrected_n")),
    )
    return a.join(b, "request_id").select(
        "request_id", "original_rating", "original_n", "corrected_rating", "corrected_n", same.alias("same")
    )


def predict_narrowing_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.narrowing_tiers(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), pr.COMPAT, _titles(spark, data_dir, pr.COMPAT))


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.similar_movies(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), pr.COMPAT, _titles(spark, data_dir, pr.COMPAT))


def similar_movies_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's prediction message beside the movies it averages over, with the rating that counts
    for each; a request without similar movies has its message alone."""
    counted = F.col("avg_rating").cast("int").alias("counted_rating")
    similar = similar_movies_job(spark, data_dir).select("request_id", "title", "year_raw", "genres", "avg_rating", counted)
    messages = predict_rating_display_job(spark, data_dir)
    # the answers tell who has no similar movie, so the many movies need not be brought together by request
    alone = StoredTable(spark, data_dir, f"predict_answers_{pr.COMPAT}").rows().where("n_similar = 0")
    return messages.join(similar, "request_id").unionByName(messages.join(alone, "request_id", "left_semi"), allowMissingColumns=True)


def similar_movies_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.similar_movies(
        _catalog(spark, data_dir, pr.CORRECTED),
        predict_requests(spark, data_dir),
        pr.CORRECTED,
        _titles(spark, data_dir, pr.CORRECTED),
    )


def chosen_subsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.chosen_subsets(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), pr.COMPAT, _titles(spark, data_dir, pr.COMPAT))


def chosen_subsets_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.chosen_subsets(
        _catalog(spark, data_dir, pr.CORRECTED),
        predict_requests(spark, data_dir),
        pr.CORRECTED,
        _titles(spark, data_dir, pr.CORRECTED),
    )


def title_word_subsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.title_word_subsets(predict_requests(spark, data_dir))


def subset_support_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.subset_support(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), "words", _titles(spark, data_dir, pr.COMPAT))


def subset_support_chars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.subset_support(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), "chars", _titles(spark, data_dir, pr.COMPAT))


def match_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.match_words(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), _titles(spark, data_dir, pr.COMPAT))


def match_chars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.match_chars(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), _titles(spark, data_dir, pr.COMPAT))


def match_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.match_genres(_catalog(spark, data_dir, pr.COMPAT), predict_requests(spark, data_dir), _titles(spark, data_dir, pr.COMPAT))


def predict_popularity_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each proposed movie will be rated, beside the catalog's mean."""
    answers = pr.popularity_batch(
        _catalog(spark, data_dir, pr.COMPAT), rating_totals_job(spark, data_dir), predict_requests(spark, data_dir), _titles(spark, data_dir, pr.COMPAT)
    )
    return StoredTable(spark, data_dir, "popularity_answers").replace(answers)


def _backtest(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    """Both readings of the subset choice are tested on the same catalog."""
    results = pr.backtest(_catalog(spark, data_dir, pr.COMPAT), mode, _titles(spark, data_dir, pr.COMPAT))
    return StoredTable(spark, data_dir, f"backtest_{mode}").replace(results)


def predictor_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest(spark, data_dir, pr.COMPAT)


def predictor_backtest_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest(spark, data_dir, pr.CORRECTED)


def predictor_backtest_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.backtest_summary(predictor_backtest_job(spark, data_dir))
