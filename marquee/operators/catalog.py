"""Building the movie catalog: one row per rated, uniquely listed movie with its mean.

The plan aggregates before it joins. Ratings are summed and counted per movie
id (partial aggregation on the map side absorbs the very popular movies), movie
lines are counted per id, and the two per-id tables are joined on ``movie_id``.
Both sides of the join are hash-partitioned on the same key by their
aggregations, so the join adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.lines import MOVIE_COLUMNS, parse_movie_lines, parse_rating_lines

CATALOG_COLUMNS = MOVIE_COLUMNS + ["avg_rating"]
TUPLE_COLUMNS = ["title", "year_raw", "genres", "avg_rating"]


def rating_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_sum, rating_count`` over all well-formed rating rows."""
    return ratings.groupBy("movie_id").agg(
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )


def rating_means(totals: DataFrame) -> DataFrame:
    """``movie_id, avg_rating``: unrounded, unweighted, no minimum count."""
    return totals.select("movie_id", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))


def listing_counts(movies: DataFrame) -> DataFrame:
    """Per movie id: ``n_lines`` and, when there is exactly one line, its fields."""
    fields = F.struct(*[F.col(c) for c in MOVIE_COLUMNS[1:]])
    return movies.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.any_value(fields).alias("line")
    )


def listed_once(movies: DataFrame) -> DataFrame:
    """Movies whose id occurs on exactly one well-formed line."""
    return listing_counts(movies).where(F.col("n_lines") == 1).select("movie_id", "line.*")


def repeated_movie_ids(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ids on two or more well-formed movie lines, with ``n_lines`` and ``is_rated``."""
    repeated = listing_counts(movies).where(F.col("n_lines") >= 2).select("movie_id", "n_lines")
    rated = ratings.select("movie_id").distinct().withColumn("is_rated", F.lit(True))
    return repeated.join(rated, "movie_id", "left").select(
        "movie_id", "n_lines", F.coalesce(F.col("is_rated"), F.lit(False)).alias("is_rated")
    )


def orphan_rating_ids(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ids that no well-formed movie line lists, with their ``rating_count``."""
    listed = movies.select("movie_id")
    return totals.join(listed, "movie_id", "left_anti").select("movie_id", "rating_count")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies listed once that have no well-formed rating."""
    return listed_once(movies).join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")


def build_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie listed once with at least one rating, with ``avg_rating``."""
    means = rating_means(rating_totals(ratings))
    return listed_once(movies).join(means, "movie_id", "inner").select(*CATALOG_COLUMNS)


def lines_until(lines: DataFrame, cutoff) -> DataFrame:
    """The lines that had arrived at ``cutoff`` (inclusive)."""
    return lines.where(F.col("arrived_at") <= F.lit(cutoff).cast("timestamp"))


def catalog_changes(movies: DataFrame, ratings: DataFrame, c1, c2) -> DataFrame:
    """Movies added, removed or changed between the catalogs at cutoffs ``c1 < c2``.

    ``movies`` and ``ratings`` are parsed rows that keep ``arrived_at``. Both
    catalogs come from one aggregation per table with conditional aggregates,
    instead of two separate builds.
    """
    t1 = F.lit(c1).cast("timestamp")
    t2 = F.lit(c2).cast("timestamp")
    early = F.col("arrived_at") <= t1
    fields = F.struct(*[F.col(c) for c in MOVIE_COLUMNS[1:]])
    listing = (
        movies.where(F.col("arrived_at") <= t2)
        .groupBy("movie_id")
        .agg(
            F.count_if(early).alias("n1"),
            F.count(F.lit(1)).alias("n2"),
            F.any_value(F.when(early, fields), ignoreNulls=True).alias("line1"),
            F.any_value(fields).alias("line2"),
        )
    )
    totals = (
        ratings.where(F.col("arrived_at") <= t2)
        .groupBy("movie_id")
        .agg(
            F.sum(F.when(early, F.col("rating").cast("bigint"))).alias("sum1"),
            F.count_if(early).alias("cnt1"),
            F.sum(F.col("rating").cast("bigint")).alias("sum2"),
            F.count(F.lit(1)).alias("cnt2"),
        )
    )
    both = listing.join(totals, "movie_id", "inner")
    in1 = (F.col("n1") == 1) & (F.col("cnt1") > 0)
    in2 = (F.col("n2") == 1) & (F.col("cnt2") > 0)
    avg1 = F.when(in1, F.col("sum1") / F.col("cnt1"))
    avg2 = F.when(in2, F.col("sum2") / F.col("cnt2"))
    row1 = F.struct(F.col("line1"), avg1)
    row2 = F.struct(F.col("line2"), avg2)
    change = (
        F.when(~in1 & in2, F.lit("added"))
        .when(in1 & ~in2, F.lit("removed"))
        .when(in1 & in2 & ~row1.eqNullSafe(row2), F.lit("updated"))
    )
    return both.select(
        "movie_id", change.alias("change"), avg1.alias("old_avg_rating"), avg2.alias("new_avg_rating")
    ).where(F.col("change").isNotNull())


INGEST_METRICS = [
    "movie_lines_read",
    "movie_lines_malformed",
    "rating_lines_read",
    "rating_lines_malformed",
    "repeated_ids",
    "orphan_ids",
    "orphan_rating_lines",
    "unrated_movies",
    "catalog_movies",
    "catalog_rating_lines",
]


def ingest_counts(movie_lines: DataFrame, rating_lines: DataFrame, movie_quarantine: DataFrame, rating_quarantine: DataFrame) -> DataFrame:
    """One row of data-quality counts for a catalog build.

    Each table is summed per movie id first and the two sums meet in one full
    outer join, from which all counts per id come. The small one-row results
    are then added up column by column.
    """
    listed = parse_movie_lines(movie_lines).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"))
    rated = parse_rating_lines(rating_lines).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    once, orphan = F.col("n_lines") == 1, F.col("n_lines").isNull()
    per_id = listed.join(rated, "movie_id", "full_outer").agg(
        F.count_if(F.col("n_lines") >= 2).alias("repeated_ids"),
        F.count_if(orphan).alias("orphan_ids"),
        F.sum(F.when(orphan, F.col("n_ratings"))).alias("orphan_rating_lines"),
        F.count_if(once & F.col("n_ratings").isNull()).alias("unrated_movies"),
        F.count_if(once & F.col("n_ratings").isNotNull()).alias("catalog_movies"),
        F.sum(F.when(once, F.col("n_ratings"))).alias("catalog_rating_lines"),
    )
    counted = {
        "movie_lines_read": movie_lines,
        "rating_lines_read": rating_lines,
        "movie_lines_malformed": movie_quarantine,
        "rating_lines_malformed": rating_quarantine,
    }
    row = per_id
    for name, table in counted.items():
        row = row.unionByName(table.agg(F.count(F.lit(1)).alias(name)), allowMissingColumns=True)
    return row.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in INGEST_METRICS])


def repeated_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Exact line texts delivered two or more times, with copy count and arrival span."""
    return (
        rating_lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("n_copies") >= 2)
    )


def year_parse_differences(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Movies whose title or year text differs between two catalog readings."""
    a = original.select(
        "movie_id", F.col("title").alias("original_title"), F.col("year_raw").alias("original_year_raw")
    ).withColumn("_a", F.lit(True))
    b = corrected.select(
        "movie_id", F.col("title").alias("corrected_title"), F.col("year_raw").alias("corrected_year_raw")
    ).withColumn("_b", F.lit(True))
    j = a.join(b, "movie_id", "full_outer")
    same = (
        F.col("_a").isNotNull()
        & F.col("_b").isNotNull()
        & F.col("original_title").eqNullSafe(F.col("corrected_title"))
        & F.col("original_year_raw").eqNullSafe(F.col("corrected_year_raw"))
    )
    return j.where(~same).select(
        "movie_id", "original_title", "original_year_raw", "corrected_title", "corrected_year_raw"
    )
