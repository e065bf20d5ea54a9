"""Per-movie merge state: what the catalog needs to know about a movie id.

The catalog is a function of four numbers per id — how many well-formed movie
lines list it, the fields of its line while there is exactly one, and the sum
and count of its ratings — and all four combine by addition. So new lines can
be folded into a stored state without re-reading old lines, in any order and
in any batches, and the catalog is derived from the state at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.catalog import CATALOG_COLUMNS
from marquee.sources.lines import MOVIE_COLUMNS

STATE_COLUMNS = ["movie_id", "n_lines", "line", "rating_sum", "rating_count"]


def _line_struct():
    return F.struct(*[F.col(c) for c in MOVIE_COLUMNS[1:]])


def delta_state(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The state of a batch of parsed movie and rating rows alone."""
    m = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"), F.any_value(_line_struct()).alias("line"))
    r = ratings.groupBy("movie_id").agg(
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )
    j = m.join(r, "movie_id", "full_outer")
    return j.select(
        "movie_id",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("n_lines") == 1, F.col("line")).alias("line"),
        F.coalesce(F.col("rating_sum"), F.lit(0)).cast("bigint").alias("rating_sum"),
        F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
    )


def merge_state(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold a batch's state into a stored state (a full outer join on the id)."""
    o = old.select(*[F.col(c).alias(f"o_{c}") if c != "movie_id" else F.col(c) for c in STATE_COLUMNS])
    d = delta.select(*[F.col(c).alias(f"d_{c}") if c != "movie_id" else F.col(c) for c in STATE_COLUMNS])
    j = o.join(d, "movie_id", "full_outer")
    on = F.coalesce(F.col("o_n_lines"), F.lit(0))
    dn = F.coalesce(F.col("d_n_lines"), F.lit(0))
    n = on + dn
    line = F.when(n == 1, F.when(on == 1, F.col("o_line")).otherwise(F.col("d_line")))
    return j.select(
        "movie_id",
        n.cast("bigint").alias("n_lines"),
        line.alias("line"),
        (F.coalesce(F.col("o_rating_sum"), F.lit(0)) + F.coalesce(F.col("d_rating_sum"), F.lit(0))).alias("rating_sum"),
        (F.coalesce(F.col("o_rating_count"), F.lit(0)) + F.coalesce(F.col("d_rating_count"), F.lit(0))).alias(
            "rating_count"
        ),
    )


def catalog_from_state(state: DataFrame) -> DataFrame:
    """The catalog rows a state implies: one line and at least one rating."""
    return state.where((F.col("n_lines") == 1) & (F.col("rating_count") > 0)).select(
        "movie_id", "line.*", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating")
    ).select(*CATALOG_COLUMNS)
