"""A catalog kept current by merging newly arrived lines into stored state.

``CatalogStore`` keeps, under one folder, versions of the per-id merge state
and of the catalog, listed in a commit ledger. Merging a batch of lines reads
only the new lines and the previous version: it folds their state into the
stored state, then rewrites the catalog by keeping the rows of untouched ids
and recomputing the rows of the ids the batch touched (upserting changed
movies, deleting vanished ones). Each version records the arrival cutoff or
stream batch it covers, so a window merged twice is merged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.catalog import CATALOG_COLUMNS
from marquee.sources import lines as ln
from marquee.streaming.ledger import Ledger
from marquee.streaming.state import STATE_COLUMNS, catalog_from_state, delta_state, merge_state

_LINE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("year_raw", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("line", _LINE),
        T.StructField("rating_sum", T.LongType()),
        T.StructField("rating_count", T.LongType()),
    ]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year_raw", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)


class CatalogStore:
    """Versioned merge state and catalog under ``root``."""

    def __init__(self, spark: SparkSession, root: str, mode: str = ln.COMPAT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mode = mode
        self.ledger = Ledger(spark, self.root)

    def _latest(self):
        return self.ledger.last()

    def state(self) -> DataFrame:
        last = self._latest()
        if last is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(f"{last['path']}/state")

    def catalog(self) -> DataFrame:
        last = self._latest()
        if last is None:
            return self.spark.createDataFrame([], CATALOG_SCHEMA)
        return self.spark.read.parquet(f"{last['path']}/catalog")

    def last_cutoff(self):
        last = self._latest()
        return None if last is None else last["cutoff"]

    def apply(self, movie_lines: DataFrame, rating_lines: DataFrame, unit: int | None = None, cutoff=None) -> bool:
        """Merge raw lines as one unit; quarantined lines are stored beside it.

        Returns False when the unit was already merged.
        """
        last = self._latest()
        if unit is None:
            unit = 0 if last is None else int(last["unit"]) + 1
        elif self.ledger.has(unit):
            return False
        folder = self.ledger.new_folder(unit)
        ln.quarantine_movie_lines(movie_lines, self.mode).write.parquet(f"{folder}/quarantine_movie_lines")
        ln.quarantine_rating_lines(rating_lines).write.parquet(f"{folder}/quarantine_rating_lines")
        delta = delta_state(ln.parse_movie_lines(movie_lines, self.mode), ln.parse_rating_lines(rating_lines))
        delta.write.parquet(f"{folder}/delta")
        delta = self.spark.read.parquet(f"{folder}/delta")
        merged = merge_state(self.state(), delta).select(*STATE_COLUMNS)
        merged.write.parquet(f"{folder}/state")
        state = self.spark.read.parquet(f"{folder}/state")
        touched = delta.select("movie_id")
        kept = self.catalog().join(touched, "movie_id", "left_anti")
        upserts = catalog_from_state(state.join(touched, "movie_id", "left_semi"))
        kept.unionByName(upserts).select(*CATALOG_COLUMNS).write.parquet(f"{folder}/catalog")
        self.ledger.commit(unit, folder, cutoff)
        return True

    def merge_window(self, movie_lines: DataFrame, rating_lines: DataFrame, start, end) -> bool:
        """Merge the lines with ``start < arrived_at <= end`` (``start`` None: from the
        beginning). Lines up to the last merged cutoff are never merged twice, and a window that would leave a gap after it is an error."""
        done = self.last_cutoff()
        lo = None if start is None else _ts(self.spark, start)
        if done is not None and lo is not None and lo > done:
            raise ValueError(f"lines between {done} and {lo} have not been merged yet")
        if done is not None:
            lo = done if lo is None else max(lo, done)
        hi = _ts(self.spark, end)
        if lo is not None and lo >= hi:
            return False

        def window(df: DataFrame) -> DataFrame:
            cond = F.col("arrived_at") <= F.lit(hi)
            if lo is not None:
                cond = cond & (F.col("arrived_at") > F.lit(lo))
            return df.where(cond)

        return self.apply(window(movie_lines), window(rating_lines), cutoff=hi)


def _ts(spark: SparkSession, value):
    """A cutoff as a Python datetime (text is read as a timestamp in the session zone)."""
    if isinstance(value, str):
        return spark.sql(f"SELECT TIMESTAMP '{value}' AS t").first()["t"]
    return value
