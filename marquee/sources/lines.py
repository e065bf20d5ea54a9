"""Reading and parsing the raw movie and rating lines.

A movie line is ``movie_id::Title (year)::Genre|Genre`` and a rating line is
``user_id::movie_id::rating::rated_at``. Both are read as plain text: quotes,
colons and carriage returns inside a field are ordinary characters.

Each parser comes with a classifier that attaches a rejection ``reason`` to
every line (null for a well-formed one), so one expression decides both what
the catalog keeps and what goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import text as tx

LINE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType(), True), T.StructField("arrived_at", T.TimestampType(), True)]
)

MOVIE_COLUMNS = ["movie_id", "title", "year_raw", "year", "genres"]
RATING_COLUMNS = ["movie_id", "rating"]

# Two fields without colons and a rating of a few digits: a well-formed line, though not every one looks like this.
PLAIN_RATING_LINE = r"^[^:]*::[^:]*::[0-9]{1,9}(?:::|\z)"

COMPAT = "compat"
CORRECTED = "corrected"


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a line table as ``value STRING, arrived_at TIMESTAMP``.

    ``fmt="parquet"`` reads a table of delivered lines; ``fmt="text"`` reads a
    headerless text export (one line per row, no arrival time).
    """
    if fmt == "text":
        return spark.read.text(path).select("value", F.lit(None).cast("timestamp").alias("arrived_at"))
    return spark.read.schema(LINE_SCHEMA).parquet(path).select("value", "arrived_at")


def _check_mode(mode: str) -> None:
    if mode not in (COMPAT, CORRECTED):
        raise ValueError(f"mode must be {COMPAT!r} or {CORRECTED!r}, not {mode!r}")


def movie_line_reason(value: Column, mode: str = COMPAT) -> Column:
    """Why a movie line is malformed: ``too_few_fields``, ``no_year`` or null."""
    _check_mode(mode)
    raw_title = tx.field(value, 1)
    if mode == COMPAT:
        year_ok = raw_title.contains("(")
    else:
        year_ok = raw_title.rlike(tx.CORRECTED_TITLE)
    return F.when(tx.field_count(value) < 3, F.lit("too_few_fields")).when(~year_ok, F.lit("no_year"))


def movie_fields(value: Column, mode: str = COMPAT) -> list[Column]:
    """The parsed movie columns of a (well-formed) movie line."""
    _check_mode(mode)
    raw_title = tx.field(value, 1)
    if mode == COMPAT:
        title = F.lower(tx.title_before_year(raw_title))
        year_raw = tx.year_text(raw_title)
        year = tx.plain_int(year_raw)
    else:
        title = F.lower(F.regexp_extract(raw_title, tx.CORRECTED_TITLE, 1))
        year_raw = F.regexp_extract(raw_title, tx.CORRECTED_TITLE, 2)
        year = year_raw.cast("int")
    return [
        tx.field(value, 0).alias("movie_id"),
        title.alias("title"),
        year_raw.alias("year_raw"),
        year.alias("year"),
        F.lower(tx.field(value, 2)).alias("genres"),
    ]


def rating_line_reason(value: Column) -> Column:
    """Why a rating line is malformed: ``too_few_fields``, ``bad_rating`` or null.

    Nearly all lines have a plain form that one look tells to be well-formed; only the others are taken apart.
    """
    return (
        F.when(value.rlike(PLAIN_RATING_LINE), F.lit(None))
        .when(tx.field_count(value) < 3, F.lit("too_few_fields"))
        .when(tx.padded_int(tx.field(value, 2)).isNull(), F.lit("bad_rating"))
    )


def rating_fields(value: Column) -> list[Column]:
    """The parsed rating columns of a (well-formed) rating line."""
    return [tx.field(value, 1).alias("movie_id"), tx.padded_int(tx.field(value, 2)).alias("rating")]


def parse_movie_lines(lines: DataFrame, mode: str = COMPAT, keep: list[str] | None = None) -> DataFrame:
    """Every well-formed movie line as ``movie_id, title, year_raw, year, genres``.

    Repeated lines and repeated ids are kept. ``keep`` names extra input columns
    (such as ``arrived_at``) to carry along.
    """
    extra = [F.col(c) for c in (keep or [])]
    return lines.where(movie_line_reason(F.col("value"), mode).isNull()).select(
        *movie_fields(F.col("value"), mode), *extra
    )


def parse_rating_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every well-formed rating line as ``movie_id, rating``; user and time are not read."""
    extra = [F.col(c) for c in (keep or [])]
    return lines.where(rating_line_reason(F.col("value")).isNull()).select(*rating_fields(F.col("value")), *extra)


def quarantine_movie_lines(lines: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Malformed movie lines with ``value, arrived_at, reason``."""
    return (
        lines.select("value", "arrived_at", movie_line_reason(F.col("value"), mode).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Malformed rating lines with ``value, arrived_at, reason``."""
    return (
        lines.select("value", "arrived_at", rating_line_reason(F.col("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
