"""Catalog jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``movie_lines``, ``rating_lines``
and the request tables). The catalog build stores its outputs — the catalog and
the two quarantine tables — in place of the ones before, and later jobs read the
stored catalog instead of parsing the lines again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators.containment import GramIndex
from marquee.sources import lines as ln
from marquee.sources import tables as tb
from marquee.sources.stored import StoredTable

# Fixed cutoffs for the audit jobs that compare the catalog at two moments.
AUDIT_CUTOFF_EARLY = "2025-01-01 00:00:00"
AUDIT_CUTOFF_LATE = "2026-01-01 00:00:00"

#: Raised when the rules for building a catalog change, so that stored ones are built again.
CATALOG_FORMAT = 2


@dataclass(frozen=True)
class CatalogBuild:
    """Where one catalog build stored its tables."""

    folder: str

    @property
    def catalog(self) -> str:
        return f"{self.folder}/catalog"

    @property
    def movie_quarantine(self) -> str:
        return f"{self.folder}/quarantine_movie_lines"

    @property
    def rating_quarantine(self) -> str:
        return f"{self.folder}/quarantine_rating_lines"


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.read_lines(spark, tb.table_path(data_dir, "movie_lines"))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.read_lines(spark, tb.table_path(data_dir, "rating_lines"))


def _line_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the line files as they are now; the files are listed, not read."""
    paths = [tb.table_path(data_dir, "movie_lines"), tb.table_path(data_dir, "rating_lines")]
    file = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    files = spark.read.format("binaryFile").load(paths).agg(F.sum(file)).first()[0]
    return f"{CATALOG_FORMAT}:{files}"


def build_catalog_tables(spark: SparkSession, data_dir: str, mode: str = ln.COMPAT, refresh: bool = False) -> CatalogBuild:
    """Parse both line tables, quarantine malformed lines, build the catalog and
    store all three in place of the ones before; return their locations.

    While the line files are unchanged the stored catalog is used again, also by
    later sessions; ``refresh=True`` always builds.
    """
    stored = StoredTable(spark, data_dir, f"catalog_{mode}")
    state = _line_state(spark, data_dir)
    folder = None if refresh else stored.current(made_from=state)
    build = CatalogBuild(folder or stored.new_version())
    if folder is None:
        mlines = movie_lines(spark, data_dir)
        rlines = rating_lines(spark, data_dir)
        ln.quarantine_movie_lines(mlines, mode).write.parquet(build.movie_quarantine)
        ln.quarantine_rating_lines(rlines).write.parquet(build.rating_quarantine)
        cat.build_catalog(ln.parse_movie_lines(mlines, mode), ln.parse_rating_lines(rlines)).write.parquet(build.catalog)
        stored.switch_to(build.folder, made_from=state)
    return build


def catalog_table(spark: SparkSession, data_dir: str, mode: str = ln.COMPAT) -> DataFrame:
    """The written catalog of a data folder, built first when needed."""
    return spark.read.parquet(build_catalog_tables(spark, data_dir, mode).catalog)


def title_index(spark: SparkSession, data_dir: str, mode: str = ln.COMPAT) -> GramIndex:
    """The gram index of the catalog titles, built and stored once per catalog,
    then read back by every matching job."""
    build = build_catalog_tables(spark, data_dir, mode)
    stored = StoredTable(spark, data_dir, f"title_index_{mode}")
    folder = stored.current(made_from=build.folder)
    if folder is None:
        folder = stored.new_version()
        GramIndex(spark.read.parquet(build.catalog), "movie_id", "title").store(folder)
        stored.switch_to(folder, made_from=build.folder)
    return GramIndex.load(spark, folder)


# ---------------------------------------------------------------- query jobs


def build_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog under the original year reading, built anew, written and read back."""
    return spark.read.parquet(build_catalog_tables(spark, data_dir, ln.COMPAT, refresh=True).catalog)


def build_catalog_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog under the corrected year reading, built anew and written as its own table."""
    return spark.read.parquet(build_catalog_tables(spark, data_dir, ln.CORRECTED, refresh=True).catalog)


def parse_movie_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.parse_movie_lines(movie_lines(spark, data_dir), ln.COMPAT)


def parse_movie_lines_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.parse_movie_lines(movie_lines(spark, data_dir), ln.CORRECTED)


def parse_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.parse_rating_lines(rating_lines(spark, data_dir))


def quarantine_movie_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(build_catalog_tables(spark, data_dir).movie_quarantine)


def quarantine_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(build_catalog_tables(spark, data_dir).rating_quarantine)


def rating_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.rating_totals(ln.parse_rating_lines(rating_lines(spark, data_dir)))


def rating_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.rating_means(rating_totals_job(spark, data_dir))


def repeated_movie_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.repeated_movie_ids(
        ln.parse_movie_lines(movie_lines(spark, data_dir)), ln.parse_rating_lines(rating_lines(spark, data_dir))
    )


def orphan_rating_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.orphan_rating_ids(rating_totals_job(spark, data_dir), ln.parse_movie_lines(movie_lines(spark, data_dir)))


def unrated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.unrated_movies(
        ln.parse_movie_lines(movie_lines(spark, data_dir)), ln.parse_rating_lines(rating_lines(spark, data_dir))
    )


def repeated_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.repeated_rating_lines(rating_lines(spark, data_dir))


def ingest_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    build = build_catalog_tables(spark, data_dir)
    return cat.ingest_counts(
        movie_lines(spark, data_dir),
        rating_lines(spark, data_dir),
        spark.read.parquet(build.movie_quarantine),
        spark.read.parquet(build.rating_quarantine),
    )


def catalog_as_of(spark: SparkSession, data_dir: str, cutoff, mode: str = ln.COMPAT) -> DataFrame:
    """The catalog built only from lines that had arrived at ``cutoff``."""
    mlines = cat.lines_until(movie_lines(spark, data_dir), cutoff)
    rlines = cat.lines_until(rating_lines(spark, data_dir), cutoff)
    return cat.build_catalog(ln.parse_movie_lines(mlines, mode), ln.parse_rating_lines(rlines))


def catalog_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_as_of(spark, data_dir, AUDIT_CUTOFF_LATE)


def catalog_changes(spark: SparkSession, data_dir: str, c1, c2) -> DataFrame:
    """Changes between the catalogs at two cutoffs, written as a table."""
    movies = ln.parse_movie_lines(movie_lines(spark, data_dir), keep=["arrived_at"])
    ratings = ln.parse_rating_lines(rating_lines(spark, data_dir), keep=["arrived_at"])
    changes = cat.catalog_changes(movies, ratings, c1, c2)
    return StoredTable(spark, data_dir, "catalog_changes").replace(changes)


def catalog_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_changes(spark, data_dir, AUDIT_CUTOFF_EARLY, AUDIT_CUTOFF_LATE)


def year_parse_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.year_parse_differences(
        catalog_table(spark, data_dir, ln.COMPAT), catalog_table(spark, data_dir, ln.CORRECTED)
    )
