"""Maintaining the catalog while movie and rating lines arrive as streams.

Both line tables are read with Structured Streaming (file sources with their
declared schema). Each micro-batch — movie and rating lines together — is
merged into a ``CatalogStore`` under the batch's id, so the catalog table is
updated, removals included, as lines arrive. The stream's checkpoint records
which input has been read; the store's ledger records which batches have been
merged, so a batch delivered again after a restart is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import lines as ln
from marquee.streaming.incremental import CatalogStore


def line_stream(
    spark: SparkSession, folder: str, kind: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A stream of raw lines from the Parquet files of ``folder`` (those matching
    ``glob`` when given), tagged with ``kind``."""
    reader = spark.readStream.schema(ln.LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select("value", "arrived_at", F.lit(kind).alias("kind"))


def run_catalog_stream(
    spark: SparkSession,
    movie_source: tuple[str, str | None],
    rating_source: tuple[str, str | None],
    store_root: str,
    checkpoint: str,
    mode: str = ln.COMPAT,
    max_files: int | None = None,
    available_now: bool = True,
) -> CatalogStore:
    """Run (or resume) the catalog stream until the inputs are consumed.

    Each source is ``(folder, glob)``. ``checkpoint`` is the stream's checkpoint
    folder; rerunning with the same folder resumes where the last run stopped.
    """
    store = CatalogStore(spark, store_root, mode)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        movies = batch.where(F.col("kind") == "movie").select("value", "arrived_at")
        ratings = batch.where(F.col("kind") == "rating").select("value", "arrived_at")
        store.apply(movies, ratings, unit=batch_id)
        batch.unpersist()

    lines = line_stream(spark, movie_source[0], "movie", movie_source[1], max_files).unionByName(
        line_stream(spark, rating_source[0], "rating", rating_source[1], max_files)
    )
    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return store
