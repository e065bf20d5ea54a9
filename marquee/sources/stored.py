"""Stored tables with one fixed place, whose rows every run replaces.

A run writes its rows to a new version folder and then adds that folder to the
table's list of versions. The newest version listed is the table, so a run that
fails changes nothing and readers of the version before keep their rows. Older
version folders are never read again by ``rows`` and may be deleted by hand.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_if_there, shared_dir, write_text

VERSION_SCHEMA = "stored_at LONG, folder STRING, made_from STRING"


class StoredTable:
    """The table ``name`` made from a data folder, under the shared folder of the cluster."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        place = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        self.spark = spark
        self.root = f"{shared_dir(spark)}/marquee/stored/{place}/{name}"

    def new_version(self) -> str:
        """An unused folder for the next version; readers see it after ``switch_to``."""
        return f"{self.root}/{uuid.uuid4().hex[:12]}"

    def switch_to(self, folder: str, made_from: str = "") -> None:
        """Make a written version the current one. ``made_from`` names the state of its inputs."""
        line = self.spark.range(1).select(
            F.lit(time.time_ns()).cast("long").alias("stored_at"), F.lit(folder).alias("folder"), F.lit(made_from).alias("made_from")
        )
        line.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")

    def current(self, made_from: str | None = None) -> str | None:
        """The current version's folder; None if there is none or, where ``made_from`` is given,
        if it was made from another state."""
        versions = read_if_there(self.spark, f"{self.root}/_versions", VERSION_SCHEMA)
        newest = versions.agg(F.max(F.struct("stored_at", "folder", "made_from")).alias("v")).first()["v"]
        if newest is None or made_from not in (None, newest["made_from"]):
            return None
        return newest["folder"]

    def replace(self, rows: DataFrame, text: Column | None = None) -> DataFrame:
        """Replace the table's rows and return them read back; ``text`` is also written as a text
        folder, one record per row."""
        folder = self.new_version()
        # answers repeat a movie's texts for every request, which this codec stores in a small part of the default's space
        rows.write.option("compression", "zstd").parquet(f"{folder}/rows")
        stored = self.spark.read.parquet(f"{folder}/rows")
        if text is not None:
            write_text(stored.select(text.alias("text")), "text", f"{folder}/text")
        self.switch_to(folder)
        return stored

    def rows(self) -> DataFrame:
        """The current rows, also those that another session stored."""
        folder = self.current()
        if folder is None:
            raise LookupError(f"nothing has been stored at {self.root}")
        return self.spark.read.parquet(f"{folder}/rows")
