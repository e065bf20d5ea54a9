"""Jobs on the corpus tables of a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.fingerprints import fingerprint_documents
from marquee.llm.language_model import text_probabilities
from marquee.llm.licenses import scan_licenses
from marquee.llm.mixing import tempered_mix
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack_documents
from marquee.llm.personal_data import personal_data_report
from marquee.llm.quality import quality_verdicts
from marquee.llm.repeated_passages import remove_repeated_passages
from marquee.llm.toxicity import toxicity_scores
from marquee.llm.web_archives import archived_pages
from marquee.sources.tables import new_workspace, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_verdicts(read_documents(spark, data_dir))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_documents(spark, data_dir))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data_report(read_documents(spark, data_dir))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tempered_mix(read_documents(spark, data_dir))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(read_documents(spark, data_dir))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity_scores(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))


def web_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_pages(spark.read.parquet(table_path(data_dir, "pages")), new_workspace(spark, "archives"))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_documents(read_documents(spark, data_dir))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(read_documents(spark, data_dir))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_passages(read_documents(spark, data_dir)).drop("kept")


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_probabilities(read_documents(spark, data_dir))
