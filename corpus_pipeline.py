"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept: bad texts go, one
document of each group of near copies stays, personal data is replaced, sources
are interleaved, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jobs, mixing, near_duplicates, packing, personal_data, quality
from marquee.sources.tables import new_workspace, replace_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return personal_data.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.order_by_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's result is written and read again."""
    docs = jobs.read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, data_dir), new_workspace(spark, name))
    return docs
