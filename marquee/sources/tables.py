"""Table locations, request readers and sinks.

Every table a job writes lives in a *workspace*: a folder under the shared
folder the cluster names in ``spark.checkpoint.dir``. A workspace is created
fresh by the job that uses it, so replacing a table (``mode("overwrite")``)
only ever touches folders this library made in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SHARED_KEY = "spark.checkpoint.dir"
_LOCAL_KEY = "marquee.local.checkpoint.dir"

SEARCH_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("query", T.StringType(), True),
        T.StructField("asked_at", T.TimestampType(), False),
    ]
)
RECOMMEND_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("year", T.StringType(), True),
        T.StructField("rating", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("sentence", T.StringType(), True),
        T.StructField("k", T.IntegerType(), True),
        T.StructField("asked_at", T.TimestampType(), False),
    ]
)
PREDICT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
        T.StructField("asked_at", T.TimestampType(), False),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session's ``spark.checkpoint.dir``. Only when the session has
    none (a local run, such as a test) is a fresh local folder made and set as
    the checkpoint folder for the rest of the session.
    """
    configured = spark.sparkContext.getConf().get(_SHARED_KEY, None) or spark.conf.get(_SHARED_KEY, None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"set {_SHARED_KEY} to a folder that all executors share")
    local = spark.conf.get(_LOCAL_KEY, None)
    if not local:
        local = tempfile.mkdtemp(prefix="marquee-")
        spark.conf.set(_LOCAL_KEY, local)
        spark.sparkContext.setCheckpointDir(os.path.join(local, "rdd"))
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared folder, for an intermediate result that later steps read more than
    once; a lost executor then costs a re-read, not a recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table ``name`` in a data folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_if_there(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows while nothing has been written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEARCH_REQUEST_SCHEMA).parquet(path)


def read_recommend_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECOMMEND_REQUEST_SCHEMA).parquet(path)


def read_predict_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICT_REQUEST_SCHEMA).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing what is there, and
    return the table read back, so later steps start from the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text(records: DataFrame, column: str, path: str) -> None:
    """Write one text column to a text folder, one record per row."""
    records.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
