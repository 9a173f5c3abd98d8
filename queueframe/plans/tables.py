"""Loading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.functions.envelope import with_bare_queue
from queueframe.session import scratch_dir
from queueframe.sources.store import QueueStore


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """``queue_messages`` with queue names made bare."""
    return with_bare_queue(table(spark, folder, "queue_messages"))


def acks(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "queue_acks")


def store(spark: SparkSession, folder: str, job: str) -> QueueStore:
    """A fresh queue store for one run of ``job``, layered over the folder's message and
    ack tables (which are read in place, never modified)."""
    return QueueStore(spark, scratch_dir(spark, job), base_messages=f"{folder.rstrip('/')}/queue_messages.parquet",
                      base_acks=f"{folder.rstrip('/')}/queue_acks.parquet")
