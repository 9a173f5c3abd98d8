"""Queues as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.sources.store import QueueStore


def queue_sql_view(spark: SparkSession, name: str, source: QueueStore | dict[str, str] | DataFrame,
                   pending_only: bool = True) -> DataFrame:
    """Register ``source`` as temporary view ``name`` and return it.

    ``source`` is a queue store (its pending messages, or all messages with
    ``pending_only=False``), a DataFrame, or broker options for ``format("mq")``; the
    latter is the same as ``CREATE TEMPORARY VIEW name USING mq OPTIONS (...)``.  A view
    over files keeps the listing it was created with: create it again to see messages
    written since.
    """
    if isinstance(source, QueueStore):
        df = source.pending() if pending_only else source.messages()
    elif isinstance(source, dict):
        from queueframe.sources.broker import register
        register(spark)
        df = spark.read.format("mq").options(**source).load()
    else:
        df = source
    df.createOrReplaceTempView(name)
    return spark.table(name)
