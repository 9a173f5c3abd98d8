"""Consume a queue so that every message takes effect exactly once.

What a handler makes of the messages and the receipt that acknowledges them lie in one folder of
the receipt log, which one rename makes visible: both are there or neither is.  Folders whose
names begin with ``_`` are not read as receipts::

    <gen>/acks/receipt_id=once-<consumer>-<id>/queue=<queue>/   the acknowledged ids
                                              /_taken/          the messages handed to the handler
                                              /_output/         what the handler returned

Messages without an id cannot be acknowledged.  They are remembered by their content instead: of
equal rows on a queue, as many are left out as earlier runs have taken.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.functions.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from queueframe.operators.delivery import one_per_key
from queueframe.sources import fs
from queueframe.sources.store import QueueStore


class OnceConsumer:
    """One consumer of ``queue``, known by ``name``; a queue has one running consumer at a time."""

    def __init__(self, store: QueueStore, queue: str, name: str):
        if not re.fullmatch(r"[\w.]+", name):
            raise ValueError("a consumer's name consists of letters, digits, dots and underscores")
        self.store, self.queue, self.name = store, queue, name

    def _committed(self, receipts: str, folder: str, schema) -> DataFrame:
        """The given folder of all committed receipts, of compacted generations as well."""
        spark, pattern = self.store.spark, f"{self.store.root}/gen-*/acks/receipt_id={receipts}/{folder}"
        if not fs.any_match(spark, pattern):
            return spark.createDataFrame([], schema or ENVELOPE_SCHEMA)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(pattern)

    def pending(self) -> DataFrame:
        """Each waiting message once: of copies that share an id the greatest, nulls lowest."""
        waiting = self.store.pending(self.queue).select(*ENVELOPE_COLUMNS)
        taken = self._committed("once-*", "_taken", ENVELOPE_SCHEMA).filter(F.col("queue") == self.queue)
        no_id = F.col("messageId").isNull()
        counted = waiting.filter(no_id).withColumn("n", F.lit(1)).unionByName(taken.filter(no_id).withColumn("n", F.lit(-1)))
        left = counted.groupBy(*ENVELOPE_COLUMNS).agg(F.sum("n").cast("int").alias("n")).filter("n > 0")
        again = left.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("n")))).select(*ENVELOPE_COLUMNS)
        return one_per_key(waiting.filter(~no_id), ["queue", "messageId"]).unionByName(again)

    def prepare(self, handler: Callable[[DataFrame], DataFrame]) -> str | None:
        """Run ``handler`` over the waiting messages and stage its output with the receipt.

        Nothing is visible before ``commit``.  Returns None when no message waits.
        """
        spark, stage = self.store.spark, f"{self.store.staging_dir}/{uuid.uuid4().hex}"
        self.pending().write.parquet(f"{stage}/_taken")
        taken = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{stage}/_taken")
        if taken.isEmpty():
            return None
        handler(taken).write.parquet(f"{stage}/_output")
        ids = taken.filter(F.col("messageId").isNotNull()).select("messageId", "queue").withColumn("acked_at", F.current_timestamp())
        ids.write.mode("append").partitionBy("queue").parquet(stage)
        return stage

    def commit(self, stage: str) -> None:
        """Publish what ``prepare`` staged."""
        if not self.store.publish_receipt(stage, f"once-{self.name}-{uuid.uuid4().hex}"):
            raise RuntimeError(f"{stage} is gone or was committed before")

    def run(self, handler: Callable[[DataFrame], DataFrame]) -> bool:
        """Handle and acknowledge all waiting messages; false when there are none."""
        stage = self.prepare(handler)
        if stage is not None:
            self.commit(stage)
        return stage is not None

    def output(self, schema=None) -> DataFrame:
        """All that this consumer's handler returned in committed runs."""
        return self._committed(f"once-{self.name}-*", "_output", schema)
