"""Exactly-once micro-batch sinks for ``foreachBatch``.

Spark replays a micro-batch after a failure or restart with the same batch id, and a
sink may also be handed the same batch again by a retrying caller.  These sinks key
every write by (stream id, batch id) and publish it with one directory rename, so the
second offer of a batch finds it and does nothing.  The stream id is kept inside the
checkpoint folder: restarting on the same checkpoint reuses it, and a new checkpoint
gets a new one, so its batch 0 is not mistaken for a replay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.sources import fs
from queueframe.sources.store import QueueStore

STREAM_ID_FILE = "_queueframe_stream_id"


def stream_id_for(spark: SparkSession, checkpoint: str) -> str:
    """The stream id kept with ``checkpoint``; created on first use."""
    path = f"{checkpoint.rstrip('/')}/{STREAM_ID_FILE}"
    sid = fs.read_text(spark, path)
    if sid:
        return sid.strip()
    fs.mkdirs(spark, checkpoint)
    fs.write_text(spark, path, uuid.uuid4().hex)
    return fs.read_text(spark, path).strip()


class OnceSink:
    """A table of micro-batches: ``<root>/batches/stream_id=<s>/batch_id=<b>/``.

    ``write_batch`` stores one batch (the ``foreachBatch`` path); ``write_offers``
    stores many offered batches in one job, keeping the first offer of each
    (stream_id, batch_id) by ``offer_seq``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches_dir = f"{self.root}/batches"
        self.staging_dir = f"{self.root}/_staging"
        fs.mkdirs(spark, self.batches_dir)
        fs.mkdirs(spark, self.staging_dir)

    def _target(self, stream_id: str, batch_id: int) -> str:
        return f"{self.batches_dir}/stream_id={stream_id}/batch_id={batch_id}"

    def stored(self, stream_id: str, batch_id: int) -> bool:
        return fs.exists(self.spark, self._target(stream_id, batch_id))

    def write_batch(self, df: DataFrame, stream_id: str, batch_id: int) -> bool:
        """Store one micro-batch unless it is already stored; true when written now."""
        if self.stored(stream_id, batch_id):
            return False
        stage = f"{self.staging_dir}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(stage)
        return fs.rename(self.spark, stage, self._target(stream_id, batch_id))

    def foreach_batch(self, stream_id: str):
        """A ``foreachBatch`` function writing into this sink."""
        def run(df: DataFrame, batch_id: int) -> None:
            self.write_batch(df, stream_id, batch_id)
        return run

    def write_offers(self, offers: DataFrame) -> list[str]:
        """Apply offered batches (columns stream_id, batch_id, offer_seq, ...).

        Only the first offer of each (stream_id, batch_id) counts; a batch already
        stored is skipped.  All new batches are staged in one job and each is then
        published by its own rename.
        """
        first = offers.groupBy("stream_id", "batch_id").agg(F.min("offer_seq").alias("offer_seq"))
        rows = offers.join(first, ["stream_id", "batch_id", "offer_seq"], "left_semi").drop("offer_seq")
        stage = f"{self.staging_dir}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy("stream_id", "batch_id").parquet(stage)
        batches = [f"{sdir}/{bdir}" for sdir in fs.list_names(self.spark, stage) if sdir.startswith("stream_id=")
                   for bdir in fs.list_names(self.spark, f"{stage}/{sdir}")]
        moved = fs.rename_all(self.spark, [(f"{stage}/{b}", f"{self.batches_dir}/{b}") for b in batches])
        return [b for b, done in zip(batches, moved) if done]

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.batches_dir)


class QueueBatchWriter:
    """``foreachBatch`` writer appending each micro-batch to a queue store once.

    The write id is ``<stream id>-<batch id>``; rows keep their ``queue`` column, and a
    null messageId gets a new ``ID:`` value.  Any output mode works: every row a batch
    emits becomes a message.
    """

    def __init__(self, store: QueueStore, stream_id: str):
        self.store = store
        self.stream_id = stream_id

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_id = f"{self.stream_id}-{batch_id}"
        if not self.store.has_write(write_id):
            self.store.write(df, write_id=write_id)


def offers_to_queue(store: QueueStore, offers: DataFrame) -> list[str]:
    """Apply offered micro-batches to a queue store: first offer of each batch, once."""
    first = offers.groupBy("stream_id", "batch_id").agg(F.min("offer_seq").alias("offer_seq"))
    rows = offers.join(first, ["stream_id", "batch_id", "offer_seq"], "left_semi")
    rows = rows.withColumn("_write", F.concat(F.col("stream_id"), F.lit("-"), F.col("batch_id").cast("string")))
    return store.write_batches(rows, "_write")
