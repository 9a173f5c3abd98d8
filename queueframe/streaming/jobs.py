"""Streaming jobs over queue tables and Kafka records.

Every job takes a checkpoint folder; restarting on it resumes where the stream stopped.
``run_until_idle`` drives a query with ``trigger(availableNow=True)``: it processes all
data present at start (in rate-limited micro-batches when a file limit is set) and
stops, which is how a scheduled job drains a queue.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from queueframe.functions.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, bare_queue
from queueframe.functions.kafka import from_kafka
from queueframe.functions.payload import event_fields, with_body
from queueframe.operators.delivery import exact_sum
from queueframe.sources import fs
from queueframe.sources.store import MESSAGE_FILE_SCHEMA, QueueStore
from queueframe.streaming.distinct import DistinctTable
from queueframe.streaming.sinks import OnceSink, QueueBatchWriter, stream_id_for


def run_until_drained(writer: DataStreamWriter) -> None:
    """Run a query over a broker queue until nothing waits there.

    A broker does not tell how many messages wait, so one run takes one micro-batch (``maxMessages``
    for each consumer), and runs follow until one is empty.  The first may only repeat a batch
    that the sink has stored already, so it never ends the work.
    """
    run_until_idle(writer)
    while sum(p["numInputRows"] for p in run_until_idle(writer).recentProgress):
        pass


def run_until_idle(writer: DataStreamWriter, timeout_seconds: int | None = None) -> StreamingQuery:
    """Start a query that processes everything available, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a single file becomes a one-file glob
    (the source treats a plain path as a directory of files)."""
    if fs.is_file(spark, path) and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_file_stream(spark: SparkSession, path: str, max_files: int | None = None, more: tuple[Column, ...] = ()) -> DataFrame:
    """A stream of envelope rows from Parquet files at ``path``, queue names made bare.

    ``more`` columns can tell of the files, as ``_metadata.file_path`` does.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path)).select(*[bare_queue("queue").alias(c) if c == "queue" else F.col(c)
                                         for c in ENVELOPE_COLUMNS], *more)


def store_stream(store: QueueStore, max_files: int | None = None) -> DataFrame:
    """A stream of the messages of a queue store: its base table, then every new write."""
    reader = store.spark.readStream.schema(MESSAGE_FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    written = reader.parquet(store.messages_dir).select(*ENVELOPE_COLUMNS)
    if store.base_messages:
        return message_file_stream(store.spark, store.base_messages, max_files).unionByName(written)
    return written


def pending_stream(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Stream rows with no ack for their (messageId, queue): a stream-static anti join."""
    return messages.join(acks.select("messageId", "queue"), ["messageId", "queue"], "left_anti").select(
        *ENVELOPE_COLUMNS)


def read_pending_stream(store: QueueStore, sink: OnceSink, checkpoint: str, max_files: int | None = None,
                        queue: str | None = None) -> None:
    """Stream the pending messages of a store into ``sink``, each micro-batch once.

    Messages that came since the last run are compared with the receipts together, and those pending are
    stored beside the checkpoint.  ``max_files`` limits the micro-batches that hand them on, so
    the receipts are read once for each run and not for each of these.
    """
    msgs, acks = store_stream(store), store.acks(queue)
    if queue is not None:
        msgs = msgs.filter(F.col("queue") == queue)
    found, found_id = OnceSink(store.spark, f"{checkpoint}/pending"), stream_id_for(store.spark, checkpoint)
    run_until_idle(msgs.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(lambda rows, batch: found.write_batch(pending_stream(rows, acks), found_id, batch)))
    reader = store.spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    sid = stream_id_for(store.spark, f"{checkpoint}/handed-on")
    run_until_idle(reader.parquet(found.batches_dir).writeStream.option("checkpointLocation", f"{checkpoint}/handed-on")
                   .foreachBatch(sink.foreach_batch(sid)))


def consume_stream(store: QueueStore, queue: str, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   max_files: int | None = None) -> None:
    """Process the pending messages of ``queue`` with ``handler``, acknowledging each
    micro-batch only after its handler returned.

    A failing handler fails the query before the receipt is written, so the batch's
    messages stay pending and a restart hands the same batch to the handler again.
    The receipt id is the stream and batch id, so a replayed batch writes no second
    receipt.
    """
    msgs = store_stream(store, max_files).filter(F.col("queue") == queue)
    stream = pending_stream(msgs, store.acks(queue))
    sid = stream_id_for(store.spark, checkpoint)

    def process(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            handler(df, batch_id)
            store.acknowledge(df, receipt_id=f"{sid}-{batch_id}")
        finally:
            df.unpersist()

    run_until_idle(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))


def _with_event_time(messages: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the body's ``ts`` as ``name`` (UTC timestamp), parsing each body once."""
    df = event_fields(with_body(messages), timestamps=("ts",)).drop("_body")
    return df.withColumnRenamed("ts", name) if "ts" not in messages.columns else df


def with_event_date(messages: DataFrame) -> DataFrame:
    """Add ``event_date``: the UTC date of the body's ``ts``, null without one."""
    df = _with_event_time(messages, "_event_time")
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("_event_time").cast("timestamp_ntz"))
    return df.withColumn("event_date", F.to_date(utc_wall)).drop("_event_time")


def archive(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str]) -> None:
    """Append a stream to a Parquet table partitioned by ``partition_by``.

    The file sink records committed files in its log under ``path``, so a restart on
    the same checkpoint writes no row twice; readers filtering on the partition
    columns read only the matching folders.
    """
    writer = (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy(*partition_by).outputMode("append"))
    run_until_idle(writer)


def drop_redeliveries_stream(stream: DataFrame, within: str = "2 hours") -> DataFrame:
    """Remove redeliveries from a stream whose rows are never more than ``within`` late.

    Rows need an event time (the body's ``ts``); rows without one are dropped.  Ids
    are remembered per (queue, messageId) until the watermark, ``within`` behind the
    latest event time, passes them, so the state does not grow with the stream.  Spark drops
    rows that come later than that; ``store_without_redeliveries`` keeps them.  Rows
    without an id are all kept.
    """
    timed = (_with_event_time(stream).filter(F.col("event_time").isNotNull())
             .withWatermark("event_time", within))
    with_id = timed.filter(F.col("messageId").isNotNull()).dropDuplicatesWithinWatermark(["queue", "messageId"])
    return with_id.unionByName(timed.filter(F.col("messageId").isNull()))


def store_without_redeliveries(stream: DataFrame, root: str, checkpoint: str, hours: int = 24) -> DistinctTable:
    """Store each message of a stream once, however late its copies come; returns the table.

    Rows need an event time (the body's ``ts``), which all copies of a message share; others are
    dropped.  Rows without an id are all kept.  The result does not depend on how the stream is cut
    into micro-batches or in which order they come.  ``hours`` is the span of a part of the table.
    """
    timed = _with_event_time(stream).filter(F.col("event_time").isNotNull())
    return store_distinct(timed, DistinctTable(stream.sparkSession, root, timed.schema, ["queue", "messageId"], "event_time", hours=hours), checkpoint)


def store_distinct(stream: DataFrame, table: DistinctTable, checkpoint: str) -> DistinctTable:
    """Fill ``table`` with what the stream holds now; a later call with the same checkpoint goes on from there."""
    sid = stream_id_for(table.spark, checkpoint)
    run_until_idle(stream.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(lambda rows, batch: table.write_batch(rows, sid, batch)))
    return table


def pending_by_type(stream: DataFrame, acks: DataFrame) -> DataFrame:
    """Running count and amount of pending messages per type (use complete output)."""
    pend = event_fields(with_body(pending_stream(stream, acks).select("jmsType", "content")),
                        numbers=("amount",)).select("jmsType", "amount")
    return pend.groupBy("jmsType").agg(F.count(F.lit(1)).alias("n_messages"),
                                       exact_sum("amount").alias("total_amount"))


def window_counts(stream: DataFrame, window: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    """Per-queue event-time window counts; rows later than the watermark are dropped.

    Takes messages, or counts of them: ``queue``, ``n_messages`` and an ``event_time`` in their window.
    """
    if "n_messages" in stream.columns:
        timed, n = stream, F.sum("n_messages")
    else:
        timed, n = _with_event_time(stream).filter(F.col("event_time").isNotNull()), F.count(F.lit(1))
    out = (timed.withWatermark("event_time", lateness).groupBy("queue", F.window("event_time", window).alias("w"))
           .agg(n.alias("n_messages")))
    return out.select("queue", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_messages")


FILE_COUNTS = ("file STRUCT<batch: BIGINT, changed: TIMESTAMP, path: STRING>, queue STRING, window_end TIMESTAMP, "
               "n_messages BIGINT, event_time TIMESTAMP")


def archive_window_counts(spark: SparkSession, path: str, out: str, checkpoint: str, window: str = "1 hour",
                          lateness: str = "1 hour") -> None:
    """Append the window counts of the message files at ``path`` to a table at ``out``, each window once it is closed.

    The watermark moves on with every file, in the order of their last change and then of their names.  A
    window is closed by the first file after one with an event ``lateness`` past its end, and rows
    in later files are dropped.  That is what ``window_counts`` does with a micro-batch for each file, but
    here all new files are counted side by side, and the watermark runs over their counts.
    """
    file = F.struct(F.col("_metadata.file_modification_time").alias("changed"), F.col("_metadata.file_path").alias("path"))
    counts, sid = OnceSink(spark, f"{checkpoint}/counts"), stream_id_for(spark, checkpoint)

    def count(messages: DataFrame, batch: int) -> None:
        rows = messages.withColumn("file", F.struct(F.lit(batch).cast("bigint").alias("batch"), "file.changed", "file.path"))
        timed = _with_event_time(rows.select("file", "queue", "content")).filter(F.col("event_time").isNotNull())
        found = (timed.groupBy("file", "queue", F.window("event_time", window).alias("w"))
                 .agg(F.count(F.lit(1)).alias("n_messages"), F.max("event_time").alias("event_time"))
                 .withColumn("window_end", F.col("w.end")).drop("w"))
        # Files without any event have a place in the order too.
        counts.write_batch(found.unionByName(rows.select("file").distinct(), allowMissingColumns=True), sid, batch)

    run_until_idle(message_file_stream(spark, path, more=(file.alias("file"),)).writeStream
                   .option("checkpointLocation", checkpoint).foreachBatch(count))
    stored, new = (reader.schema(FILE_COUNTS).option("recursiveFileLookup", "true").parquet(counts.batches_dir)
                   for reader in (spark.read, spark.readStream))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -2)
    files = (stored.groupBy("file").agg(F.max("event_time").alias("latest"))
             .select("file", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {lateness}")).alias("closed")))
    in_time = (new.filter(F.col("event_time").isNotNull()).join(files, "file")
               .filter(F.col("closed").isNull() | (F.col("window_end") > F.col("closed"))))
    archive(window_counts(in_time, window, lateness), out, f"{checkpoint}/windows", [])


def order_payment_join(stream: DataFrame, within: str = "24 hours", lateness: str = "2 hours") -> DataFrame:
    """Join order and payment events of one stream on orderId within a time bound.

    Both sides carry watermarks, so the join state for an order is dropped once no
    payment inside the bound can still arrive.
    """
    ev = event_fields(with_body(stream.select("jmsType", "content")), ints=("eventId",), strings=("orderId",),
                      timestamps=("ts",)).filter(F.col("orderId").isNotNull() & F.col("ts").isNotNull())
    orders = (ev.filter(F.col("jmsType") == "order.created")
              .select(F.col("orderId").alias("o_orderId"), F.col("ts").alias("order_ts"),
                      F.col("eventId").alias("order_event_id")).withWatermark("order_ts", lateness))
    pays = (ev.filter(F.col("jmsType") == "payment.captured")
            .select(F.col("orderId").alias("p_orderId"), F.col("ts").alias("payment_ts"),
                    F.col("eventId").alias("payment_event_id")).withWatermark("payment_ts", lateness))
    cond = ((F.col("o_orderId") == F.col("p_orderId")) & (F.col("payment_ts") >= F.col("order_ts"))
            & (F.col("payment_ts") <= F.col("order_ts") + F.expr(f"INTERVAL {within}")))
    joined = orders.join(pays, cond, "inner")
    latency = (F.unix_micros("payment_ts") - F.unix_micros("order_ts")) / F.lit(1_000_000.0)
    return joined.select(F.col("o_orderId").alias("orderId"), "order_event_id", "order_ts", "payment_event_id",
                         "payment_ts", latency.alias("latency_seconds"))


def kafka_to_queue(records: DataFrame, store: QueueStore, checkpoint: str) -> None:
    """Copy a stream of Kafka records into queue tables named by topic, once per record.

    Tombstones (null values) are skipped; each micro-batch is one write keyed by the
    stream and batch id, so a restart rewrites nothing.
    """
    msgs = from_kafka(records.filter(F.col("value").isNotNull()))
    writer = QueueBatchWriter(store, stream_id_for(store.spark, checkpoint))
    run_until_idle(msgs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer))


def write_stream_to_queue(stream: DataFrame, store: QueueStore, checkpoint: str, output_mode: str = "append",
                          trigger: dict | None = None):
    """Start a query appending every row each micro-batch emits to queue tables, once.

    Works in append, update and complete mode: a frame with a ``content`` column is
    sent as is; project others with ``to_envelope`` first.  Returns the running query;
    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, e.g. ``{"availableNow": True}``.
    """
    writer = QueueBatchWriter(store, stream_id_for(store.spark, checkpoint))
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
