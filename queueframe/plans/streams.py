"""Streaming jobs and micro-batch sinks, each run until its input is drained.

Streams read the input tables as file streams (a Kafka or broker source plugs in the
same way); each job keeps its checkpoint under the session's checkpoint folder and
returns what its sink stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queueframe.functions.envelope import ENVELOPE_COLUMNS
from queueframe.plans import tables
from queueframe.plans.sql import MESSAGES_CTE, PENDING_CTE, ts_field
from queueframe.session import scratch_dir
from queueframe.sources.store import QueueStore
from queueframe.streaming import jobs
from queueframe.streaming.event_tables import EventTables
from queueframe.streaming.sinks import OnceSink, offers_to_queue, stream_id_for

KAFKA_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
             "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def queue_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all messages into an archive partitioned by queue and event date."""
    root = scratch_dir(spark, "queue_archive")
    stream = jobs.with_event_date(jobs.message_file_stream(spark, _path(folder, "queue_messages")))
    jobs.archive(stream, f"{root}/archive", f"{root}/checkpoint", ["queue", "event_date"])
    return spark.read.parquet(f"{root}/archive").select(*ENVELOPE_COLUMNS, "event_date")


def drop_redeliveries_stream(spark: SparkSession, folder: str, max_files: int | None = None, hours: int = 24) -> DataFrame:
    """Store the message stream with every message once, late copies and late messages included."""
    root = scratch_dir(spark, "drop_redeliveries_stream")
    stream = jobs.message_file_stream(spark, _path(folder, "queue_messages"), max_files)
    return jobs.store_without_redeliveries(stream, f"{root}/messages", f"{root}/checkpoint", hours).read().select(*ENVELOPE_COLUMNS, "event_time")


def typed_event_tables(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream messages into one typed table for each message type; returns all of them together."""
    root = scratch_dir(spark, "typed_event_tables")
    events = EventTables(spark, f"{root}/events")
    events.fill(jobs.message_file_stream(spark, _path(folder, "queue_messages"), max_files), f"{root}/checkpoint")
    return events.read()


def pending_by_type_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and value of pending messages per type, final complete result."""
    root = scratch_dir(spark, "pending_by_type_stream")
    stream = jobs.pending_by_type(jobs.message_file_stream(spark, _path(folder, "queue_messages")),
                                  tables.acks(spark, folder))
    sink = OnceSink(spark, f"{root}/results")
    checkpoint = f"{root}/checkpoint"
    sid = stream_id_for(spark, checkpoint)
    jobs.run_until_idle(stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                        .foreachBatch(sink.foreach_batch(sid)))
    out = sink.read()
    last = out.agg(F.max("batch_id").alias("batch_id"))
    return (out.join(last, "batch_id", "left_semi")
            .select("jmsType", "n_messages", "total_amount"))


def watermark_window_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-queue hourly event-time counts in append mode, one hour of allowed lateness."""
    root = scratch_dir(spark, "watermark_window_counts_stream")
    jobs.archive_window_counts(spark, _path(folder, "queue_messages"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def order_payment_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to captured payments of the same order within a day, as streams."""
    root = scratch_dir(spark, "order_payment_stream_join")
    stream = jobs.order_payment_join(jobs.message_file_stream(spark, _path(folder, "queue_messages")))
    jobs.archive(stream, f"{root}/out", f"{root}/checkpoint", [])
    return spark.read.parquet(f"{root}/out")


def _kafka_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(KAFKA_DDL).parquet(jobs.stream_path(spark, _path(folder, "kafka_records")))


def kafka_stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive Kafka records partitioned by topic and record date, exactly once."""
    root = scratch_dir(spark, "kafka_stream_archive")
    stream = _kafka_stream(spark, folder).withColumn(
        "record_date", F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                                    F.col("timestamp").cast("timestamp_ntz"))))
    jobs.archive(stream.drop("timestampType", "headers"), f"{root}/archive", f"{root}/checkpoint",
                 ["topic", "record_date"])
    return spark.read.parquet(f"{root}/archive").select("topic", "partition", "offset", "key", "value", "timestamp",
                                                         "record_date")


def kafka_to_queue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Copy Kafka records into queue tables named by topic, once per record."""
    root = scratch_dir(spark, "kafka_to_queue_bridge")
    store = QueueStore(spark, f"{root}/queues")
    jobs.kafka_to_queue(_kafka_stream(spark, folder), store, f"{root}/checkpoint")
    return store.messages()


def queue_consume_stream(spark: SparkSession, folder: str, queue: str = "payments") -> DataFrame:
    """Process one queue continuously; the handler appends to a table, then acks follow."""
    root = scratch_dir(spark, "queue_consume_stream")
    store = QueueStore(spark, f"{root}/queues", base_messages=_path(folder, "queue_messages"),
                       base_acks=_path(folder, "queue_acks"))
    out = OnceSink(spark, f"{root}/handled")
    checkpoint = f"{root}/checkpoint"
    sid = stream_id_for(spark, checkpoint)
    jobs.consume_stream(store, queue, lambda df, b: out.write_batch(df, sid, b), checkpoint)
    return out.read().select(*ENVELOPE_COLUMNS)


def publish_once(spark: SparkSession, folder: str) -> DataFrame:
    """Store offered micro-batches once per (stream, batch id), replays ignored."""
    sink = OnceSink(spark, scratch_dir(spark, "publish_once"))
    sink.write_offers(tables.table(spark, folder, "batch_offers"))
    stored = "stream_id string, batch_id bigint, " + ", ".join(f"{c} string" for c in ENVELOPE_COLUMNS)
    return sink.read(stored).select("stream_id", "batch_id", *ENVELOPE_COLUMNS)


def queue_write_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append offered micro-batches to queue tables once per (stream, batch id)."""
    store = QueueStore(spark, scratch_dir(spark, "queue_write_stream"))
    offers_to_queue(store, tables.table(spark, folder, "batch_offers"))
    rows = store.messages_by_write()
    parts = F.regexp_extract("write", r"^(.*)-(\d+)$", 1), F.regexp_extract("write", r"^(.*)-(\d+)$", 2)
    return rows.select(parts[0].alias("stream_id"), parts[1].cast("bigint").alias("batch_id"), *ENVELOPE_COLUMNS)


def sink_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream: batches, offers, replays, out-of-order offers, rows offered and stored."""
    o = tables.table(spark, folder, "batch_offers")
    offers = o.groupBy("stream_id", "offer_seq").agg(F.max("batch_id").alias("batch_id"),
                                                     F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("stream_id").orderBy("offer_seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    per_batch_first = Window.partitionBy("stream_id", "batch_id").orderBy("offer_seq")
    offers = (offers.withColumn("_k", F.row_number().over(per_batch_first))
              .withColumn("_maxb", F.max("batch_id").over(before)))
    return offers.groupBy("stream_id").agg(
        F.count_distinct("batch_id").alias("n_batches"), F.count(F.lit(1)).alias("n_offers"),
        F.count(F.when(F.col("_k") > 1, 1)).alias("n_replays"),
        F.count(F.when(F.col("batch_id") < F.col("_maxb"), 1)).alias("n_out_of_order"),
        F.sum("_rows").cast("bigint").alias("rows_offered"),
        F.sum(F.when(F.col("_k") == 1, F.col("_rows")).otherwise(0)).cast("bigint").alias("rows_stored"))


SINK_REPLAY_AUDIT_SQL = """
WITH o AS (SELECT stream_id, offer_seq, any_value(batch_id) AS batch_id, count(*) AS rows FROM batch_offers GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY stream_id, batch_id ORDER BY offer_seq) AS k,
        max(batch_id) OVER (PARTITION BY stream_id ORDER BY offer_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS maxb FROM o)
SELECT stream_id, count(DISTINCT batch_id) AS n_batches, count(*) AS n_offers, count(*) FILTER (WHERE k > 1) AS n_replays,
       count(*) FILTER (WHERE batch_id < maxb) AS n_out_of_order, sum(rows)::BIGINT AS rows_offered,
       sum(rows) FILTER (WHERE k = 1)::BIGINT AS rows_stored
FROM k GROUP BY stream_id"""

PUBLISH_ONCE_SQL = """
WITH f AS (SELECT stream_id, batch_id, min(offer_seq) AS offer_seq FROM batch_offers GROUP BY ALL)
SELECT stream_id, batch_id, content, correlationId, jmsType, messageId, queue FROM batch_offers JOIN f
USING (stream_id, batch_id, offer_seq)"""


QUEUE_CONSUME_STREAM_SQL = (f"WITH {MESSAGES_CTE}, {PENDING_CTE} SELECT content, correlationId, jmsType, messageId, "
                            "queue FROM p WHERE queue = 'payments'")

QUEUE_ARCHIVE_SQL = (f"WITH {MESSAGES_CTE} SELECT content, correlationId, jmsType, messageId, queue, "
                     f"CAST({ts_field()} AS DATE) AS event_date FROM m")

DROP_REDELIVERIES_STREAM_SQL = f"""
WITH {MESSAGES_CTE}, t AS (SELECT content, correlationId, jmsType, messageId, queue, {ts_field()} AS event_time FROM m)
(SELECT DISTINCT ON (queue, messageId) * FROM t WHERE event_time IS NOT NULL AND messageId IS NOT NULL
 ORDER BY content DESC NULLS LAST, correlationId DESC NULLS LAST, jmsType DESC NULLS LAST)
UNION ALL SELECT * FROM t WHERE event_time IS NOT NULL AND messageId IS NULL"""

KAFKA_STREAM_ARCHIVE_SQL = """
SELECT topic, partition, "offset", key, value, "timestamp", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS record_date
FROM kafka_records"""


def order_first_payment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per order event, the first captured payment within a day, from the message stream
    with bounded keyed state; orders are emitted once the watermark passes their bound."""
    from queueframe.session import ship_package
    from queueframe.streaming.state import first_payment_per_order
    ship_package(spark)
    root = scratch_dir(spark, "order_first_payment_stream")
    stream = first_payment_per_order(jobs.message_file_stream(spark, _path(folder, "queue_messages")))
    jobs.archive(stream, f"{root}/out", f"{root}/checkpoint", [])
    return spark.read.parquet(f"{root}/out")
