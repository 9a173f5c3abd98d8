"""Jobs over ``outbox``: business rows waiting to be published as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.encode import csv_text, json_text, row_text
from queueframe.functions.envelope import to_envelope
from queueframe.operators import outbox as ob
from queueframe.plans import tables
from queueframe.session import scratch_dir
from queueframe.sources.store import QueueStore

CSV_COLUMNS = ["outbox_id", "created_at", "aggregate_type", "aggregate_id", "event_type", "amount", "weight",
               "due_date", "is_priority", "note"]


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table(spark, folder, "outbox")


def to_envelope_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows projected to the envelope: row-text body, generated message ids."""
    o = _outbox(spark, folder)
    return to_envelope(o, queue="outbox", correlation_id="aggregate_id", jms_type="event_type")


def encode_rows_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each outbox row as the bracketed, comma-joined row text a generic JMS writer sends."""
    o = _outbox(spark, folder)
    return o.select("outbox_id", row_text(o).alias("content"))


def encode_rows_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each outbox row as a JSON body that parses back to the same row."""
    o = _outbox(spark, folder)
    return o.select("outbox_id", json_text(o).alias("content"))


def encode_rows_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The flat columns of each outbox row as one CSV line that parses back to the same values."""
    o = _outbox(spark, folder)
    return o.select("outbox_id", csv_text(o, CSV_COLUMNS).alias("content"))


def json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every outbox row as a JSON message, read back, parse, compare."""
    store = QueueStore(spark, scratch_dir(spark, "json_round_trip"))
    return ob.json_round_trip(_outbox(spark, folder), store)


def outbox_double_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox entries the producing service wrote more than once."""
    return ob.double_writes(_outbox(spark, folder))


OUTBOX_DOUBLE_WRITES_SQL = """
SELECT min(outbox_id) AS first_outbox_id, count(*) AS n_copies, list_sort(list(outbox_id)) AS outbox_ids
FROM outbox GROUP BY aggregate_type, aggregate_id, event_type, amount, weight, due_date, is_priority, tags, address,
  map_entries(attrs), blob, note HAVING count(*) > 1"""


def outbox_to_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish outbox entries to ``<aggregate_type>.events`` queues, each entry once."""
    store = QueueStore(spark, scratch_dir(spark, "outbox_to_queue"))
    ob.publish_outbox(store, _outbox(spark, folder))
    return store.messages()


def queue_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append every outbox row to the queue table ``outbox`` as a JSON message."""
    o = _outbox(spark, folder)
    store = QueueStore(spark, scratch_dir(spark, "queue_write"))
    msgs = to_envelope(o, queue="outbox", content=json_text(o), correlation_id="aggregate_id",
                       jms_type="event_type", message_id=F.concat(F.lit("ID:"), F.col("outbox_id").cast("string")))
    store.write(msgs, mode="append")
    return store.messages()




JSON_ROUND_TRIP_SQL = "SELECT outbox_id, true AS equal FROM outbox"


def published_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ``events`` table as JSON messages, read the queue back, parse the
    bodies and report, per message type, how many messages wait and their total value.

    The whole path of a producer and a consumer: ``to_envelope`` with JSON bodies,
    ``QueueStore.write``, ``pending``, ``parse_content``, aggregation.
    """
    from queueframe.functions.encode import parse_content
    ev = tables.table(spark, folder, "events")
    msgs = to_envelope(ev, queue="events", content=json_text(ev), correlation_id="user_id", jms_type="event_type",
                       message_id=F.concat(F.lit("ID:"), F.col("event_id").cast("string")))
    store = QueueStore(spark, scratch_dir(spark, "published_events"))
    store.write(msgs)
    parsed = parse_content(store.pending("events"), ev.schema, keep=("jmsType",))
    return parsed.groupBy("jmsType").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("value").cast("decimal(18,2)")).cast("double").alias("total_value"))


PUBLISHED_EVENTS_BY_TYPE_SQL = """
SELECT event_type AS jmsType, count(*) AS n_messages, CAST(sum(CAST(value AS DECIMAL(18,2))) AS DOUBLE) AS total_value
FROM events GROUP BY event_type"""
