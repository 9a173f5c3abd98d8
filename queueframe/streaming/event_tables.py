"""One typed table for each message type, filled from a message stream.

Analysts read columns instead of message bodies.  A micro-batch goes to the tables of all its
types with one commit, and an event that is redelivered or replayed is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from queueframe.functions.encode import JSON_OPTIONS
from queueframe.functions.payload import typed_fields, with_body
from queueframe.streaming.distinct import DistinctTable
from queueframe.streaming.jobs import store_distinct

ORDER_LINE = StructType().add("sku", "string").add("qty", "long").add("price", "double")
_NOT_TEXT = {"eventId": "long", "ts": "timestamp", "seq": "long", "amount": "double", "lines": ArrayType(ORDER_LINE), "weightKg": "double",
             "delta": "long", "value": "double"}
EVENT_SCHEMA = StructType()
for _name in ("eventId", "ts", "producer", "seq", "orderId", "account", "amount", "currency", "lines", "paymentId", "method", "shipmentId", "carrier",
              "weightKg", "sku", "warehouse", "delta", "batchRef", "device", "metric", "value", "email", "locale", "displayName", "reason", "note"):
    EVENT_SCHEMA.add(_name, _NOT_TEXT.get(_name, "string"))
UNKNOWN = "unknown"


def typed_events(messages: DataFrame) -> DataFrame:
    """``table_name``, the columns of ``EVENT_SCHEMA`` and ``rejected_fields`` of every event.

    An event is a JSON object with an integer ``eventId``.  Its table is its message type.  A value
    that does not fit its column is null there and its name is in ``rejected_fields``.
    """
    events = typed_fields(with_body(messages.select("jmsType", "content")), EVENT_SCHEMA, rejected="rejected_fields")
    return (events.filter(F.col("eventId").isNotNull())
            .select(F.coalesce("jmsType", F.lit(UNKNOWN)).alias("table_name"), *EVENT_SCHEMA.names, "rejected_fields"))


class EventTables:
    """The typed tables under ``root``; ``hours`` is the span of event time that shares a folder."""

    def __init__(self, spark: SparkSession, root: str, hours: int = 24):
        schema = StructType([*StructType().add("table_name", "string").add("digest", "string"), *EVENT_SCHEMA]).add("rejected_fields", ArrayType(StringType()))
        self._rows = DistinctTable(spark, root, schema, ["digest"], "ts", ("table_name",), hours)

    def fill(self, messages: DataFrame, checkpoint: str) -> None:
        """Store the events of a message stream that it holds now and that are not stored yet."""
        events = typed_events(messages)
        digest = F.sha2(F.to_json(F.struct(*events.columns), JSON_OPTIONS).cast("binary"), 256)
        store_distinct(events.withColumn("digest", digest), self._rows, checkpoint)

    def table(self, name: str) -> DataFrame:
        """The events of one type; only its files are read."""
        return self._rows.read(table_name=name).drop("table_name", "digest")

    def read(self) -> DataFrame:
        """All tables together, told apart by ``table_name``."""
        return self._rows.read().drop("digest")

