"""Kafka records as envelope rows and back.

Spark's Kafka source yields ``key, value, topic, partition, offset, timestamp,
timestampType, headers``.  A topic maps to a queue, a record to a message whose id is
``ID:<topic>-<partition>-<offset>``, and the ``correlationId`` and ``jmsType`` headers
to the headers of the same name (the last header of a name wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.functions.bodies import utf8_text
from queueframe.functions.envelope import bare_queue

HEADER_KEYS = ["correlationId", "jmsType", "messageId"]


def last_header(headers: Column, key: str) -> Column:
    """UTF-8 value of the last header named ``key``; null when absent or not text."""
    hit = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(key)), F.lit(-1))
    return utf8_text(hit["value"])


def record_message_id(topic: Column | str = "topic", partition: Column | str = "partition",
                      offset: Column | str = "offset") -> Column:
    return F.concat(F.lit("ID:"), F.col(topic) if isinstance(topic, str) else topic, F.lit("-"),
                    F.col(partition).cast("string") if isinstance(partition, str) else partition.cast("string"),
                    F.lit("-"), F.col(offset).cast("string") if isinstance(offset, str) else offset.cast("string"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Envelope rows of Kafka records (batch or streaming frames alike)."""
    return records.select(utf8_text(F.col("value")).alias("content"),
                          last_header(F.col("headers"), "correlationId").alias("correlationId"),
                          last_header(F.col("headers"), "jmsType").alias("jmsType"),
                          record_message_id().alias("messageId"), F.col("topic").alias("queue"))


def to_kafka(messages: DataFrame) -> DataFrame:
    """Kafka producer records of envelope rows: key, value, topic and headers.

    The body becomes the value, the correlation id the key, the bare queue name the
    topic; non-null headers travel as Kafka headers in a fixed order.
    """
    headers = F.filter(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("binary").alias("value"))
                                 for k in HEADER_KEYS]), lambda h: h["value"].isNotNull())
    return messages.select(F.col("correlationId").cast("binary").alias("key"),
                           F.col("content").cast("binary").alias("value"),
                           bare_queue("queue").alias("topic"), headers.alias("headers"))


def header_map(headers: Column) -> Column:
    """Headers as a map; for a repeated name the last header wins; values as UTF-8 text.

    A header is kept when no later header in the list has its name; headers without a
    name are skipped.  Null lists give a null map, empty lists an empty map.
    """
    def is_last(hdr: Column, pos: Column) -> Column:
        later = F.slice(headers, pos + 2, F.greatest(F.size(headers), F.lit(1)))
        return hdr["key"].isNotNull() & ~F.exists(later, lambda other: other["key"] == hdr["key"])

    last = F.filter(headers, is_last)
    entries = F.transform(last, lambda kept: F.struct(kept["key"].alias("key"), utf8_text(kept["value"]).alias("value")))
    return F.map_from_entries(entries)


def kafka_options(options: dict[str, str], topic_option: str = "subscribe") -> dict[str, str]:
    """Spark Kafka source or sink options for connector options with ``connection=kafka``.

    ``bootstrap.servers`` and ``client.id`` become ``kafka.bootstrap.servers`` and
    ``kafka.client.id``; ``queue`` names the topic (``subscribe`` for reading, ``topic``
    for writing); ``zookeeper.connect`` is accepted and ignored, as Kafka clients no
    longer use it.  Headers are always included so message headers survive.
    """
    o = {k.lower(): v for k, v in options.items()}
    out = {"kafka.bootstrap.servers": o["bootstrap.servers"], topic_option: o["queue"]}
    if "client.id" in o:
        out["kafka.client.id"] = o["client.id"]
    if topic_option == "subscribe":
        out["includeHeaders"] = "true"
    return out


def read_kafka_queue(spark, options: dict[str, str], stream: bool = False) -> DataFrame:
    """A Kafka topic as envelope rows through Spark's Kafka source (needs its package)."""
    reader = spark.readStream if stream else spark.read
    return from_kafka(reader.format("kafka").options(**kafka_options(options)).load())


def write_kafka_queue(messages: DataFrame, options: dict[str, str]) -> None:
    """Publish envelope rows to the Kafka topic named by ``queue`` (batch)."""
    records = to_kafka(messages).drop("topic")
    records.write.format("kafka").options(**kafka_options(options, "topic")).save()
