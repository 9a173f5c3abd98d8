"""Jobs over ``kafka_records``: records of Kafka topics as Spark's Kafka source yields them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.functions import kafka as kf
from queueframe.operators import kafka_ops
from queueframe.plans import tables

# Last header named k, decoded as UTF-8 (null when absent, null or not valid UTF-8).
_LAST_HEADER = "try(decode(list_filter(headers, lambda h: h.key = '{k}')[-1].value))"
_UTF8_VALUE = "try(decode(value))"


def kafka_read(spark: SparkSession, folder: str) -> DataFrame:
    """Kafka records as envelope rows."""
    return kf.from_kafka(tables.table(spark, folder, "kafka_records"))


KAFKA_READ_SQL = f"""
SELECT {_UTF8_VALUE} AS content, {_LAST_HEADER.format(k='correlationId')} AS correlationId,
       {_LAST_HEADER.format(k='jmsType')} AS jmsType,
       'ID:' || topic || '-' || partition || '-' || "offset" AS messageId, topic AS queue
FROM kafka_records"""


def kafka_write(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rows of ``queue_messages`` as Kafka producer records."""
    return kf.to_kafka(tables.table(spark, folder, "queue_messages"))


def kafka_compact_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record per key, tombstoned keys removed."""
    return kafka_ops.compact_latest(tables.table(spark, folder, "kafka_records"))


KAFKA_COMPACT_LATEST_SQL = """
WITH l AS (SELECT topic, partition, key, arg_max({'offset': "offset", 'value': value, 'timestamp': "timestamp"},
             "offset") AS r FROM kafka_records WHERE key IS NOT NULL GROUP BY ALL)
SELECT topic, partition, key, r."offset" AS "offset", r.value AS value, r."timestamp" AS "timestamp" FROM l
WHERE r.value IS NOT NULL"""


def kafka_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's headers as a text map, the last header of a name winning."""
    return kafka_ops.header_maps(tables.table(spark, folder, "kafka_records"))


def kafka_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets held and missing, and the time range."""
    return kafka_ops.offset_gaps(tables.table(spark, folder, "kafka_records"))


KAFKA_OFFSET_GAPS_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS n_records,
       max("offset") - min("offset") + 1 - count(*) AS n_missing, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM kafka_records GROUP BY ALL"""


def kafka_producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Records stored again by a producer retry at a later offset."""
    return kafka_ops.producer_retries(tables.table(spark, folder, "kafka_records"))


KAFKA_PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT topic, partition, "offset",
             min("offset") OVER (PARTITION BY topic, partition, key, value, headers) AS first_offset
           FROM kafka_records WHERE value IS NOT NULL)
SELECT topic, partition, "offset", first_offset FROM r WHERE "offset" > first_offset"""


def approx_heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys carrying at least one percent of all records."""
    return kafka_ops.heavy_hitter_keys(tables.table(spark, folder, "kafka_records"), 0.01)


KAFKA_TO_QUEUE_BRIDGE_SQL = KAFKA_READ_SQL + " WHERE value IS NOT NULL"

KAFKA_HEADER_MAP_SQL = """
SELECT topic, partition, "offset",
  map_from_entries(list_transform(
    list_filter(headers, lambda h, i: h.key IS NOT NULL
                AND NOT list_contains(list_transform(headers[i + 1:], lambda g: g.key), h.key)),
    lambda h: {'key': h.key, 'value': try(decode(h.value))})) AS headers_map
FROM kafka_records"""

KAFKA_WRITE_SQL = """
SELECT encode(correlationId) AS key, encode(content) AS value,
       CASE WHEN starts_with(queue, 'queue://') THEN substr(queue, 9) ELSE queue END AS topic,
       list_filter([{'key': 'correlationId', 'value': encode(correlationId)}, {'key': 'jmsType', 'value': encode(jmsType)},
                    {'key': 'messageId', 'value': encode(messageId)}], lambda h: h.value IS NOT NULL) AS headers
FROM queue_messages"""

APPROX_HEAVY_HITTER_KEYS_SQL = """
SELECT try(decode(key)) AS key_text, count(*) AS approx_count FROM kafka_records WHERE key IS NOT NULL
GROUP BY key HAVING count(*) >= 0.01 * (SELECT count(*) FROM kafka_records)"""
