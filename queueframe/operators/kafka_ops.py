"""Reports over Kafka records: compaction, offsets, producer retries, heavy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.functions.bodies import utf8_text
from queueframe.functions.kafka import header_map



def compact_latest(records: DataFrame) -> DataFrame:
    """Log compaction: the latest record per (topic, partition, key), tombstones removed.

    ``max(struct(offset, ...))`` is an ordinary aggregate, so a key holding many records
    is reduced map-side before the shuffle.
    """
    keyed = records.filter(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "value", "timestamp")).alias("_r"))
    return (latest.filter(F.col("_r.value").isNotNull())
            .select("topic", "partition", "key", F.col("_r.offset").alias("offset"),
                    F.col("_r.value").alias("value"), F.col("_r.timestamp").alias("timestamp")))


def header_maps(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", header_map(F.col("headers")).alias("headers_map"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records held, missing offsets, time range."""
    out = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return out.select("topic", "partition", "min_offset", "max_offset", "n_records",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
                      "first_timestamp", "last_timestamp")


PAYLOAD = ["key", "value", "headers"]


def producer_retries(records: DataFrame) -> DataFrame:
    """Records whose payload (key, value, headers) already appeared at a smaller offset.

    The first offset of each payload is an aggregate keyed by the payload itself; the
    records are matched back to it with null-safe equality, so a null key or null
    header list still matches its own kind.
    """
    live = records.filter(F.col("value").isNotNull()).select("topic", "partition", "offset", *PAYLOAD)
    first = live.groupBy("topic", "partition", *PAYLOAD).agg(F.min("offset").alias("first_offset"))
    a, b = live.alias("a"), first.alias("b")
    cond = [F.col("a.topic") == F.col("b.topic"), F.col("a.partition") == F.col("b.partition")] + \
        [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in PAYLOAD]
    joined = a.join(b, cond)
    return (joined.filter(F.col("a.offset") > F.col("b.first_offset"))
            .select(F.col("a.topic").alias("topic"), F.col("a.partition").alias("partition"),
                    F.col("a.offset").alias("offset"), F.col("b.first_offset").alias("first_offset")))


def heavy_hitter_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all records, with their counts.

    Counts are exact (a partially aggregated group-by); the total is a scalar subquery.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    counts = records.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("approx_count"))
    return (counts.filter(F.col("approx_count") >= F.lit(share) * total)
            .select(utf8_text(F.col("key")).alias("key_text"), "approx_count"))
