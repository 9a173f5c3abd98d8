"""A persistent latest-status table maintained by idempotent merges of event loads.

State lives under one root as committed versions::

    v=<id>/ledger/                (orderId, eventId) of the events this merge added
    v=<id>/status/bucket=<b>/     status rows of the buckets this merge touched
    _commits/<n>                  JSON: committed versions and, per bucket, the version
                                  holding its current rows; the highest n is current

Rows are spread over ``buckets`` hash buckets of the key, and a merge rewrites only the
buckets its new events touch; the other buckets keep pointing at older versions.  A
merge keeps only events whose eventId is in no committed ledger, so merging the same
load twice, or an older load after a newer one, adds nothing and never lets an older
event replace a newer status.  A version becomes visible only when a new commit file
names it; a crash before that leaves an ignored folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from queueframe.operators.delivery import one_per_key
from queueframe.sources import fs

STATUS_SCHEMA = StructType([
    StructField("orderId", StringType()), StructField("status", StringType()),
    StructField("status_ts", TimestampType()), StructField("status_event_id", LongType()),
    StructField("n_events", LongType()),
])
LEDGER_SCHEMA = StructType([StructField("orderId", StringType()), StructField("eventId", LongType())])


class StatusTable:
    """Latest event type per key, by (ts, eventId), with the number of distinct events."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        fs.mkdirs(spark, self.root)

    def _state(self) -> dict:
        text = fs.read_latest(self.spark, f"{self.root}/_commits")
        return json.loads(text) if text else {"versions": [], "buckets": {}}

    def _bucket(self, key: str = "orderId"):
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.buckets)).cast("int")

    def _status_of(self, state: dict, buckets=None) -> DataFrame:
        chosen = state["buckets"] if buckets is None else {b: state["buckets"][b] for b in buckets
                                                           if b in state["buckets"]}
        paths = [f"{self.root}/v={v}/status/bucket={b}" for b, v in sorted(chosen.items())]
        if not paths:
            return self.spark.createDataFrame([], STATUS_SCHEMA)
        return self.spark.read.schema(STATUS_SCHEMA).parquet(*paths)

    def status(self) -> DataFrame:
        return self._status_of(self._state())

    def ledger(self) -> DataFrame:
        paths = [f"{self.root}/v={v}/ledger" for v in self._state()["versions"]]
        if not paths:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def merge(self, ev: DataFrame) -> bool:
        """Merge events (orderId, eventId, ts, jmsType); false when nothing was new."""
        state = self._state()
        events = one_per_key(ev.select("orderId", "eventId", "ts", "jmsType"), ["eventId"])
        new = events.join(self.ledger().select("eventId"), "eventId", "left_anti")
        version = uuid.uuid4().hex
        vdir = f"{self.root}/v={version}"
        new.select("orderId", "eventId").write.mode("errorifexists").parquet(f"{vdir}/ledger")
        added = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{vdir}/ledger")
        if added.isEmpty():
            return False
        # Join the written ids back to the load, so the status uses exactly the ledger's events.
        fresh = events.join(added.select("eventId"), "eventId", "left_semi").withColumn("bucket", self._bucket())
        delta = fresh.groupBy("bucket", "orderId").agg(
            F.max(F.struct("ts", "eventId", "jmsType")).alias("_new"), F.count(F.lit(1)).alias("_n"))
        touched = sorted(str(r.bucket) for r in delta.select("bucket").distinct().collect())
        old = self._status_of(state, touched).select(
            "orderId", F.struct(F.col("status_ts").alias("ts"), F.col("status_event_id").alias("eventId"),
                                F.col("status").alias("jmsType")).alias("_old"), F.col("n_events").alias("_oldn"))
        merged = old.join(delta, "orderId", "full").withColumn("bucket", F.coalesce("bucket", self._bucket()))
        latest = F.greatest(F.col("_old"), F.col("_new"))
        out = merged.select("bucket", "orderId", latest.jmsType.alias("status"), latest.ts.alias("status_ts"),
                            latest.eventId.alias("status_event_id"),
                            (F.coalesce(F.col("_oldn"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).alias("n_events"))
        out.write.mode("errorifexists").partitionBy("bucket").parquet(f"{vdir}/status")
        buckets = {**state["buckets"], **{b: version for b in touched}}
        fs.write_next(self.spark, f"{self.root}/_commits",
                      json.dumps({"versions": [*state["versions"], version], "buckets": buckets}))
        return True
