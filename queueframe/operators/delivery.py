"""Delivery reports: redeliveries, acknowledgements, backlog and per-queue profiles.

Inputs are envelope frames whose ``queue`` is already the bare name (``QueueStore``
reads them that way, ``with_bare_queue`` does it for raw tables) and ack frames with
``messageId, queue, receipt_id, acked_at``.  Every report is one or two shuffles keyed
on (queue, messageId), with map-side partial aggregation, so a queue or correlation id
that holds a large share of all rows is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queueframe.functions.envelope import ENVELOPE_COLUMNS
from queueframe.functions.payload import event_fields, utc_floor, with_body


def _mid() -> Column:
    return F.col("messageId")


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest of the copies, comparing the other columns in
    order with nulls lowest, so a copy carrying a value beats one that lost it.

    Unlike ``dropDuplicates``, which keeps whichever copy comes first, the choice does
    not depend on partitioning, so a recomputed partition after a lost executor gives
    the same rows.  It is an aggregate with map-side partial maxima.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def drop_redeliveries(messages: DataFrame, within: str | None = None) -> DataFrame:
    """One row per (queue, messageId); rows without an id pass through unchanged.

    Redelivered copies are identical; should they differ, the greatest copy is kept
    (see ``one_per_key``).  Idempotent.  On a stream, or with ``within`` set, ids are
    remembered only for ``within`` of event time (the body's ``ts``) behind the
    watermark, which bounds the state (see ``streaming.jobs.drop_redeliveries_stream``).
    """
    if within is not None or messages.isStreaming:
        from queueframe.streaming.jobs import drop_redeliveries_stream
        return drop_redeliveries_stream(messages, within or "2 hours")
    env = messages.select(*ENVELOPE_COLUMNS)
    with_id = one_per_key(env.filter(_mid().isNotNull()), ["queue", "messageId"])
    return with_id.unionByName(env.filter(_mid().isNull()))


def _id_counts(messages: DataFrame) -> DataFrame:
    """Rows per (queue, messageId); all null-id rows of a queue share one group."""
    return messages.groupBy("queue", "messageId").agg(F.count(F.lit(1)).alias("n"))


def _ack_keys(acks: DataFrame) -> DataFrame:
    return acks.select("queue", "messageId").distinct()


def queue_depth(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Per queue: rows, messages, acknowledged messages and pending messages."""
    ids = _id_counts(messages)
    keys = _ack_keys(acks).withColumn("_acked", F.lit(1))
    joined = ids.join(keys, on=["queue", "messageId"], how="left")
    return (joined.groupBy("queue").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(_mid().isNull(), F.col("n")).otherwise(1)).alias("n_messages"),
        F.count(F.when(_mid().isNotNull() & F.col("_acked").isNotNull(), 1)).alias("n_acked"))
        .withColumn("n_pending", F.col("n_messages") - F.col("n_acked"))
        .select("queue", "n_rows", "n_messages", "n_acked", "n_pending"))


def queue_reconciliation(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Published, acknowledged and pending ids per queue, with null-id rows and orphan acks.

    A full outer join of the distinct ids on both sides; queues seen only in acks still
    get a row, and every count is zero rather than null where nothing matches.
    """
    ids = _id_counts(messages).withColumn("_pub", F.lit(1))
    keys = _ack_keys(acks).withColumn("_ack", F.lit(1))
    j = ids.join(keys, on=["queue", "messageId"], how="full")
    pub = _mid().isNotNull() & F.col("_pub").isNotNull()
    ack = F.col("_ack").isNotNull()
    out = j.groupBy("queue").agg(
        F.count(F.when(pub, 1)).alias("published"),
        F.count(F.when(pub & ack, 1)).alias("acked"),
        F.coalesce(F.sum(F.when(_mid().isNull() & F.col("_pub").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_id_rows"),
        F.count(F.when(ack & F.col("_pub").isNull(), 1)).alias("orphan_acks"))
    return out.select("queue", "published", "acked", (F.col("published") - F.col("acked")).alias("pending"),
                      "null_id_rows", "orphan_acks")


def redelivery_rate(messages: DataFrame) -> DataFrame:
    """Per queue: distinct ids, ids delivered more than once, the most deliveries, the rate."""
    per_id = _id_counts(messages.filter(_mid().isNotNull()))
    return (per_id.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_redelivered"),
        F.max("n").alias("max_deliveries"))
        .withColumn("rate", F.col("n_redelivered") / F.col("n_messages")))


def orphan_acks(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Acks whose (messageId, queue) names no stored message, grouped per id and queue."""
    stored = messages.filter(_mid().isNotNull()).select("queue", "messageId")
    orphans = acks.join(stored, on=["queue", "messageId"], how="left_anti")
    return orphans.groupBy("messageId", "queue").agg(
        F.count(F.lit(1)).alias("n_acks"), F.min("acked_at").alias("first_acked_at"),
        F.max("acked_at").alias("last_acked_at"))


def repeated_acks(acks: DataFrame) -> DataFrame:
    """Messages acknowledged more than once, with the receipts involved."""
    return (acks.groupBy("messageId", "queue").agg(
        F.count(F.lit(1)).alias("n_acks"), F.count_distinct("receipt_id").alias("n_receipts"),
        F.min("acked_at").alias("first_acked_at"), F.max("acked_at").alias("last_acked_at"),
        F.array_sort(F.collect_set("receipt_id")).alias("receipts"))
        .filter(F.col("n_acks") > 1))


def ack_throughput_by_minute(acks: DataFrame) -> DataFrame:
    """Per queue and UTC minute: distinct ack rows, messages and receipts."""
    minute = utc_floor("acked_at", 60).alias("minute")
    return (acks.distinct().groupBy("queue", minute).agg(
        F.count(F.lit(1)).alias("n_acks"), F.count_distinct("messageId").alias("n_messages"),
        F.count_distinct("receipt_id").alias("n_receipts")))


def type_mix_by_queue(messages: DataFrame) -> DataFrame:
    """Per queue, each message type's count and share of the queue's messages.

    A message whose copies carry different types has the greatest of them.
    """
    with_id = messages.filter(_mid().isNotNull()).groupBy("queue", "messageId").agg(F.max("jmsType").alias("jmsType"))
    types = with_id.select("queue", "jmsType").unionByName(messages.filter(_mid().isNull()).select("queue", "jmsType"))
    counts = types.groupBy("queue", "jmsType").agg(F.count(F.lit(1)).alias("n_messages"))
    total = F.sum("n_messages").over(Window.partitionBy("queue"))
    return counts.withColumn("share", F.col("n_messages") / total)


def message_size_profile(messages: DataFrame) -> DataFrame:
    """Per queue: rows, null bodies and the UTF-8 size distribution of the others."""
    size = F.octet_length("content")
    return messages.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("content").isNull(), 1)).alias("n_null"),
        F.sum(size).cast("bigint").alias("total_bytes"), F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"), F.count(F.when(size > 4096, 1)).alias("n_over_4kb"))


def largest_messages(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest bodies by UTF-8 size, each (queue, messageId) once.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows per
    partition; nothing but the winners reaches a single task.
    """
    sized = (messages.filter(F.col("content").isNotNull() & _mid().isNotNull())
             .groupBy("queue", "messageId").agg(F.max(F.octet_length("content")).cast("bigint").alias("bytes")))
    order = [F.col("bytes").desc(), F.col("messageId").asc(), F.col("queue").asc()]
    top = sized.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "messageId", "queue", "bytes")


def heavy_hitter_correlations(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` correlation ids with the most rows and their share of all rows."""
    total = messages.select(F.count(F.lit(1))).scalar()
    counts = (messages.filter(F.col("correlationId").isNotNull())
              .groupBy("correlationId").agg(F.count(F.lit(1)).alias("n_rows")))
    order = [F.col("n_rows").desc(), F.col("correlationId").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "correlationId", "n_rows",
                      (F.col("n_rows") / total).cast("double").alias("share"))


def approx_distinct_correlations(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per queue, exact rows and a HyperLogLog++ estimate of distinct correlation ids.

    At ``rsd=0.01`` each group's sketch has 2^14 registers (about 12 KB) and the
    estimate stays well inside 5% of the truth; sketches merge map-side, so a hot
    queue costs no more than a small one.
    """
    return messages.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("correlationId", rsd).alias("approx_distinct"))


def event_time(messages: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the body's ``ts`` (JSON object body, ISO-8601 with offset) as a UTC timestamp."""
    df = with_body(messages)
    df = event_fields(df, timestamps=("ts",))
    return df.drop("_body").withColumnRenamed("ts", name) if name != "ts" else df.drop("_body")


def backlog_age(pending: DataFrame, reference_time: str) -> DataFrame:
    """Per queue with pending rows: counts, the oldest pending event time and its age."""
    df = event_time(pending)
    ref = F.lit(reference_time).cast("timestamp")
    out = df.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_pending_rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("n_without_time"),
        F.min("event_time").alias("oldest_pending"))
    age = (F.unix_micros(ref) - F.unix_micros(F.col("oldest_pending"))) / F.lit(1_000_000.0)
    return out.withColumn("age_seconds", age.cast("double"))


def ack_latency_quantiles(messages: DataFrame, acks: DataFrame, quantiles=(0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Per queue, approximate quantiles of first-ack time minus event time, in seconds."""
    timed = (event_time(messages.filter(_mid().isNotNull()).select("queue", "messageId", "content"))
             .filter(F.col("event_time").isNotNull())
             .groupBy("queue", "messageId").agg(F.min("event_time").alias("event_time")))
    first_ack = acks.groupBy("queue", "messageId").agg(F.min("acked_at").alias("acked_at"))
    delay = (F.unix_micros("acked_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    d = timed.join(first_ack, on=["queue", "messageId"]).select("queue", delay.alias("delay"))
    q = F.percentile_approx("delay", list(quantiles), accuracy)
    out = d.groupBy("queue").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("queue", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)])


def pending_by_type(pending: DataFrame) -> DataFrame:
    """Pending rows per message type and the sum of their numeric ``amount``."""
    df = event_fields(with_body(pending.select("jmsType", "content")), numbers=("amount",))
    return df.groupBy("jmsType").agg(F.count(F.lit(1)).alias("n_messages"),
                                     exact_sum("amount").alias("total_amount"))


def exact_sum(col: str | Column) -> Column:
    """Sum of a DOUBLE column computed in DECIMAL(38,10), so the answer does not depend on
    the order rows reach the aggregate (partitioning, retries, AQE coalescing).  Values too
    large for that are summed as DOUBLE and added, so that one of them cannot fail a job."""
    value = F.col(col) if isinstance(col, str) else col
    small = F.abs(value) < 1e17
    exact = F.sum(F.when(small, value).cast("decimal(38,10)")).cast("double")
    rest = F.sum(F.when(~small, value))
    return F.coalesce(exact + rest, exact, rest)



def ack_gap_by_receipt(acks: DataFrame, stores: DataFrame) -> DataFrame:
    """Per receipt: its acknowledgements, those written before their message was stored (early),
    those of messages never stored, and the longest such head start in seconds.

    Exact duplicates of an acknowledgement count once; a message counts as stored from its
    first write on (``stores``: messageId, queue, stored_at).
    """
    stored = stores.groupBy("messageId", "queue").agg(F.min("stored_at").alias("stored_at"))
    gap = (F.unix_micros("stored_at") - F.unix_micros("acked_at")) / F.lit(1_000_000.0)
    early = F.col("stored_at") > F.col("acked_at")
    rows = acks.select("messageId", "queue", "receipt_id", "acked_at").distinct().join(stored, ["messageId", "queue"], "left")
    return rows.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("n_acks"), F.count(F.when(early, 1)).alias("n_early"),
        F.count(F.when(F.col("stored_at").isNull(), 1)).alias("n_unstored"), F.max(F.when(early, gap)).alias("max_gap_seconds"))
