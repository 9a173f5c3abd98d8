"""Event-time analytics over message bodies.

An *event* is a message whose body is a JSON object with an integer ``eventId`` and an
ISO-8601 ``ts`` with offset (see ``payload.events``).  Copies of one event (redeliveries,
relays to an audit queue) share the eventId and the body, so each report first keeps
one row per eventId, or per (queue, eventId) where the queue matters.

Reports that need an order inside a key (sessions, lateness) never sort one key's raw
rows in one task: they aggregate to fixed buckets first (time buckets as wide as the
session gap, sequence-number ranges) and order only the bucket summaries, whose count
per key is bounded by the time or sequence span, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queueframe.functions.payload import events, utc_floor, variant_kind, with_body
from queueframe.operators.delivery import exact_sum, one_per_key



def _seconds(col) -> F.Column:
    return F.unix_micros(col) / F.lit(1_000_000.0)


def hourly_counts_by_queue(messages: DataFrame) -> DataFrame:
    """Events and amount sums per queue and UTC hour (tumbling windows)."""
    ev = events(messages, numbers=("amount",), keep=("queue",)).transform(lambda d: one_per_key(d, ["queue", "eventId"]))
    return (ev.groupBy("queue", utc_floor("ts", 3600).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_events"), exact_sum("amount").alias("total_amount")))


def sliding_window_amounts(messages: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events and amount sums per message type in sliding windows of event time."""
    ev = (events(messages, numbers=("amount",), keep=("jmsType",))
          .filter(F.col("jmsType").isNotNull()).transform(lambda d: one_per_key(d, ["eventId"])))
    out = ev.groupBy("jmsType", F.window("ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"), exact_sum("amount").alias("total_amount"))
    return out.select("jmsType", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_events", "total_amount")


def sessions(ev: DataFrame, key: str, ts: str = "ts", gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per key: a gap longer than ``gap_seconds`` starts a new one.

    Events are first reduced to buckets of ``gap_seconds``.  Inside one bucket no gap can
    exceed the limit, so a session is a run of buckets in which each bucket's first event
    is at most ``gap_seconds`` after the previous bucket's last event.  Only the bucket
    summaries are ordered per key, so a key holding most rows costs no more than others.
    """
    bucket = F.floor(F.unix_micros(ts) / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    b = ev.groupBy(key, bucket.alias("_b")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull() | ((_seconds(F.col("_first")) - _seconds(prev_last)) > gap_seconds), 1).otherwise(0)
    b = b.withColumn("_start", starts)
    b = b.withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return b.groupBy(key, "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n_events")).drop("_sid")


def session_windows_by_correlation(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    ev = (events(messages, keep=("correlationId",)).filter(F.col("correlationId").isNotNull())
          .transform(lambda d: one_per_key(d, ["eventId"])))
    return sessions(ev, "correlationId", "ts", gap_seconds)


def late_event_report(messages: DataFrame, threshold_seconds: int = 300, seq_block: int = 1 << 16) -> DataFrame:
    """Per producer, events whose time is behind an earlier-sequenced event's by more
    than ``threshold_seconds``.

    Lateness needs the running maximum of event time over smaller sequence numbers.  It
    is built from two parts: the maximum over whole earlier blocks of ``seq_block``
    numbers (a window over block summaries), and the maximum over smaller numbers in
    the event's own block (a window over at most one block of one producer).
    """
    ev = (events(messages, ints=("eventId", "seq"), strings=("producer",), keep=(),
                 require=("eventId", "seq", "producer", "ts"))
          .transform(lambda d: one_per_key(d, ["eventId"]))
          .withColumn("_blk", F.floor(F.col("seq") / seq_block).cast("bigint")))
    blocks = ev.groupBy("producer", "_blk").agg(F.max("ts").alias("_bmax"))
    blocks = blocks.withColumn("_prior", F.max("_bmax").over(
        Window.partitionBy("producer").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    inner = Window.partitionBy("producer", "_blk").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_within", F.max("ts").over(inner))
    ev = ev.join(blocks.select("producer", "_blk", "_prior"), on=["producer", "_blk"])
    before = F.greatest(F.col("_within"), F.col("_prior"))
    lateness = F.greatest(_seconds(before) - _seconds(F.col("ts")), F.lit(0.0))
    ev = ev.withColumn("_late", F.coalesce(lateness, F.lit(0.0)))
    late = F.col("_late") > threshold_seconds
    return ev.groupBy("producer").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(late, F.col("_late"))), F.lit(0.0)).alias("max_lateness_seconds"))


def producer_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Per producer: sequence range, missing numbers and numbers used by several events."""
    ev = (events(messages, ints=("eventId", "seq"), strings=("producer",), timestamps=(), keep=(),
                 require=("eventId", "seq", "producer"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    per_seq = ev.groupBy("producer", "seq").agg(F.count(F.lit(1)).alias("_n"))
    out = per_seq.groupBy("producer").agg(
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.sum("_n").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("n_distinct_seq"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_repeated_seq"))
    return out.select("producer", "min_seq", "max_seq", "n_events", "n_distinct_seq",
                      (F.col("max_seq") - F.col("min_seq") + 1 - F.col("n_distinct_seq")).alias("n_missing"),
                      "n_repeated_seq")


def traffic_spikes(messages: DataFrame, start: str, baseline_minutes: int = 60, sigmas: float = 3.0) -> DataFrame:
    """Minutes in which a queue's event count exceeds its trailing baseline.

    Counts per (queue, minute) are laid on a dense minute grid from ``start`` to each
    queue's last event minute, with zeros where nothing arrived; the baseline is the mean
    and population standard deviation of the preceding ``baseline_minutes`` minutes.
    The grid has one row per queue and minute, independent of the message volume.
    """
    ev = events(messages, keep=("queue",)).transform(lambda d: one_per_key(d, ["queue", "eventId"]))
    start_ts = F.lit(start).cast("timestamp")
    minute = utc_floor("ts", 60)
    counts = ev.filter(F.col("ts") >= start_ts).groupBy("queue", minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_events"))
    grid = counts.groupBy("queue").agg(F.max("minute_start").alias("_last")).select(
        "queue", F.explode(F.sequence(start_ts, F.col("_last"), F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    dense = grid.join(counts, on=["queue", "minute_start"], how="left").withColumn(
        "n_events", F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("queue").orderBy("minute_start")
    frame = w.rowsBetween(-baseline_minutes, -1)
    n = F.col("n_events")
    dense = (dense.withColumn("_i", F.row_number().over(w))
             .withColumn("_s", F.sum(n).over(frame)).withColumn("_q", F.sum(n * n).over(frame)))
    # Exact test of n > mean + k * stddev on integers: with B minutes, S = sum and
    # Q = sum of squares, it is (B*n - S) > 0 and (B*n - S)^2 > k^2 * (B*Q - S^2).
    b = F.lit(baseline_minutes).cast("decimal(38,0)")
    d = b * n - F.col("_s")
    var_b2 = b * F.col("_q") - F.col("_s") * F.col("_s")
    spike = (d > 0) & (d * d > F.lit(sigmas * sigmas).cast("decimal(38,6)") * var_b2)
    mean = F.col("_s") / F.lit(float(baseline_minutes))
    std = F.sqrt(F.greatest(var_b2.cast("double"), F.lit(0.0))) / F.lit(float(baseline_minutes))
    return (dense.filter((F.col("_i") > baseline_minutes) & spike)
            .select("queue", "minute_start", "n_events", mean.alias("baseline_mean"), std.alias("baseline_stddev")))


def hourly_rollup_cube(messages: DataFrame) -> DataFrame:
    """Event counts for all eight groupings of queue, message type and hour.

    ``rollup_mask`` marks rolled-up dimensions (1 queue, 2 jmsType, 4 hour), so a real
    null message type is told apart from a subtotal.
    """
    ev = events(messages, keep=("queue", "jmsType")).transform(lambda d: one_per_key(d, ["queue", "eventId"]))
    ev = ev.withColumn("hour", utc_floor("ts", 3600))
    out = ev.cube("queue", "jmsType", "hour").agg(
        (F.grouping("queue") + F.grouping("jmsType") * 2 + F.grouping("hour") * 4).cast("int").alias("rollup_mask"),
        F.count(F.lit(1)).alias("n_events"))
    return out.select("queue", "jmsType", "hour", "rollup_mask", "n_events")


def telemetry_hourly_stats(messages: DataFrame, jms_type: str = "sensor.reading") -> DataFrame:
    """Per device, metric and UTC hour: count, mean, minimum and maximum of readings."""
    ev = (events(messages.filter(F.col("jmsType") == jms_type), numbers=("value",), strings=("device", "metric"),
                 keep=(), require=("eventId", "ts", "device", "metric", "value"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    return ev.groupBy("device", "metric", utc_floor("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), (exact_sum("value") / F.count("value")).alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def inventory_net_delta(messages: DataFrame, jms_type: str = "inventory.adjusted") -> DataFrame:
    """Net stock change per product and warehouse, with how many came from bulk reloads."""
    df = with_body(messages.filter(F.col("jmsType") == jms_type).select("content"))
    df = df.withColumn("_batch", variant_kind(F.try_variant_get("_body", "$.batchRef", "variant")))
    ev = (events(df.select("content", "_batch"), ints=("eventId", "delta"), strings=("sku", "warehouse"),
                 timestamps=(), keep=("_batch",), require=("eventId", "delta", "sku", "warehouse"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    bulk = F.col("_batch").isNotNull() & (F.col("_batch") != "null")
    return ev.groupBy("sku", "warehouse").agg(
        F.sum("delta").cast("bigint").alias("net_delta"), F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(bulk, 1)).alias("n_bulk"))


def correlation_thread_summary(messages: DataFrame) -> DataFrame:
    """Per correlation id: distinct events, first and last event time, types and queues."""
    ev = events(messages.filter(F.col("correlationId").isNotNull()), keep=("correlationId", "jmsType", "queue"))
    return ev.groupBy("correlationId").agg(
        F.count_distinct("eventId").alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("jmsType").alias("n_types"), F.array_sort(F.collect_set("queue")).alias("queues"))


def approx_amount_quantiles(messages: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per message type: exact event count and approximate quantiles of ``amount``.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error is
    1/accuracy, far inside the one-percent rank tolerance of the report.
    """
    ev = (events(messages.filter(F.col("jmsType").isNotNull()), numbers=("amount",), timestamps=(),
                 keep=("jmsType",), require=("eventId", "amount"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    out = ev.groupBy("jmsType").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("amount", list(quantiles), accuracy).alias("_q"))
    return out.select("jmsType", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                        for i, p in enumerate(quantiles)])


def content_schema_profile(messages: DataFrame) -> DataFrame:
    """Per message type and top-level body field: bodies holding it and its JSON kinds."""
    df = with_body(messages.select("jmsType", "content")).filter(F.col("_body").isNotNull())
    fields = df.select("jmsType", F.explode(F.try_variant_get("_body", "$", "map<string,variant>")).alias("field", "_v"))
    fields = fields.withColumn("_kind", variant_kind(F.col("_v")))
    return fields.groupBy("jmsType", "field").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("_kind")).alias("kinds"))
