"""Jobs whose answer is partly open (generated ids, approximate values, stream timing),
checked against what is fixed: round trips, brute force and exact bounds."""

import duckdb
from pyspark.sql import functions as F

from queueframe.functions.encode import from_json_body, row_text
from queueframe.plans import outbox, queues, streams
from queueframe.plans.sql import MESSAGES_CTE, ts_field
from tests.conftest import rows_of, sql_rows


def _outbox(spark, folder):
    return spark.read.parquet(f"{folder}/outbox.parquet")


def _parsed_equals_outbox(spark, folder, msgs):
    o = _outbox(spark, folder)
    back = msgs.select(from_json_body(F.col("content"), o.schema).alias("p")).select("p.*")
    cols = [c for c in o.columns if c != "attrs"]
    assert back.select(*cols).exceptAll(o.select(*cols)).count() == 0
    assert o.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_queue_write(spark, odd):
    msgs = outbox.queue_write(spark, odd)
    _parsed_equals_outbox(spark, odd, msgs)
    o = _outbox(spark, odd)
    want = o.select(F.concat(F.lit("ID:"), F.col("outbox_id").cast("string")).alias("messageId"),
                    F.col("aggregate_id").cast("string").alias("correlationId"), F.col("event_type").alias("jmsType"))
    assert rows_of(msgs.select("messageId", "correlationId", "jmsType")) == rows_of(want)
    assert msgs.filter(F.col("queue") != "outbox").count() == 0


def test_outbox_to_queue(spark, odd):
    msgs = outbox.outbox_to_queue(spark, odd)
    _parsed_equals_outbox(spark, odd, msgs)
    o = _outbox(spark, odd)
    want = o.select(F.concat(F.lit("ID:outbox-"), F.col("outbox_id").cast("string")).alias("messageId"),
                    F.concat(F.col("aggregate_type"), F.lit(".events")).alias("queue"),
                    F.concat_ws(":", "aggregate_type", F.col("aggregate_id").cast("string")).alias("correlationId"))
    assert rows_of(msgs.select("messageId", "queue", "correlationId")) == rows_of(want)


def test_to_envelope(spark, odd):
    env = outbox.to_envelope_outbox(spark, odd)
    o = _outbox(spark, odd)
    assert rows_of(env.select("content", "correlationId", "jmsType")) == rows_of(
        o.select(row_text(o).alias("content"), F.col("aggregate_id").cast("string"), "event_type"))
    ids = [r.messageId for r in env.collect()]
    assert len(set(ids)) == len(ids) == o.count() and all(i.startswith("ID:") for i in ids)


def test_queue_write_stream_stores_first_offers(spark, odd):
    got = streams.queue_write_stream(spark, odd)
    cols = ["stream_id", "batch_id", "content", "correlationId", "jmsType", "queue"]
    want = sql_rows(odd, streams.PUBLISH_ONCE_SQL)
    assert rows_of(got.select(*cols)) == sorted([(s, b, c, k, j, q) for s, b, c, k, j, m, q in want],
                                               key=lambda r: tuple((x is None, str(x)) for x in r))
    assert got.filter(F.col("messageId").isNull()).count() == 0


def test_ack_latency_quantiles_within_rank_tolerance(spark, sf001):
    src = MESSAGES_CTE.replace("FROM queue_messages", f"FROM '{sf001}/queue_messages.parquet'")
    rows = duckdb.sql(f"""WITH {src},
        t AS (SELECT queue, messageId, min({ts_field()}) AS et FROM m WHERE messageId IS NOT NULL GROUP BY ALL),
        a AS (SELECT queue, messageId, min(acked_at) AT TIME ZONE 'UTC' AS at FROM '{sf001}/queue_acks.parquet' GROUP BY ALL)
        SELECT t.queue, list((epoch_us(a.at) - epoch_us(t.et)) / 1e6) FROM t JOIN a USING (queue, messageId)
        WHERE t.et IS NOT NULL GROUP BY t.queue""").fetchall()
    exact = {q: sorted(v) for q, v in rows}
    out = queues.ack_latency_quantiles(spark, sf001).collect()
    assert {r.queue for r in out} == set(exact)
    for r in out:
        vals = exact[r.queue]
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = vals[max(0, int((q - 0.01) * n) - 1)], vals[min(n - 1, int((q + 0.01) * n))]
            assert lo - 1e-6 <= got <= hi + 1e-6


def test_window_counts_stream_emits_exact_closed_windows(spark, sf001):
    got = {(r.queue, r.window_start): r.n_messages for r in streams.watermark_window_counts_stream(spark, sf001)
           .collect()}
    exact = dict(((q, w), n) for q, w, n in duckdb.sql(f"""WITH {MESSAGES_CTE.replace('FROM queue_messages',
        f"FROM '{sf001}/queue_messages.parquet'")}, t AS (SELECT queue, {ts_field()} AS et FROM m)
        SELECT queue, time_bucket(INTERVAL 1 HOUR, et), count(*) FROM t WHERE et IS NOT NULL GROUP BY ALL""").fetchall())
    assert got and all(exact[k] == n for k, n in got.items())
    assert len(got) >= 0.9 * len(exact)


def test_stream_join_pairs_match_brute_force(spark, sf001):
    got = rows_of(streams.order_payment_stream_join(spark, sf001).select(
        "orderId", "order_event_id", "payment_event_id", "latency_seconds"))
    src = MESSAGES_CTE.replace("FROM queue_messages", f"FROM '{sf001}/queue_messages.parquet'")
    from queueframe.plans.sql import int_field, str_field
    want = sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in duckdb.sql(f"""
        WITH {src}, e AS (SELECT jmsType, {int_field('eventId')} AS id, {str_field('orderId')} AS oid, {ts_field()} AS ts
                         FROM m),
        o AS (SELECT * FROM e WHERE jmsType = 'order.created' AND oid IS NOT NULL AND ts IS NOT NULL),
        p AS (SELECT * FROM e WHERE jmsType = 'payment.captured' AND oid IS NOT NULL AND ts IS NOT NULL)
        SELECT o.oid, o.id, p.id, (epoch_us(p.ts) - epoch_us(o.ts)) / 1e6 FROM o JOIN p ON o.oid = p.oid
        AND p.ts >= o.ts AND p.ts <= o.ts + INTERVAL 24 HOUR""").fetchall()),
        key=lambda r: tuple((x is None, str(x)) for x in r))
    assert got == want


def test_first_payment_stream_matches_batch_for_closed_orders(spark, sf001):
    from queueframe.plans import orders
    got = streams.order_first_payment_stream(spark, sf001)
    batch = orders.order_payment_latency(spark, sf001)
    assert got.count() > 0.5 * batch.count()
    j = got.alias("s").join(batch.alias("b"), ["orderId", "order_ts"], "left")
    assert j.filter(~F.col("s.payment_ts").eqNullSafe(F.col("b.payment_ts"))).count() == 0
    assert got.select("order_event_id").distinct().count() == got.count()
