"""Jobs that move messages acknowledge what they moved: a rerun moves nothing again,
except rows without an id, which can never be acknowledged."""

import tempfile

from pyspark.sql import functions as F

from queueframe.operators.outbox import publish_outbox
from queueframe.operators.routing import dead_letter_routing, dlq_replay, ingest_export, relay, route_by_type
from queueframe.sources.store import QueueStore


def _store(spark, folder):
    return QueueStore(spark, tempfile.mkdtemp(prefix="rerun-"), base_messages=f"{folder}/queue_messages.parquet",
                      base_acks=f"{folder}/queue_acks.parquet")


def _only_null_ids(df):
    return df.filter(F.col("messageId").isNotNull()).count() == 0


def test_relay_twice(spark, sf001):
    store = _store(spark, sf001)
    def pick(df):
        return df.filter(F.col("jmsType") == "order.cancelled")

    first = relay(store, "orders", "orders.review", select=pick)
    second = relay(store, "orders", "orders.review", select=pick)
    nulls = store.pending("orders").filter(F.col("messageId").isNull() & (F.col("jmsType") == "order.cancelled"))
    assert first.count() > second.count() == nulls.count()


def test_dlq_replay_twice(spark, sf001):
    store = _store(spark, sf001)
    first = dlq_replay(store, "orders.DLQ")
    second = dlq_replay(store, "orders.DLQ")
    assert first.count() > 0 and second.filter(F.col("source_message_id").isNotNull()).count() == 0


def test_dead_letters_twice(spark, sf001):
    store = _store(spark, sf001)
    first = dead_letter_routing(store)
    second = dead_letter_routing(store)
    assert first.count() > 0 and _only_null_ids(second)


def test_route_twice(spark, sf001):
    store = _store(spark, sf001)
    first = route_by_type(store)
    second = route_by_type(store)
    assert first.count() > 0 and _only_null_ids(second)


def test_ingest_twice(spark, sf001):
    store = QueueStore(spark, tempfile.mkdtemp(prefix="rerun-"))
    raw = spark.read.parquet(f"{sf001}/raw_messages.parquet")
    q = tempfile.mkdtemp(prefix="quarantine-")
    first = ingest_export(store, raw, q)
    second = ingest_export(store, raw, q)
    assert first.count() > 0 and _only_null_ids(second)


def test_outbox_publish_twice(spark, sf001):
    store = QueueStore(spark, tempfile.mkdtemp(prefix="rerun-"))
    o = spark.read.parquet(f"{sf001}/outbox.parquet")
    assert publish_outbox(store, o).count() == o.count()
    assert publish_outbox(store, o).count() == 0


def test_status_merges_are_idempotent_and_order_free(spark, sf001):
    from queueframe.operators.upsert import StatusTable
    from queueframe.plans.orders import order_status_events
    from queueframe.plans.tables import messages
    from tests.conftest import rows_of
    ev = order_status_events(messages(spark, sf001))
    cut = F.lit("2026-03-05T00:00:00Z").cast("timestamp")
    first, second = ev.filter(F.col("ts") < cut), ev.filter(F.col("ts") >= cut)
    forward = StatusTable(spark, tempfile.mkdtemp(prefix="status-"))
    assert forward.merge(first) and forward.merge(second)
    before = rows_of(forward.status())
    assert not forward.merge(first) and not forward.merge(second)
    assert rows_of(forward.status()) == before
    backward = StatusTable(spark, tempfile.mkdtemp(prefix="status-"))
    backward.merge(second)
    backward.merge(first)
    assert rows_of(backward.status()) == before


def test_small_merge_rewrites_only_touched_buckets(spark):
    import datetime as dt
    from queueframe.operators.upsert import StatusTable
    table = StatusTable(spark, tempfile.mkdtemp(prefix="status-"), buckets=16)
    t0 = dt.datetime(2026, 3, 2)
    # Made-up order events: 200 orders created, then one order shipped.
    first = spark.createDataFrame([(f"ORD-{i}", i, t0, "order.created") for i in range(200)],
                                  "orderId string, eventId bigint, ts timestamp, jmsType string")
    table.merge(first)
    table.merge(spark.createDataFrame([("ORD-7", 1000, t0 + dt.timedelta(hours=1), "shipment.dispatched")],
                                      "orderId string, eventId bigint, ts timestamp, jmsType string"))
    state = table._state()
    assert len(set(state["buckets"].values())) == 2
    assert sum(v == state["versions"][-1] for v in state["buckets"].values()) == 1
    rows = {r.orderId: (r.status, r.n_events) for r in table.status().collect()}
    assert len(rows) == 200 and rows["ORD-7"] == ("shipment.dispatched", 2) and rows["ORD-8"] == ("order.created", 1)
