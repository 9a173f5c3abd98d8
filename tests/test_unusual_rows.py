"""Rows that are rare in practice must not fail a job or change a table's types."""

import pytest

from queueframe.operators.delivery import exact_sum
from queueframe.operators.orders import order_payment_reconciliation
from queueframe.operators.routing import quarantine_to_tables, route_by_type
from queueframe.plans import streams
from queueframe.session import scratch_dir
from queueframe.sources.store import QueueStore

ENVELOPE = "content string, correlationId string, jmsType string, messageId string, queue string"


def test_one_huge_amount_does_not_fail_a_sum(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 1.0), ("c", None)]
    got = dict(spark.createDataFrame(rows, "k string, amount double").groupBy("k").agg(exact_sum("amount")).collect())
    assert got == {"a": pytest.approx(0.3), "b": 1e30, "c": None}


def test_huge_amounts_are_reconciled(spark):
    body = '{"eventId": %d, "orderId": "%s", "amount": %s}'
    rows = [(body % (i, order, amount), None, kind, f"m{i}", "q") for i, (order, amount, kind) in enumerate([
        ("a", "1e30", "order.created"), ("a", "1e30", "payment.captured"), ("b", "5", "order.created"), ("b", "4.99", "payment.captured"),
        ("c", "2", "payment.captured"), ("d", "3", "order.created")])]
    got = {r.orderId: r.status for r in order_payment_reconciliation(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == {"a": "settled", "b": "underpaid", "c": "orphan_payment", "d": "unpaid"}


def test_quarantine_is_empty_when_every_body_is_valid(spark):
    ok = spark.createDataFrame([('{"eventId": 1}', None, None, "m1", "q")], ENVELOPE)
    for rows in (ok, ok.limit(0)):
        assert quarantine_to_tables(rows, scratch_dir(spark, "quarantine")).count() == 0


def test_queues_named_like_targets_are_routed_too(spark):
    store = QueueStore(spark, scratch_dir(spark, "route"))
    store.write(spark.createDataFrame([("x", None, "b", "m1", "typed.a"), ("y", None, "b", "m2", "typed.b")], ENVELOPE))
    assert sorted((r.messageId, r.target_queue) for r in route_by_type(store).collect()) == [("m1", "typed.b"), ("m2", "typed.b")]
    # What the first run has routed is not routed again; a message that came there by itself still waits.
    assert [r.messageId for r in route_by_type(store).collect()] == ["m2"]
    assert sorted((r.messageId, r.queue) for r in store.pending().collect()) == [("m1", "typed.b"), ("m2", "typed.b")]


def test_stored_batches_keep_their_types(spark, sf001):
    types = dict(streams.publish_once(spark, sf001).dtypes)
    assert types["batch_id"] == "bigint" and types["stream_id"] == "string"
