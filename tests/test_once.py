"""A consumer whose output and receipt appear together."""

import pytest

from queueframe.functions.envelope import ENVELOPE_SCHEMA
from queueframe.sources.once import OnceConsumer
from queueframe.sources.store import QueueStore


def test_every_message_takes_effect_once(spark, tmp_path):
    store = QueueStore(spark, str(tmp_path / "q"))

    def send(*rows):
        store.write(spark.createDataFrame([(c, None, None, i, "orders") for c, i in rows], ENVELOPE_SCHEMA), fill_ids=False)

    def handled():
        return sorted(r.content for r in consumer.output().collect())

    def fail(messages):
        messages.count()
        raise RuntimeError("made-up failure")

    consumer = OnceConsumer(store, "orders", "table")
    send(("a", "1"), ("a", "1"), ("b", "2"), ("x", None), ("x", None), ("y", None))
    with pytest.raises(RuntimeError):
        consumer.run(fail)
    stage = consumer.prepare(lambda m: m)
    assert handled() == [] and store.acks().count() == 0 and store.pending("orders").count() == 6
    consumer.commit(stage)
    assert handled() == ["a", "b", "x", "x", "y"] and store.acks().count() == 2
    assert not consumer.run(lambda m: m)
    with pytest.raises(RuntimeError):
        consumer.commit(stage)
    send(("x", None), ("c", "3"))
    store.compact()  # rows without an id stay in the queue, and stay remembered
    assert consumer.run(lambda m: m.select("content")) and not consumer.run(lambda m: m)
    assert handled() == ["a", "b", "c", "x", "x", "x", "y"]


def test_revoked_receipts(spark, tmp_path):
    store = QueueStore(spark, str(tmp_path / "q"))
    store.write(spark.createDataFrame([(c, None, None, c, "orders") for c in "abb"], ENVELOPE_SCHEMA))
    store.consume("orders")
    assert store.pending().count() == 0
    assert [r.content for r in store.revoke("orders", "2000-01-01", "2001-01-01").collect()] == []
    assert sorted(r.content for r in store.revoke("orders", "2000-01-01", "2100-01-01").collect()) == ["a", "b", "b"]
    assert store.revoke("orders", "2000-01-01", "2100-01-01").count() == 0
    assert store.pending().count() == 3 and store.acks().count() == 0
    store.consume("orders")
    store.compact()
    assert store.pending().count() == 0
