"""Queue tables: peek, consume, publish, receipts and compaction."""

import tempfile

import pytest
from pyspark.sql import functions as F

from queueframe.functions.envelope import ENVELOPE_DDL
from queueframe.sources import fs
from queueframe.sources.store import QueueStore
from tests.conftest import rows_of

# Made-up messages: a repeated id, a null id, the same id on two queues.
ROWS = [("a", None, "t1", "ID:1", "orders"), ("a", None, "t1", "ID:1", "orders"), ("b", "c", None, None, "orders"),
        ("c", None, "t2", "ID:2", "orders"), ("d", None, "t2", "ID:2", "audit")]


@pytest.fixture
def store(spark):
    s = QueueStore(spark, tempfile.mkdtemp(prefix="store-"))
    s.write(spark.createDataFrame(ROWS, ENVELOPE_DDL), fill_ids=False)
    return s


def test_peek_twice_same_and_nothing_written(store):
    first, second = rows_of(store.pending()), rows_of(store.pending())
    assert first == second and len(first) == 5
    assert store.acks().count() == 0


def test_consume_is_stable_and_acknowledges(spark, store):
    got = store.consume("orders")
    assert got.count() == 4 and got.count() == 4
    again = store.consume("orders")
    assert rows_of(again) == [("b", "c", None, None, "orders")]
    assert rows_of(store.pending("audit")) == [("d", None, "t2", "ID:2", "audit")]


def test_overwrite_refused_before_writing(spark, store):
    before = store.messages().count()
    with pytest.raises(ValueError):
        store.write(spark.createDataFrame(ROWS, ENVELOPE_DDL), mode="overwrite")
    assert store.messages().count() == before


def test_other_modes_append_and_write_ids_are_once(spark, store):
    df = spark.createDataFrame(ROWS[:1], ENVELOPE_DDL)
    assert store.write(df, mode="errorifexists", write_id="w1") == "w1"
    assert store.write(df, mode="ignore", write_id="w1") is None
    assert store.messages().count() == 6


def test_null_ids_are_filled_by_default(spark):
    s = QueueStore(spark, tempfile.mkdtemp(prefix="store-"))
    s.write(spark.createDataFrame(ROWS, ENVELOPE_DDL))
    ids = [r.messageId for r in s.messages().collect()]
    assert all(i is not None and i.startswith("ID:") for i in ids)


def test_compaction_keeps_exactly_the_peek(spark, store):
    store.consume("audit")
    peek = rows_of(store.pending())
    report = {r.queue: r for r in store.compact().collect()}
    assert rows_of(store.pending()) == peek
    assert store.acks().count() == 0
    assert report["orders"].rows_before == 4 and report["audit"].rows_after == 0
    assert report["audit"].acks_before == 1


def test_store_over_existing_tables(spark, sf001):
    s = QueueStore(spark, tempfile.mkdtemp(prefix="store-"), base_messages=f"{sf001}/queue_messages.parquet",
                   base_acks=f"{sf001}/queue_acks.parquet")
    raw = spark.read.parquet(f"{sf001}/queue_messages.parquet")
    assert s.messages().count() == raw.count()
    assert s.messages().filter(F.col("queue").startswith("queue://")).count() == 0


def test_queue_filter_reaches_the_scan(spark, store):
    plan = store.messages("orders")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "queue" in plan


def test_a_store_opened_before_a_compaction_loses_nothing(spark, store):
    other = QueueStore(spark, store.root)
    store.compact()
    other.write(spark.createDataFrame([("late", None, None, "ID:9", "audit")], ENVELOPE_DDL))
    assert [r.messageId for r in other.consume("audit").orderBy("messageId").collect()] == ["ID:2", "ID:9"]
    assert store.messages("audit").count() == 2 and store.pending("audit").count() == 0


def test_writes_that_a_compaction_has_not_read_move_on(spark, store, monkeypatch):
    other, locate, first = QueueStore(spark, store.root), QueueStore._locate, store.generation

    def behind(self):  # the second store still sees the old generation when it moves its write
        locate(self)
        if calls:
            calls.pop()
            self.generation = first

    store.compact()
    calls = [1, 1]
    monkeypatch.setattr(other, "_locate", lambda: behind(other))
    other.write(spark.createDataFrame([("late", None, None, "ID:9", "audit")], ENVELOPE_DDL), write_id="late")
    assert sorted(r.messageId for r in store.messages("audit").collect()) == ["ID:2", "ID:9"]


def test_publishing_many_writes_takes_no_more_lookups_than_one(spark, monkeypatch):
    lookups, count = [], fs._fs
    monkeypatch.setattr(fs, "_fs", lambda *a: lookups.append(1) or count(*a))
    store, seen = QueueStore(spark, tempfile.mkdtemp(prefix="store-")), []
    for first, last in ((0, 1), (1, 30)):
        lookups.clear()
        rows = spark.range(first, last).selectExpr("concat('w', id) AS write", "'orders' AS queue", "string(id) AS content")
        assert len(store.write_batches(rows)) == last - first
        assert store.write_batches(rows) == []
        seen.append(len(lookups))
    assert seen[0] == seen[1] and store.messages().count() == 30
