"""Delivery behaviour of the stream jobs: replays, restarts and failing handlers."""

import glob
import json
import os
import tempfile
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from queueframe.functions.envelope import ENVELOPE_DDL
from queueframe.plans import streams
from queueframe.session import checkpoint_root
from queueframe.sources import fs
from queueframe.sources.store import QueueStore
from queueframe.streaming import jobs
from queueframe.streaming.sinks import OnceSink, QueueBatchWriter, stream_id_for
from queueframe.streaming.state import _first_payments
from tests.conftest import rows_of

OFFER_DDL = "stream_id string, batch_id bigint, offer_seq bigint, " + ENVELOPE_DDL


def _msgs(spark, start, n, queue="orders"):
    # Made-up messages with ids ID:<i>.
    return spark.createDataFrame([(f'{{"i": {i}}}', None, "t", f"ID:{i}", queue) for i in range(start, start + n)],
                                 ENVELOPE_DDL)


def test_once_sink_ignores_replays_in_any_order(spark):
    sink = OnceSink(spark, tempfile.mkdtemp(prefix="once-"))
    # Offers of batch ids 0, 1, 1, 0 for stream s, and a second stream reusing batch id 0.
    offers = [("s", 0, 0, "a"), ("s", 1, 1, "b"), ("s", 1, 1, "b"), ("s", 1, 2, "b2"), ("s", 0, 3, "a2"),
              ("u", 0, 0, "c")]
    df = spark.createDataFrame([(s, b, o, c, None, None, None, "q") for s, b, o, c in offers], OFFER_DDL)
    sink.write_offers(df)
    sink.write_offers(df)
    got = sorted((r.stream_id, r.batch_id, r.content) for r in sink.read().collect())
    assert got == [("s", 0, "a"), ("s", 1, "b"), ("s", 1, "b"), ("u", 0, "c")]
    assert sink.write_batch(df.limit(1), "s", 0) is False


def test_publishing_many_batches_takes_no_more_lookups_than_one(spark, monkeypatch):
    lookups, count = [], fs._fs
    monkeypatch.setattr(fs, "_fs", lambda *a: lookups.append(1) or count(*a))
    sink, seen = OnceSink(spark, tempfile.mkdtemp(prefix="once-")), []
    for first, last in ((0, 1), (1, 30)):
        lookups.clear()
        offers = spark.range(first, last).selectExpr("'s' AS stream_id", "id AS batch_id", "id AS offer_seq", "string(id) AS content")
        assert len(sink.write_offers(offers)) == last - first and sink.write_offers(offers) == []
        seen.append(len(lookups))
    assert seen[0] == seen[1] and sink.read().count() == 30


def test_stream_id_survives_restart_only_with_the_same_checkpoint(spark):
    ck = tempfile.mkdtemp(prefix="ck-")
    assert stream_id_for(spark, ck) == stream_id_for(spark, ck)
    assert stream_id_for(spark, tempfile.mkdtemp(prefix="ck-")) != stream_id_for(spark, ck)


def test_pending_stream_resumes_after_restart(spark):
    root = tempfile.mkdtemp(prefix="qs-")
    store = QueueStore(spark, f"{root}/q")
    sink = OnceSink(spark, f"{root}/out")
    store.write(_msgs(spark, 0, 5))
    store.acknowledge(spark.createDataFrame([("ID:1", "orders")], "messageId string, queue string"))
    store = QueueStore(spark, f"{root}/q")
    jobs.read_pending_stream(store, sink, f"{root}/ck", max_files=1)
    store.write(_msgs(spark, 5, 3))
    jobs.read_pending_stream(store, sink, f"{root}/ck", max_files=1)
    assert sorted(r.messageId for r in sink.read().collect()) == [f"ID:{i}" for i in (0, 2, 3, 4, 5, 6, 7)]


def test_failed_handler_acknowledges_nothing_and_restart_redelivers(spark):
    root = tempfile.mkdtemp(prefix="cs-")
    store = QueueStore(spark, f"{root}/q")
    store.write(_msgs(spark, 0, 4))
    out = OnceSink(spark, f"{root}/out")
    ck = f"{root}/ck"

    def failing(df, batch_id):
        raise RuntimeError("made-up handler failure for a test")

    with pytest.raises(Exception):
        jobs.consume_stream(store, "orders", failing, ck)
    assert store.acks().count() == 0
    sid = stream_id_for(spark, ck)
    jobs.consume_stream(store, "orders", lambda df, b: out.write_batch(df, sid, b), ck)
    assert sorted(r.messageId for r in out.read().collect()) == [f"ID:{i}" for i in range(4)]
    assert store.pending("orders").count() == 0


def test_queue_batch_writer_is_exactly_once(spark):
    store = QueueStore(spark, tempfile.mkdtemp(prefix="qw-"))
    w = QueueBatchWriter(store, "stream-1")
    batch = _msgs(spark, 0, 3).withColumn("messageId", F.lit(None).cast("string"))
    w(batch, 0)
    w(batch, 0)
    w(batch, 1)
    rows = store.messages().collect()
    assert len(rows) == 6 and all(r.messageId for r in rows)


def test_drop_redeliveries_stream_matches_batch(spark, sf001):
    from queueframe.plans import streams
    from queueframe.plans.streams import DROP_REDELIVERIES_STREAM_SQL
    from tests.conftest import sql_rows
    assert rows_of(streams.drop_redeliveries_stream(spark, sf001)) == sql_rows(sf001, DROP_REDELIVERIES_STREAM_SQL)


def test_write_stream_to_queue_in_update_mode(spark, tmp_path):
    from queueframe.functions.envelope import to_envelope
    store = QueueStore(spark, str(tmp_path / "q"))
    src = tmp_path / "src"
    _msgs(spark, 0, 6).write.parquet(str(src / "w1"))
    stream = spark.readStream.schema(ENVELOPE_DDL).option("recursiveFileLookup", "true").parquet(str(src))
    counts = stream.groupBy("jmsType").agg(F.count(F.lit(1)).alias("n"))
    out = to_envelope(counts, queue="counts", content=F.to_json(F.struct("jmsType", "n")))
    q = jobs.write_stream_to_queue(out, store, str(tmp_path / "ck"), "update", {"availableNow": True})
    q.awaitTermination(120)
    assert [r.content for r in store.messages("counts").collect()] == ['{"jmsType":"t","n":6}']


def test_archive_filter_reads_only_matching_partitions(spark, sf001):
    from queueframe.plans import streams
    archive = streams.queue_archive(spark, sf001)
    picked = archive.filter((F.col("queue") == "orders") & (F.col("event_date") == "2026-03-03"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(queue" in plan and "(queue" in plan and "event_date" in plan
    assert picked.count() > 0


def _two_parts(spark, src, name, folder):
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    halves = df.randomSplit([0.5, 0.5], seed=7)
    return halves, df


def test_running_aggregate_survives_restart(spark, sf001, tmp_path):
    from queueframe.plans.queues import PENDING_BY_TYPE_VALUE_SQL
    from tests.conftest import sql_rows
    (a, b), _ = _two_parts(spark, tmp_path, "queue_messages", sf001)
    src = tmp_path / "src"
    acks = spark.read.parquet(f"{sf001}/queue_acks.parquet")
    sink = OnceSink(spark, str(tmp_path / "out"))
    ck = str(tmp_path / "ck")
    sid = stream_id_for(spark, ck)
    for i, part in enumerate((a, b)):
        part.write.parquet(str(src / f"p{i}"))
        stream = jobs.message_file_stream(spark, str(src / "*"))
        agg = jobs.pending_by_type(stream, acks)
        jobs.run_until_idle(agg.writeStream.outputMode("complete").option("checkpointLocation", ck)
                            .foreachBatch(sink.foreach_batch(sid)))
    out = sink.read()
    last = out.filter(F.col("batch_id") == out.agg(F.max("batch_id")).first()[0])
    got = rows_of(last.select("jmsType", "n_messages", "total_amount"))
    assert got == sql_rows(sf001, PENDING_BY_TYPE_VALUE_SQL)


def test_kafka_archive_and_bridge_survive_restart(spark, sf001, tmp_path):
    from queueframe.plans.streams import KAFKA_DDL
    (a, b), whole = _two_parts(spark, tmp_path, "kafka_records", sf001)
    src = tmp_path / "src"
    store = QueueStore(spark, str(tmp_path / "q"))
    for i, part in enumerate((a, b)):
        part.write.parquet(str(src / f"p{i}"))
        for _ in range(2):
            records = spark.readStream.schema(KAFKA_DDL).parquet(str(src / "*"))
            jobs.archive(records.drop("headers"), str(tmp_path / "archive"), str(tmp_path / "ck1"), ["topic"])
            jobs.kafka_to_queue(spark.readStream.schema(KAFKA_DDL).parquet(str(src / "*")), store,
                                str(tmp_path / "ck2"))
    archived = spark.read.parquet(str(tmp_path / "archive"))
    assert archived.count() == whole.count()
    assert archived.select("topic", "partition", "offset").distinct().count() == whole.count()
    assert store.messages().count() == whole.filter("value IS NOT NULL").count()


def test_limited_micro_batches_do_not_read_the_receipts_again(spark):
    root = tempfile.mkdtemp(prefix="qs-")
    store = QueueStore(spark, f"{root}/q")
    for i in range(3):
        store.write(_msgs(spark, 2 * i, 2))
    store.acknowledge(spark.createDataFrame([("ID:1", "orders")], "messageId string, queue string"))
    plans = []

    class Watched(OnceSink):
        def foreach_batch(self, stream_id):
            def run(df, batch_id):
                plans.append(df._jdf.queryExecution().toString())
                self.write_batch(df, stream_id, batch_id)
            return run

    sink = Watched(spark, f"{root}/out")
    jobs.read_pending_stream(store, sink, f"{root}/ck", max_files=1)
    assert sorted(r.messageId for r in sink.read().collect()) == [f"ID:{i}" for i in (0, 2, 3, 4, 5)]
    assert plans and not any("Join" in plan for plan in plans)


def test_one_state_answers_many_orders():
    hour, kept = 3_600_000_000, []
    state = SimpleNamespace(exists=False, getCurrentWatermarkMs=lambda: 30 * 3_600_000, update=kept.append,
                            setTimeoutTimestamp=kept.append, remove=lambda: None)
    events = pd.DataFrame([("a", "order", 1, hour), ("a", "payment", 2, 3 * hour), ("a", "payment", 3, 2 * hour),
                           ("b", "payment", 4, hour), ("b", "order", 5, 2 * hour), ("c", "order", 6, 20 * hour)],
                          columns=["orderId", "kind", "eventId", "us"])
    rows = pd.concat(_first_payments(24 * hour)((0,), [events], state))
    assert [(r.orderId, r.order_event_id, r.latency_seconds) for r in rows.fillna(-1).itertuples()] == [("a", 1, 3600.0), ("b", 5, -1.0)]
    assert json.loads(kept[0][0]) == {"c": [{"6": 20 * hour}, {}]} and kept[1] == 44 * 3_600_000


def _hours_in_files(folder, files, first=0):
    """Message files with an event at each given hour, changed one after the other against the order of their names."""
    folder.mkdir(exist_ok=True)
    for i, hours in enumerate(files, first):
        bodies = ["{}" if h is None else json.dumps({"ts": f"2026-03-{1 + h // 24:02d}T{h % 24:02d}:30:00Z"}) for h in hours]
        name = folder / f"part-{99 - i}.parquet"
        pd.DataFrame({"content": bodies, "correlationId": "c", "jmsType": "t", "messageId": "m", "queue": "queue://q"}).to_parquet(name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))


def _a_batch_for_each_file(spark, source, root):
    jobs.archive(jobs.window_counts(jobs.message_file_stream(spark, str(source), max_files=1)), f"{root}/out", f"{root}/ck", [])
    return rows_of(spark.read.parquet(f"{root}/out"))


# Late hours right after the file that makes them late, one file further on, and after a file without events.
HOURS = [[0, 1, 2], [5, 1], [2, 3, 6], [0, 2, 5, 9], [None], [3, 7, 10], [7, 8, 12], [1, 9, 10], [20, 12], [11, 12, 21]]


def test_window_counts_take_no_micro_batch_for_each_file(spark, tmp_path):
    source = tmp_path / "queue_messages.parquet"
    _hours_in_files(source, HOURS)
    commits = f"{checkpoint_root(spark).removeprefix('file:')}/watermark_window_counts_stream-*/**/commits/[0-9]*"
    before = set(glob.glob(commits, recursive=True))
    got = rows_of(streams.watermark_window_counts_stream(spark, str(tmp_path)))
    assert 0 < len(set(glob.glob(commits, recursive=True)) - before) < 5
    want = _a_batch_for_each_file(spark, source, tmp_path)
    assert got == want and sum(r[-1] for r in got) < sum(len(hours) for hours in HOURS) - 4


def test_window_counts_go_on_after_a_restart(spark, tmp_path):
    for first, last in ((0, 6), (6, len(HOURS))):
        _hours_in_files(tmp_path / "in", HOURS[first:last], first)
        jobs.archive_window_counts(spark, str(tmp_path / "in"), f"{tmp_path}/counts", f"{tmp_path}/checkpoint")
        want = _a_batch_for_each_file(spark, tmp_path / "in", tmp_path)
        assert rows_of(spark.read.parquet(f"{tmp_path}/counts")) == want
