"""Emptying many broker queues into queue tables, each queue as a whole or not at all.

Several consumers share a queue, and one message that is not text makes the whole queue fail.
So no consumer may acknowledge before all of them have looked.  The consumers run as one barrier
stage: each stores what it received, all tell each other what they found, and only then does each
acknowledge, over the connection that it has kept open.  What a failed queue held returns to the
broker as the connections close.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

from queueframe.functions.envelope import ENVELOPE_SCHEMA
from queueframe.session import ship_package
from queueframe.sources import fs
from queueframe.sources.broker import Settings, connect, store_messages, target
from queueframe.sources.providers import NotTextMessage
from queueframe.sources.store import QueueStore

REPORT = "queue string, drained boolean, n_messages long, reason string"


def _take(settings: Settings, folder: str, agree) -> tuple[int, str | None]:
    """One consumer's share of a queue: how many messages it stored, and why the queue failed if it did."""
    client, reason, handles, stored = connect(settings), None, [], 0
    name = uuid.uuid4().hex
    files, place = target(folder)
    try:
        try:
            stored, handles = store_messages(settings, client, files, f"{place}/.{name}")
        except NotTextMessage as found:
            reason = str(found)
        reason = next((r for queue, r in agree(settings.queue, reason) if queue == settings.queue and r), None)
        if reason is None:
            files.move(f"{place}/.{name}", f"{place}/{name}.parquet")
        agree(settings.queue, None)  # from here on the whole queue is stored
        for handle in handles if reason is None else []:
            client.ack(handle)
    finally:
        client.close()
    return (stored, None) if reason is None else (0, reason)


def _publish(store: QueueStore, drains: str) -> None:
    """Append stored drains to the queue tables, also those of a run that stopped before it came to this."""
    for drain in fs.list_names(store.spark, drains):
        done = f"{drains}/{drain}/_appended"
        if not fs.exists(store.spark, done):
            rows = store.spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{drains}/{drain}")
            store.write(rows, write_id=drain, fill_ids=False)
            fs.write_text(store.spark, done, "")


def drain_queues(store: QueueStore, options: dict[str, str], queues: list[str], consumers: int = 2, at_once: int | None = None) -> DataFrame:
    """Move all messages of ``queues`` to ``store``; returns ``queue, drained, n_messages, reason`` for each.

    ``consumers`` share each queue, and ``at_once`` queues are drained side by side (as many as there are
    cores for by default; the stage starts when all of its tasks have one).  A queue with a message that is not
    text keeps all of its messages, and the others are drained all the same.  Messages are stored before they
    are acknowledged, so a crash can deliver some again but loses none.
    """
    spark, queues = store.spark, sorted(set(queues))
    if not queues:
        return spark.createDataFrame([], REPORT)
    settings = [Settings.parse({**options, "queue": q, "acknowledge": "true"}, "read") for q in queues]
    at_once = min(at_once or max(1, spark.sparkContext.defaultParallelism // consumers), len(queues))
    ship_package(spark)
    drains = fs.qualified(spark, f"{store.root}/_drained")
    _publish(store, drains)
    folder = f"{drains}/drain-{uuid.uuid4().hex}"
    fs.mkdirs(spark, folder)

    def consume(batches):
        import pyarrow as pa
        from pyspark import BarrierTaskContext
        task = BarrierTaskContext.get()
        place, report = task.partitionId() // consumers, []
        for _ in batches:
            pass

        def agree(queue, reason):
            return [json.loads(said) for said in task.allGather(json.dumps([queue, reason]))]

        for first in range(0, len(settings), at_once):
            if first + place < len(settings):
                mine = settings[first + place]
                report.append((mine.queue, *_take(mine, folder, agree)))
            else:  # no queue left for this task, but the others wait for its word
                agree(None, None), agree(None, None)
        yield pa.RecordBatch.from_pydict({"queue": [r[0] for r in report], "n": [r[1] for r in report], "reason": [r[2] for r in report]},
                                         schema=pa.schema([("queue", pa.string()), ("n", pa.int64()), ("reason", pa.string())]))

    tasks = consumers * at_once
    shares = spark.range(0, tasks, 1, tasks).mapInArrow(consume, "queue string, n long, reason string", barrier=True)
    shares.write.parquet(f"{folder}/_shares")
    _publish(store, drains)
    return (spark.read.parquet(f"{folder}/_shares").groupBy("queue").agg({"n": "sum", "reason": "max"})
            .selectExpr("queue", "`max(reason)` IS NULL AS drained", "`sum(n)` AS n_messages", "`max(reason)` AS reason"))
