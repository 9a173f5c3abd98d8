"""Jobs that move messages between queue tables: relay, routing, dead letters, replay,
quarantine and ingest of broker exports.

Each job writes its output messages first and acknowledges the source messages second,
so a failure in between leaves them pending and they are delivered again (at least
once) instead of being lost.  Messages without an id cannot be acknowledged and are
picked up again by every run.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.functions.bodies import decode_error, decoded_content
from queueframe.functions.envelope import ENVELOPE_COLUMNS, bare_queue, new_message_id
from queueframe.functions.payload import BLANK, json_body, with_body_problem
from queueframe.operators.delivery import drop_redeliveries, one_per_key
from queueframe.sources.store import QueueStore

MESSAGE_SCHEMA_FIELDS = [("eventId", "bigint"), ("ts", "timestamp"), ("producer", "string"), ("seq", "bigint"),
                         ("amount", "double")]
DLQ_SUFFIX = ".DLQ"
ROUTED = "routed-"


def _stable(store: QueueStore, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once under the store root and return the stored rows."""
    path = f"{store.root}/results/{name}"
    df.write.mode("errorifexists").parquet(path)
    return store.spark.read.parquet(path)


def relay(store: QueueStore, source: str, target: str, select: Callable[[DataFrame], DataFrame] | None = None,
          transform: Callable[[DataFrame], DataFrame] | None = None, acknowledge: bool = True,
          run_id: str | None = None) -> DataFrame:
    """Copy the pending messages of ``source`` chosen by ``select`` to ``target``.

    Body and headers are kept; each relayed row gets a new messageId on ``target``.
    ``transform`` may rewrite the frame between read and write.  The relayed source
    messages are acknowledged after the write.  Returns the messages written.
    """
    picked = store.pending(source)
    if select is not None:
        picked = select(picked)
    picked = _stable(store, picked, f"relay-{run_id or source}-{new_run()}")
    out = picked if transform is None else transform(picked)
    out = out.select("content", "correlationId", "jmsType", new_message_id().alias("messageId"),
                     F.lit(target).alias("queue"))
    written = store.written(store.write(out))
    if acknowledge:
        store.acknowledge(picked)
    return written


def new_run() -> str:
    return uuid.uuid4().hex[:12]


def route_by_type(store: QueueStore, prefix: str = "typed.", unrouted: str = "unrouted") -> DataFrame:
    """Send every pending message to queue ``prefix + jmsType`` (``unrouted`` without a type).

    Redelivered copies are routed once.  Messages that earlier runs of this job have routed are
    left out: they are known by the writes that brought them.  One that came to the queue of its type
    in another way is returned, and stays where it is.  The others are acknowledged on their
    source queue after all target writes are published in one write.  Returns one row per
    message: messageId, source_queue, target_queue, content, correlationId, jmsType.
    """
    target = F.when(F.col("jmsType").isNull(), F.lit(unrouted)).otherwise(F.concat(F.lit(prefix), F.col("jmsType")))
    own = store.messages_by_write().filter(F.col("write").startswith(ROUTED)).select("queue", "messageId").distinct()
    routed = (drop_redeliveries(store.pending()).join(own, ["queue", "messageId"], "left_anti")
              .select("messageId", F.col("queue").alias("source_queue"), target.alias("target_queue"), "content", "correlationId", "jmsType"))
    routed = _stable(store, routed, f"route-{new_run()}")
    moved = routed.filter(F.col("source_queue") != F.col("target_queue"))
    store.write(moved.select("content", "correlationId", "jmsType", "messageId", F.col("target_queue").alias("queue")),
                write_id=f"{ROUTED}{new_run()}")
    store.acknowledge(moved.select("messageId", F.col("source_queue").alias("queue")))
    return routed


def dead_letters(pending: DataFrame, max_deliveries: int = 3) -> DataFrame:
    """Pending messages that are malformed or delivered ``max_deliveries`` times or more.

    Queues that are dead-letter queues themselves are skipped.  A message is a distinct
    (queue, messageId), or a single row without id; its copies are reduced to the
    greatest one (see ``one_per_key``).  Malformed means an empty body or one that is
    not a JSON object; a null body is not malformed.  Returns messageId, source_queue,
    target_queue, reason, content and the headers correlationId and jmsType.
    """
    live = pending.filter(~F.col("queue").endswith(DLQ_SUFFIX))
    with_id = (live.filter(F.col("messageId").isNotNull()).groupBy("queue", "messageId")
               .agg(F.max(F.struct("content", "correlationId", "jmsType")).alias("_m"),
                    F.count(F.lit(1)).alias("_n"))
               .select("queue", "messageId", "_m.*", "_n"))
    no_id = live.filter(F.col("messageId").isNull()).select("queue", "messageId", "content", "correlationId",
                                                            "jmsType", F.lit(1).alias("_n"))
    msgs = with_id.unionByName(no_id)
    c = F.col("content")
    malformed = c.isNotNull() & (c.rlike(BLANK) | json_body(c).isNull())
    reason = F.when(malformed, "malformed").when(F.col("_n") >= max_deliveries, "redelivered")
    return (msgs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("messageId", F.col("queue").alias("source_queue"),
                    F.concat(F.col("queue"), F.lit(DLQ_SUFFIX)).alias("target_queue"), "reason", "content",
                    "correlationId", "jmsType"))


def dead_letter_routing(store: QueueStore, max_deliveries: int = 3) -> DataFrame:
    """Move dead messages to ``<queue>.DLQ`` and acknowledge them on their queue.

    Returns messageId, source_queue, target_queue, reason and content of each.
    """
    dead = _stable(store, dead_letters(store.pending(), max_deliveries), f"dead-{new_run()}")
    store.write(dead.select("content", "correlationId", "jmsType", "messageId", F.col("target_queue").alias("queue")))
    store.acknowledge(dead.select("messageId", F.col("source_queue").alias("queue")))
    return dead.select("messageId", "source_queue", "target_queue", "reason", "content")


def dlq_replay(store: QueueStore, dlq: str = "orders" + DLQ_SUFFIX, target: str | None = None) -> DataFrame:
    """Republish dead-lettered messages whose bodies are now JSON objects to ``target``.

    One message per distinct id (or null-id row); the replayed ids are acknowledged on
    the dead-letter queue after the write, so a second run replays only null-id rows.
    """
    target = target or dlq[: -len(DLQ_SUFFIX)]
    pend = store.pending(dlq)
    msgs = one_per_key(pend.filter(F.col("messageId").isNotNull()), ["messageId"]).unionByName(
        pend.filter(F.col("messageId").isNull()))
    c = F.col("content")
    ok = json_body(c).isNotNull()
    replay = msgs.filter(ok).select(F.col("messageId").alias("source_message_id"), "content", "correlationId",
                                    "jmsType", F.lit(target).alias("queue"))
    replay = _stable(store, replay, f"replay-{new_run()}")
    store.write(replay.select("content", "correlationId", "jmsType", new_message_id().alias("messageId"), "queue"))
    store.acknowledge(replay.select(F.col("source_message_id").alias("messageId"), F.lit(dlq).alias("queue")))
    return replay


def quarantine(messages: DataFrame, fields=MESSAGE_SCHEMA_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined rows with reason) of messages checked against ``fields``."""
    flagged = with_body_problem(messages, fields)
    bad = flagged.filter(F.col("reason").isNotNull()).select("messageId", "queue", "reason", "content")
    good = flagged.filter(F.col("reason").isNull() & F.col("content").isNotNull()).select(*ENVELOPE_COLUMNS)
    return good, bad


def quarantine_to_tables(messages: DataFrame, root: str, fields=MESSAGE_SCHEMA_FIELDS) -> DataFrame:
    """Write parsed rows to ``root/outcome=parsed`` and failing rows, with their reason,
    to ``root/outcome=quarantine`` in one pass; returns the quarantine table."""
    flagged = with_body_problem(messages.filter(F.col("content").isNotNull()), fields)
    outcome = F.when(F.col("reason").isNull(), "parsed").otherwise("quarantine")
    (flagged.select(*ENVELOPE_COLUMNS, "reason", outcome.alias("outcome"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(root))
    # With a schema the table can be read when no row failed, or none was there at all.
    schema = ", ".join(f"{c} string" for c in (*ENVELOPE_COLUMNS, "reason", "outcome"))
    return (messages.sparkSession.read.schema(schema).parquet(root).filter("outcome = 'quarantine'")
            .select("messageId", "queue", "reason", "content"))


def ingest_export(store: QueueStore, raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Ingest a broker export into queue tables.

    Bodies are rendered as text (see ``bodies``); undecodable rows go to a quarantine
    table.  The rest lose their redelivered copies and every id already stored on its
    queue, then are appended in one write.  Returns the rows appended.
    """
    rendered = raw.select(decoded_content().alias("content"), "correlationId", "jmsType", "messageId",
                          bare_queue("queue").alias("queue"), decode_error().alias("_bad"),
                          *[F.col(c) for c in ("bodyKind",)])
    rendered.filter("_bad").drop("_bad").write.mode("append").parquet(quarantine_path)
    good = drop_redeliveries(rendered.filter(~F.col("_bad")).select(*ENVELOPE_COLUMNS))
    stored = store.messages().filter(F.col("messageId").isNotNull()).select("queue", "messageId").distinct()
    fresh_ids = good.filter(F.col("messageId").isNotNull()).join(stored, ["queue", "messageId"], "left_anti")
    fresh = fresh_ids.unionByName(good.filter(F.col("messageId").isNull()))
    return store.written(store.write(fresh, fill_ids=False))
