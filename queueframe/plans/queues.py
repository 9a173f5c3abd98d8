"""Jobs over queue tables: peek, consume, depth, reconciliation and delivery reports.

Input tables: ``queue_messages`` (envelope rows as drained from brokers; queue names
may carry a ``queue://`` prefix) and ``queue_acks`` (one row per acknowledgement of a
messageId on a bare queue name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.functions.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from queueframe.functions.redact import redacted
from queueframe.operators import delivery, timeline
from queueframe.plans import tables
from queueframe.plans.sql import BARE_QUEUE, ISO_TS, MESSAGES_CTE, PENDING_CTE, exact_sum, num_field, ts_field
from queueframe.sources.once import OnceConsumer
from queueframe.sources.store import pending_messages
from queueframe.session import scratch_dir
from queueframe.sources.views import queue_sql_view as queue_sql_view_of


def _pending(spark: SparkSession, folder: str) -> DataFrame:
    return pending_messages(tables.messages(spark, folder), tables.acks(spark, folder))


def queue_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every pending message of all queues, without acknowledging anything."""
    return tables.store(spark, folder, "queue_read").pending()


QUEUE_READ_SQL = f"WITH {MESSAGES_CTE}, {PENDING_CTE} SELECT content, correlationId, jmsType, messageId, queue FROM p"


def pending_by_type_value(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages of each type wait unacknowledged, and what they are worth."""
    return delivery.pending_by_type(_pending(spark, folder))


PENDING_BY_TYPE_VALUE_SQL = (f"WITH {MESSAGES_CTE}, {PENDING_CTE} SELECT jmsType, count(*) AS n_messages, "
                             f"{exact_sum(num_field('amount'))} AS total_amount FROM p GROUP BY jmsType")


def queue_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: rows stored, messages, acknowledged messages and pending messages."""
    return delivery.queue_depth(tables.messages(spark, folder), tables.acks(spark, folder))


QUEUE_DEPTH_SQL = f"""
WITH {MESSAGES_CTE},
ids AS (SELECT DISTINCT queue, messageId FROM m WHERE messageId IS NOT NULL),
acked AS (SELECT queue, count(*) AS n FROM ids WHERE EXISTS
          (SELECT 1 FROM queue_acks a WHERE a.messageId = ids.messageId AND a.queue = ids.queue) GROUP BY queue),
per AS (SELECT queue, count(*) AS n_rows,
        count(DISTINCT messageId) + count(*) FILTER (WHERE messageId IS NULL) AS n_messages FROM m GROUP BY queue)
SELECT per.queue, n_rows, n_messages, coalesce(acked.n, 0) AS n_acked, n_messages - coalesce(acked.n, 0) AS n_pending
FROM per LEFT JOIN acked USING (queue)"""


def queue_depth_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and hour: messages stored and acknowledged, how many wait at its end, and its peak."""
    return timeline.queue_depth_timeline(tables.table(spark, folder, "queue_stores"), tables.acks(spark, folder))


QUEUE_DEPTH_TIMELINE_SQL = """
WITH s AS (SELECT messageId, queue, min(stored_at) AS t FROM queue_stores GROUP BY ALL),
a AS (SELECT messageId, queue, min(acked_at) AS t FROM queue_acks GROUP BY ALL),
moves AS (SELECT queue, t, 1 AS stored, 0 AS gone FROM s
          UNION ALL SELECT queue, greatest(s.t, a.t), 0, 1 FROM s JOIN a USING (messageId, queue)),
instants AS (SELECT queue, t, sum(stored) AS stored, sum(gone) AS gone FROM moves GROUP BY ALL),
running AS (SELECT *, date_trunc('hour', t) AS hour, sum(stored - gone) OVER (PARTITION BY queue ORDER BY t) AS depth FROM instants)
SELECT queue, hour, sum(stored) AS n_stored, sum(gone) AS n_left, arg_max(depth, t) AS depth,
       greatest(max(depth), CASE WHEN min(t) > hour THEN arg_min(depth - stored + gone, t) END) AS peak_depth
FROM running GROUP BY queue, hour"""


def redact_messages(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of all queue tables without the values of personal fields in the message bodies."""
    path = f"{scratch_dir(spark, 'redacted')}/queue_messages"
    messages = tables.table(spark, folder, "queue_messages").select(*ENVELOPE_COLUMNS)
    messages.withColumn("content", redacted(messages["content"])).write.parquet(path)
    return spark.read.schema(messages.schema).parquet(path)


def queue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Published, acknowledged and pending ids per queue, null-id rows and orphan acks."""
    return delivery.queue_reconciliation(tables.messages(spark, folder), tables.acks(spark, folder))


QUEUE_RECONCILIATION_SQL = f"""
WITH {MESSAGES_CTE},
pub AS (SELECT DISTINCT queue, messageId FROM m WHERE messageId IS NOT NULL),
ak AS (SELECT DISTINCT queue, messageId FROM queue_acks),
qs AS (SELECT queue FROM m UNION SELECT queue FROM queue_acks)
SELECT qs.queue,
  (SELECT count(*) FROM pub WHERE pub.queue = qs.queue) AS published,
  (SELECT count(*) FROM pub JOIN ak USING (queue, messageId) WHERE pub.queue = qs.queue) AS acked,
  (SELECT count(*) FROM pub WHERE pub.queue = qs.queue)
    - (SELECT count(*) FROM pub JOIN ak USING (queue, messageId) WHERE pub.queue = qs.queue) AS pending,
  (SELECT count(*) FROM m WHERE m.queue = qs.queue AND m.messageId IS NULL) AS null_id_rows,
  (SELECT count(*) FROM ak WHERE ak.queue = qs.queue AND NOT EXISTS
     (SELECT 1 FROM pub WHERE pub.queue = ak.queue AND pub.messageId = ak.messageId)) AS orphan_acks
FROM qs"""


def redelivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: distinct ids, ids delivered more than once, the most deliveries, rate."""
    return delivery.redelivery_rate(tables.messages(spark, folder))


REDELIVERY_RATE_SQL = f"""
WITH {MESSAGES_CTE},
d AS (SELECT queue, messageId, count(*) AS n FROM m WHERE messageId IS NOT NULL GROUP BY ALL)
SELECT queue, count(*) AS n_messages, count(*) FILTER (WHERE n > 1) AS n_redelivered, max(n) AS max_deliveries,
       (count(*) FILTER (WHERE n > 1))::DOUBLE / count(*) AS rate FROM d GROUP BY queue"""


def orphan_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledgements of messages never stored on that queue."""
    return delivery.orphan_acks(tables.messages(spark, folder), tables.acks(spark, folder))


ORPHAN_ACKS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT messageId, queue, count(*) AS n_acks, min(acked_at) AS first_acked_at, max(acked_at) AS last_acked_at
FROM queue_acks a WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.messageId = a.messageId AND m.queue = a.queue)
GROUP BY messageId, queue"""


def repeated_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Messages acknowledged more than once, with the receipts involved."""
    return delivery.repeated_acks(tables.acks(spark, folder))


REPEATED_ACKS_SQL = """
SELECT messageId, queue, count(*) AS n_acks, count(DISTINCT receipt_id) AS n_receipts,
       min(acked_at) AS first_acked_at, max(acked_at) AS last_acked_at,
       list_sort(list(DISTINCT receipt_id)) AS receipts
FROM queue_acks GROUP BY messageId, queue HAVING count(*) > 1"""


def ack_gap_by_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Per receipt: acknowledgements that were written before their message was stored."""
    return delivery.ack_gap_by_receipt(tables.acks(spark, folder), tables.table(spark, folder, "queue_stores"))


ACK_GAP_BY_RECEIPT_SQL = """
SELECT receipt_id, count(*) AS n_acks, count(*) FILTER (stored_at > acked_at) AS n_early,
       count(*) FILTER (stored_at IS NULL) AS n_unstored,
       max((epoch_us(stored_at) - epoch_us(acked_at)) / 1e6) FILTER (stored_at > acked_at) AS max_gap_seconds
FROM (SELECT DISTINCT messageId, queue, receipt_id, acked_at FROM queue_acks)
LEFT JOIN (SELECT messageId, queue, min(stored_at) AS stored_at FROM queue_stores GROUP BY ALL) USING (messageId, queue)
GROUP BY receipt_id"""


def ack_throughput_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and minute: acknowledgements, messages and receipts written."""
    return delivery.ack_throughput_by_minute(tables.acks(spark, folder))


ACK_THROUGHPUT_BY_MINUTE_SQL = """
SELECT queue, date_trunc('minute', acked_at) AS minute, count(*) AS n_acks, count(DISTINCT messageId) AS n_messages,
       count(DISTINCT receipt_id) AS n_receipts
FROM (SELECT DISTINCT * FROM queue_acks) GROUP BY ALL"""


def type_mix_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue, each message type's share of the queue's messages."""
    return delivery.type_mix_by_queue(tables.messages(spark, folder))


TYPE_MIX_BY_QUEUE_SQL = f"""
WITH {MESSAGES_CTE},
msg AS (SELECT queue, messageId, max(jmsType) AS jmsType FROM m WHERE messageId IS NOT NULL GROUP BY queue, messageId
        UNION ALL SELECT queue, messageId, jmsType FROM m WHERE messageId IS NULL),
c AS (SELECT queue, jmsType, count(*) AS n_messages FROM msg GROUP BY ALL)
SELECT queue, jmsType, n_messages, n_messages::DOUBLE / sum(n_messages) OVER (PARTITION BY queue) AS share FROM c"""


def message_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue, the size distribution of message bodies in bytes."""
    return delivery.message_size_profile(tables.messages(spark, folder))


MESSAGE_SIZE_PROFILE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT queue, count(*) AS n_rows, count(*) FILTER (WHERE content IS NULL) AS n_null,
       sum(octet_length(encode(content)))::BIGINT AS total_bytes, max(octet_length(encode(content)))::BIGINT AS max_bytes,
       avg(octet_length(encode(content))) AS avg_bytes,
       count(*) FILTER (WHERE octet_length(encode(content)) > 4096) AS n_over_4kb
FROM m GROUP BY queue"""


def largest_messages_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest message bodies, each (queue, messageId) once."""
    return delivery.largest_messages(tables.messages(spark, folder), 10)


LARGEST_MESSAGES_TOPK_SQL = f"""
WITH {MESSAGES_CTE},
s AS (SELECT queue, messageId, max(octet_length(encode(content)))::BIGINT AS bytes FROM m
      WHERE content IS NOT NULL AND messageId IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY bytes DESC, messageId, queue)::INT AS rank, messageId, queue, bytes
               FROM s) WHERE rank <= 10"""


def heavy_hitter_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten correlation ids carrying the most messages, with their share of all rows."""
    return delivery.heavy_hitter_correlations(tables.table(spark, folder, "queue_messages"), 10)


HEAVY_HITTER_CORRELATIONS_SQL = """
WITH c AS (SELECT correlationId, count(*) AS n_rows FROM queue_messages WHERE correlationId IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n_rows DESC, correlationId)::INT AS rank, correlationId, n_rows,
                      n_rows::DOUBLE / (SELECT count(*) FROM queue_messages) AS share FROM c) WHERE rank <= 10"""


def approx_distinct_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue, rows and an estimate of distinct correlation ids."""
    return delivery.approx_distinct_correlations(tables.messages(spark, folder))


def backlog_age(spark: SparkSession, folder: str, reference_time: str = "2026-03-10T00:00:00Z") -> DataFrame:
    """Per queue, the oldest pending event time and its age at ``reference_time``."""
    return delivery.backlog_age(_pending(spark, folder), reference_time)


BACKLOG_AGE_SQL = f"""
WITH {MESSAGES_CTE}, {PENDING_CTE},
t AS (SELECT queue, {ts_field()} AS et FROM p)
SELECT queue, count(*) AS n_pending_rows, count(*) FILTER (WHERE et IS NULL) AS n_without_time,
       min(et) AS oldest_pending,
       (epoch_us(TIMESTAMP '2026-03-10 00:00:00') - epoch_us(min(et))) / 1e6 AS age_seconds
FROM t GROUP BY queue"""


def ack_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue, approximate quantiles of the delay from event time to first ack."""
    return delivery.ack_latency_quantiles(tables.messages(spark, folder), tables.acks(spark, folder))


def drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered message; rows without an id are kept as they are."""
    return delivery.drop_redeliveries(tables.messages(spark, folder))


DROP_REDELIVERIES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT * FROM (SELECT DISTINCT ON (queue, messageId) content, correlationId, jmsType, messageId, queue FROM m
WHERE messageId IS NOT NULL ORDER BY queue, messageId, content DESC NULLS LAST, correlationId DESC NULLS LAST, jmsType DESC NULLS LAST)
UNION ALL SELECT content, correlationId, jmsType, messageId, queue FROM m WHERE messageId IS NULL"""


def queue_sql_view(spark: SparkSession, folder: str, view: str = "pending_messages") -> DataFrame:
    """Register the pending messages as a SQL view and count them per queue and type."""
    queue_sql_view_of(spark, view, tables.store(spark, folder, "queue_sql_view"))
    return spark.sql(f"SELECT queue, jmsType, count(*) AS n_messages FROM {view} GROUP BY queue, jmsType")


QUEUE_SQL_VIEW_SQL = (f"WITH {MESSAGES_CTE}, {PENDING_CTE} SELECT queue, jmsType, count(*) AS n_messages "
                      "FROM p GROUP BY ALL")


def queue_consume(spark: SparkSession, folder: str, queue: str = "orders") -> DataFrame:
    """Take the pending messages of one queue and acknowledge them with a receipt."""
    return tables.store(spark, folder, "queue_consume").consume(queue)


QUEUE_CONSUME_SQL = (f"WITH {MESSAGES_CTE}, {PENDING_CTE} SELECT content, correlationId, jmsType, messageId, queue "
                     "FROM p WHERE queue = 'orders'")


def queue_consume_exactly_once(spark: SparkSession, folder: str, queue: str = "orders") -> DataFrame:
    """Consume a queue in three runs, of which the first stops just before its commit and the last
    finds nothing to do; returns what the handler, which passes messages on, has stored."""
    consumer = OnceConsumer(tables.store(spark, folder, "queue_consume_exactly_once"), queue, "orders_table")
    consumer.prepare(lambda messages: messages)
    for _ in range(2):
        consumer.run(lambda messages: messages)
    return consumer.output(ENVELOPE_SCHEMA)


QUEUE_CONSUME_EXACTLY_ONCE_SQL = f"""
WITH {MESSAGES_CTE}, {PENDING_CTE}, o AS (SELECT content, correlationId, jmsType, messageId, queue FROM p WHERE queue = 'orders')
(SELECT DISTINCT ON (messageId) * FROM o WHERE messageId IS NOT NULL
 ORDER BY content DESC NULLS LAST, correlationId DESC NULLS LAST, jmsType DESC NULLS LAST)
UNION ALL SELECT * FROM o WHERE messageId IS NULL"""


def receipt_rollback(spark: SparkSession, folder: str, queue: str = "payments", since: str = "2026-03-05T00:00:00Z",
                     until: str = "2026-03-06T00:00:00Z") -> DataFrame:
    """Revoke what a faulty consumer acknowledged on one day; returns the messages that wait again."""
    return tables.store(spark, folder, "receipt_rollback").revoke(queue, since, until)


RECEIPT_ROLLBACK_SQL = f"""
WITH {MESSAGES_CTE}, a AS (SELECT messageId, acked_at >= '2026-03-05' AND acked_at < '2026-03-06' AS revoked FROM queue_acks WHERE queue = 'payments'),
again AS (SELECT messageId FROM a GROUP BY messageId HAVING bool_and(revoked))
SELECT content, correlationId, jmsType, messageId, queue FROM m SEMI JOIN again USING (messageId) WHERE queue = 'payments'"""


def queue_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite queue tables to pending messages only; report rows and acks before/after."""
    return tables.store(spark, folder, "queue_compact").compact()


QUEUE_COMPACT_SQL = f"""
WITH {MESSAGES_CTE}, {PENDING_CTE},
qs AS (SELECT queue FROM m UNION SELECT queue FROM queue_acks)
SELECT qs.queue, (SELECT count(*) FROM m WHERE m.queue = qs.queue) AS rows_before,
       (SELECT count(*) FROM p WHERE p.queue = qs.queue) AS rows_after,
       (SELECT count(*) FROM queue_acks a WHERE a.queue = qs.queue) AS acks_before, 0::BIGINT AS acks_after
FROM qs"""


def queue_relay(spark: SparkSession, folder: str, source: str = "orders", target: str = "orders.review",
                jms_type: str = "order.cancelled") -> DataFrame:
    """Relay pending ``jms_type`` messages of ``source`` to ``target``, then acknowledge them."""
    from pyspark.sql import functions as F

    from queueframe.operators.routing import relay
    store = tables.store(spark, folder, "queue_relay")
    return relay(store, source, target, select=lambda df: df.filter(F.col("jmsType") == jms_type))


QUEUE_RELAY_SQL = (f"WITH {MESSAGES_CTE}, {PENDING_CTE} SELECT content, correlationId, jmsType, NULL AS messageId, "
                   "'orders.review' AS queue FROM p WHERE queue = 'orders' AND jmsType = 'order.cancelled'")


def route_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Route every pending message to ``typed.<jmsType>`` (or ``unrouted``)."""
    from queueframe.operators.routing import route_by_type as route
    return route(tables.store(spark, folder, "route_by_type"))


ROUTE_BY_TYPE_SQL = f"""
WITH {MESSAGES_CTE}, {PENDING_CTE},
msg AS (SELECT * FROM (SELECT DISTINCT ON (queue, messageId) * FROM p WHERE messageId IS NOT NULL
        ORDER BY queue, messageId, content DESC NULLS LAST, correlationId DESC NULLS LAST, jmsType DESC NULLS LAST) UNION ALL SELECT * FROM p WHERE messageId IS NULL)
SELECT messageId, queue AS source_queue, coalesce('typed.' || jmsType, 'unrouted') AS target_queue,
       content, correlationId, jmsType FROM msg"""


def dead_letter_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Move malformed or too often redelivered pending messages to dead-letter queues."""
    from queueframe.operators.routing import dead_letter_routing as route
    return route(tables.store(spark, folder, "dead_letter_routing"))


DEAD_LETTER_ROUTING_SQL = f"""
WITH {MESSAGES_CTE}, {PENDING_CTE},
msg AS (SELECT queue, messageId, max(content) AS content, count(*) AS n FROM p
        WHERE messageId IS NOT NULL AND NOT ends_with(queue, '.DLQ') GROUP BY ALL
        UNION ALL SELECT queue, messageId, content, 1 FROM p WHERE messageId IS NULL AND NOT ends_with(queue, '.DLQ')),
r AS (SELECT *, CASE WHEN content IS NOT NULL AND (regexp_full_match(content, '\\s*')
        OR NOT (regexp_matches(content, '^\\s*\\{{') AND json_valid(content))) THEN 'malformed'
        WHEN n >= 3 THEN 'redelivered' END AS reason FROM msg)
SELECT messageId, queue AS source_queue, queue || '.DLQ' AS target_queue, reason, content FROM r
WHERE reason IS NOT NULL"""


def dlq_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Republish dead-lettered ``orders`` messages whose bodies are now valid JSON objects."""
    from queueframe.operators.routing import dlq_replay as replay
    return replay(tables.store(spark, folder, "dlq_replay"), "orders.DLQ")


DLQ_REPLAY_SQL = f"""
WITH {MESSAGES_CTE}, {PENDING_CTE},
msg AS (SELECT * FROM (SELECT DISTINCT ON (messageId) * FROM p WHERE queue = 'orders.DLQ' AND messageId IS NOT NULL
        ORDER BY messageId, content DESC NULLS LAST, correlationId DESC NULLS LAST, jmsType DESC NULLS LAST, queue DESC NULLS LAST) UNION ALL SELECT * FROM p WHERE queue = 'orders.DLQ' AND messageId IS NULL)
SELECT messageId AS source_message_id, content, correlationId, jmsType, 'orders' AS queue FROM msg
WHERE regexp_matches(content, '^\\s*\\{{') AND json_valid(content)"""


def malformed_body_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split messages into parsed rows and a quarantine of bodies failing the schema."""
    from queueframe.operators.routing import quarantine_to_tables
    from queueframe.session import scratch_dir
    return quarantine_to_tables(tables.messages(spark, folder), scratch_dir(spark, "malformed_body_quarantine"))


MALFORMED_BODY_QUARANTINE_SQL = f"""
WITH m AS (SELECT messageId, {BARE_QUEUE} AS queue, content, try_cast(content AS JSON) AS anyj,
             CASE WHEN regexp_matches(content, '^\\s*\\{{') THEN try_cast(content AS JSON) END AS j
           FROM queue_messages WHERE content IS NOT NULL),
r AS (SELECT *, CASE WHEN regexp_full_match(content, '\\s*') THEN 'empty' WHEN anyj IS NULL THEN 'not_json'
        WHEN j IS NULL THEN 'not_object'
        WHEN coalesce((json_type(j, '$.eventId') NOT IN ('UBIGINT', 'BIGINT', 'NULL'))
          OR (json_type(j, '$.ts') <> 'NULL' AND (json_type(j, '$.ts') <> 'VARCHAR'
              OR NOT regexp_full_match(j->>'$.ts', '{ISO_TS}') OR try_cast(j->>'$.ts' AS TIMESTAMPTZ) IS NULL))
          OR (json_type(j, '$.producer') NOT IN ('VARCHAR', 'NULL'))
          OR (json_type(j, '$.seq') NOT IN ('UBIGINT', 'BIGINT', 'NULL'))
          OR (json_type(j, '$.amount') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL')), false)
        THEN 'bad_field' END AS reason FROM m)
SELECT messageId, queue, reason, content FROM r WHERE reason IS NOT NULL"""
