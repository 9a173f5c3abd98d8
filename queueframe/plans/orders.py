"""Order, payment and account jobs over business events carried in message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.payload import events
from queueframe.operators import documents, orders, profiles
from queueframe.operators.upsert import StatusTable
from queueframe.plans import tables
from queueframe.plans.events import EVENTS_CTE
from queueframe.plans.sql import MESSAGES_CTE, exact_sum, int_field, num_field, str_field, ts_field
from queueframe.session import scratch_dir
from queueframe.sources.store import QueueStore


def order_payment_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Each created order with its first captured payment within a day, and the delay."""
    return orders.order_payment_latency(tables.messages(spark, folder))


ORDER_PAYMENT_LATENCY_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT DISTINCT ON (eventId) jmsType, {str_field('orderId')} AS orderId, ts FROM ev
      WHERE jmsType IN ('order.created', 'payment.captured') ORDER BY eventId, jmsType DESC),
o AS (SELECT orderId, ts AS order_ts FROM d WHERE jmsType = 'order.created' AND orderId IS NOT NULL),
p AS (SELECT orderId, ts AS pay_ts FROM d WHERE jmsType = 'payment.captured' AND orderId IS NOT NULL),
r AS (SELECT o.orderId, o.order_ts, (SELECT min(pay_ts) FROM p WHERE p.orderId = o.orderId
        AND p.pay_ts >= o.order_ts AND p.pay_ts <= o.order_ts + INTERVAL 24 HOUR) AS payment_ts FROM o)
SELECT orderId, order_ts, payment_ts, (epoch_us(payment_ts) - epoch_us(order_ts)) / 1e6 AS latency_seconds FROM r"""


def asof_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """For each payment, the account's latest order at or before the payment time."""
    return orders.asof_last_order(tables.messages(spark, folder))


ASOF_LAST_ORDER_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT DISTINCT ON (eventId) eventId, jmsType, {str_field('account')} AS account,
        {str_field('orderId')} AS orderId, ts FROM ev
      WHERE jmsType IN ('order.created', 'payment.captured') AND {str_field('account')} IS NOT NULL
      ORDER BY eventId, jmsType DESC),
p AS (SELECT eventId AS payment_event_id, account, ts AS payment_ts FROM d
      WHERE jmsType = 'payment.captured' AND account IS NOT NULL),
o AS (SELECT eventId, account, orderId, ts FROM d WHERE jmsType = 'order.created' AND account IS NOT NULL)
SELECT p.payment_event_id, p.account, p.payment_ts,
  (SELECT orderId FROM o WHERE o.account = p.account AND o.ts <= p.payment_ts
   ORDER BY o.ts DESC, o.eventId DESC LIMIT 1) AS last_order_id,
  (SELECT ts FROM o WHERE o.account = p.account AND o.ts <= p.payment_ts
   ORDER BY o.ts DESC, o.eventId DESC LIMIT 1) AS last_order_ts
FROM p"""


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: ordered amount, net payments and how they compare."""
    return orders.order_payment_reconciliation(tables.messages(spark, folder))


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT ON (eventId) * FROM (SELECT {int_field('eventId')} AS eventId, jmsType,
        {str_field('orderId')} AS orderId, {num_field('amount')} AS amount FROM m
        WHERE jmsType IN ('order.created', 'payment.captured', 'payment.refunded'))
      WHERE eventId IS NOT NULL AND orderId IS NOT NULL AND amount IS NOT NULL ORDER BY eventId, jmsType DESC),
a AS (SELECT orderId,
        sum(CAST(amount AS DECIMAL(38, 10))) FILTER (WHERE jmsType = 'order.created') AS ordered,
        coalesce(sum(CAST(amount AS DECIMAL(38, 10))) FILTER (WHERE jmsType <> 'order.created'), 0) AS paid,
        count(*) FILTER (WHERE jmsType <> 'order.created') AS n_payments FROM d GROUP BY orderId)
SELECT orderId, CAST(ordered AS DOUBLE) AS ordered, CAST(paid AS DOUBLE) AS paid, n_payments,
  CASE WHEN ordered IS NULL THEN 'orphan_payment' WHEN n_payments = 0 THEN 'unpaid'
       WHEN abs(ordered - paid) < 0.005 THEN 'settled' WHEN paid < ordered THEN 'underpaid' ELSE 'overpaid' END AS status
FROM a"""


def top_accounts_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty accounts with the largest net payment amount."""
    return orders.top_accounts_by_amount(tables.messages(spark, folder), 20)


TOP_ACCOUNTS_BY_AMOUNT_SQL = f"""
WITH {MESSAGES_CTE},
d AS (SELECT DISTINCT ON (eventId) * FROM (SELECT {int_field('eventId')} AS eventId, {str_field('account')} AS account,
        {num_field('amount')} AS amount FROM m WHERE jmsType IN ('payment.captured', 'payment.refunded'))
      WHERE eventId IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL),
a AS (SELECT account, {exact_sum('amount')} AS net_amount, count(*) AS n_payments FROM d GROUP BY account)
SELECT * FROM (SELECT row_number() OVER (ORDER BY net_amount DESC, account)::INT AS rank, account, net_amount, n_payments
               FROM a) WHERE rank <= 20"""


def account_order_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of accounts linked through shared orders."""
    return orders.account_order_components(tables.messages(spark, folder))


ACCOUNT_ORDER_COMPONENTS_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE},
e AS (SELECT DISTINCT {str_field('account')} AS account, {str_field('orderId')} AS orderId FROM m),
edges AS (SELECT * FROM e WHERE account IS NOT NULL AND orderId IS NOT NULL),
links AS (SELECT DISTINCT a.account AS src, b.account AS dst FROM edges a JOIN edges b USING (orderId)),
reach(src, dst) AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
comp AS (SELECT src AS account, min(dst) AS component FROM reach GROUP BY src)
SELECT account, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""


ORDER_STATUS_TYPES = ["order.created", "order.cancelled", "payment.captured", "payment.refunded",
                      "shipment.dispatched"]


def order_status_events(messages: DataFrame) -> DataFrame:
    return (events(messages.filter(F.col("jmsType").isin(*ORDER_STATUS_TYPES)), strings=("orderId",),
                   keep=("jmsType",), require=("eventId", "ts", "orderId"))
            .select("orderId", "eventId", "ts", "jmsType"))


def order_status_upsert(spark: SparkSession, folder: str, split: str = "2026-03-05T00:00:00Z") -> DataFrame:
    """Merge order, payment and shipment events in two loads into a latest-status table."""
    ev = order_status_events(tables.messages(spark, folder))
    cut = F.lit(split).cast("timestamp")
    table = StatusTable(spark, scratch_dir(spark, "order_status"))
    table.merge(ev.filter(F.col("ts") < cut))
    table.merge(ev.filter(F.col("ts") >= cut))
    return table.status().select("orderId", "status", "status_ts", "n_events")


ORDER_STATUS_UPSERT_SQL = f"""
WITH {EVENTS_CTE},
d AS (SELECT DISTINCT ON (eventId) eventId, jmsType, {str_field('orderId')} AS orderId, ts FROM ev
      WHERE jmsType IN ('order.created', 'order.cancelled', 'payment.captured', 'payment.refunded',
                        'shipment.dispatched') AND {str_field('orderId')} IS NOT NULL ORDER BY eventId, jmsType DESC)
SELECT orderId, arg_max(jmsType, (ts, eventId)) AS status, max(ts) AS status_ts, count(*) AS n_events
FROM d WHERE orderId IS NOT NULL GROUP BY orderId"""


def sku_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units and revenue per product from the line items of orders that were not cancelled."""
    return orders.sku_daily_sales(tables.messages(spark, folder))


SKU_DAILY_SALES_SQL = f"""
WITH {MESSAGES_CTE},
f AS (SELECT jmsType, content, {int_field('eventId')} AS eventId, {str_field('orderId')} AS orderId, {str_field('currency')} AS currency,
      {ts_field()} AS ts, CASE WHEN json_type(j, '$.lines') = 'ARRAY' THEN CAST(j->'$.lines' AS JSON[]) END AS lines FROM m),
o AS (SELECT DISTINCT ON (eventId) * FROM f WHERE jmsType = 'order.created' AND eventId IS NOT NULL AND orderId IS NOT NULL AND ts IS NOT NULL
      ORDER BY content DESC),
l AS (SELECT orderId, currency, CAST(ts AS DATE) AS day, unnest(lines) AS e FROM o
      WHERE orderId NOT IN (SELECT orderId FROM f WHERE jmsType = 'order.cancelled' AND orderId IS NOT NULL)),
i AS (SELECT orderId, currency, day, {str_field('sku', 'e')} AS sku, {int_field('qty', 'e')} AS qty, {num_field('price', 'e')} AS price FROM l)
SELECT sku, day, currency, count(DISTINCT orderId) AS n_orders, CAST(sum(qty) AS BIGINT) AS units, {exact_sum('qty * price')} AS revenue
FROM i WHERE sku IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL GROUP BY sku, day, currency"""


def account_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each account's profile, with the time it was valid."""
    return profiles.account_profile_history(tables.messages(spark, folder))


ACCOUNT_PROFILE_HISTORY_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT ts, eventId, {str_field('account')} AS account, {str_field('email')} AS email, {str_field('locale')} AS locale,
        {str_field('displayName')} AS displayName FROM ev WHERE jmsType IN ('user.signup', 'user.updated')),
d AS (SELECT DISTINCT ON (account, ts) account, ts, email, locale, displayName FROM o WHERE account IS NOT NULL
      ORDER BY account, ts, eventId DESC, email DESC NULLS LAST, locale DESC NULLS LAST, displayName DESC NULLS LAST),
b AS (SELECT *, lag(email) OVER w AS e0, lag(locale) OVER w AS l0, lag(displayName) OVER w AS d0, row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY account ORDER BY ts)),
v AS (SELECT * FROM b WHERE n = 1 OR email IS DISTINCT FROM e0 OR locale IS DISTINCT FROM l0 OR displayName IS DISTINCT FROM d0)
SELECT account, email, locale, displayName, ts AS valid_from, lead(ts) OVER (PARTITION BY account ORDER BY ts) AS valid_to FROM v"""


def publish_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each order with its customer and lines as one JSON message, and read the queue back."""
    store = QueueStore(spark, scratch_dir(spark, "order_documents"))
    orders_, customers, lines = (tables.table(spark, folder, name) for name in ("orders", "customer", "lineitem"))
    documents.publish_order_documents(store, documents.order_documents(orders_, customers, lines))
    return documents.read_order_documents(store)


PUBLISH_ORDER_DOCUMENTS_SQL = """
WITH l AS (SELECT l_orderkey, list({'l_linenumber': l_linenumber, 'l_partkey': l_partkey, 'l_quantity': l_quantity, 'l_extendedprice': l_extendedprice}
             ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS lines
           FROM lineitem GROUP BY l_orderkey)
SELECT 'ID:order-' || o_orderkey AS messageId, o_orderkey, o_totalprice, CAST(o_orderdate AS DATE) AS order_date, c_name, coalesce(lines, []) AS lines
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN l ON l_orderkey = o_orderkey"""
