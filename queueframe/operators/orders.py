"""Order and payment analytics over business events carried in message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.functions.payload import event_fields, events, fitted, utc_floor, with_body
from queueframe.operators.asof import asof_latest
from queueframe.operators.delivery import exact_sum, one_per_key
from queueframe.operators.components import component_labels

PAYMENT_TYPES = ["payment.captured", "payment.refunded"]
ORDER_STATUS_TYPES = ["order.created", "order.cancelled", "payment.captured", "payment.refunded",
                      "shipment.dispatched"]


def order_payment_latency(messages: DataFrame, within_seconds: int = 86400,
                          order_type: str = "order.created", payment_type: str = "payment.captured") -> DataFrame:
    """Each order event with the earliest payment of its order within ``within_seconds``.

    A forward as-of join: positions are negated event times, so "latest at or before"
    on the negated axis is "earliest at or after" on the real one.
    """
    ev = (events(messages.filter(F.col("jmsType").isin(order_type, payment_type)), strings=("orderId",),
                 keep=("jmsType",), require=("eventId", "ts", "orderId"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    orders = ev.filter(F.col("jmsType") == order_type).select("orderId", F.col("ts").alias("order_ts"))
    pays = ev.filter(F.col("jmsType") == payment_type).select("orderId", F.col("ts").alias("pay_ts"))
    m = asof_latest(orders, pays, "orderId", -F.unix_micros("order_ts"), -F.unix_micros("pay_ts"), ["pay_ts"])
    pay = F.col("_match.pay_ts")
    ok = pay <= F.col("order_ts") + F.expr(f"INTERVAL {within_seconds} SECONDS")
    payment_ts = F.when(ok, pay)
    latency = (F.unix_micros(payment_ts) - F.unix_micros("order_ts")) / F.lit(1_000_000.0)
    return m.select("orderId", "order_ts", payment_ts.alias("payment_ts"), latency.cast("double").alias("latency_seconds"))


def asof_last_order(messages: DataFrame, payment_type: str = "payment.captured",
                    order_type: str = "order.created") -> DataFrame:
    """For each payment event, the same account's latest order event at or before it."""
    ev = (events(messages.filter(F.col("jmsType").isin(order_type, payment_type)), strings=("account", "orderId"),
                 keep=("jmsType",), require=("eventId", "ts", "account"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    pays = ev.filter(F.col("jmsType") == payment_type).select(
        F.col("eventId").alias("payment_event_id"), "account", F.col("ts").alias("payment_ts"))
    orders = ev.filter(F.col("jmsType") == order_type).select(
        "account", F.col("ts").alias("order_ts"), "eventId", F.col("orderId").alias("order_id"))
    m = asof_latest(pays, orders, "account", F.unix_micros("payment_ts"), F.unix_micros("order_ts"),
                    ["order_id", "order_ts"], tie=F.col("eventId"))
    return m.select("payment_event_id", "account", "payment_ts", F.col("_match.order_id").alias("last_order_id"),
                    F.col("_match.order_ts").alias("last_order_ts"))


def order_payment_reconciliation(messages: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per order: ordered amount, net payments (refunds carry negative amounts) and status."""
    ev = (events(messages.filter(F.col("jmsType").isin("order.created", *PAYMENT_TYPES)), numbers=("amount",),
                 strings=("orderId",), timestamps=(), keep=("jmsType",), require=("eventId", "orderId", "amount"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    is_order = F.col("jmsType") == "order.created"
    is_pay = F.col("jmsType").isin(*PAYMENT_TYPES)
    agg = ev.groupBy("orderId").agg(
        exact_sum(F.when(is_order, F.col("amount"))).alias("ordered"),
        F.coalesce(exact_sum(F.when(is_pay, F.col("amount"))), F.lit(0.0)).alias("paid"),
        exact_sum(F.when(is_order, F.col("amount")).otherwise(-F.col("amount"))).alias("_open"),
        F.count(F.when(is_pay, 1)).alias("n_payments"))
    status = (F.when(F.col("ordered").isNull(), "orphan_payment")
              .when(F.col("n_payments") == 0, "unpaid")
              .when(F.abs("_open") < tolerance, "settled")
              .when(F.col("_open") > 0, "underpaid")
              .otherwise("overpaid"))
    return agg.select("orderId", "ordered", "paid", "n_payments", status.alias("status"))


def top_accounts_by_amount(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the largest net payment amount, ranked."""
    ev = (events(messages.filter(F.col("jmsType").isin(*PAYMENT_TYPES)), numbers=("amount",), strings=("account",),
                 timestamps=(), keep=(), require=("eventId", "account", "amount"))
          .transform(lambda d: one_per_key(d, ["eventId"])))
    per = ev.groupBy("account").agg(exact_sum("amount").alias("net_amount"), F.count(F.lit(1)).alias("n_payments"))
    order = [F.col("net_amount").desc(), F.col("account").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "account", "net_amount", "n_payments")


def account_links(messages: DataFrame) -> DataFrame:
    """Distinct (account, orderId) pairs named together in a message body."""
    ev = events(messages, ints=(), strings=("account", "orderId"), timestamps=(), keep=(),
                require=("account", "orderId"))
    return ev.select("account", "orderId").distinct()


def connected_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """Label every ``node`` with the smallest node reachable through shared ``via`` values,
    and give the number of nodes in its component.

    Each ``via`` value links its nodes to the smallest of them, which keeps one link per
    row of the input however many nodes share a value.
    """
    rows = links.select(F.col(node).alias("n"), F.col(via).alias("v"))
    hubs = rows.groupBy("v").agg(F.min("n").alias("hub"))
    labels = component_labels(rows.join(hubs, "v").select("n", "hub"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")


def account_order_components(messages: DataFrame) -> DataFrame:
    return connected_components(account_links(messages), "account", "orderId")


def sku_daily_sales(messages: DataFrame) -> DataFrame:
    """Per product, UTC day and currency: distinct orders, units and revenue of the line items.

    Orders that were cancelled at any time are left out.  Copies of an event count once, the greatest
    body if they differ.  Line items without a text ``sku``, an integer ``qty`` and a number as
    ``price`` are skipped.
    """
    parsed = with_body(messages.filter(F.col("jmsType").isin("order.created", "order.cancelled")).select("jmsType", "content"))
    parsed = event_fields(parsed, ints=("eventId",), strings=("orderId", "currency"), timestamps=("ts",))
    items = F.try_variant_get("_body", "$.lines", "array<variant>")
    line = StructType().add("sku", "string").add("qty", "long").add("price", "double")
    lines = F.filter(F.transform(items, lambda e: fitted(e, line)[0]), lambda x: x["sku"].isNotNull() & x["qty"].isNotNull() & x["price"].isNotNull())
    cancelled = parsed.filter("jmsType = 'order.cancelled' AND orderId IS NOT NULL").select("orderId").distinct()
    created = (parsed.filter("jmsType = 'order.created' AND eventId IS NOT NULL AND orderId IS NOT NULL AND ts IS NOT NULL")
               .select("eventId", "content", "orderId", "currency", "ts", lines.alias("lines")))
    # Bodies are compared before any is unfolded, so a repeated event is one row from here on.
    once = created.groupBy("eventId").agg(F.max(F.struct("content", "orderId", "currency", "ts", "lines")).alias("o")).select("o.*")
    sold = once.join(cancelled, "orderId", "left_anti").select("orderId", "currency", utc_floor("ts", 86_400).alias("day"), F.inline("lines"))
    utc_day = F.date_from_unix_date((F.unix_micros("day") / 86_400_000_000).cast("int"))
    return (sold.groupBy("sku", "day", "currency")
            .agg(F.count_distinct("orderId").alias("n_orders"), F.sum("qty").alias("units"), exact_sum(F.col("qty") * F.col("price")).alias("revenue"))
            .select("sku", utc_day.alias("day"), "currency", "n_orders", "units", "revenue"))
