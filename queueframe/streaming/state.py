"""Custom keyed state for streams: the first payment of each order within a time bound.

A stream-stream join emits every payment inside the bound.  Keeping, by order id, the
open orders and the recent payments in state, and answering each order once its bound
has passed the watermark, emits exactly one row per order with bounded state: an
order leaves the state when answered, a payment once no open or future order can
still use it.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from queueframe.functions.payload import event_fields, with_body

OUTPUT = "orderId string, order_event_id bigint, order_ts timestamp, payment_ts timestamp, latency_seconds double"
STATE = "events string"


def _first_payments(within_us: int):
    def step(key, frames, state):
        # By order id: the times of its open orders and of its payments, by event id.
        held = json.loads(state.get[0]) if state.exists else {}
        for pdf in frames:
            for order_id, kind, eid, us in zip(pdf["orderId"].tolist(), pdf["kind"].tolist(), pdf["eventId"].tolist(), pdf["us"].tolist()):
                held.setdefault(order_id, ({}, {}))[kind == "payment"][str(int(eid))] = int(us)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        out, left, wake = [], {}, []
        for order_id, (orders, pays) in held.items():
            for eid, order_us in sorted(orders.items()):
                if order_us + within_us <= watermark_us:
                    first = min((p for p in pays.values() if order_us <= p <= order_us + within_us), default=None)
                    out.append((order_id, int(eid), order_us, first))
                    del orders[eid]
            # Orders still to come are not older than the watermark; open ones may be.
            horizon = min([watermark_us, *orders.values()])
            pays = {e: p for e, p in pays.items() if p >= horizon}
            if orders or pays:
                left[order_id] = orders, pays
                wake.append((min(orders.values()) if orders else max(pays.values())) + within_us)
        if left:
            state.update((json.dumps(left),))
            state.setTimeoutTimestamp(max(min(wake) // 1000, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if out:
            rows = pd.DataFrame(out, columns=["orderId", "order_event_id", "_o", "_p"])
            rows["order_ts"] = pd.to_datetime(rows["_o"], unit="us")
            rows["payment_ts"] = pd.to_datetime(rows["_p"], unit="us")
            rows["latency_seconds"] = (rows["_p"] - rows["_o"]) / 1e6
            yield rows[["orderId", "order_event_id", "order_ts", "payment_ts", "latency_seconds"]]
    return step


def first_payment_per_order(stream: DataFrame, within_seconds: int = 86400, lateness: str = "2 hours",
                            order_type: str = "order.created", payment_type: str = "payment.captured",
                            groups: int = 1024) -> DataFrame:
    """Per order event, its earliest payment within ``within_seconds``, emitted once the
    watermark has passed the bound (append mode).

    Orders share ``groups`` states by a hash of their id, since each state costs a call and a small
    frame in every micro-batch; raise it when open orders are very many.
    """
    ev = event_fields(with_body(stream.filter(F.col("jmsType").isin(order_type, payment_type))
                                .select("jmsType", "content")),
                      ints=("eventId",), strings=("orderId",), timestamps=("ts",))
    ev = ev.filter(F.col("orderId").isNotNull() & F.col("ts").isNotNull() & F.col("eventId").isNotNull())
    ev = ev.select("orderId", "eventId", "ts", F.when(F.col("jmsType") == order_type, "order").otherwise("payment")
                   .alias("kind"), F.unix_micros("ts").alias("us"), F.pmod(F.xxhash64("orderId"), F.lit(groups)).alias("group")).withWatermark("ts", lateness)
    return ev.groupBy("group").applyInPandasWithState(
        _first_payments(within_seconds * 1_000_000), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
