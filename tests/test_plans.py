"""Plan shape: table jobs stay on the JVM, and filters and column pruning reach the scans."""

import re

import pytest

from queueframe.plans import  outbox, queues


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_join_prunes_ack_columns(spark, sf001):
    plan = _plan(queues.queue_read(spark, sf001))
    assert "ReadSchema: struct<messageId:string,queue:string>" in plan


def test_small_backlog_keeps_bodies_out_of_key_shuffles(spark, sf001):
    df = queues.queue_read(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert re.search(r"BroadcastHashJoin \[[^\n]*LeftSemi", final)
