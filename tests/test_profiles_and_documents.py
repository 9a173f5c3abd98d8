"""Profile versions across blocks of time, order documents with unusual numbers, and resolved option sets."""

import json
import math

import pytest
from queueframe.operators.documents import order_documents, publish_order_documents, read_order_documents
from queueframe.operators.profiles import account_profile_history
from queueframe.session import scratch_dir
from queueframe.sources.store import QueueStore


@pytest.mark.parametrize("block", [1, 7, 3_600])
def test_versions_do_not_depend_on_blocks(spark, block):
    # Made-up profiles: (second, event, email); email None stands for a missing value.
    seen = [(0, 1, "a"), (3, 2, "a"), (9, 3, None), (9, 2, "z"), (15, 4, None), (16, 5, "a"), (50, 6, "a"), (50, 6, "b"), (59, 7, "b")]
    rows = [("user.updated", json.dumps({"eventId": e, "account": "x", "ts": f"2026-03-02T10:00:{s:02d}Z", "email": m})) for s, e, m in seen]
    got = account_profile_history(spark.createDataFrame(rows * 2, "jmsType string, content string"), block).orderBy("valid_from").collect()
    assert [(r.email, r.valid_from.second, r.valid_to and r.valid_to.second) for r in got] == [("a", 0, 9), (None, 9, 16), ("a", 16, 50), ("b", 50, None)]


def test_documents_keep_unusual_numbers_and_are_sent_once(spark):
    orders = spark.createDataFrame([(1, 7, math.nan, None), (2, None, -math.inf, None)], "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate date")
    customers = spark.createDataFrame([(7, "seven")], "c_custkey bigint, c_name string")
    lines = spark.createDataFrame([(1, 1, None, math.nan, 0.1), (1, 1, None, math.inf, 1e-300), (1, None, 5, 2.0, None), (1, None, 5, 2.0, None), (9, 1, 1, 1.0, 1.0)],
                                  "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double")
    store = QueueStore(spark, scratch_dir(spark, "documents"))
    for _ in range(2):
        publish_order_documents(store, order_documents(orders, customers, lines))
    one, two = read_order_documents(store).orderBy("o_orderkey").collect()
    assert one.messageId == "ID:order-1" and one.c_name == "seven" and math.isnan(one.o_totalprice)
    assert [tuple(x)[:2] for x in one.lines] == [(None, 5), (None, 5), (1, None), (1, None)]
    assert one.lines[2].l_quantity == math.inf and one.lines[2].l_extendedprice == 1e-300 and math.isnan(one.lines[3].l_quantity)
    assert (two.o_totalprice, two.c_name, two.lines) == (-math.inf, None, [])
