"""Typed event tables against a plain reading of the bodies."""

import datetime as dt
import json
import os
import re

import pytest

from queueframe.plans.streams import typed_event_tables
from queueframe.streaming.event_tables import EVENT_SCHEMA, EventTables
from queueframe.streaming.jobs import message_file_stream
from tests.conftest import data_root

ZONED = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)")


def read_value(v, kind):
    """(value, whether it fits) of one JSON value under a column type."""
    number = isinstance(v, (int, float)) and not isinstance(v, bool)
    if v is None:
        return None, True
    if kind == "string":
        return (v, True) if isinstance(v, str) else (None, False)
    if kind == "bigint":
        return (v, True) if isinstance(v, int) and number and -2**63 <= v < 2**63 else (None, False)
    if kind == "double":
        return (float(v), True) if number else (None, False)
    if kind == "timestamp":
        if not isinstance(v, str) or not ZONED.fullmatch(v):
            return None, False
        return dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc).replace(tzinfo=None), True
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return None, False
    out = [[read_value(e.get(k), t) for k, t in (("sku", "string"), ("qty", "bigint"), ("price", "double"))] for e in v]
    if not all(ok for e in out for _, ok in e):
        return None, False
    return tuple(tuple(x for x, _ in e) for e in out), True


def expected(rows):
    out = set()
    for r in rows:
        try:
            body = json.loads(r.content or "")
        except ValueError:
            continue
        if isinstance(body, dict) and read_value(body.get("eventId"), "bigint")[0] is not None:
            read = {f.name: read_value(body.get(f.name), f.dataType.simpleString()) for f in EVENT_SCHEMA}
            out.add(("unknown" if r.jmsType is None else r.jmsType, *[v for v, _ in read.values()], tuple(sorted(n for n, (_, ok) in read.items() if not ok))))
    return out


def plain(value):
    return tuple(plain(v) for v in value) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_are_typed_and_stored_once(spark, folder):
    folder = os.path.join(data_root(), folder)
    got = [plain(r) for r in typed_event_tables(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(spark.read.parquet(f"{folder}/queue_messages.parquet").collect())


def test_restarts_and_redeliveries_store_nothing_twice(spark, tmp_path):
    # Made-up bodies, some with values that don't fit.
    bodies = ['{"eventId":1,"ts":"2026-03-02T10:00:00+02:00","amount":"12"}', '{"eventId":2,"lines":[{"sku":"a","qty":1.5}]}',
              '{"eventId":3,"lines":[{"sku":"a","qty":2},{"price":1}],"seq":9223372036854775808}', '{"eventId":4,"lines":[null]}', '{"eventId":5.0}']
    source, tables = f"{tmp_path}/in", EventTables(spark, f"{tmp_path}/out", hours=1_000)
    for kind in ("a", "", "a"):
        rows = [(b, None, kind, "m", "q") for b in [*bodies, *bodies]]
        spark.createDataFrame(rows, "content string, correlationId string, jmsType string, messageId string, queue string").write.mode("append").parquet(source)
        tables.fill(message_file_stream(spark, source), f"{tmp_path}/checkpoint")
    assert tables.read().count() == 8 and tables.table("").count() == 4
    assert {r.eventId: r.rejected_fields for r in tables.table("a").collect()} == {1: ["amount"], 2: ["lines"], 3: ["seq"], 4: ["lines"]}
