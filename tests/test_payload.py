"""Typed body fields keep JSON kinds apart; malformed bodies are flagged."""

from pyspark.sql import functions as F

from queueframe.functions.payload import events, parse_json_content
from queueframe.operators.routing import quarantine

FIELDS = [("eventId", "bigint"), ("ts", "timestamp"), ("amount", "double")]


def test_kinds_are_checked(spark):
    # Made-up bodies covering each kind mismatch.
    rows = [(' {"eventId": 5, "ts": "2026-03-02T00:00:00.5+02:00", "amount": 12}\n',),
            ('{"eventId": 5.0, "ts": "2026-03-02T00:00:00Z", "amount": "12.5"}',),
            ('{"eventId": 6, "ts": "2026-03-02", "amount": 1e3}',),
            ('{"eventId": 7, "ts": "2026-03-02T00:00:00Z", "amount": null}',),
            ("[1, 2]",), ('{"eventId":',), ("",), (None,), ("  ",)]
    df = spark.createDataFrame(rows, "content string")
    out = parse_json_content(df, FIELDS, keep=("content",)).collect()
    got = [(r.eventId, r.ts is not None, r.amount, r.malformed) for r in out]
    assert got == [(5, True, 12.0, False), (None, True, None, True), (6, False, 1000.0, True),
                   (7, True, None, False), (None, False, None, True), (None, False, None, True),
                   (None, False, None, True), (None, False, None, False), (None, False, None, True)]
    ts = out[0].ts
    assert (ts.hour, ts.microsecond) == (22, 500000)


def test_events_need_integer_id_and_zoned_time(spark):
    rows = [('{"eventId": 1, "ts": "2026-03-02T00:00:00Z"}', "x"), ('{"eventId": "1", "ts": "2026-03-02T00:00:00Z"}', "x"),
            ('{"eventId": 2, "ts": "2026-03-02T00:00:00"}', "x"), ('{"eventId": 3, "ts": "2026-03-02T00:00:00-05:00"}', "x")]
    ev = events(spark.createDataFrame(rows, "content string, jmsType string"))
    assert sorted(r.eventId for r in ev.collect()) == [1, 3]


def test_quarantine_reasons(spark):
    rows = [("", "a"), ("   \n", "b"), ("{oops", "c"), ("[1]", "d"), ('{"seq": "x"}', "e"), ('{"ts": "yesterday"}', "f"),
            ('{"producer": null, "other": []}', "g"), (None, "h")]
    df = spark.createDataFrame(rows, "content string, messageId string").withColumn("queue", F.lit("q"))
    df = df.withColumn("correlationId", F.lit(None).cast("string")).withColumn("jmsType", F.lit(None).cast("string"))
    good, bad = quarantine(df)
    reasons = {r.messageId: r.reason for r in bad.collect()}
    assert reasons == {"a": "empty", "b": "empty", "c": "not_json", "d": "not_object", "e": "bad_field",
                       "f": "bad_field"}
    assert [r.messageId for r in good.collect()] == ["g"]


def test_text_after_a_closed_value_is_not_json(spark):
    # Made-up bodies: trailing text after an object, two objects, a valid pretty-printed one.
    rows = [('{"eventId": 1} trailing',), ('{"eventId": 1}{"eventId": 2}',), ('{\n  "eventId": 3\n}\n',)]
    df = spark.createDataFrame(rows, "content string")
    out = parse_json_content(df, [("eventId", "bigint")], keep=("content",)).collect()
    assert [(r.eventId, r.malformed) for r in out] == [(None, True), (None, True), (3, False)]
