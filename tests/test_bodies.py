"""Every body kind renders to text or is flagged; only text passes the filter."""

import pytest
from pyspark.errors import PySparkException

from queueframe.functions.bodies import decode_bodies, filter_text_messages, split_text_messages

RAW = ("bodyKind string, text string, bytes binary, fields map<string,string>, items array<string>, "
       "correlationId string, jmsType string, messageId string, queue string")


def _raw(spark):
    # Made-up export rows, one per case.
    rows = [("text", "hello", None, None, None), ("text", None, None, None, None),
            ("bytes", None, bytearray(b"h\xc3\xa9"), None, None), ("bytes", None, bytearray(b"\xff"), None, None),
            ("map", None, None, {"b": "2", "a": "1", "n": None}, None), ("map", None, None, {}, None),
            ("stream", None, None, None, ["1", "x", None]), ("stream", None, None, None, []),
            ("object", None, bytearray(b"\xac\xed"), None, None), (None, None, None, None, None),
            ("bytes", None, None, None, None)]
    return spark.createDataFrame([(*r, "c", "t", f"ID:{i}", "q") for i, r in enumerate(rows)], RAW)


def test_decode_bodies(spark):
    out = [(r.content, r.decodeError) for r in decode_bodies(_raw(spark)).orderBy("messageId").collect()]
    by_id = dict(zip([f"ID:{i}" for i in range(11)], [None] * 11))
    rows = decode_bodies(_raw(spark)).collect()
    for r in rows:
        by_id[r.messageId] = (r.content, r.decodeError)
    assert [by_id[f"ID:{i}"] for i in range(11)] == [
        ("hello", False), (None, False), ("hé", False), (None, True), ('{"a":"1","b":"2","n":null}', False),
        ("{}", False), ('["1","x",null]', False), ("[]", False), (None, True), (None, True), (None, False)]
    assert len(out) == 11


def test_filter_split_and_fail(spark):
    raw = _raw(spark)
    split = filter_text_messages(raw, on_other="split")
    assert split.filter("accepted").count() == 2 and split.count() == 11
    ok, rejected = split_text_messages(raw)
    assert ok.count() + rejected.count() == raw.count()
    with pytest.raises(PySparkException):
        filter_text_messages(raw, on_other="fail").collect()
    assert filter_text_messages(raw.filter("bodyKind = 'text'")).count() == 2
