"""Kafka records to envelope rows and back; header maps; compaction."""

from pyspark.sql import functions as F

from queueframe.functions.kafka import from_kafka, header_map, to_kafka
from queueframe.operators.kafka_ops import compact_latest, producer_retries

KAFKA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
         "timestampType int, headers array<struct<key:string,value:binary>>")


def _records(spark):
    # Made-up records: repeated header, null header value, invalid UTF-8, tombstone, retry.
    def h(*kv):
        return [{"key": k, "value": v} for k, v in kv]

    rows = [(b"k1", b"v1", "t", 0, 0, None, 0, h(("jmsType", b"a"), ("jmsType", b"b"), ("correlationId", b"c"))),
            (b"k1", b"v2", "t", 0, 2, None, 0, h(("jmsType", None))),
            (b"k1", None, "t", 0, 5, None, 0, None),
            (None, b"\xff", "t", 1, 0, None, 0, []),
            (b"k2", b"v1", "t", 0, 7, None, 0, h(("jmsType", b"a"), ("jmsType", b"b"), ("correlationId", b"c"))),
            (b"k1", b"v1", "t", 0, 9, None, 0, h(("jmsType", b"a"), ("jmsType", b"b"), ("correlationId", b"c")))]
    return spark.createDataFrame(rows, KAFKA)


def test_from_kafka(spark):
    got = {r.messageId: r for r in from_kafka(_records(spark)).collect()}
    assert (got["ID:t-0-0"].content, got["ID:t-0-0"].jmsType, got["ID:t-0-0"].correlationId) == ("v1", "b", "c")
    assert got["ID:t-0-2"].jmsType is None and got["ID:t-0-5"].content is None
    assert got["ID:t-1-0"].content is None and got["ID:t-1-0"].queue == "t"


def test_header_map_last_wins(spark):
    maps = {(r.partition, r.offset): r.m for r in
            _records(spark).select("partition", "offset", header_map(F.col("headers")).alias("m")).collect()}
    assert maps[(0, 0)] == {"jmsType": "b", "correlationId": "c"}
    assert maps[(0, 2)] == {"jmsType": None} and maps[(0, 5)] is None
    assert _records(spark).filter("partition = 1").select(header_map(F.col("headers"))).first()[0] == {}


def test_to_kafka_headers_in_order(spark):
    env = spark.createDataFrame([("x", "c", None, "ID:1", "queue://a.b"), (None, None, None, None, "q")],
                                "content string, correlationId string, jmsType string, messageId string, queue string")
    rows = to_kafka(env).collect()
    assert rows[0].topic == "a.b" and bytes(rows[0].key) == b"c"
    assert [h.key for h in rows[0].headers] == ["correlationId", "messageId"]
    assert rows[1].headers == [] and rows[1].value is None


def test_compaction_and_retries(spark):
    r = _records(spark)
    kept = {(bytes(x.key), x.offset) for x in compact_latest(r).collect()}
    assert kept == {(b"k1", 9), (b"k2", 7)}
    tomb = r.filter("offset <> 9")
    assert {(bytes(x.key), x.offset) for x in compact_latest(tomb).collect()} == {(b"k2", 7)}
    assert [(x.offset, x.first_offset) for x in producer_retries(r).collect()] == [(9, 0)]
