"""Public entry points: SQL views over queues, Kafka options, parse_content, dedup."""

import tempfile

from pyspark.sql import functions as F

from queueframe.functions.encode import json_text, parse_content
from queueframe.functions.envelope import ENVELOPE_DDL, to_envelope
from queueframe.functions.kafka import kafka_options
from queueframe.operators.delivery import drop_redeliveries
from queueframe.sources.store import QueueStore
from queueframe.sources.views import queue_sql_view


def test_view_over_store_sees_new_messages_when_recreated(spark):
    store = QueueStore(spark, tempfile.mkdtemp(prefix="view-"))
    store.write(spark.createDataFrame([("a", None, "t", "ID:1", "q")], ENVELOPE_DDL))
    queue_sql_view(spark, "pending_q", store)
    assert spark.sql("SELECT count(*) FROM pending_q").first()[0] == 1
    store.write(spark.createDataFrame([("b", None, "t", "ID:2", "q")], ENVELOPE_DDL))
    queue_sql_view(spark, "pending_q", store)
    assert spark.sql("SELECT count(*) FROM pending_q").first()[0] == 2


def test_kafka_options():
    o = kafka_options({"connection": "kafka", "Queue": "t", "bootstrap.servers": "b:9092",
                       "zookeeper.connect": "z", "client.id": "c"})
    assert o == {"kafka.bootstrap.servers": "b:9092", "subscribe": "t", "kafka.client.id": "c",
                 "includeHeaders": "true"}


def test_parse_content_nested_json(spark, odd):
    o = spark.read.parquet(f"{odd}/outbox.parquet")
    env = to_envelope(o, queue="outbox", content=json_text(o), message_id=F.col("outbox_id").cast("string"))
    env = env.unionByName(spark.createDataFrame([("{broken", None, None, "x", "outbox")], ENVELOPE_DDL))
    out = parse_content(env, o.schema)
    assert out.filter("malformed").select("messageId").collect()[0][0] == "x"
    assert out.filter(~F.col("malformed")).count() == o.count()


def test_drop_redeliveries_idempotent(spark, sf001):
    from queueframe.plans.tables import messages
    once = drop_redeliveries(messages(spark, sf001))
    twice = drop_redeliveries(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_parse_content_flags_wrong_kinds_in_any_schema(spark):
    from pyspark.sql.types import StructType
    bodies = {'{"d":"2026-01-02","n":"2026-01-02T03:04:05","l":[{"a":1}]}': False, '{"d":5}': True, '{"n":"2026-01-02T03:04:05Z"}': True,
              '{"l":[{"a":"1"}]}': True, '{"l":{"a":1}}': True, '{"d":null}': False, "[]": True}
    schema = spark.createDataFrame([], "d date, n timestamp_ntz, l array<struct<a: int>>").schema
    assert isinstance(schema, StructType)
    rows = spark.createDataFrame([(b, b) for b in bodies], "content string, messageId string")
    assert {r.messageId: r.malformed for r in parse_content(rows, schema, keep=("messageId",)).collect()} == bodies
