"""Tables with every key once, filled in one or many micro-batches."""

import datetime as dt
import os

import pyspark.sql.functions as F

from queueframe.plans import streams
from queueframe.streaming import jobs
from queueframe.streaming.distinct import DistinctTable
from tests.conftest import data_root, rows_of, sql_rows


def test_micro_batches_in_any_order_give_the_same_rows(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    # Twenty files whose rows and order have nothing to do with event time.
    messages = spark.read.parquet(f"{folder}/queue_messages.parquet")
    messages.repartition(20, F.xxhash64("content", F.lit(1))).write.parquet(f"{tmp_path}/queue_messages.parquet")
    got = streams.drop_redeliveries_stream(spark, str(tmp_path), max_files=1, hours=1_000)
    assert rows_of(got) == sql_rows(folder, streams.DROP_REDELIVERIES_STREAM_SQL)


def test_replays_restarts_and_missing_keys(spark, tmp_path):
    noon = dt.datetime(2026, 3, 2, 12)
    schema = spark.createDataFrame([], "k string, v int, t timestamp").schema
    table = DistinctTable(spark, str(tmp_path), schema, ["k"], "t", folders=("k",))

    def batch(*rows):
        return spark.createDataFrame(rows, schema)

    assert table.write_batch(batch(("a", 1, noon), ("a", 1, noon), ("", 2, noon), (None, 3, noon), (None, 3, noon), ("t", 1, None)), "s", 0)
    assert not table.write_batch(batch(("new", 1, noon)), "s", 0)  # a replay
    assert table.write_batch(batch(("b", 1, noon + dt.timedelta(days=400))), "s", 1)
    assert table.write_batch(batch(("a", 1, noon), ("", 2, noon), ("c", 5, noon), ("t", 1, None)), "s", 2)  # late
    assert table.write_batch(batch(), "s", 3)
    assert sorted((str(r.k), r.v) for r in table.read().collect()) == [
        ("", 2), ("None", 3), ("None", 3), ("a", 1), ("b", 1), ("c", 5), ("t", 1)]


def test_a_stream_goes_on_where_it_stopped(spark, sf001, tmp_path):
    source = f"{tmp_path}/in"
    parts = spark.read.parquet(f"{sf001}/queue_messages.parquet").limit(600).randomSplit([1.0, 1.0], seed=5)
    for part in parts:
        part.union(parts[0].limit(50)).write.mode("append").parquet(source)
        table = jobs.store_without_redeliveries(jobs.message_file_stream(spark, source), f"{tmp_path}/out", f"{tmp_path}/checkpoint", 1_000)
    once = jobs.store_without_redeliveries(jobs.message_file_stream(spark, source), f"{tmp_path}/again", f"{tmp_path}/checkpoint-2", 1_000)
    with_id = "messageId IS NOT NULL"
    assert rows_of(table.read().filter(with_id)) == rows_of(once.read().filter(with_id))
