"""Property tests on generated rows (made up by hypothesis)."""

import datetime as dt
import math
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queueframe.functions.encode import from_json_body, json_text
from queueframe.functions.envelope import ENVELOPE_DDL
from queueframe.sources.store import QueueStore

SCHEMA = "id bigint, n bigint, x double, s string, t timestamp, tags array<string>"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20))
doubles = st.one_of(st.none(), st.floats(allow_infinity=False), st.sampled_from([-0.0, 1e7, 1e-4]))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)), doubles, texts, times,
                          st.one_of(st.none(), st.lists(texts, max_size=3))), max_size=12)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    return a == b


@SETTINGS
@given(rows)
def test_json_bodies_parse_back_to_the_row(spark, data):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(data)], SCHEMA)
    back = df.select("id", from_json_body(json_text(df), df.schema).alias("p")).select("p.*")
    got = {r.id: r for r in back.collect()}
    for r in df.collect():
        assert all(_same(a, b) for a, b in zip(r, got[r.id])), (r, got[r.id])


ids = st.lists(st.tuples(st.sampled_from(["q1", "q2"]), st.one_of(st.none(), st.integers(0, 6))), max_size=15)


@SETTINGS
@given(ids, st.sampled_from(["q1", "q2"]))
def test_consumed_plus_pending_is_published(spark, msgs, queue):
    store = QueueStore(spark, tempfile.mkdtemp(prefix="prop-"))
    df = spark.createDataFrame([(f"b{i}", None, None, None if m is None else f"ID:{m}", q)
                                for i, (q, m) in enumerate(msgs)], ENVELOPE_DDL)
    store.write(df, fill_ids=False)
    before = store.pending().count()
    taken = store.consume(queue).count()
    after = store.pending()
    with_null = after.filter((F.col("queue") == queue) & F.col("messageId").isNull()).count()
    assert taken + after.count() - with_null == before
    assert after.filter((F.col("queue") == queue) & F.col("messageId").isNotNull()).count() == 0
