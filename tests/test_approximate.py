"""Approximate reports stay inside their stated error bounds."""

import duckdb

from queueframe.plans import kafka, queues
from queueframe.plans.sql import MESSAGES_CTE


def test_distinct_correlations_within_five_percent(spark, sf001):
    exact = dict(duckdb.sql(f"""WITH {MESSAGES_CTE.replace('FROM queue_messages', f"FROM '{sf001}/queue_messages.parquet'")}
        SELECT queue, count(DISTINCT correlationId) FROM m GROUP BY queue""").fetchall())
    for r in queues.approx_distinct_correlations(spark, sf001).collect():
        assert abs(r.approx_distinct - exact[r.queue]) <= 0.05 * exact[r.queue]


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, int((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, int((q + 0.01) * n))]
    return lo <= got <= hi


def test_heavy_hitter_keys(spark, sf001):
    total = duckdb.sql(f"SELECT count(*) FROM '{sf001}/kafka_records.parquet'").fetchall()[0][0]
    counts = dict(duckdb.sql(f"""SELECT decode(key), count(*) FROM '{sf001}/kafka_records.parquet'
        WHERE key IS NOT NULL GROUP BY ALL""").fetchall())
    got = {r.key_text: r.approx_count for r in kafka.approx_heavy_hitter_keys(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(c - counts[k]) <= 0.001 * total for k, c in got.items())
