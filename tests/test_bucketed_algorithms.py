"""As-of joins, sessions, lateness and components against brute force on random rows.

Rows are made up for the tests: a few keys with one hot key, times clustered so that
ties, exact gap boundaries and bucket edges occur.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from queueframe.operators.asof import asof_latest
from queueframe.operators.events import sessions
from queueframe.operators.orders import connected_components

BASE = dt.datetime(2026, 3, 2)
SEEDS = [1, 2, 3]


def _times(rng, n):
    # Multiples of 15 minutes plus occasional seconds: exact 30-minute gaps and ties happen.
    return [BASE + dt.timedelta(minutes=15 * rng.randint(0, 400), seconds=rng.choice([0, 0, 0, 1, 59]))
            for _ in range(n)]


@pytest.mark.parametrize("seed", SEEDS)
def test_asof_latest_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    right = [(rng.choice(keys), t, i) for i, t in enumerate(_times(rng, 200))]
    left = [(rng.choice(keys), t, 1000 + i) for i, t in enumerate(_times(rng, 120))]
    L = spark.createDataFrame(left, "k string, ts timestamp, lid int")
    R = spark.createDataFrame(right, "k string, rts timestamp, rid int")
    got = asof_latest(L, R, "k", F.unix_micros("ts"), F.unix_micros("rts"), ["rid"], tie=F.col("rid"))
    got = {r.lid: (r["_match"]["rid"] if r["_match"] else None) for r in got.collect()}
    for k, t, lid in left:
        cands = [(rt, rid) for rk, rt, rid in right if rk == k and k is not None and rt <= t]
        assert got[lid] == (max(cands)[1] if cands else None), lid


def _brute_sessions(events, gap):
    out = {}
    for k in {k for k, _ in events}:
        ts = sorted(t for kk, t in events if kk == k)
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out[(k, start)] = (prev, n)
                start, n = t, 0
            prev, n = t, n + 1
        out[(k, start)] = (prev, n)
    return out


@pytest.mark.parametrize("seed", SEEDS)
def test_sessions_match_brute_force(spark, seed):
    rng = random.Random(seed)
    ev = [(rng.choice(["hot"] * 5 + ["x", "y"]), t) for t in _times(rng, 300)]
    df = spark.createDataFrame(ev, "k string, ts timestamp")
    got = {(r.k, r.session_start): (r.session_end, r.n_events) for r in sessions(df, "k", "ts", 1800).collect()}
    assert got == _brute_sessions(ev, dt.timedelta(minutes=30))


@pytest.mark.parametrize("seed", SEEDS)
def test_lateness_matches_brute_force(spark, seed):
    from queueframe.operators.events import late_event_report
    rng = random.Random(seed)
    rows = []
    for i, t in enumerate(_times(rng, 200)):
        p = rng.choice(["p1", "p1", "p2"])
        seq = rng.randint(0, 150)
        rows.append((i, p, seq, t))
    bodies = [(f'{{"eventId": {i}, "producer": "{p}", "seq": {s}, "ts": "{t.isoformat()}Z"}}',) for i, p, s, t in rows]
    got = {r.producer: (r.n_events, r.n_late, r.max_lateness_seconds)
           for r in late_event_report(spark.createDataFrame(bodies, "content string"), seq_block=16).collect()}
    for p in {"p1", "p2"}:
        mine = [(s, t) for _, pp, s, t in rows if pp == p]
        late = []
        for s, t in mine:
            before = [tt for ss, tt in mine if ss < s]
            lateness = max(0.0, (max(before) - t).total_seconds()) if before else 0.0
            if lateness > 300:
                late.append(lateness)
        assert got[p] == (len(mine), len(late), max(late) if late else 0.0)


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = {(f"acct-{rng.randint(0, 40):02d}", f"ord-{rng.randint(0, 60)}") for _ in range(90)}
    edges |= {(f"acct-{i:02d}", "ord-hub") for i in range(5)}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_order = {}
    for a, o in edges:
        by_order.setdefault(o, []).append(a)
        find(a)
    for accts in by_order.values():
        for a in accts[1:]:
            ra, rb = find(a), find(accts[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a, _ in edges}
    sizes = {}
    for a, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    df = spark.createDataFrame(sorted(edges), "account string, orderId string")
    got = {r.account: (r.component, r.component_size) for r in
           connected_components(df, "account", "orderId").collect()}
    assert got == {a: (c, sizes[c]) for a, c in comp.items()}


def test_components_on_a_long_chain(spark):
    # A made-up chain: account i and i+1 share order i, listed from the far end first.
    n = 40
    edges = [(f"a{i:03d}", f"o{i}") for i in range(n)] + [(f"a{i + 1:03d}", f"o{i}") for i in range(n)]
    df = spark.createDataFrame(sorted(edges, reverse=True), "account string, orderId string")
    got = {(r.component, r.component_size) for r in connected_components(df, "account", "orderId").collect()}
    assert got == {("a000", n + 1)}
