"""Skew-aware operators against brute-force versions on small made-up data."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rillet.operators.interval_join import interval_join
from rillet.operators.running import prefix_aggregate, time_chunk

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _events(seed: int, n: int = 300):
    """Made-up rows (key, ts, partition, offset, value); key 'hot' has a third of them."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        ts = T0 + dt.timedelta(seconds=rnd.randrange(0, 600))
        value = rnd.choice([rnd.randrange(-5, 20), None]) if i % 17 == 0 else rnd.randrange(-5, 20)
        rows.append((key, ts, rnd.randrange(0, 2), i, value))
    return rows


SCHEMA = "k string, ts timestamp, p int, o bigint, v bigint"


@pytest.mark.parametrize("how, inclusive", [("sum", True), ("sum", False), ("max", True), ("max", False)])
@pytest.mark.parametrize("keyed", [True, False])
def test_prefix_aggregate_matches_brute_force(spark, how, inclusive, keyed):
    rows = _events(7)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("chunk", time_chunk("ts", 45))
    keys = ["k"] if keyed else []
    out = prefix_aggregate(df, keys, ["ts", "p", "o"], "chunk", "v", "r", how, inclusive)
    got = {r.o: r.r for r in out.collect()}
    assert len(got) == len(rows)
    for key, ts, p, o, _ in rows:
        earlier = [x for x in rows if (not keyed or x[0] == key)
                   and ((x[1], x[2], x[3]) < (ts, p, o) or (inclusive and x[3] == o))]
        vals = [x[4] for x in earlier if x[4] is not None]
        if how == "sum":
            expected = sum(vals)
        else:
            expected = max(vals) if vals else None
        assert got[o] == expected, (key, o)


def _purchases(seed: int, n: int = 120):
    """Made-up (id, customer, time, value) rows; customer 'hot' has a third of them."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = "hot" if i % 3 == 0 else rnd.choice(["x", "y", None])
        minute = rnd.randrange(0, 90)
        ts = None if i % 23 == 0 else T0 + dt.timedelta(minutes=minute, seconds=rnd.choice([0, 0, 30]))
        rows.append((i, cust, ts, float(i)))
    return rows


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_interval_join_matches_nested_loop(spark, how):
    left_rows, right_rows = _purchases(1), _purchases(2)
    left = spark.createDataFrame(left_rows, "l_id int, l_key string, l_ts timestamp, l_v double")
    right = spark.createDataFrame(right_rows, "r_id int, r_key string, r_ts timestamp, r_v double")
    out = interval_join(left, right, "l_key", "r_key", "l_ts", "r_ts", 20 * 60, how)
    got = sorted(((r.l_id, r.r_id) for r in out.collect()), key=str)

    window = dt.timedelta(minutes=20)
    pairs = [(a[0], b[0]) for a in left_rows for b in right_rows
             if a[1] is not None and a[1] == b[1] and a[2] is not None and b[2] is not None
             and abs(a[2] - b[2]) <= window]
    expected = list(pairs)
    if how in ("left", "full"):
        paired = {p[0] for p in pairs}
        expected += [(a[0], None) for a in left_rows if a[0] not in paired]
    if how == "full":
        paired = {p[1] for p in pairs}
        expected += [(None, b[0]) for b in right_rows if b[0] not in paired]
    assert got == sorted(expected, key=str)


def test_interval_join_bounds_are_inclusive(spark):
    left = spark.createDataFrame([(1, "c", T0)], "l_id int, l_key string, l_ts timestamp")
    right = spark.createDataFrame(
        [(1, "c", T0 + dt.timedelta(minutes=20)), (2, "c", T0 - dt.timedelta(minutes=20)),
         (3, "c", T0 + dt.timedelta(minutes=20, seconds=1))],
        "r_id int, r_key string, r_ts timestamp")
    out = interval_join(left, right, "l_key", "r_key", "l_ts", "r_ts", 1200, "inner")
    assert sorted(r.r_id for r in out.collect()) == [1, 2]


@pytest.mark.parametrize("how, joins", [("inner", 1), ("left", 1), ("full", 2)])
def test_interval_join_looks_for_pairs_once(spark, how, joins):
    left = spark.createDataFrame(_purchases(1), "l_id int, l_key string, l_ts timestamp, l_v double")
    right = spark.createDataFrame(_purchases(2), "r_id int, r_key string, r_ts timestamp, r_v double")
    out = interval_join(left, right, "l_key", "r_key", "l_ts", "r_ts", 1200, how, ["l_id"], ["r_id"])
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join ") == joins


def test_full_interval_join_keeps_repeated_rows_and_rows_without_key_or_time(spark):
    # Made-up rows: 1 pairs with 11; 2 to 4 and 12 to 14 pair with nothing. All come twice.
    late = T0 + dt.timedelta(hours=2)
    left = [(1, "c", T0), (2, "c", late), (3, None, T0), (4, "c", None)] * 2
    right = [(11, "c", T0), (12, "d", late), (13, None, T0), (14, None, None)] * 2
    out = interval_join(spark.createDataFrame(left, "l_id int, l_key string, l_ts timestamp"),
                        spark.createDataFrame(right, "r_id int, r_key string, r_ts timestamp"),
                        "l_key", "r_key", "l_ts", "r_ts", 1200, "full", ["l_id"], ["r_id"])
    alone = [(i, None) for i in (2, 3, 4)] * 2 + [(None, i) for i in (12, 13, 14)] * 2
    assert sorted(((r.l_id, r.r_id) for r in out.collect()), key=str) == sorted([(1, 11)] * 4 + alone, key=str)
