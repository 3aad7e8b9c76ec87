"""Equi-join on a key within a time interval, in batch and streaming.

Two records join when their keys are equal and their times are at most
``window`` apart, bounds included, in either direction. In batch the join
key is extended with a time bucket of the window's width: a left row in
bucket ``b`` can only match right rows in buckets ``b-1 .. b+1``, so the
right side is replicated into those three buckets and each pair is found
exactly once. A hot key is then spread over its time buckets instead of
landing in one task and being compared with all of its rows.

On streams, the condition is a plain time range with watermarks on both
sides, which Spark runs as a symmetric hash join with bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bucket(ts: str, window_us: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(window_us)).cast("bigint")


def _replicated(df: DataFrame, ts: str, window_us: int, name: str) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(_bucket(ts, window_us) - 1,
                                                    _bucket(ts, window_us) + 1)))


def _condition(left_key: str, right_key: str,
               left_time: str, right_time: str, window_seconds: int,
               left_bucket: str | None, right_bucket: str | None):
    w = F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    cond = ((F.col(left_key) == F.col(right_key))
            & (F.col(right_time) >= F.col(left_time) - w)
            & (F.col(right_time) <= F.col(left_time) + w))
    if left_bucket and right_bucket:
        cond = cond & (F.col(left_bucket) == F.col(right_bucket))
    return cond


def _in_one_bucket(df: DataFrame, key: str, ts: str, window_us: int, name: str, row_id: list[str] | None) -> DataFrame:
    """Add each row's own bucket. Rows that can't pair get any bucket, by their id, so that none fills up with them."""
    anywhere = F.when(F.col(key).isNull() | F.col(ts).isNull(), F.xxhash64(*(row_id or df.columns)))
    return df.withColumn(name, F.coalesce(anywhere, _bucket(ts, window_us)))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, window_seconds: int, how: str = "inner",
                  left_id: list[str] | None = None, right_id: list[str] | None = None) -> DataFrame:
    """Join ``left`` and ``right`` on key equality within ``window_seconds``.

    ``how`` is ``inner``, ``left`` (every left row, paired or once with
    nulls) or ``full`` (also every unpaired right row once). Column names of
    the two sides must differ. Rows with a null key or time pair with
    nothing.

    In batch, a left row is in one bucket with all of its partners, so one left join finds the pairs and the
    unpaired left rows. Unpaired right rows come from an anti-join with the keys and times of the left side.
    Adaptive execution can split the hot keys of both. ``left_id`` and ``right_id`` name the columns that tell a
    side's rows apart; by default all columns do.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError("how must be inner, left or full")
    if left.isStreaming or right.isStreaming:
        cond = _condition(left_key, right_key, left_time, right_time,
                          window_seconds, None, None)
        return left.join(right, cond, {"inner": "inner", "left": "left_outer",
                                       "full": "full_outer"}[how])

    window_us = int(window_seconds) * 1_000_000
    lb, rb = "_lbucket", "_rbucket"
    cond = _condition(left_key, right_key, left_time, right_time, window_seconds, lb, rb)
    if how == "inner":
        placed = left.withColumn(lb, _bucket(left_time, window_us))
    else:
        placed = _in_one_bucket(left, left_key, left_time, window_us, lb, left_id)
    spread = _replicated(right, right_time, window_us, rb)
    out = placed.join(spread, cond, "inner" if how == "inner" else "left").drop(lb, rb)
    if how == "full":
        partners = _replicated(left.select(left_key, left_time), left_time, window_us, lb)
        alone = _in_one_bucket(right, right_key, right_time, window_us, rb, right_id).join(partners, cond, "left_anti")
        out = out.unionByName(alone.drop(rb), allowMissingColumns=True)
    return out
