"""Changelog topics read as tables: latest value per key, and coalesced updates.

In a changelog the last record of a key in arrival order decides its
value; a delete (tombstone) removes the key and a later update brings it
back. Both operators are aggregations with a map-side partial step
(``max_by``), so a key with most of the updates does not pile up in one
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.topic_log import arrival_struct


def latest_by_key(df: DataFrame, key: str, value_cols: list[str], deleted: str,
                  extra_group: list | None = None) -> DataFrame:
    """Per key, the value columns of the last record in arrival order.

    ``deleted`` is a boolean column marking deletes; keys whose last record
    is a delete have no row. Null keys are dropped. ``extra_group`` adds
    grouping columns (for example a time interval, see
    :func:`coalesced_updates`).
    """
    carried = [*value_cols, deleted]
    groups = [F.col(key), *(extra_group or [])]
    last = (df.filter(F.col(key).isNotNull())
            .groupBy(*groups)
            .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), arrival_struct()).alias("_last")))
    out = last.select(*[F.col(c) for c in last.columns if c != "_last"],
                      *[F.col("_last").getField(c).alias(c) for c in carried])
    return out


def current_table(df: DataFrame, key: str, value_cols: list[str], deleted: str) -> DataFrame:
    """The table after applying every update and delete: one row per live key."""
    last = latest_by_key(df, key, value_cols, deleted)
    return last.filter(~F.col(deleted)).drop(deleted)


def coalesced_updates(df: DataFrame, key: str, value_cols: list[str], deleted: str,
                      interval_seconds: int = 15, time_col: str = "timestamp") -> DataFrame:
    """Updates as a cache that flushes every ``interval_seconds`` emits them.

    Per key and per epoch-aligned interval of ``time_col``, the last record
    of the key in that interval; deletes are kept (marked by ``deleted``) so
    that readers see them.
    """
    interval = F.floor(F.unix_micros(F.col(time_col)) / F.lit(interval_seconds * 1_000_000))
    return latest_by_key(df, key, value_cols, deleted,
                         extra_group=[interval.cast("bigint").alias("interval")])
