"""Generic record routing: labelled branches, fan-out and long record keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def branch_label(conditions: list[tuple[str, Column]]) -> Column:
    """Label of the first matching branch, or null when none matches.

    One ``CASE`` expression, so a record goes to at most one branch and the
    branches are evaluated in order.
    """
    expr = None
    for label, cond in conditions:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def fan_out(df: DataFrame, topics: list[str], column: str = "topic") -> DataFrame:
    """Copy every row to each topic in ``topics``, naming it in ``column``.

    A narrow ``explode``: each input row is read once and written once per
    topic, with no shuffle.
    """
    return df.withColumn(column, F.explode(F.array(*[F.lit(t) for t in topics])))


def long_key_bytes(c: Column) -> Column:
    """A 64-bit integer key as 8 big-endian bytes, the wire form of a long key."""
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))
