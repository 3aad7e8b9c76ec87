"""Running (prefix) aggregates over an ordered log that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key
to one task; a key holding a third of the log would then hold a third of the
data in a single task. Instead the log is cut into ordered *chunks* of about equally
many rows (see :func:`time_cuts`), and the prefix is computed in two
levels:

1. within each ``(key, chunk)`` by a window (one shuffle, spread over chunks),
2. across chunks per key, on the much smaller table of chunk totals,

and the chunk carry is joined back on ``(key, chunk)``. The big side keeps
the partitioning from step 1, so only the chunk table is shuffled again.
The chunk must be non-decreasing along the order (e.g. derived from the
first order column).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width for arrival-time chunks.
DEFAULT_CHUNK_SECONDS = 60
# Rows of a chunk: one task can sort as many as the first, and fewer than the second don't pay for a task.
CHUNK_ROWS = 4_000_000
LEAST_ROWS = 50_000


def time_chunk(ts: Column | str, seconds: float = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk number of a timestamp: whole ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(seconds * 1_000_000))).cast("bigint")


def time_cuts(log: DataFrame, ts: str = "timestamp", tasks: int = 1, rows: int = CHUNK_ROWS) -> list[float]:
    """Times, in microseconds, that cut ``log`` into chunks of about equally many rows.

    A chunk has at most about ``rows`` rows, and there are at least ``tasks`` chunks unless they would be
    tiny. Cuts lie at quantiles, so a burst is cut as often as a quiet stretch with as many rows. Reads only the time column.
    """
    n = log.count()
    chunks = max(math.ceil(n / rows), min(tasks, n // min(LEAST_ROWS, rows)))
    if chunks < 2:
        return []
    micros = log.select(F.unix_micros(ts).cast("double").alias("micros"))
    shares = [k / chunks for k in range(1, chunks)]
    return sorted(set(micros.approxQuantile("micros", shares, 1 / (4 * chunks))))


def in_chunks(df: DataFrame, cuts: list[float], ts: str = "timestamp", out: str = "_chunk") -> DataFrame:
    """Add the number of the chunk between ``cuts`` that holds each row's time.

    It is a whole number. Spark rewrites fractional keys each time it plans a query, also while the query runs, and
    then shuffles all rows again, as they no longer seem to lie by that key.
    """
    if not cuts:
        # Not a plain constant: joins on the chunk stay joins on a key.
        return df.withColumn(out, F.when(F.col(ts).isNull(), -1).otherwise(0))
    micros = df.withColumn("_micros", F.unix_micros(ts).cast("double"))
    edges = [-math.inf, *cuts, math.inf]
    chunks = Bucketizer(splits=edges, inputCol="_micros", outputCol=out).transform(micros)
    return chunks.withColumn(out, F.col(out).cast("int")).drop("_micros")


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[str], chunk: str,
                     value: str, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add column ``out``: the running ``sum`` or ``max`` of ``value`` per key.

    Rows are ordered by ``order`` within each key; ``chunk`` is a column
    that is non-decreasing along that order. ``inclusive=False`` excludes
    the row itself (the aggregate of strictly earlier rows; null when there
    are none for ``max``, 0 for ``sum``). ``keys`` may be empty for a global
    prefix; then only the chunk table is ever gathered in one place, and it
    has one row per chunk.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    # One struct column names the (key, chunk) group: struct equality treats
    # null fields as equal, so null keys form their own group, and the window,
    # the chunk totals and the join back all use the same hash partitioning,
    # which the big side keeps from its one shuffle.
    group = F.struct(*[F.col(k) for k in keys], F.col(chunk).alias("_c"))
    base = df.withColumn("_group", group).withColumn(
        "_key", F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))
    upper = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy("_group").orderBy(*[F.col(c) for c in order])
               .rowsBetween(Window.unboundedPreceding, upper))
    local = base.withColumn("_local", agg(value).over(local_w))

    totals = local.groupBy("_group", "_key", F.col(chunk).alias("_c")).agg(
        agg(value).alias("_chunk_agg"))
    carry_w = (Window.partitionBy("_key").orderBy("_c")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(F.col("_group").alias("_carry_group"),
                          agg("_chunk_agg").over(carry_w).alias("_carry"))

    # A key's first chunk carries nothing in; most keys have no other.
    carry = carry.where(F.col("_carry").isNotNull())
    joined = local.join(carry, F.col("_group") == F.col("_carry_group"), "left")
    if how == "sum":
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        result = F.greatest(F.col("_local"), F.col("_carry"))
    return (joined.withColumn(out, result)
            .drop("_local", "_carry", "_group", "_key", "_carry_group"))
