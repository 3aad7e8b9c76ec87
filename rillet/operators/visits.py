"""Purchases grouped into store visits: runs of one customer's purchases in a store without a long pause.

A customer may hold a large part of all purchases, so visits are found in two steps: within each day, and then
across days on the few stretches that the first step leaves. Stretches of several batches merge the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.retail import amount

PAUSE_SECONDS = 20 * 60
_DAY = 86_400_000_000


def _run_starts(start: Column, latest_end: Column, pause_seconds: int) -> Column:
    """Whether a row begins a run: nothing before it, or too long a pause."""
    pause = F.unix_micros(start) - F.unix_micros(latest_end)
    return F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True))


def in_stretches(purchases: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Number each purchase's ``stretch`` within its ``customerId``, ``storeId`` and ``day``.

    Purchases without a customer, store or date are in no visit and left out.
    """
    known = purchases.dropna(subset=["customerId", "storeId", "purchaseDate"])
    dated = known.withColumn("day", F.floor(F.unix_micros("purchaseDate") / F.lit(_DAY)))
    order = Window.partitionBy("customerId", "storeId", "day").orderBy("purchaseDate")
    begins = _run_starts(F.col("purchaseDate"), F.lag("purchaseDate").over(order), pause_seconds)
    return (dated.withColumn("_begins", begins.cast("int"))
            .withColumn("stretch", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_begins"))


def stretch_totals(stretches: DataFrame) -> DataFrame:
    """Start, end, number of purchases and amount of every stretch."""
    return stretches.groupBy("customerId", "storeId", "day", "stretch").agg(
        F.min("purchaseDate").alias("start"), F.max("purchaseDate").alias("end"), F.count("*").alias("purchases"),
        F.sum(amount()).alias("amount"))


def with_visit(totals: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Add ``visitStart``, which names the visit that each stretch belongs to."""
    order = Window.partitionBy("customerId", "storeId").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = _run_starts(F.col("start"), F.max("end").over(before), pause_seconds)
    marked = totals.withColumn("_start", F.when(begins, F.col("start")))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("visitStart", F.last("_start", ignorenulls=True).over(upto)).drop("_start")


def merged_visits(totals: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit from the totals of its stretches."""
    return (with_visit(totals, pause_seconds).groupBy("customerId", "storeId", "visitStart")
            .agg(F.max("end").alias("visitEnd"), F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount")))


def pairs_in_baskets(baskets: DataFrame, basket: list[str], visits: int) -> DataFrame:
    """How often two items share a basket, and ``lift``: how much more often than by chance.

    ``baskets`` has one row per item of a basket, named by the columns ``basket``; ``visits`` counts all baskets. Each pair
    appears once, its first ``item`` the smaller one in binary order.
    """
    times = baskets.groupBy("item").agg(F.count("*").alias("times"))
    other = baskets.withColumnRenamed("item", "otherItem")
    pairs = (baskets.join(other, basket).where("item < otherItem")
             .groupBy("item", "otherItem").agg(F.count("*").alias("visits")))
    return (pairs.join(times.withColumnRenamed("times", "itemVisits"), "item")
            .join(times.select(F.col("item").alias("otherItem"), F.col("times").alias("otherItemVisits")), "otherItem")
            .select("item", "otherItem", "visits", "itemVisits", "otherItemVisits",
                    (F.col("visits").cast("double") * visits
                     / (F.col("itemVisits").cast("double") * F.col("otherItemVisits"))).alias("lift")))
