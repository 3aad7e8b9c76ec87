"""Purchases as the records that topics receive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators import retail as r
from rillet.operators.routing import long_key_bytes
from rillet.sources.json_codec import encode_json
from rillet.sources.sinks import topic_record


def purchase_json() -> Column:
    """All fields of a masked purchase."""
    return encode_json(r.PURCHASE_COLUMNS)


def pattern_json() -> Column:
    """What was bought where and when, without the customer."""
    return encode_json([F.col("zipCode"), F.col("itemPurchased").alias("item"),
                        F.col("purchaseDate").alias("date"), r.amount().alias("amount")])


def reward_json(total: Column | None = None) -> Column:
    """The points of a purchase; ``total`` is the account's total, by default these points."""
    points = r.reward_points()
    total = total if total is not None else points.cast("bigint")
    return encode_json([r.reward_customer().alias("customerId"), r.amount().alias("purchaseTotal"),
                        total.alias("totalRewardPoints"), points.alias("currentRewardPoints"),
                        F.lit(0).alias("daysFromLastPurchase")])


def routed_records(suffix: str, threshold: float = r.PRICE_THRESHOLD) -> list[Column]:
    """The records of a masked purchase on the five routed topics, null where it doesn't go.

    Purchases above ``threshold`` with a known date are keyed by their time in epoch
    milliseconds, as 8 big-endian bytes; the other records have no key.
    """
    branch = r.department_branch()
    return [
        F.when(r.expensive(threshold) & F.col("purchaseDate").isNotNull(),
               topic_record("ccmasked" + suffix, long_key_bytes(r.purchase_time_key()), purchase_json())),
        topic_record("patterns" + suffix, None, pattern_json()),
        topic_record("rewards" + suffix, None, reward_json()),
        F.when(branch.isNotNull(), topic_record(F.concat(branch, F.lit(suffix)), None, purchase_json())),
    ]


def correlated_records(pairs: DataFrame, topic: str) -> tuple[DataFrame, Column]:
    """Rows and their record: correlated purchases, keyed by customer id. Sides are ``c_`` and ``e_`` columns.

    A record has the id of its coffee purchase, or else of its electronics purchase.
    """
    coffee = F.col("c_partition").isNotNull()
    named = pairs.select("*", *[F.when(coffee, F.col("c_" + c)).otherwise(F.col("e_" + c)).alias(c)
                                for c in ("partition", "offset", "customerId")],
                         F.greatest("c_timestamp", "e_timestamp").alias("timestamp"))
    return named, topic_record(topic, F.col("customerId"), encode_json(r.correlated_purchase()))
