"""Counts of what a feed's records hold, per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.json_codec import (
    CLICK_FIELDS,
    EMPTY,
    INVALID,
    OK,
    PURCHASE_FIELDS,
    TICKER_FIELDS,
    TRADE_FIELDS,
    decode_json,
)

# The topics whose records are JSON objects, with the fields that must be readable.
FEED_FIELDS = {"transactions": PURCHASE_FIELDS, "stock-ticker": TICKER_FIELDS, "stock-transactions": TRADE_FIELDS,
               "events": CLICK_FIELDS}


def feed_statuses(log: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Whether each record is empty, invalid or decoded, with its id and time."""
    renamed = log.withColumn("at", F.col("timestamp"))
    return decode_json(renamed, fields, keep=["topic", "partition", "offset", "at"], outputs=[])


def hourly_counts(statuses: DataFrame) -> DataFrame:
    """Records read, empty, invalid and decoded per topic and UTC hour of the record's time."""
    hour = F.timestamp_seconds(F.floor(F.unix_micros("at") / F.lit(3_600_000_000)) * 3600)

    def count(status: str):
        return F.count(F.when(F.col("status") == status, 1))

    return statuses.groupBy("topic", hour.alias("hour")).agg(
        F.count("*").alias("records"), count(EMPTY).alias("empty"), count(INVALID).alias("invalid"),
        count(OK).alias("decoded"))


def added_counts(counts: DataFrame) -> DataFrame:
    """Counts of several batches or feeds added up per topic and hour."""
    return counts.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("records", "empty", "invalid", "decoded")])
