"""Retail results as the records that their topics receive, read back from those records.

Each job has a ``*_records`` function, whose rows :func:`rillet.sources.sinks.write_topic_log`
writes to topics, and a function that decodes them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import retail as r
from rillet.operators.interval_join import interval_join
from rillet.operators.records import correlated_records, routed_records
from rillet.operators.running import prefix_aggregate, time_chunk
from rillet.plans import retail
from rillet.sources.json_codec import encode_json
from rillet.sources.sinks import emitted, numbered, topic_record
from rillet.sources.topic_log import arrival_struct

# Fields of the purchase, pattern and reward records; dates are text.
ROUTED_FIELDS = """
    firstName string, lastName string, customerId string, creditCardNumber string, itemPurchased string,
    department string, employeeId string, quantity int, price double, purchaseDate string, zipCode string,
    storeId string, item string, date string, amount double, purchaseTotal double, totalRewardPoints bigint,
    currentRewardPoints int, daysFromLastPurchase int"""
CORRELATED_FIELDS = """
    itemsPurchased array<string>, totalAmount double, firstPurchaseTime string, secondPurchaseTime string"""
BALANCE_FIELDS = "totalRewardPoints bigint, purchases bigint"
BALANCE_TOPIC = "reward-balances"


def _value(fields: str):
    return F.from_json(F.col("value").cast("string"), fields)


def published_routed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the five routed topics: key in hexadecimal, and the fields of the JSON value."""
    m = retail.masked_purchases(spark, tables_dir, with_time=True)
    return (emitted(m, *routed_records("3"))
            .select("topic", "partition", "offset", F.hex("key").alias("key"), _value(ROUTED_FIELDS).alias("v"))
            .select("topic", "partition", "offset", "key", "v.*"))


def client_directory_records(spark: SparkSession, tables_dir: str, topic: str = "clients") -> DataFrame:
    """The client directory as records of a keyed topic: key customer id, value name."""
    names = numbered(retail.client_name_directory(spark, tables_dir))
    return emitted(names, topic_record(topic, F.col("customerId"), F.col("name")))


def reward_changelog_records(spark: SparkSession, tables_dir: str, topic: str = BALANCE_TOPIC,
                             interval_seconds: int = 24 * 3600) -> DataFrame:
    """Reward balances as a changelog: per account and interval, the balance after its last purchase.

    Purchases are summed per account and interval first, so the running totals
    are taken over these sums, not over the purchases.
    """
    m = retail.masked_purchases(spark, tables_dir, columns=["firstName", "lastName", "price", "quantity"],
                                with_time=True)
    sums = (m.groupBy(r.reward_customer().alias("account"), time_chunk("timestamp", interval_seconds).alias("at"))
            .agg(F.sum(r.reward_points().cast("bigint")).alias("points"), F.count("*").alias("n"),
                 F.max(arrival_struct()).alias("last")))
    # An account has at most one row per interval, so each group of a year's intervals is small.
    sums = sums.withColumn("year", F.floor(F.col("at") / 365))
    for value, out in (("points", "totalRewardPoints"), ("n", "purchases")):
        sums = prefix_aggregate(sums, ["account"], ["at"], "year", value, out)
    return emitted(sums.select("account", "totalRewardPoints", "purchases", "last.*"),
                   topic_record(topic, F.col("account"), encode_json(["totalRewardPoints", "purchases"])))


def compacted(changelog: DataFrame) -> DataFrame:
    """The last record of each key of a changelog topic, in arrival order."""
    last = F.max_by(F.struct("partition", "offset", "timestamp", "value"), arrival_struct())
    return changelog.groupBy("topic", "key").agg(last.alias("last")).select("topic", "key", "last.*")


def balances_from_changelog(changelog: DataFrame) -> DataFrame:
    """The balance table that a changelog of balances, whole or compacted, describes."""
    return (compacted(changelog)
            .select(F.col("key").cast("string").alias("customerId"), _value(BALANCE_FIELDS).alias("v"),
                    "partition", "offset")
            .select("customerId", "v.*", "partition", "offset"))


def reward_changelog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward balances rebuilt from their changelog, with the last purchase that each one counts."""
    return balances_from_changelog(reward_changelog_records(spark, tables_dir))


def outer_correlation_stream_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left and full outer correlations of coffee and electronics purchases, as published.

    A purchase dated over a day before the latest one seen by then is late: it
    pairs with nothing and goes out alone.
    """
    m = retail.masked_purchases(spark, tables_dir, with_time=True, shared=True, columns=[
        "customerId", "itemPurchased", "price", "purchaseDate", "department"])
    cuts = retail.purchase_cuts(spark, tables_dir, retail.shuffle_tasks(spark))
    flagged = retail.late_purchases(retail.only_sides_filled(m), cuts=cuts)
    flagged = (flagged.filter(F.col("customerId").isNotNull())
               .withColumn("branch", r.department_branch())
               # Late purchases have no time to pair by.
               .withColumn("pairing", F.when(~F.col("late"), F.col("purchaseDate"))))
    cols = ["partition", "offset", "timestamp", "customerId", "itemPurchased", "price", "purchaseDate", "pairing"]
    coffee, electronics = (flagged.filter(F.col("branch") == b).select(*[F.col(c).alias(p + c) for c in cols])
                           for b, p in ((r.COFFEE, "c_"), (r.ELECTRONICS, "e_")))
    pairs = interval_join(coffee, electronics, "c_customerId", "e_customerId", "c_pairing", "e_pairing",
                          r.CORRELATION_WINDOW_SECONDS, "full",
                          ["c_partition", "c_offset"], ["e_partition", "e_offset"])
    named, record = correlated_records(pairs, "correlated")
    outputs = F.when(F.col("c_partition").isNotNull(), F.array(F.lit("full"), F.lit("left"))).otherwise(
        F.array(F.lit("full")))
    sides = [F.col(f"{p}_{c}").alias(f"{side}_{c}") for p, side in (("c", "coffee"), ("e", "electronics"))
             for c in ("partition", "offset")]
    ids = [f"{side}_{c}" for side in ("coffee", "electronics") for c in ("partition", "offset")]
    return (named.select(outputs.alias("outputs"), *sides, record.alias("record"))
            .select(F.explode("outputs").alias("output"), *ids, F.col("record.key").cast("string").alias("key"),
                    F.col("record.value").alias("value"))
            .select("output", *ids, "key", _value(CORRELATED_FIELDS).alias("v"))
            .select("output", *ids, "key", "v.*"))
