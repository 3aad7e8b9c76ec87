"""Retail jobs over the purchase topic log.

Each function takes a session and the folder holding the tables
(``purchase_topic``, ``customer_directory``) and returns the job's result as
a DataFrame. The streaming forms in :mod:`rillet.streaming.retail` apply the
same transformations to a live topic and write the sinks.

Shape shared by all jobs: the purchase log is filtered to its topic (pushed
into the scan), decoded where it is read and reduced to the columns the job
needs. Redelivered copies are found by their ids, so purchases are only shuffled
by jobs that group or join them. Jobs with several outputs collapse copies in one shuffle of the
decoded columns, which all outputs share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import retail as r
from rillet.operators.interval_join import interval_join
from rillet.operators.routing import fan_out
from rillet.operators.running import in_chunks, prefix_aggregate, time_cuts
from rillet.operators.visits import (
    PAUSE_SECONDS,
    in_stretches,
    merged_visits,
    pairs_in_baskets,
    stretch_totals,
    with_visit,
)
from rillet.sources.json_codec import EMPTY, INVALID, OK, encode_json
from rillet.sources.topic_log import (
    ARRIVAL_ORDER,
    arrival_struct,
    decoded_once,
    distinct_records,
    read_topic_log,
    table_path,
)

# The purchase topic and the event-time lateness after which a purchase no
# longer pairs.
PURCHASE_TOPIC = "transactions"
LATENESS_SECONDS = 24 * 3600


# ---------------------------------------------------------------- inputs

def purchase_records(spark: SparkSession, tables_dir: str, topic: str = PURCHASE_TOPIC) -> DataFrame:
    """Decoded purchase records of ``topic`` with their status, one row per record."""
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [topic])
    return distinct_records(r.decode_purchases(log))


def masked_purchases(spark: SparkSession, tables_dir: str, topic: str = PURCHASE_TOPIC,
                     columns: list[str] | None = None, with_time: bool = False,
                     shared: bool = False) -> DataFrame:
    """Valid purchases with masked cards, one row per record.

    Rows carry ``topic, partition, offset``, the record ``timestamp`` when
    ``with_time`` (for jobs that follow arrival order), and the purchase
    fields (or only ``columns`` of them). Nothing else is read or shuffled.
    ``shared``: the rows feed several filtered branches of one job, which
    then share one scan and one shuffle (see ``distinct_records``).
    """
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [topic])
    fields = columns if columns is not None else r.PURCHASE_COLUMNS
    ident = ["topic", "partition", "offset", *(["timestamp"] if with_time else [])]

    def decode(rows: DataFrame) -> DataFrame:
        return r.decode_purchases(rows, keep=ident, outputs=fields)

    records = distinct_records(decode(log), shared=True) if shared else decoded_once(log, decode)
    # The status filter stays above the step that collapses copies.
    ok = records.filter(F.col("status") == OK)
    if "creditCardNumber" in fields:
        ok = r.mask_purchases(ok)
    return ok.select(*ident, *fields)


def client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customerId -> display name ``last, first`` (null parts written ``null``)."""
    directory = spark.read.parquet(table_path(tables_dir, "customer_directory"))
    named = directory.select(
        "customerId",
        r.concat_null_as_text(F.col("lastName"), ", ", F.col("firstName")).alias("name"))
    # Rows equal in customerId are identical copies, so a distinct of the
    # projected rows (a hash aggregate) leaves one row per id.
    return named.distinct()


# ----------------------------------------------------------- stateless jobs

def masked_purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode purchases, set aside undecodable ones and null cards, mask the cards."""
    m = masked_purchases(spark, tables_dir)
    return m.select("partition", "offset", *r.PURCHASE_COLUMNS)


def _pattern_and_reward_columns(sink_col: str, pattern_sinks: list[str],
                                reward_sinks: list[str], total=None) -> list:
    """Columns of the pattern and reward records, each null on the other sink."""
    is_pattern = F.col(sink_col).isin(pattern_sinks)
    is_reward = F.col(sink_col).isin(reward_sinks)
    points = r.reward_points()
    total = total if total is not None else points.cast("bigint")
    return [
        F.when(is_pattern, F.col("zipCode")).alias("zipCode"),
        F.when(is_pattern, F.col("itemPurchased")).alias("item"),
        F.when(is_pattern, F.col("purchaseDate")).alias("date"),
        F.when(is_pattern, r.amount()).alias("amount"),
        F.when(is_reward, r.reward_customer()).alias("customerId"),
        F.when(is_reward, r.amount()).alias("purchaseTotal"),
        F.when(is_reward, total).alias("totalRewardPoints"),
        F.when(is_reward, points).alias("currentRewardPoints"),
        F.when(is_reward, F.lit(0)).alias("daysFromLastPurchase"),
    ]


def pattern_reward_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One purchase-pattern row (sink ``patterns``) and one reward row (``rewards``) per purchase."""
    m = masked_purchases(spark, tables_dir)
    both = fan_out(m, ["patterns", "rewards"], "sink")
    return both.select("sink", "partition", "offset",
                       *_pattern_and_reward_columns("sink", ["patterns"], ["rewards"]))


def routed_purchase_stream(spark: SparkSession, tables_dir: str,
                           threshold: float = r.PRICE_THRESHOLD) -> DataFrame:
    """Route each masked purchase to its sinks, with the expensive sink keyed by time.

    Sinks: ``patterns3`` and ``rewards3`` for every purchase; ``ccmasked3``
    when the unit price is above ``threshold`` and the date is known (key =
    purchase time in epoch ms); ``coffee3`` or else ``electronics3`` by
    department. One narrow ``explode`` over the list of a row's sinks.
    """
    m = masked_purchases(spark, tables_dir,
                         columns=["price", "purchaseDate", "department"])
    branch = r.department_branch()
    sinks = F.array_compact(F.array(
        F.lit("patterns3"), F.lit("rewards3"),
        F.when(r.expensive(threshold) & F.col("purchaseDate").isNotNull(), F.lit("ccmasked3")),
        F.when(branch == r.COFFEE, F.lit("coffee3")).when(branch == r.ELECTRONICS,
                                                          F.lit("electronics3")),
    ))
    routed = m.withColumn("sink", F.explode(sinks))
    key = F.when(F.col("sink") == "ccmasked3", r.purchase_time_key()).cast("bigint")
    return routed.select("sink", "partition", "offset", key.alias("key"))


def security_employee_purchases(spark: SparkSession, tables_dir: str,
                                employee_id: str = r.SECURITY_EMPLOYEE_ID) -> DataFrame:
    """Purchases rung up under the security-check employee id, cards masked."""
    m = masked_purchases(spark, tables_dir,
                         columns=["employeeId", "storeId", "customerId", "purchaseDate",
                                  "creditCardNumber"])
    return (m.filter(F.col("employeeId") == employee_id)
            .select("partition", "offset", "storeId", "customerId", "purchaseDate",
                    "creditCardNumber"))


def card_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every decoded purchase (null cards included): is the card well formed?"""
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [PURCHASE_TOPIC])
    rec = distinct_records(r.decode_purchases(log, keep=["topic", "partition", "offset"],
                                              outputs=["creditCardNumber"]))
    return (rec.filter(F.col("status").isin(OK, r.NULL_CARD))
            .select("partition", "offset", r.card_check().alias("valid")))


def partition_purchases_by_customer(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Target partition of each purchase in an ``n``-partition topic keyed by customer id hash."""
    m = masked_purchases(spark, tables_dir, columns=["customerId"])
    h, _ = r.customer_partition(n)
    hashed = m.filter(F.col("customerId").isNotNull()).select(
        "partition", "offset", "customerId", h.alias("hash"))
    return hashed.withColumn("target", F.pmod(F.col("hash"), F.lit(n)).cast("int"))


def purchases_with_client_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each masked purchase with the display name of its customer id from the directory.

    The directory is joined on the exact id. Spark broadcasts it only while
    its measured size stays under the broadcast threshold; beyond that it is
    a shuffle join, and adaptive execution splits the partition of a hot
    customer id.
    """
    m = masked_purchases(spark, tables_dir, columns=["customerId"])
    names = client_directory(spark, tables_dir).select(
        F.col("customerId").alias("dir_customerId"), F.col("name").alias("clientName"))
    joined = m.join(names, m["customerId"] == names["dir_customerId"], "left")
    return joined.select("partition", "offset", "customerId", "clientName")


def client_name_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table customerId -> ``last, first``."""
    return client_directory(spark, tables_dir)


def observe_purchase_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of records read, empty, invalid, with a null card, and purchases passed on."""
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [PURCHASE_TOPIC])
    rec = distinct_records(r.decode_purchases(log, keep=["topic", "partition", "offset"],
                                              outputs=[])).select("status")
    status = F.col("status")
    return rec.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(status == EMPTY, 1)).alias("empty"),
        F.count(F.when(status == INVALID, 1)).alias("invalid"),
        F.count(F.when(status == r.NULL_CARD, 1)).alias("null_card"),
        F.count(F.when(status == OK, 1)).alias("purchases"),
    )


# ------------------------------------------------------------ stateful jobs

def purchase_cuts(spark: SparkSession, tables_dir: str, tasks: int = 1) -> list[float]:
    """Times that cut the purchase topic into chunks that one task can sort (see ``time_cuts``)."""
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [PURCHASE_TOPIC])
    return time_cuts(log, tasks=tasks)


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks over which a result without a key of its own is spread."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def reward_rows(m: DataFrame, sink: str, cuts: list[float] | None = None) -> DataFrame:
    """Reward rows of ``sink`` whose totalRewardPoints is the running total per reward name.

    ``m`` holds masked purchases with their record ``timestamp``; ``cuts`` are the times between its chunks.
    """
    base = in_chunks(m, cuts or []).select("partition", "offset", "timestamp", "price", "quantity",
                    r.reward_customer().alias("_name"),
                    r.reward_points().cast("bigint").alias("_points"), "_chunk")
    running = prefix_aggregate(base, keys=["_name"], order=ARRIVAL_ORDER, chunk="_chunk",
                               value="_points", out="_total")
    return running.select(
        F.lit(sink).alias("sink"), "partition", "offset",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("zipCode", "string"), ("item", "string"), ("date", "timestamp"), ("amount", "double")]],
        F.col("_name").alias("customerId"),
        r.amount().alias("purchaseTotal"),
        F.col("_total").cast("bigint").alias("totalRewardPoints"),
        r.reward_points().alias("currentRewardPoints"),
        F.lit(0).alias("daysFromLastPurchase"),
    )


def _pattern_rows(m: DataFrame, sink: str, *others: Column) -> DataFrame:
    """Pattern rows for ``sink``, with the reward columns null.

    ``others`` are further sinks of a purchase, null for none. Their rows come from the same pass over ``m``, with
    the pattern columns null too.
    """
    sinks = F.explode(F.array_compact(F.array(F.lit(sink), *others))) if others else F.lit(sink)
    return m.withColumn("_s", sinks).select(
        F.col("_s").alias("sink"), "partition", "offset",
        *_pattern_and_reward_columns("_s", [sink], []))


def running_reward_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patterns, and rewards carrying each reward name's running point total in arrival order."""
    m = masked_purchases(spark, tables_dir, with_time=True)
    return _pattern_rows(m, "patterns4").unionByName(reward_rows(
        m, "rewards4", purchase_cuts(spark, tables_dir)))


def reward_balance_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point balance and purchase count per reward name (a grouped sum with map-side combine)."""
    m = masked_purchases(spark, tables_dir,
                         columns=["firstName", "lastName", "price", "quantity"])
    return (m.select(r.reward_customer().alias("customerId"),
                     r.reward_points().cast("bigint").alias("points"))
            .groupBy("customerId")
            .agg(F.sum("points").cast("bigint").alias("totalRewardPoints"),
                 F.count(F.lit(1)).alias("purchases")))


def daily_purchase_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and amount of purchases per UTC day, zip code and item."""
    m = masked_purchases(spark, tables_dir,
                         columns=["purchaseDate", "zipCode", "itemPurchased", "price", "quantity"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("purchaseDate") / F.lit(86_400_000_000)).cast("int"))
    return (m.groupBy(day.alias("day"), "zipCode", F.col("itemPurchased").alias("item"))
            .agg(F.count("*").alias("purchases"), F.sum(r.amount()).alias("amount")))


def resent_purchases(spark: SparkSession, tables_dir: str, topic: str = PURCHASE_TOPIC) -> DataFrame:
    """Purchases sent again with the same bytes, their first sending, and the points each repeat added.

    Payloads are compared by their SHA-256, so the shuffles don't carry them.
    """
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [topic])
    decoded = r.decode_purchases(log.withColumn("payload", F.unhex(F.sha2("value", 256))),
                                 keep=["topic", "partition", "offset", "timestamp", "payload"],
                                 outputs=["firstName", "lastName", "price", "quantity"])
    sent = distinct_records(decoded, shared=True).filter(F.col("status") == OK)
    first = (sent.groupBy("payload").agg(F.min(arrival_struct()).alias("first"), F.count("*").alias("times"))
             .filter("times > 1"))
    return (sent.join(first, "payload").filter(arrival_struct() != F.col("first"))
            .select("partition", "offset", F.col("first.partition").alias("firstPartition"),
                    F.col("first.offset").alias("firstOffset"), r.reward_customer().alias("customerId"),
                    r.reward_points().alias("currentRewardPoints")))


def _visited(spark: SparkSession, tables_dir: str, columns: list[str], pause_seconds: int) -> DataFrame:
    """Purchases in stores, numbered by stretch."""
    m = masked_purchases(spark, tables_dir, columns=["customerId", "storeId", "purchaseDate", *columns])
    return in_stretches(m, pause_seconds)


def store_visits(spark: SparkSession, tables_dir: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Each customer's visits to a store: purchases without a pause of over ``pause_seconds``."""
    stretches = _visited(spark, tables_dir, ["price", "quantity"], pause_seconds)
    return merged_visits(stretch_totals(stretches), pause_seconds)


def items_bought_together(spark: SparkSession, tables_dir: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Pairs of items that customers buy in one store visit, and how much more often than by chance."""
    stretches = _visited(spark, tables_dir, ["itemPurchased", "price", "quantity"], pause_seconds)
    visits = with_visit(stretch_totals(stretches), pause_seconds)
    basket = ["customerId", "storeId", "visitStart"]
    baskets = (stretches.join(visits.select("day", "stretch", *basket), ["customerId", "storeId", "day", "stretch"])
               .where("itemPurchased is not null").select(*basket, F.col("itemPurchased").alias("item")).distinct())
    return pairs_in_baskets(baskets, basket, visits.select(basket).distinct().count())


# ------------------------------------------------------------------- joins

_SIDE_COLS = ["partition", "offset", "customerId", "itemPurchased", "price", "purchaseDate"]


def _departments(m: DataFrame) -> tuple[DataFrame, DataFrame]:
    branch = r.department_branch()
    labelled = m.withColumn("_branch", branch)
    coffee = labelled.filter(F.col("_branch") == r.COFFEE).select(
        *[F.col(c).alias("c_" + c) for c in _SIDE_COLS])
    electronics = labelled.filter(F.col("_branch") == r.ELECTRONICS).select(
        *[F.col(c).alias("e_" + c) for c in _SIDE_COLS])
    return coffee, electronics


def correlate(coffee: DataFrame, electronics: DataFrame, how: str = "inner",
              window_seconds: int = r.CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """Pair coffee and electronics purchases of one customer within the window.

    Both inputs carry ``partition, offset, customerId, itemPurchased, price,
    purchaseDate`` prefixed ``c_`` and ``e_``.
    """
    pairs = interval_join(coffee, electronics, "c_customerId", "e_customerId",
                          "c_purchaseDate", "e_purchaseDate", window_seconds, how,
                          ["c_partition", "c_offset"], ["e_partition", "e_offset"])
    return pairs.select(
        F.col("c_partition").alias("coffee_partition"), F.col("c_offset").alias("coffee_offset"),
        F.col("e_partition").alias("electronics_partition"),
        F.col("e_offset").alias("electronics_offset"),
        *r.correlated_purchase())


def _pairing_inputs(spark: SparkSession, tables_dir: str, outer: bool):
    m = masked_purchases(spark, tables_dir,
                         columns=["customerId", "itemPurchased", "price", "purchaseDate",
                                  "department"], shared=True)
    if outer:
        m = m.filter(F.col("customerId").isNotNull())
    return _departments(m)


def coffee_electronics_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (coffee, electronics) pair of a customer within 20 minutes, either order."""
    coffee, electronics = _pairing_inputs(spark, tables_dir, outer=False)
    return correlate(coffee, electronics, "inner")


def purchase_left_outer_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, plus each coffee purchase that pairs with nothing."""
    coffee, electronics = _pairing_inputs(spark, tables_dir, outer=True)
    return correlate(coffee, electronics, "left")


def purchase_full_outer_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, plus unpaired coffee and unpaired electronics purchases."""
    coffee, electronics = _pairing_inputs(spark, tables_dir, outer=True)
    return correlate(coffee, electronics, "full")


def only_sides_filled(m: DataFrame) -> DataFrame:
    """Purchases with their fields, except the date, null if they are neither coffee nor electronics.

    Those form no pair. They only count for the latest date seen, so the shuffle that finds late purchases needn't
    carry the rest of them.
    """
    on_a_side = r.department_branch().isNotNull()
    return m.withColumns({c: F.when(on_a_side, F.col(c))
                          for c in ("customerId", "itemPurchased", "price", "department")})


def late_purchases(m: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
                   cuts: list[float] | None = None) -> DataFrame:
    """Flag ``late``: purchaseDate more than ``lateness_seconds`` before the latest
    purchaseDate of all earlier records in arrival order.

    The latest earlier date is a global running maximum, computed per chunk of arrival
    time and carried across chunks; with enough ``cuts``, no task sees the whole log.
    """
    base = in_chunks(m, cuts or [])
    with_max = prefix_aggregate(base, keys=[], order=ARRIVAL_ORDER, chunk="_chunk",
                                value="purchaseDate", out="_max_before", how="max",
                                inclusive=False)
    late = F.coalesce(
        F.col("purchaseDate")
        < F.col("_max_before") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS"),
        F.lit(False))
    return with_max.withColumn("late", late).drop("_chunk", "_max_before")


def purchase_correlation_stream(spark: SparkSession, tables_dir: str,
                                lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """The event-time retail job: patterns5, rewards5 (running), coffee5, electronics5, joined.

    Purchases without a date are set aside. ``joined`` pairs exclude late
    purchases (see :func:`late_purchases`), which still feed the other sinks.
    """
    m = (masked_purchases(spark, tables_dir, with_time=True, shared=True)
         .filter(F.col("purchaseDate").isNotNull()))
    ident = ["sink", "partition", "offset"]
    partner = [F.lit(None).cast("int").alias("partner_partition"),
               F.lit(None).cast("bigint").alias("partner_offset")]

    # Every purchase gives one reward record; its running total isn't part of this result.
    routed = _pattern_rows(m, "patterns5", F.lit("rewards5"), F.concat(r.department_branch(), F.lit("5")))

    on_time = late_purchases(
        only_sides_filled(m.select("partition", "offset", "timestamp", "customerId", "itemPurchased", "price",
                                   "purchaseDate", "department")),
        lateness_seconds, purchase_cuts(spark, tables_dir, shuffle_tasks(spark))).filter(~F.col("late"))
    coffee, electronics = _departments(on_time)
    pairs = correlate(coffee, electronics, "inner").select(
        F.lit("joined").alias("sink"),
        F.col("coffee_partition").alias("partition"), F.col("coffee_offset").alias("offset"),
        F.col("electronics_partition").alias("partner_partition"),
        F.col("electronics_offset").alias("partner_offset"))
    return routed.select(*ident, *partner).unionByName(pairs)


# ------------------------------------------------------------ quarantine and sinks

def quarantined_purchases(spark: SparkSession, tables_dir: str, topic: str = PURCHASE_TOPIC) -> DataFrame:
    """Records set aside by the purchase jobs, with the reason and their original text.

    ``reason`` is ``invalid`` (not a JSON object, or a field of the wrong
    type) or ``null_card`` (a purchase without a card number). Empty records
    carry no purchase and are not quarantined.
    """
    log = read_topic_log(spark, table_path(tables_dir, "purchase_topic"), [topic])
    decoded = r.decode_purchases(log.withColumn("raw_value", F.col("value")),
                                 keep=["topic", "partition", "offset", "raw_value"], outputs=[])
    records = distinct_records(decoded)
    return (records.filter(F.col("status").isin(INVALID, r.NULL_CARD))
            .select("partition", "offset", F.col("status").alias("reason"),
                    F.col("raw_value").cast("string").alias("value")))


def published_masked_purchases(spark: SparkSession, tables_dir: str,
                               out_topic: str = "ccmasked") -> DataFrame:
    """The masked purchases as the records a topic receives: null key, JSON value.

    Fields that are null are left out of the JSON; dates are written as
    ``MMM d, yyyy h:mm:ss a`` in UTC. Decoding these values gives back the
    rows of :func:`masked_purchase_stream`.
    """
    m = masked_purchases(spark, tables_dir)
    return m.select(F.lit(out_topic).alias("topic"), "partition", "offset",
                    F.lit(None).cast("string").alias("key"),
                    encode_json(r.PURCHASE_COLUMNS).alias("value"))
