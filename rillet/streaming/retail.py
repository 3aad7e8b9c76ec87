"""Streaming forms of the retail jobs.

Each ``start_*`` function reads a purchase topic as a stream (file log or
Kafka, from the earliest offset), applies the same transformations as the
batch jobs in :mod:`rillet.plans.retail`, and starts the queries that write
its sinks. Every query has its own checkpoint, so it resumes where it
stopped. All outputs of one query, its quarantine topic included, are one
DataFrame written once, partitioned by topic.

Undecodable records and purchases without a card go to
``<input topic>.quarantine`` with their original value; cards are masked
before anything is published.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import retail as r
from rillet.operators.interval_join import interval_join
from rillet.operators.records import (
    correlated_records,
    pattern_json,
    purchase_json,
    reward_json,
    routed_records,
)
from rillet.operators.visits import PAUSE_SECONDS, in_stretches, merged_visits, stretch_totals
from rillet.session import checkpoint_location
from rillet.sources.console import labelled_line
from rillet.sources.json_codec import EMPTY, INVALID, OK, encode_json
from rillet.sources.positions import records_after
from rillet.sources.sinks import (
    OFFSET_SPAN,
    TopicSink,
    emitted,
    start_topic_log_stream,
    topic_record,
    write_topic_log,
)
from rillet.sources.topic_log import ARRIVAL_ORDER, distinct_records, read_topic_log
from rillet.streaming.state import add_running_totals, batch_writer, changelog_writer, dated_rows

# Columns of a purchase that the correlations carry.
SIDE_COLUMNS = ["partition", "offset", "timestamp", "customerId", "itemPurchased", "price", "purchaseDate"]


@dataclass
class TopicSource:
    """Where a job reads its topic: a Parquet topic log path, or Kafka options.

    A file log is read from its beginning, or from the offsets in ``start``, a table of
    :func:`rillet.sources.positions.log_positions`. Kafka takes its start from ``startingOffsets``.
    """

    path: str = ""
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    start: str = ""

    def read(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        log = read_topic_log(spark, self.path, topics, streaming=True, fmt=self.fmt,
                             options=self.options)
        return records_after(log, spark.read.parquet(self.start)) if self.start else log

    def distinct(self, df: DataFrame) -> DataFrame:
        """One row per record. Kafka hands out each record once, so nothing is remembered there."""
        return df if self.fmt == "kafka" else distinct_records(df)


def _start(df: DataFrame, out: TopicSink | str, checkpoint_root: str | None, name: str,
           trigger: dict | None) -> StreamingQuery:
    """Start query ``name``; it owns the topic log ``name`` of the sink and its checkpoint."""
    return start_topic_log_stream(df, TopicSink.of(out).named(name),
                                  checkpoint_location(df.sparkSession, checkpoint_root, name),
                                  trigger, name=name)


def start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                   trigger: dict | None) -> StreamingQuery:
    """Start query ``name``, which hands each micro-batch to ``write``.

    A batch is read several times there, so it stays persisted meanwhile.
    """
    def held(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write(batch, batch_id)
        batch.unpersist()

    return (df.writeStream.foreachBatch(held).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).queryName(name).start())


def decoded_purchase_stream(spark: SparkSession, source: TopicSource, topic: str) -> DataFrame:
    """Decoded purchases with status, copies of a record dropped, raw value kept."""
    log = source.read(spark, [topic]).withColumn("raw_value", F.col("value"))
    decoded = r.decode_purchases(log)
    return source.distinct(decoded)


def observe_counts(df: DataFrame, name: str) -> DataFrame:
    """Pass records on unchanged while counting them per status as observed metrics."""
    status = F.col("status")
    return df.observe(
        name,
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(status == EMPTY, 1)).alias("empty"),
        F.count(F.when(status == INVALID, 1)).alias("invalid"),
        F.count(F.when(status == r.NULL_CARD, 1)).alias("null_card"),
        F.count(F.when(status == OK, 1)).alias("purchases"),
    )


def _quarantine(topic: str, also: Column | None = None) -> Column:
    """The quarantine record of a row that was set aside, or that meets ``also``; else null."""
    bad = F.col("status").isin(INVALID, r.NULL_CARD)
    return F.when(bad if also is None else bad | also,
                  topic_record(f"{topic}.quarantine", None, F.col("raw_value")))


def start_masked_purchases(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                           checkpoint_root: str | None = None, in_topic: str = "transactions",
                           out_topic: str = "ccmasked", trigger: dict | None = None) -> StreamingQuery:
    """Mask purchases and publish them as JSON (null key); count records before and after."""
    decoded = observe_counts(decoded_purchase_stream(spark, source, in_topic), "purchases_read")
    ok = F.col("status") == OK
    masked = r.mask_purchases(decoded).observe("purchases_masked", F.count(F.when(ok, 1)).alias("masked"))
    records = emitted(masked, F.when(ok, topic_record(out_topic, None, purchase_json())), _quarantine(in_topic))
    return _start(records, out, checkpoint_root, "masked_purchases", trigger)


def start_patterns_and_rewards(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                               checkpoint_root: str | None = None, in_topic: str = "transactions2",
                               topics: tuple[str, str] = ("patterns", "rewards"),
                               trigger: dict | None = None) -> StreamingQuery:
    """Publish a purchase pattern and a reward record per masked purchase."""
    ok = F.col("status") == OK
    records = emitted(decoded_purchase_stream(spark, source, in_topic),
                      F.when(ok, topic_record(topics[0], None, pattern_json())),
                      F.when(ok, topic_record(topics[1], None, reward_json())), _quarantine(in_topic))
    return _start(records, out, checkpoint_root, "patterns_rewards", trigger)


def start_routing(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                  checkpoint_root: str | None = None, in_topic: str = "transactions3", suffix: str = "3",
                  threshold: float = r.PRICE_THRESHOLD, trigger: dict | None = None) -> StreamingQuery:
    """Route masked purchases to five topics (see :func:`rillet.operators.records.routed_records`)."""
    masked = r.mask_purchases(decoded_purchase_stream(spark, source, in_topic))
    routed = [F.when(F.col("status") == OK, record) for record in routed_records(suffix, threshold)]
    return _start(emitted(masked, *routed, _quarantine(in_topic)), out, checkpoint_root, "routing", trigger)


def start_customer_repartition(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                               checkpoint_root: str | None = None, in_topic: str = "transactions4",
                               through_topic: str = "customer_transactions", n: int = 4,
                               trigger: dict | None = None) -> StreamingQuery:
    """Write masked purchases to an ``n``-partition topic, partition = customer id hash mod n.

    Key and value stay as they were; purchases without a customer id are
    quarantined. In a file log the record's offset in the new topic is
    ``source offset * OFFSET_SPAN + source partition``: records of different
    source partitions then never share an id in a target partition (a broker
    would number them itself).
    """
    masked = r.mask_purchases(decoded_purchase_stream(spark, source, in_topic))
    ok, known = F.col("status") == OK, F.col("customerId").isNotNull()
    _, target = r.customer_partition(n)
    record = topic_record(through_topic, None, purchase_json(), target,
                          F.col("offset") * OFFSET_SPAN + F.col("partition"))
    return _start(emitted(masked, F.when(ok & known, record), _quarantine(in_topic, ok & ~known)), out,
                  checkpoint_root, "customer_repartition", trigger)


def _reward_points(bought: DataFrame) -> DataFrame:
    """What a reward record needs of a purchase, with its account ``_name`` and ``_points``."""
    return bought.select("partition", "offset", "timestamp", "firstName", "lastName", "price", "quantity",
                         r.reward_customer().alias("_name"), r.reward_points().cast("bigint").alias("_points"))


def start_running_rewards(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                          checkpoint_root: str | None = None, in_topic: str = "transactions4",
                          topics: tuple[str, str] = ("patterns4", "rewards4"),
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Patterns, and rewards with running totals per reward name.

    Two queries: a stateless one for patterns and the quarantine, and one for rewards, which
    keeps its totals in a table beside its checkpoint
    (see :func:`rillet.streaming.state.add_running_totals`). If a micro-batch is replayed after a failure, its
    reward records are written again with the same ids and values. The reward
    query may read the customer-partitioned topic written by
    :func:`start_customer_repartition` instead of the source topic.
    """
    ok = F.col("status") == OK
    masked = r.mask_purchases(decoded_purchase_stream(spark, source, in_topic))
    q1 = _start(emitted(masked, F.when(ok, topic_record(topics[0], None, pattern_json())), _quarantine(in_topic)),
                out, checkpoint_root, topics[0], trigger)

    bought = _reward_points(decoded_purchase_stream(spark, source, in_topic).filter(ok))
    sink = TopicSink.of(out).named(topics[1])
    checkpoint = checkpoint_location(spark, checkpoint_root, topics[1])

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = add_running_totals(batch, batch_id, f"{checkpoint}-totals", "_name", ARRIVAL_ORDER,
                                    "_points", "_total")
        write_topic_log(emitted(totals, topic_record(topics[1], None, reward_json(F.col("_total")))), sink)

    return [q1, start_batches(bought, write, checkpoint, topics[1], trigger)]


def start_correlation(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                      checkpoint_root: str | None = None, in_topic: str = "transactions5",
                      lateness_seconds: int = 24 * 3600, window_seconds: int = r.CORRELATION_WINDOW_SECONDS,
                      trigger: dict | None = None) -> StreamingQuery:
    """The event-time retail job: patterns5, rewards5, coffee5/electronics5 and joined pairs.

    One query reads and decodes the topic once and writes all outputs of a micro-batch together.
    ``purchaseDate`` is the event time: a purchase dated over ``lateness_seconds`` before the latest one of all
    purchases before it forms no pair, but still feeds the other topics. Coffee and electronics are keyed by
    customer id. Joined pairs are written as labelled console lines to the ``joined`` topic. Totals and
    open purchases are kept in tables beside the checkpoint; a micro-batch that is replayed after a failure writes the
    same records again.
    """
    checkpoint = checkpoint_location(spark, checkpoint_root, "correlation")
    sink = TopicSink.of(out).named("correlation")
    ok, dated = F.col("status") == OK, F.col("purchaseDate").isNotNull()
    branch = r.department_branch()
    keyed = F.when(ok & dated & branch.isNotNull(),
                   topic_record(F.concat(branch, F.lit("5")), F.col("customerId"), purchase_json()))

    def write(batch: DataFrame, batch_id: int) -> None:
        plain = emitted(batch, F.when(ok & dated, topic_record("patterns5", None, pattern_json())), keyed,
                        _quarantine(in_topic, ok & ~dated))
        bought = batch.where(ok & dated)
        totals = add_running_totals(_reward_points(bought), batch_id, f"{checkpoint}-totals", "_name", ARRIVAL_ORDER,
                                    "_points", "_total")
        rewards = emitted(totals, topic_record("rewards5", None, reward_json(F.col("_total"))))
        pairs, _ = _correlated(bought.select(*SIDE_COLUMNS, branch.alias("_b")), batch_id, f"{checkpoint}-open",
                               "inner", lateness_seconds, window_seconds)
        named, _ = correlated_records(pairs, "joined")
        line = labelled_line("joined", F.col("customerId"), encode_json(r.correlated_purchase()))
        joined = emitted(named, topic_record("joined", F.col("customerId"), line))
        write_topic_log(plain.unionByName(rewards).unionByName(joined), sink)

    purchases = r.mask_purchases(decoded_purchase_stream(spark, source, in_topic))
    return start_batches(purchases, write, checkpoint, "correlation", trigger)


def _sides(purchases: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Coffee and electronics purchases, their columns prefixed ``c_`` and ``e_``."""
    coffee, electronics = (purchases.filter(F.col("_b") == label).select(*[F.col(c).alias(p + c) for c in columns])
                           for label, p in ((r.COFFEE, "c_"), (r.ELECTRONICS, "e_")))
    return coffee, electronics


def _correlated(batch: DataFrame, batch_id: int, path: str, how: str, lateness_seconds: int,
                window_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Pairs, and for outer joins lone purchases, that go out with this micro-batch; and its late purchases.

    ``batch`` has ``SIDE_COLUMNS`` and the department ``_b``. Open purchases are kept in the folder ``path``.
    """
    rows, late, closes = dated_rows(batch, batch_id, path, "purchaseDate", ARRIVAL_ORDER, lateness_seconds,
                                    window_seconds)
    coffee, electronics = _sides(rows.withColumn("closes", closes).filter(F.col("customerId").isNotNull()),
                                 [*SIDE_COLUMNS, "batch_id", "closes"])
    joined = interval_join(coffee, electronics, "c_customerId", "e_customerId", "c_purchaseDate",
                           "e_purchaseDate", window_seconds, how, ["c_partition", "c_offset"],
                           ["e_partition", "e_offset"])
    paired = F.col("c_offset").isNotNull() & F.col("e_offset").isNotNull()
    return joined.filter(F.when(paired, F.greatest("c_batch_id", "e_batch_id") == batch_id)
                         .otherwise(F.coalesce("c_closes", "e_closes"))), late


def start_outer_correlation(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                            checkpoint_root: str | None = None, in_topic: str = "transactions5",
                            how: str = "left", lateness_seconds: int = 24 * 3600,
                            window_seconds: int = r.CORRELATION_WINDOW_SECONDS,
                            trigger: dict | None = None) -> StreamingQuery:
    """Coffee-electronics correlation keeping unpaired purchases (``how`` left or full).

    Writes correlated records as JSON to topic ``correlated_<how>``, keyed by
    customer id, with the coffee record's id (the electronics record's for
    an unpaired electronics purchase). An unpaired purchase goes out once the latest purchase date
    is past its own by the window plus the lateness. Late purchases, and those without a date, can't
    pair and go out at once. Open purchases are kept in a table beside the checkpoint; a
    micro-batch that is replayed after a failure writes the same records again.
    """
    if how not in ("left", "full"):
        raise ValueError("how must be left or full")
    topic = f"correlated_{how}"
    checkpoint = checkpoint_location(spark, checkpoint_root, topic)
    sink = TopicSink.of(out).named(topic)
    bought = (decoded_purchase_stream(spark, source, in_topic).filter(F.col("status") == OK)
              .select(*SIDE_COLUMNS, r.department_branch().alias("_b")))

    def write(batch: DataFrame, batch_id: int) -> None:
        due, late = _correlated(batch, batch_id, f"{checkpoint}-open", how, lateness_seconds, window_seconds)
        alone_coffee, alone_electronics = _sides(late.filter(F.col("customerId").isNotNull()), SIDE_COLUMNS)
        due = due.unionByName(alone_coffee, allowMissingColumns=True)
        if how == "full":
            due = due.unionByName(alone_electronics, allowMissingColumns=True)
        named, record = correlated_records(due, topic)
        write_topic_log(emitted(named, record), sink)

    return start_batches(bought, write, checkpoint, topic, trigger)


def start_reward_balances(spark: SparkSession, source: TopicSource, table_path: str,
                          checkpoint_root: str | None = None, in_topic: str = "transactions",
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert point balances per reward name into a changelog table.

    An update-mode aggregation keeps the balances in state; each micro-batch
    appends the changed balances with its batch id (see
    :func:`rillet.streaming.state.read_changelog_table`).
    """
    decoded = decoded_purchase_stream(spark, source, in_topic)
    m = r.mask_purchases(decoded.filter(F.col("status") == OK))
    balances = (m.select(r.reward_customer().alias("customerId"),
                         r.reward_points().cast("bigint").alias("points"))
                .groupBy("customerId")
                .agg(F.sum("points").cast("bigint").alias("totalRewardPoints"),
                     F.count(F.lit(1)).alias("purchases")))
    return (balances.writeStream.outputMode("update")
            .option("checkpointLocation",
                    checkpoint_location(spark, checkpoint_root, "reward_balances"))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(changelog_writer(table_path, "customerId")).queryName("reward_balances").start())


def start_store_visits(spark: SparkSession, source: TopicSource, table_path: str,
                       checkpoint_root: str | None = None, in_topic: str = "transactions",
                       pause_seconds: int = PAUSE_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Append the stretches of store visits that each micro-batch holds to the table ``table_path``.

    :func:`read_store_visits` merges them; a late purchase may join two visits.
    """
    bought = decoded_purchase_stream(spark, source, in_topic).filter(F.col("status") == OK)
    append = batch_writer(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        append(stretch_totals(in_stretches(batch, pause_seconds)), batch_id)

    return start_batches(bought.select("customerId", "storeId", "purchaseDate", "price", "quantity"), write,
                         checkpoint_location(spark, checkpoint_root, "store_visits"), "store_visits", trigger)


def read_store_visits(spark: SparkSession, table_path: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per store visit so far."""
    stretches = spark.read.parquet(table_path).dropDuplicates(["batch_id", "customerId", "storeId", "day", "stretch"])
    return merged_visits(stretches, pause_seconds)


__all__ = [
    "read_store_visits",
    "start_batches",
    "TopicSource",
    "start_correlation",
    "start_customer_repartition",
    "start_masked_purchases",
    "start_outer_correlation",
    "start_patterns_and_rewards",
    "start_reward_balances",
    "start_routing",
    "start_running_rewards",
    "start_store_visits",
]
