"""Streaming forms of the market-data jobs.

Keyed results (volumes and reductions per symbol, the latest-price table)
are update-mode aggregations whose state is checkpointed; each micro-batch
appends the keys it changed to a changelog table (see
:mod:`rillet.streaming.state`). Per-record outputs go to topic logs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.hashing import key_partition
from rillet.operators import market as mk
from rillet.session import checkpoint_location
from rillet.sources.console import labelled_line
from rillet.sources.json_codec import EMPTY, INVALID, OK
from rillet.sources.sinks import (
    TopicSink,
    emitted,
    start_topic_log_stream,
    topic_record,
    write_topic_log,
)
from rillet.sources.topic_log import ARRIVAL_ORDER
from rillet.streaming.retail import TopicSource, start_batches
from rillet.streaming.state import add_running_totals, changelog_writer


def _start_changelog(df: DataFrame, table_path: str, checkpoint_root: str | None, name: str,
                     trigger: dict | None) -> StreamingQuery:
    """Keep the changelog of a table with one row per ``symbol``."""
    return (df.writeStream.outputMode("update")
            .option("checkpointLocation",
                    checkpoint_location(df.sparkSession, checkpoint_root, name))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(changelog_writer(table_path, "symbol")).queryName(name).start())


def decoded_trade_stream(spark: SparkSession, source: TopicSource,
                         topic: str = "stock-transactions") -> DataFrame:
    log = source.read(spark, [topic]).withColumn("raw_value", F.col("value"))
    return source.distinct(mk.decode_trades(log))


def start_trade_table(spark: SparkSession, source: TopicSource, out_root: str,
                      checkpoint_root: str | None = None, topic: str = "stock-transactions",
                      trigger: dict | None = None) -> StreamingQuery:
    """Write typed trades as a Parquet table; quarantine invalid JSON with its record id."""
    decoded = decoded_trade_stream(spark, source, topic)
    ok, bad = F.col("status") == OK, F.col("status") == INVALID
    topic_name = F.when(bad, F.concat("topic", F.lit(".quarantine"))).otherwise(F.col("topic"))
    both = decoded.filter(ok | bad).select(
        topic_name.alias("topic"), "partition", "offset", "timestamp", "key",
        *[F.when(ok, F.col(c)).alias(c) for c in mk.TRADE_COLUMNS], F.when(bad, F.col("raw_value")).alias("raw_value"))
    return (both.writeStream.outputMode("append").format("parquet").partitionBy("topic")
            .option("path", os.path.join(out_root, "trades"))
            .option("checkpointLocation", checkpoint_location(spark, checkpoint_root, "trades"))
            .trigger(**(trigger or {"availableNow": True})).queryName("trades").start())


def start_trades_by_symbol(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                           checkpoint_root: str | None = None, in_topic: str = "stock-transactions",
                           out_topic: str = "trades-by-symbol", n: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Republish trades keyed by symbol, values unchanged, to a topic of ``n`` partitions.

    All trades of a symbol lie in one partition in the order they arrived. Offsets continue from batch to batch; how
    many records a partition holds is kept in a table beside the checkpoint. Invalid records and trades without
    a symbol are quarantined.
    """
    checkpoint = checkpoint_location(spark, checkpoint_root, "trades_by_symbol")
    sink = TopicSink.of(out).named("trades_by_symbol")
    decoded = decoded_trade_stream(spark, source, in_topic).select(
        "topic", "partition", "offset", "timestamp", "symbol", "status", "raw_value")
    ok = (F.col("status") == OK) & F.col("symbol").isNotNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(ok).withColumn("target", key_partition("symbol", n)).withColumn("_one", F.lit(1))
        placed = add_running_totals(keyed, batch_id, f"{checkpoint}-ends", "target", ARRIVAL_ORDER, "_one", "_place")
        records = emitted(placed, topic_record(out_topic, F.col("symbol"), F.col("raw_value"), F.col("target"),
                                               F.col("_place") - 1))
        bad = emitted(batch.where(~ok & (F.col("status") != EMPTY)),
                      topic_record(f"{in_topic}.quarantine", None, F.col("raw_value")))
        write_topic_log(records.unionByName(bad), sink)

    return start_batches(decoded, write, checkpoint, "trades_by_symbol", trigger)


def start_share_volume(spark: SparkSession, source: TopicSource, table_path: str,
                       checkpoint_root: str | None = None, topic: str = "stock-transactions",
                       trigger: dict | None = None) -> StreamingQuery:
    """Running share volume per symbol with the industry of its first trade (update mode)."""
    t = decoded_trade_stream(spark, source, topic).filter(F.col("status") == OK)
    return _start_changelog(mk.share_volume_by_symbol(t), table_path, checkpoint_root,
                            "share_volume", trigger)


def start_trade_reduce(spark: SparkSession, source: TopicSource, table_path: str,
                       checkpoint_root: str | None = None, topic: str = "stock-transactions",
                       trigger: dict | None = None) -> StreamingQuery:
    """Running reduction per symbol: summed shares, other fields of its first trade."""
    t = decoded_trade_stream(spark, source, topic).filter(F.col("status") == OK)
    return _start_changelog(mk.reduce_by_symbol(t), table_path, checkpoint_root,
                            "trade_reduce", trigger)


def decoded_ticker_stream(spark: SparkSession, source: TopicSource,
                          topic: str = "stock-ticker", processing_time: bool = False) -> DataFrame:
    """Ticker records (updates and deletes), invalid JSON removed.

    With ``processing_time``, records are stamped with the micro-batch time
    instead of their own timestamp (replays keep the record time).
    """
    log = source.read(spark, [topic])
    decoded = source.distinct(mk.decode_tickers(log).filter(F.col("status") != INVALID))
    if processing_time:
        decoded = decoded.withColumn("timestamp", F.current_timestamp())
    return decoded


def _latest_per_symbol(recs: DataFrame) -> DataFrame:
    """Per ticker key, the last record so far (price, record id, delete flag)."""
    return (recs.filter(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.max_by(F.struct("price", "partition", "offset", "timestamp", "deleted"),
                          F.struct("timestamp", "partition", "offset")).alias("_last"))
            .select("symbol", "_last.*"))


def start_ticker_table(spark: SparkSession, source: TopicSource, table_path: str,
                       checkpoint_root: str | None = None, topic: str = "stock-ticker",
                       trigger: dict | None = None) -> StreamingQuery:
    """Latest price per ticker key as a changelog: each batch appends the keys it changed.

    Deletes are kept in the changelog (``deleted`` true), so
    :func:`rillet.streaming.state.read_changelog_table` drops those keys.
    """
    recs = decoded_ticker_stream(spark, source, topic)
    return _start_changelog(_latest_per_symbol(recs), table_path, checkpoint_root, "ticker_table",
                            trigger)


def start_stream_vs_table(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                          checkpoint_root: str | None = None, topic: str = "stock-ticker",
                          interval: str = "15 seconds", processing_time: bool = True
                          ) -> list[StreamingQuery]:
    """Print the ticker topic as a stream (every record) and as a table (coalesced updates).

    The table query runs every ``interval`` in update mode, so each key
    appears once per interval with its latest value, as a cache flushed at
    each commit would emit it. Both outputs are labelled console lines in
    topic logs, a delete printed as null.
    """
    trigger = {"processingTime": interval} if processing_time else None
    recs = decoded_ticker_stream(spark, source, topic, processing_time=processing_time)
    sink = TopicSink.of(out)

    def lines(quotes: DataFrame, label: str) -> DataFrame:
        quote = F.when(~F.col("deleted"), F.to_json(F.struct("price", "symbol")))
        return emitted(quotes, topic_record(f"{label}.print", F.col("symbol"),
                                            labelled_line(label, F.col("symbol"), quote)))

    q1 = start_topic_log_stream(lines(recs, mk.TICKER_STREAM_TOPIC), sink.named("ticker_stream"),
                                checkpoint_location(spark, checkpoint_root, "ticker_stream"),
                                trigger, name="ticker_stream")

    def print_updates(batch: DataFrame, batch_id: int) -> None:
        write_topic_log(lines(batch, mk.TICKER_TABLE_TOPIC), sink.named("ticker_table"))

    q2 = (_latest_per_symbol(recs).writeStream.outputMode("update").foreachBatch(print_updates)
          .option("checkpointLocation", checkpoint_location(spark, checkpoint_root, "ticker_table_updates"))
          .trigger(**(trigger or {"availableNow": True})).queryName("ticker_table_updates").start())
    return [q1, q2]
