"""Market-data records: trades, share volumes, ticker quotes and company tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.hashing import key_partition
from rillet.functions.numeric import round_two_decimals
from rillet.operators.running import in_chunks, prefix_aggregate, time_chunk
from rillet.sources.json_codec import EMPTY, TICKER_FIELDS, TRADE_FIELDS, decode_json
from rillet.sources.topic_log import ARRIVAL_ORDER, arrival_struct

TRADE_COLUMNS = [n for n, _ in TRADE_FIELDS]
TRADE_DETAIL = ["sector", "industry", "sharePrice", "customerId", "transactionTimestamp",
                "purchase"]

# Topic names of the ticker feed: a changelog read as a table, and an event stream.
TICKER_TABLE_TOPIC = "stock-ticker-table"
TICKER_STREAM_TOPIC = "stock-ticker-stream"


def decode_trades(records: DataFrame, keep: list[str] | None = None,
                  outputs: list[str] | None = None) -> DataFrame:
    """Decode trade payloads; the record key is kept as UTF-8 text.

    ``keep`` names the record columns to carry (default: all but value) and
    ``outputs`` the trade fields to return (default: all).
    """
    keyed = records.withColumn("key", F.col("key").cast("string"))
    return decode_json(keyed, TRADE_FIELDS, keep=keep, outputs=outputs)


def decode_tickers(records: DataFrame) -> DataFrame:
    """Decode ticker quotes; a null, empty or ``null`` value is a delete.

    Adds ``symbol`` (the key as UTF-8 text, case kept), ``price`` (null for
    deletes, 0.0 when absent), ``quoted_symbol`` (the symbol in the JSON) and ``deleted``; ``status`` is ok, empty
    (a delete) or invalid.
    """
    text_key = records.withColumn("_key", F.col("key").cast("string")).drop("key")
    decoded = decode_json(text_key, TICKER_FIELDS)
    return (decoded.withColumnRenamed("symbol", "quoted_symbol")
            .withColumnRenamed("_key", "symbol")
            .withColumn("deleted", F.col("status") == EMPTY))


def first_by_arrival(cols: list[str]) -> Column:
    """The struct of ``cols`` from the group's first record in arrival order (nulls kept)."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), arrival_struct())


def share_volume_by_symbol(trades: DataFrame) -> DataFrame:
    """Summed shares per symbol, with the industry of the symbol's first trade."""
    agg = trades.groupBy("symbol").agg(
        F.sum(F.col("shares").cast("bigint")).alias("shares"),
        first_by_arrival(["industry"]).alias("_first"))
    return agg.select("symbol", F.col("shares").cast("bigint").alias("shares"),
                      F.col("_first.industry").alias("industry"))


def reduce_by_symbol(trades: DataFrame) -> DataFrame:
    """Summed shares per symbol; every other field from the symbol's first trade."""
    agg = trades.groupBy("symbol").agg(
        F.sum(F.col("shares").cast("bigint")).alias("shares"),
        first_by_arrival(TRADE_DETAIL).alias("_first"))
    return agg.select("symbol", F.col("_first.sector").alias("sector"),
                      F.col("_first.industry").alias("industry"),
                      F.col("shares").cast("bigint").alias("shares"),
                      *[F.col("_first." + c).alias(c) for c in TRADE_DETAIL[2:]])


def keyed_places(trades: DataFrame, n: int, cuts: list[float] | None = None) -> DataFrame:
    """Add ``target`` and ``targetOffset``: where a trade lies in a topic of ``n`` partitions keyed by symbol.

    The key alone chooses the partition. Offsets have no gaps and follow arrival order, counted in the chunks
    between ``cuts``, so that no task numbers a whole partition.
    """
    keyed = in_chunks(trades.withColumn("target", key_partition("symbol", n)).withColumn("_one", F.lit(1)), cuts or [])
    placed = prefix_aggregate(keyed, ["target"], ARRIVAL_ORDER, "_chunk", "_one", "_place")
    return placed.withColumn("targetOffset", (F.col("_place") - 1).cast("bigint")).drop("_one", "_chunk", "_place")


def top_symbols(volumes: DataFrame, group: str, item: str, measure: str, k: int = 5) -> DataFrame:
    """The ``k`` largest ``measure`` values per ``group``, ties by ``item`` ascending.

    ``volumes`` is already aggregated to one row per (group, item), so the
    ranking window sees one row per item, not one per trade.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    ranked = volumes.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(group, F.col("rank").cast("int"), item, measure)


def ticker_quotes(companies: DataFrame) -> DataFrame:
    """Each company as a quote: upper-cased symbol and price at two decimals (half even)."""
    return companies.select(F.upper("symbol").alias("symbol"),
                            round_two_decimals("price").alias("price"))


def price_bars(quotes: DataFrame, bar_seconds: int) -> DataFrame:
    """Open, high, low and close price per symbol and epoch-aligned bar of record time."""
    length = F.lit(bar_seconds * 1_000_000)
    start = F.timestamp_micros((F.floor(F.unix_micros("timestamp") / length) * length).cast("bigint"))
    return quotes.groupBy("symbol", start.alias("barStart")).agg(
        F.min_by("price", arrival_struct()).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", arrival_struct()).alias("close"),
        F.count("*").alias("quotes"))


def net_holdings(trades: DataFrame) -> DataFrame:
    """Shares bought minus shares sold per customer and symbol."""
    shares = F.col("shares").cast("bigint")
    return (trades.filter(F.col("customerId").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("customerId", "symbol")
            .agg(F.sum(F.when(F.col("purchase"), shares).otherwise(-shares)).alias("shares")))


def company_directory(companies: DataFrame) -> DataFrame:
    """Keyed table: upper-cased symbol -> company name."""
    return companies.select(F.upper("symbol").alias("symbol"), "name")


def cogroup_by_symbol(clicks: DataFrame, trades: DataFrame) -> DataFrame:
    """Co-group click events and trades per symbol into one summary row.

    ``clicks`` has ``symbol, link, timestamp``; ``trades`` has ``symbol,
    shares, purchase, timestamp``. Both feeds are tagged, unioned and
    aggregated once, so each side is combined map-side before the shuffle
    and a hot symbol adds no load to a single task.
    """
    c = clicks.select("symbol", F.lit(1).alias("_click"), F.lit(None).cast("bigint").alias("_shares"),
                      F.lit(None).cast("boolean").alias("_purchase"),
                      F.col("timestamp").alias("_click_time"),
                      F.lit(None).cast("timestamp").alias("_trade_time"), "link")
    t = trades.select("symbol", F.lit(0).alias("_click"), F.col("shares").cast("bigint").alias("_shares"),
                      F.col("purchase").alias("_purchase"),
                      F.lit(None).cast("timestamp").alias("_click_time"),
                      F.col("timestamp").alias("_trade_time"), F.lit(None).cast("string").alias("link"))
    both = c.unionByName(t)
    return both.groupBy("symbol").agg(
        F.sum("_click").cast("bigint").alias("clicks"),
        F.count("_shares").alias("trades"),
        F.coalesce(F.sum("_shares"), F.lit(0)).cast("bigint").alias("shares"),
        F.count(F.when(F.col("_purchase"), 1)).alias("purchases"),
        F.count(F.when(~F.col("_purchase"), 1)).alias("sales"),
        F.min("_click_time").alias("first_click"), F.max("_click_time").alias("last_click"),
        F.min("_trade_time").alias("first_trade"), F.max("_trade_time").alias("last_trade"),
    )


def attach_latest_news(trades: DataFrame, news: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Each trade with the latest news item of its industry at or before the trade.

    ``trades`` and ``news`` both carry ``topic, partition, offset, timestamp``
    and ``industry``; ``news`` also ``headline``. "Latest" is arrival order
    ``(timestamp, topic, partition, offset)``. This is an as-of join done as
    a running maximum of a (time, headline) struct per industry, in chunks of
    arrival time, so that the few, hot industries are spread over many tasks.
    """
    order = ["timestamp", "topic", "partition", "offset"]
    t = trades.select(*order, "industry", F.lit(True).alias("_trade"),
                      F.lit(None).cast("struct<t:timestamp,o:string,p:int,f:bigint,h:string>")
                      .alias("_news"), "symbol", "shares", "sharePrice", "customerId")
    n = news.select(*order, "industry", F.lit(False).alias("_trade"),
                    F.struct(F.col("timestamp").alias("t"), F.col("topic").alias("o"),
                             F.col("partition").alias("p"), F.col("offset").alias("f"),
                             F.col("headline").alias("h")).alias("_news"),
                    *[F.lit(None).cast(ty).alias(c) for c, ty in
                      [("symbol", "string"), ("shares", "int"), ("sharePrice", "double"),
                       ("customerId", "string")]])
    both = t.unionByName(n).withColumn("_chunk", time_chunk("timestamp", chunk_seconds))
    latest = prefix_aggregate(both, keys=["industry"], order=order, chunk="_chunk",
                              value="_news", out="_latest", how="max")
    return (latest.filter(F.col("_trade"))
            .select("partition", "offset", "timestamp", "symbol", "industry", "shares",
                    "sharePrice", "customerId",
                    F.col("_latest.h").alias("headline"),
                    F.col("_latest.t").alias("headline_time")))

