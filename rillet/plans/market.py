"""Market-data jobs over the trade and ticker topic logs and the company table.

Each function takes a session and the folder holding the tables
(``trade_topic``, ``ticker_topic``, ``companies``) and returns the job's
result. Trades and quotes are decoded where they are read and reduced to the
needed columns before the copies of a record are collapsed. Aggregations
(per symbol, per industry, per ticker key) all combine map-side, so strongly
skewed symbols do not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import market as mk
from rillet.operators.routing import fan_out
from rillet.operators.running import time_cuts
from rillet.operators.tables import coalesced_updates, current_table
from rillet.plans.retail import client_directory
from rillet.sources.json_codec import INVALID, OK, encode_json
from rillet.sources.sinks import emitted, numbered, topic_record
from rillet.sources.topic_log import decoded_once, distinct_records, read_topic_log, table_path

# Topic names of the market feeds (trades, ticker changelog) and the interval
# at which the ticker table's cache emits coalesced updates.
TRADE_TOPIC = "stock-transactions"
TICKER_TOPIC = "stock-ticker"
CLICK_TOPIC = "events"
NEWS_TOPIC = "financial-news"
TABLE_INTERVAL_SECONDS = 15


# ---------------------------------------------------------------- inputs

def trade_records(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Decoded trade records with status, one row per record."""
    log = read_topic_log(spark, table_path(tables_dir, "trade_topic"), [topic])
    return distinct_records(mk.decode_trades(log))


def trades(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
           topic: str = TRADE_TOPIC, with_time: bool = True) -> DataFrame:
    """Valid trades (``topic, partition, offset``, the record ``timestamp`` when
    ``with_time``, and ``columns``), one row per record."""
    log = read_topic_log(spark, table_path(tables_dir, "trade_topic"), [topic])
    cols = columns if columns is not None else ["key", *mk.TRADE_COLUMNS]
    ident = ["topic", "partition", "offset", *(["timestamp"] if with_time else [])]
    record_cols = [c for c in cols if c not in mk.TRADE_COLUMNS]

    def decode(rows: DataFrame) -> DataFrame:
        decoded = mk.decode_trades(rows, keep=ident + record_cols, outputs=[c for c in cols if c in mk.TRADE_COLUMNS])
        return decoded.select(*ident, *cols, "status")

    records = decoded_once(log, decode)
    # Filtering on status after collapsing copies keeps the decoder out of the filter.
    return records.filter(F.col("status") == OK).drop("status")


def ticker_records(spark: SparkSession, tables_dir: str, topic: str = TICKER_TOPIC,
                   shared: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded ticker records (updates and deletes, invalid ones removed), one row per record.

    ``shared``: the rows feed several filtered branches, which then share
    one scan and one shuffle.
    """
    log = read_topic_log(spark, table_path(tables_dir, "ticker_topic"), [topic])
    decoded = mk.decode_tickers(log)
    records = distinct_records(decoded.select("topic", "partition", "offset", "timestamp",
                                              "symbol", "price", *extra, "deleted", "status"),
                               shared=shared)
    return records.filter(F.col("status") != INVALID).drop("status")


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "companies"))


# ------------------------------------------------------------------ trades

def decode_trade_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade rows; empty records give none and invalid JSON is set aside."""
    t = trades(spark, tables_dir, with_time=False)
    return t.select("partition", "offset", "key", *mk.TRADE_COLUMNS)


def share_volume_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade as a share volume record: symbol, shares (64-bit) and industry."""
    t = trades(spark, tables_dir, ["symbol", "shares", "industry"], with_time=False)
    return t.select("partition", "offset", "symbol", F.col("shares").cast("bigint").alias("shares"),
                    "industry")


def share_volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total shares per symbol, with the industry of the symbol's first trade."""
    t = trades(spark, tables_dir, ["symbol", "shares", "industry"])
    return mk.share_volume_by_symbol(t)


def trade_reduce_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: summed shares and the other fields of its first trade."""
    t = trades(spark, tables_dir, ["symbol", "shares", *mk.TRADE_DETAIL])
    return mk.reduce_by_symbol(t)


def share_volume_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total shares per industry as written on the trades (null industry is one group)."""
    t = trades(spark, tables_dir, ["shares", "industry"], with_time=False)
    return (t.groupBy("industry")
            .agg(F.sum(F.col("shares").cast("bigint")).cast("bigint").alias("shares")))


def top_symbols_by_industry(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` symbols with the largest share volume in each industry."""
    t = trades(spark, tables_dir, ["symbol", "shares", "industry"], with_time=False)
    volumes = (t.filter(F.col("industry").isNotNull() & F.col("symbol").isNotNull())
               .groupBy("industry", "symbol")
               .agg(F.sum(F.col("shares").cast("bigint")).cast("bigint").alias("shares")))
    return mk.top_symbols(volumes, "industry", "symbol", "shares", k)


def trades_with_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with the name of every company whose upper-cased symbol equals it.

    The company table is a fixed-size reference table; Spark broadcasts it
    when its size is under the broadcast threshold and shuffles otherwise.
    """
    t = trades(spark, tables_dir, ["symbol", "shares", "sharePrice"], with_time=False)
    names = companies(spark, tables_dir).select(F.upper("symbol").alias("company_symbol"),
                                                F.col("name").alias("companyName"))
    joined = t.join(names, F.col("symbol") == F.col("company_symbol"), "left")
    return joined.select("partition", "offset", "symbol", "shares", "sharePrice", "companyName")


def trade_quarantine(spark: SparkSession, tables_dir: str, topic: str = TRADE_TOPIC) -> DataFrame:
    """Trade records set aside as invalid JSON, with their record id and original text."""
    log = read_topic_log(spark, table_path(tables_dir, "trade_topic"), [topic])
    ident = ["topic", "partition", "offset", "key", "original"]
    records = distinct_records(mk.decode_trades(log.withColumn("original", F.col("value")), keep=ident,
                                                outputs=[]))
    return (records.filter(F.col("status") == INVALID)
            .select("topic", "partition", "offset", "key", F.col("original").cast("string").alias("value")))


def trades_keyed_by_symbol(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Each trade's place in a topic of ``n`` partitions keyed by symbol, in arrival order.

    Trades without a symbol have no key and are left out.
    """
    t = trades(spark, tables_dir, ["symbol"]).filter(F.col("symbol").isNotNull())
    log = read_topic_log(spark, table_path(tables_dir, "trade_topic"), [TRADE_TOPIC])
    placed = mk.keyed_places(t, n, time_cuts(log, tasks=int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return placed.select("partition", "offset", F.col("symbol").alias("key"), "target", "targetOffset")


def portfolio_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's net holding of each symbol at the latest ticker price, with the client's name.

    Trades are summed before the joins. A holding without a price or name stays, with nulls.
    """
    held = mk.net_holdings(trades(spark, tables_dir, ["customerId", "symbol", "shares", "purchase"],
                                  with_time=False))
    prices = ticker_latest_upsert(spark, tables_dir).select("symbol", "price")
    clients = client_directory(spark, tables_dir).withColumnRenamed("name", "clientName")
    return (held.join(prices, "symbol", "left").join(clients, "customerId", "left")
            .select("customerId", "symbol", "clientName", "shares", "price",
                    (F.col("shares").cast("double") * F.col("price")).alias("value")))


# --------------------------------------------------------------- companies

def distinct_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of industries of the listed companies (null is one value)."""
    return companies(spark, tables_dir).select("industry").distinct()


def ticker_quotes_from_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company as a ticker quote: upper-case symbol and price at two decimals."""
    return mk.ticker_quotes(companies(spark, tables_dir))


def publish_company_quotes(spark: SparkSession, tables_dir: str,
                           topics: tuple[str, ...] = (mk.TICKER_TABLE_TOPIC,
                                                      mk.TICKER_STREAM_TOPIC)) -> DataFrame:
    """Every quote copied to the ticker table topic and the ticker stream topic, keyed by symbol."""
    quotes = mk.ticker_quotes(companies(spark, tables_dir))
    return fan_out(quotes, list(topics)).select("topic", F.col("symbol").alias("key"), "price")


def company_quote_records(spark: SparkSession, tables_dir: str,
                          topics: tuple[str, ...] = (mk.TICKER_TABLE_TOPIC,
                                                     mk.TICKER_STREAM_TOPIC)) -> DataFrame:
    """The quotes as records for ``write_topic_log``: key symbol, value ``{price, symbol}``."""
    quotes = numbered(mk.ticker_quotes(companies(spark, tables_dir)))
    value = encode_json(["price", "symbol"])
    return emitted(quotes, *[topic_record(t, F.col("symbol"), value) for t in topics])


def company_directory_records(spark: SparkSession, tables_dir: str, topic: str = "companies") -> DataFrame:
    """The company directory as records of a keyed topic: key symbol, value name."""
    names = numbered(company_name_directory(spark, tables_dir))
    return emitted(names, topic_record(topic, F.col("symbol"), F.col("name")))


def company_name_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table upper-cased symbol -> company name."""
    return mk.company_directory(companies(spark, tables_dir))


# ----------------------------------------------------------------- tickers

def ticker_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price per ticker key; a key whose last record is a delete has no row."""
    recs = ticker_records(spark, tables_dir)
    return current_table(recs, "symbol", ["price", "partition", "offset"], "deleted")


def ticker_changelog_every_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed update of the ticker table, deletes included (price null)."""
    recs = ticker_records(spark, tables_dir)
    return (recs.filter(F.col("symbol").isNotNull())
            .select("partition", "offset", "symbol", "price"))


def ticker_price_bars(spark: SparkSession, tables_dir: str, bar_seconds: int = 3600) -> DataFrame:
    """Open, high, low and close price of each symbol per hour, and the number of quotes."""
    recs = ticker_records(spark, tables_dir)
    return mk.price_bars(recs.filter(F.col("symbol").isNotNull() & ~F.col("deleted")), bar_seconds)


def ticker_changelog_records(spark: SparkSession, tables_dir: str, topic: str = mk.TICKER_TABLE_TOPIC,
                             interval_seconds: int = TABLE_INTERVAL_SECONDS) -> DataFrame:
    """The ticker table as records of its changelog topic: per key and interval the last update.

    A value is ``{price, symbol}``, or null for a delete.
    """
    recs = ticker_records(spark, tables_dir, extra=("quoted_symbol",))
    last = coalesced_updates(recs, "symbol", ["price", "quoted_symbol", "timestamp", "partition", "offset"],
                             "deleted", interval_seconds)
    value = encode_json(["price", F.col("quoted_symbol").alias("symbol")])
    return emitted(last, topic_record(topic, F.col("symbol"), F.when(~F.col("deleted"), value)))


def ticker_table_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker table's changelog topic, decoded: one row per record, deletes as tombstones."""
    quote = F.from_json(F.col("value").cast("string"), "price double, symbol string")
    return (ticker_changelog_records(spark, tables_dir)
            .select("partition", "offset", F.col("key").cast("string").alias("key"),
                    F.col("value").isNull().alias("tombstone"), quote.alias("quote"))
            .select("partition", "offset", "key", "tombstone", "quote.price", "quote.symbol"))


def ticker_stream_vs_table(spark: SparkSession, tables_dir: str,
                           interval_seconds: int = TABLE_INTERVAL_SECONDS) -> DataFrame:
    """The ticker topic as an event stream (every record) and as a table (coalesced updates).

    ``stream`` rows: one per record, deletes with a null price. ``table``
    rows: per key and per ``interval_seconds`` of record time, the last
    record, as a cache flushed at each commit interval would emit them.
    """
    recs = ticker_records(spark, tables_dir, shared=True)
    stream = recs.select(F.lit("stream").alias("sink"), "partition", "offset", "symbol", "price")
    table = coalesced_updates(recs, "symbol", ["price", "partition", "offset"], "deleted",
                              interval_seconds)
    table = table.select(F.lit("table").alias("sink"), "partition", "offset", "symbol", "price")
    return stream.unionByName(table)


# ---------------------------------------------------------- clicks and news

def clicks(spark: SparkSession, tables_dir: str, topic: str = CLICK_TOPIC) -> DataFrame:
    """Clicks on stock pages: ``symbol`` in upper case, ``link`` and the click's own ``timestamp``.

    Empty and malformed records are left out; absent fields are null.
    """
    log = read_topic_log(spark, table_path(tables_dir, "click_topic"), [topic])
    click = F.from_json(F.col("value").cast("string"),
                        "symbol string, link string, timestamp struct<seconds: bigint, nanos: bigint>")
    records = distinct_records(log.select("topic", "partition", "offset", click.alias("click")))
    micros = (F.col("click.timestamp.seconds") * 1_000_000
              + F.floor(F.coalesce(F.col("click.timestamp.nanos"), F.lit(0)) / 1000))
    return (records.filter(F.coalesce("click.symbol", "click.link").isNotNull())
            .select(F.upper("click.symbol").alias("symbol"), "click.link",
                    F.timestamp_micros(micros).alias("timestamp")))


def news(spark: SparkSession, tables_dir: str, topic: str = NEWS_TOPIC) -> DataFrame:
    """News items of an industry; a null ``headline`` withdraws the item before it."""
    log = read_topic_log(spark, table_path(tables_dir, "news_topic"), [topic])
    return distinct_records(log.select(
        "topic", "partition", "offset", "timestamp",
        F.trim(F.col("key").cast("string")).alias("industry"),
        F.col("value").cast("string").alias("headline"))).filter(F.col("industry").isNotNull())


def clicks_cogrouped_with_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and trades of each symbol, counted side by side."""
    t = trades(spark, tables_dir, ["symbol", "shares", "purchase"])
    return mk.cogroup_by_symbol(clicks(spark, tables_dir), t)


def trades_with_industry_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with the latest news item of its industry, if it isn't withdrawn."""
    t = trades(spark, tables_dir, ["symbol", "shares", "sharePrice", "customerId", "industry"])
    return mk.attach_latest_news(t, news(spark, tables_dir))
