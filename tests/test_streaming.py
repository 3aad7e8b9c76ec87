"""Streaming jobs fed in three steps, with a restart after each, equal the batch jobs."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import market, retail, text
from rillet.sources.sinks import read_topic_logs
from rillet.streaming import market as smarket
from rillet.streaming import retail as sretail
from rillet.streaming import text as stext
from rillet.streaming.state import read_changelog_table

from helpers import spark_rows

LOGS = ["purchase_topic", "trade_topic", "ticker_topic", "text_topic"]
LOG_ARROW = pa.schema([("offset", pa.int64()), ("partition", pa.int32()), ("topic", pa.string()),
                       ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()),
                       ("value", pa.binary())])


def _feed(data: str, log_dir: str, step: int) -> None:
    """Write the ``step``-th third of every log (in arrival order) as a new file."""
    for name in LOGS:
        pdf = pd.read_parquet(os.path.join(data, f"{name}.parquet"))
        pdf = pdf.sort_values(["timestamp", "partition", "offset"], kind="stable")
        n = len(pdf)
        part = pdf.iloc[step * n // 3:(step + 1) * n // 3]
        target = os.path.join(log_dir, name)
        os.makedirs(target, exist_ok=True)
        path = os.path.join(target, f"part-{step}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=LOG_ARROW, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + step * 60, 1_700_000_000 + step * 60))


@pytest.fixture(scope="module")
def streamed(spark, data_root, tmp_path_factory):
    data = os.path.join(data_root, "sf0.001")
    run = tmp_path_factory.mktemp("stream")
    logs, out, ckpt = str(run / "logs"), str(run / "out"), str(run / "ckpt")
    src = {n: sretail.TopicSource(os.path.join(logs, n)) for n in LOGS}
    observed = []
    for step in range(3):
        _feed(data, logs, step)
        queries = [
            sretail.start_masked_purchases(spark, src["purchase_topic"], out, ckpt),
            sretail.start_routing(spark, src["purchase_topic"], out, ckpt, in_topic="transactions"),
            *sretail.start_running_rewards(spark, src["purchase_topic"], out, ckpt,
                                           in_topic="transactions"),
            sretail.start_reward_balances(spark, src["purchase_topic"], os.path.join(out, "balances"),
                                          ckpt),
            smarket.start_share_volume(spark, src["trade_topic"], os.path.join(out, "volumes"), ckpt),
            smarket.start_trade_reduce(spark, src["trade_topic"], os.path.join(out, "reduced"), ckpt),
            smarket.start_ticker_table(spark, src["ticker_topic"], os.path.join(out, "tickers"), ckpt),
            stext.start_uppercase(spark, src["text_topic"], out, ckpt),
            stext.start_console_lines_to_topics(spark, src["text_topic"], out, ckpt),
            sretail.start_correlation(spark, src["purchase_topic"], out, ckpt, in_topic="transactions"),
            *smarket.start_stream_vs_table(spark, src["ticker_topic"], out, ckpt,
                                           processing_time=False),
            smarket.start_trade_table(spark, src["trade_topic"], out, ckpt),
            sretail.start_patterns_and_rewards(spark, src["purchase_topic"], out, ckpt,
                                               in_topic="transactions"),
            # No checkpoint root given: the session's spark.checkpoint.dir is used.
            sretail.start_customer_repartition(spark, src["purchase_topic"], out,
                                               in_topic="transactions"),
            stext.start_console_consumer(spark, src["text_topic"], os.path.join(out, "console"),
                                         ckpt),
        ]
        for q in queries:
            q.awaitTermination()
            assert q.exception() is None
        observed += [p["observedMetrics"] for p in queries[0].recentProgress
                     if p.get("observedMetrics")]
    # The reward step reading back the customer-partitioned topic, once it is complete.
    through = sretail.TopicSource(os.path.join(out, "customer_repartition"))
    for q in sretail.start_running_rewards(spark, through, os.path.join(out, "through"), ckpt,
                                           in_topic="customer_transactions",
                                           topics=("patterns_t", "rewards_t")):
        q.awaitTermination()
        assert q.exception() is None
    return data, out, observed


def test_masked_purchases(spark, streamed):
    data, out, observed = streamed
    got = read_topic_logs(spark, out, ["masked_purchases"])
    masked = got.filter("topic = 'ccmasked'")
    batch = retail.masked_purchase_stream(spark, data)
    assert masked.count() == batch.count()
    decoded = masked.select("partition", "offset", F.get_json_object(
        F.col("value").cast("string"), "$.creditCardNumber").alias("card"))
    want = batch.select("partition", "offset", F.col("creditCardNumber").alias("card"))
    assert decoded.exceptAll(want).count() == 0
    metrics = retail.observe_purchase_metrics(spark, data).first()
    assert got.filter("topic = 'transactions.quarantine'").count() == metrics.invalid + metrics.null_card
    # The counts observed per micro-batch add up to the batch metrics.
    read = [m["purchases_read"] for m in observed]
    for field in ("records", "empty", "invalid", "null_card", "purchases"):
        assert sum(r[field] for r in read) == metrics[field]
    assert sum(m["purchases_masked"]["masked"] for m in observed) == metrics.purchases


def test_routing(spark, streamed):
    data, out, _ = streamed
    got = read_topic_logs(spark, out, ["routing"]).select(
        F.col("topic").alias("sink"), "partition", "offset",
        F.when(F.col("key").isNotNull(), F.conv(F.hex("key"), 16, 10).cast("bigint")).alias("key"))
    got = got.filter("sink <> 'transactions.quarantine'")
    want = retail.routed_purchase_stream(spark, data)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_rewards_survive_restarts(spark, streamed):
    data, out, _ = streamed
    got = read_topic_logs(spark, out, ["rewards4"]).select(
        "partition", "offset",
        F.get_json_object(F.col("value").cast("string"), "$.totalRewardPoints").cast("bigint").alias("t"))
    want = retail.running_reward_stream(spark, data).filter("sink = 'rewards4'").select(
        "partition", "offset", F.col("totalRewardPoints").alias("t"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_changelog_tables(spark, streamed):
    data, out, _ = streamed
    balances = read_changelog_table(spark, os.path.join(out, "balances"), "customerId",
                                    ["totalRewardPoints", "purchases"])
    assert balances.exceptAll(retail.reward_balance_upsert(spark, data)).count() == 0
    volumes = read_changelog_table(spark, os.path.join(out, "volumes"), "symbol",
                                   ["shares", "industry"])
    assert volumes.exceptAll(market.share_volume_by_symbol(spark, data)).count() == 0
    reduced = read_changelog_table(spark, os.path.join(out, "reduced"), "symbol",
                                   ["sector", "industry", "shares", "sharePrice", "customerId",
                                    "transactionTimestamp", "purchase"])
    assert reduced.exceptAll(market.trade_reduce_by_symbol(spark, data)).count() == 0
    tickers = read_changelog_table(spark, os.path.join(out, "tickers"), "symbol",
                                   ["price", "partition", "offset"], deleted="deleted")
    want = market.ticker_latest_upsert(spark, data)
    assert tickers.count() == want.count()
    assert tickers.exceptAll(want).count() == 0


def test_text_jobs(spark, streamed):
    data, out, _ = streamed
    upper = read_topic_logs(spark, out, ["uppercase"]).select(
        "partition", "offset", F.col("value").cast("string").alias("value"))
    assert spark_rows(upper) == spark_rows(text.uppercase_text_stream(spark, data))
    lines = read_topic_logs(spark, out, ["console_lines"]).filter("topic <> 'console-lines.quarantine'")
    lines = lines.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
    assert spark_rows(lines) == spark_rows(text.console_lines_to_topics(spark, data))


def test_correlation_job(spark, streamed):
    data, out, _ = streamed
    written = read_topic_logs(spark, out, ["correlation"])
    joined = written.filter("topic = 'joined'")
    assert joined.filter(~F.col("value").cast("string").startswith("[joined]: ")).count() == 0
    # Each joined record carries its coffee purchase's partition and offset.
    ids = written.filter("topic <> 'transactions.quarantine'").select(F.col("topic").alias("sink"), "partition", "offset")
    assert spark_rows(ids) == spark_rows(retail.purchase_correlation_stream(spark, data).select(*ids.columns))
    rewards = written.filter("topic = 'rewards5'").select(
        "partition", "offset",
        F.get_json_object(F.col("value").cast("string"), "$.totalRewardPoints").cast("bigint").alias("t"))
    dated = retail.masked_purchases(spark, data, with_time=True).filter("purchaseDate IS NOT NULL")
    want = retail.reward_rows(dated, "rewards5").select(
        "partition", "offset", F.col("totalRewardPoints").alias("t"))
    assert spark_rows(rewards) == spark_rows(want)
    keyed = written.filter("topic IN ('coffee5', 'electronics5')")
    assert keyed.count() > 0
    assert keyed.filter(F.col("key").isNull()).count() == 0


def test_stream_and_table_views(spark, streamed):
    data, out, _ = streamed
    lines = read_topic_logs(spark, out, ["ticker_stream"])
    want = market.ticker_stream_vs_table(spark, data).filter("sink = 'stream'")
    assert lines.count() == want.count()
    assert lines.filter(~F.col("value").cast("string").startswith("[stock-ticker-stream]: ")).count() == 0
    # The last line printed for a symbol shows its price in the table; a deleted one shows null.
    table = read_topic_logs(spark, out, ["ticker_table"])
    assert table.filter(~F.col("value").cast("string").startswith("[stock-ticker-table]: ")).count() == 0
    last = table.groupBy("key").agg(F.max_by("value", F.struct("timestamp", "partition", "offset")).alias("value"))
    quote = F.from_json(F.regexp_extract(F.col("value").cast("string"), r"(?s)(\{.*\})\z", 1), "price double")
    shown = last.select(F.col("key").cast("string"), quote.price.alias("price")).filter("price IS NOT NULL")
    assert spark_rows(shown) == spark_rows(market.ticker_latest_upsert(spark, data).select("symbol", "price"))


def test_trade_table_and_quarantine(spark, streamed):
    data, out, _ = streamed
    written = spark.read.parquet(os.path.join(out, "trades"))
    trades = written.filter("topic = 'stock-transactions'").select(
        "partition", "offset", "key", *market.mk.TRADE_COLUMNS)
    assert spark_rows(trades) == spark_rows(market.decode_trade_log(spark, data))
    invalid = market.trade_records(spark, data).filter("status = 'invalid'").count()
    quarantined = written.filter("topic = 'stock-transactions.quarantine'")
    assert quarantined.count() == invalid
    assert quarantined.filter(F.col("raw_value").isNull()).count() == 0


def test_patterns_and_rewards(spark, streamed):
    data, out, _ = streamed
    got = read_topic_logs(spark, out, ["patterns_rewards"]).filter("topic <> 'transactions.quarantine'")
    values = got.select(
        F.col("topic").alias("sink"), "partition", "offset",
        F.get_json_object(F.col("value").cast("string"), "$.amount").cast("double").alias("amount"),
        F.get_json_object(F.col("value").cast("string"), "$.purchaseTotal").cast("double").alias("total"),
        F.get_json_object(F.col("value").cast("string"), "$.customerId").alias("customerId"))
    want = retail.pattern_reward_stream(spark, data).select(
        "sink", "partition", "offset", "amount", F.col("purchaseTotal").alias("total"), "customerId")
    assert spark_rows(values) == spark_rows(want)


def test_customer_repartition_uses_session_checkpoint(spark, streamed):
    data, out, _ = streamed
    span = sretail.OFFSET_SPAN
    got = read_topic_logs(spark, out, ["customer_repartition"]).filter(
        "topic = 'customer_transactions'")
    assert got.select("partition", "offset").distinct().count() == got.count()
    got = got.select("partition", (F.col("offset") % span).cast("int").alias("source_partition"),
                     F.floor(F.col("offset") / span).alias("offset"))
    want = retail.partition_purchases_by_customer(spark, data).select(
        F.col("target").alias("partition"), F.col("partition").alias("source_partition"), "offset")
    assert spark_rows(got) == spark_rows(want)
    root = spark.conf.get("spark.checkpoint.dir")
    assert os.path.isdir(os.path.join(root, "customer_repartition"))


def test_console_consumer_lines(spark, streamed):
    data, out, _ = streamed
    files = spark.read.text(os.path.join(out, "console"), wholetext=True).collect()
    all_text = "\n".join(r.value for r in files)
    # Values may hold line breaks, so look for each expected line in the text.
    for row in text.console_consume_topics(spark, data).collect():
        assert row.line in all_text


def test_rewards_read_back_from_the_customer_topic(spark, streamed):
    data, out, _ = streamed
    span = sretail.OFFSET_SPAN
    got = read_topic_logs(spark, os.path.join(out, "through"), ["rewards_t"]).select(
        (F.col("offset") % span).cast("int").alias("partition"),
        F.floor(F.col("offset") / span).alias("offset"),
        F.get_json_object(F.col("value").cast("string"), "$.totalRewardPoints").cast("bigint").alias("t"))
    # The customer topic sets aside purchases without a customer id, so the
    # totals read back from it count only purchases that have one.
    with_id = retail.masked_purchases(spark, data, with_time=True).filter("customerId IS NOT NULL")
    want = retail.reward_rows(with_id, "rewards_t").select(
        "partition", "offset", F.col("totalRewardPoints").alias("t"))
    assert spark_rows(got) == spark_rows(want)
