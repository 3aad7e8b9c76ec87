"""Jobs that watch the topic logs themselves: where they end, and what their records hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rillet.operators.feeds import FEED_FIELDS, feed_statuses, hourly_counts
from rillet.sources.positions import log_positions
from rillet.sources.topic_log import distinct_records, read_topic_log, table_path

LOGS = ["purchase_topic", "ticker_topic", "trade_topic", "text_topic", "click_topic", "news_topic"]
FEEDS = {"purchase_topic": "transactions", "ticker_topic": "stock-ticker", "trade_topic": "stock-transactions",
         "click_topic": "events"}


def topic_log_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and end offset, gaps and copies of every topic partition of all logs."""
    logs = [read_topic_log(spark, table_path(tables_dir, name)).select("topic", "partition", "offset", "timestamp")
            for name in LOGS]
    return log_positions(reduce(DataFrame.unionByName, logs))


def feed_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, empty, invalid and decoded per feed and hour."""
    return reduce(DataFrame.unionByName, [
        hourly_counts(distinct_records(feed_statuses(
            read_topic_log(spark, table_path(tables_dir, table), [topic]), FEED_FIELDS[topic])))
        for table, topic in FEEDS.items()])
