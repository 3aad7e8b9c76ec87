"""Clicks and news joined with trades, against plain loops over the same records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import market


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_clicks_and_trades_per_symbol(spark, tables):
    clicks = market.clicks(spark, tables)
    trades = market.trades(spark, tables, ["symbol", "shares"])
    got = {r.symbol: (r.clicks, r.trades, r.shares)
           for r in market.clicks_cogrouped_with_trades(spark, tables).collect()}
    want_clicks = {r.symbol: r["count"] for r in clicks.groupBy("symbol").count().collect()}
    want_trades = {r.symbol: (r.n, r.s) for r in trades.groupBy("symbol").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("shares"), F.lit(0)).alias("s")).collect()}
    assert got == {s: (want_clicks.get(s, 0), *want_trades.get(s, (0, 0)))
                   for s in set(want_clicks) | set(want_trades)}


def test_latest_news_per_trade(spark, tables):
    items = market.news(spark, tables).collect()
    found = market.trades_with_industry_news(spark, tables).collect()
    assert any(r.headline for r in found)
    for row in found:
        earlier = [n for n in items if n.industry == row.industry
                   and (n.timestamp, n.topic, n.partition, n.offset)
                   <= (row.timestamp, market.TRADE_TOPIC, row.partition, row.offset)]
        want = max(earlier, key=lambda n: (n.timestamp, n.topic, n.partition, n.offset), default=None)
        assert row.headline == (want.headline if want else None)
