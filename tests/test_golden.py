"""Golden retail and changelog cases, built as topic logs and run through the jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rillet.plans import market, retail

from helpers import LOG_SCHEMA

UTC = dt.timezone.utc

# Made-up purchases, all on 2024-01-01 (seq, customer, first, last, department,
# item, quantity, unit price, purchase time).
PURCHASES = [
    (1, "c1", "Ann", "Lee", "Coffee", "Mocha", 1, 4.50, "10:00:00"),
    (2, "c1", "Ann", "Lee", "Electronics", "Radio", 2, 100.25, "10:20:00"),
    (3, "c1", "Ann", "Lee", "ELECTRONICS", "Cable", 3, 5.00, "10:20:01"),
    (4, "c2", "Bo", "Kim", "Electronics", "Phone", 1, 250.75, "11:00:00"),
    (5, "c2", "Bo", "Kim", "coffee", "Latte", 1, 5.25, "11:10:00"),
    (6, "c2", "Bo", "Kim", "Coffee", "Mocha", 1, 3.50, "10:45:00"),
    (7, "c3", "Ann", "Lee", "Books & Electronics", "Atlas", 4, 9.75, "10:05:00"),
    (8, "c3", "Ann", "Lee", "Coffee", "Latte", 1, 3.25, "09:55:00"),
]


def _date_text(hms: str) -> str:
    t = dt.datetime.strptime(hms, "%H:%M:%S")
    hour = t.hour % 12 or 12
    return f"Jan 1, 2024 {hour}:{t.minute:02d}:{t.second:02d} {'AM' if t.hour < 12 else 'PM'}"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    rows = []
    for seq, cid, first, last, dept, item, qty, price, hms in PURCHASES:
        value = {"firstName": first, "lastName": last, "customerId": cid,
                 "creditCardNumber": "1111-2222-3333-4444", "itemPurchased": item,
                 "department": dept, "employeeId": "12345", "quantity": qty, "price": price,
                 "purchaseDate": _date_text(hms), "zipCode": "97666", "storeId": "100001"}
        ts = dt.datetime(2024, 1, 1, 12, 0, seq, tzinfo=UTC)
        rows.append((seq, 0, "transactions", ts, None, json.dumps(value).encode()))
    # A redelivered copy of record 2: same record id, counts once.
    rows.append(rows[1])
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(folder / "purchase_topic.parquet"))

    ticker = []
    batches = [[("A", 10.0), ("B", 20.0), ("A", 11.0), (None, 99.0)],
               [("B", None), ("C", 30.0), ("A", 12.0)]]
    offset = 0
    for b, batch in enumerate(batches):
        for key, price in batch:
            ts = dt.datetime(2024, 1, 1, 0, 0, b * 15 + offset % 4, tzinfo=UTC)
            value = None if price is None else json.dumps({"price": price, "symbol": key}).encode()
            ticker.append((offset, 0, "stock-ticker", ts, None if key is None else key.encode(), value))
            offset += 1
    spark.createDataFrame(ticker, LOG_SCHEMA).write.parquet(str(folder / "ticker_topic.parquet"))

    trades = [("A", 100, 10.0, None), ("B", 5, 20.0, "c2"), ("A", 250, 11.0, "c3")]
    trade_rows = []
    for i, (sym, shares, price, cust) in enumerate(trades):
        value = {"symbol": sym, "shares": shares, "sharePrice": price, "industry": f"ind-{i}"}
        if cust:
            value["customerId"] = cust
        trade_rows.append((i, 0, "stock-transactions", dt.datetime(2024, 1, 1, 0, 0, i, tzinfo=UTC),
                           None, json.dumps(value).encode()))
    spark.createDataFrame(trade_rows, LOG_SCHEMA).write.parquet(str(folder / "trade_topic.parquet"))
    return str(folder)


def test_patterns_and_points(spark, tables):
    rows = retail.pattern_reward_stream(spark, tables).filter("sink = 'rewards'").collect()
    points = {r.offset: r.currentRewardPoints for r in rows}
    assert points == {1: 4, 2: 200, 3: 15, 4: 250, 5: 5, 6: 3, 7: 39, 8: 3}
    assert {r.customerId for r in rows} == {"Lee,Ann", "Kim,Bo"}


def test_running_rewards_follow_arrival_and_share_names(spark, tables):
    rows = retail.running_reward_stream(spark, tables).filter("sink = 'rewards4'").collect()
    totals = {r.offset: r.totalRewardPoints for r in rows}
    # c3 has the same name as c1, so its purchases continue c1's total.
    assert totals == {1: 4, 2: 204, 3: 219, 4: 250, 5: 255, 6: 258, 7: 258, 8: 261}


def test_expensive_filter_and_routing(spark, tables):
    rows = retail.routed_purchase_stream(spark, tables).collect()
    by_sink = {}
    for r in rows:
        by_sink.setdefault(r.sink, set()).add(r.offset)
    assert by_sink["ccmasked3"] == {2, 4, 5, 7}
    assert by_sink["coffee3"] == {1, 5, 6, 8}
    assert by_sink["electronics3"] == {2, 3, 4}
    key = next(r.key for r in rows if r.sink == "ccmasked3" and r.offset == 2)
    assert key == 1704104400000


def test_coffee_electronics_pairs(spark, tables):
    rows = retail.coffee_electronics_pairs(spark, tables).collect()
    got = {(r.coffee_offset, r.electronics_offset): r.totalAmount for r in rows}
    assert got == {(1, 2): 104.75, (5, 4): 256.0, (6, 4): 254.25}
    first = next(r for r in rows if r.coffee_offset == 5)
    assert first.itemsPurchased == ["Latte", "Phone"]
    assert first.firstPurchaseTime == dt.datetime(2024, 1, 1, 11, 10)


def test_outer_correlations(spark, tables):
    left = retail.purchase_left_outer_correlation(spark, tables).collect()
    assert {(r.coffee_offset, r.electronics_offset) for r in left} == {(1, 2), (5, 4), (6, 4), (8, None)}
    lonely = next(r for r in left if r.coffee_offset == 8)
    assert lonely.totalAmount == 3.25 and lonely.itemsPurchased == ["Latte"]
    full = retail.purchase_full_outer_correlation(spark, tables).collect()
    assert {(r.coffee_offset, r.electronics_offset) for r in full} == {
        (1, 2), (5, 4), (6, 4), (8, None), (None, 3)}
    cable = next(r for r in full if r.electronics_offset == 3)
    assert cable.totalAmount == 5.0 and cable.firstPurchaseTime is None


def test_changelog_table_and_coalesced_updates(spark, tables):
    latest = {r.symbol: r.price for r in market.ticker_latest_upsert(spark, tables).collect()}
    assert latest == {"A": 12.0, "C": 30.0}
    updates = market.ticker_stream_vs_table(spark, tables).collect()
    stream = [r for r in updates if r.sink == "stream"]
    table = sorted((r.offset, r.symbol, r.price) for r in updates if r.sink == "table")
    assert len(stream) == 7
    assert table == [(1, "B", 20.0), (2, "A", 11.0), (4, "B", None), (5, "C", 30.0), (6, "A", 12.0)]
    every = market.ticker_changelog_every_update(spark, tables).count()
    assert every == 6


def test_reducers_keep_first_fields(spark, tables):
    rows = {r.symbol: r for r in market.trade_reduce_by_symbol(spark, tables).collect()}
    assert (rows["A"].shares, rows["A"].sharePrice, rows["A"].customerId) == (350, 10.0, None)
    assert (rows["B"].shares, rows["B"].sharePrice, rows["B"].customerId) == (5, 20.0, "c2")
    volumes = {r.symbol: (r.shares, r.industry) for r in market.share_volume_by_symbol(spark, tables).collect()}
    assert volumes == {"A": (350, "ind-0"), "B": (5, "ind-1")}
