"""Records far behind the newest one are kept, and copies far apart still count once."""

from __future__ import annotations

import datetime as dt
import os

from rillet.sources.sinks import read_topic_logs
from rillet.streaming import market as smarket
from rillet.streaming import retail as sretail
from rillet.streaming.state import read_changelog_table

from helpers import BASE_TIME, LOG_SCHEMA, log_rows


def test_files_out_of_order_by_ten_days(spark, tmp_path):
    # Purchases, trades and quotes made up for the test, ten days apart and newest first.
    purchase = {"firstName": "Ann", "lastName": "Lee", "customerId": "c", "price": 10.0, "quantity": 1,
                "creditCardNumber": "1111-2222-3333-4444", "purchaseDate": "Mar 2, 2024 3:04:05 PM"}
    feeds = {"transactions": purchase,
             "stock-transactions": {"symbol": "AAAA", "shares": 7, "sharePrice": 1.0, "industry": "x"},
             "stock-ticker": {"symbol": "AAAA", "price": 2.5}}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for step, (days, first) in enumerate([(20, 10), (10, 5), (0, 0), (0, 10)]):
        for topic, value in feeds.items():
            # The last file repeats the records of the first one.
            days_from_start = 20 if step == 3 else days
            rows = log_rows(topic, [value] * 5, keys=["AAAA"] * 5, start=BASE_TIME + dt.timedelta(days=days_from_start))
            rows = [(r[0] + first, *r[1:]) for r in rows]
            (spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append")
             .parquet(os.path.join(tmp_path, topic)))
        source = {t: sretail.TopicSource(os.path.join(tmp_path, t)) for t in feeds}
        for query in (sretail.start_masked_purchases(spark, source["transactions"], out, ckpt),
                      sretail.start_reward_balances(spark, source["transactions"], f"{out}/balances", ckpt),
                      smarket.start_share_volume(spark, source["stock-transactions"], f"{out}/volumes", ckpt),
                      smarket.start_ticker_table(spark, source["stock-ticker"], f"{out}/tickers", ckpt)):
            query.awaitTermination()
    assert read_topic_logs(spark, out, ["masked_purchases"]).filter("topic = 'ccmasked'").count() == 15
    balances = read_changelog_table(spark, f"{out}/balances", "customerId", ["purchases"]).collect()
    assert [r.purchases for r in balances] == [15]
    assert [r.shares for r in read_changelog_table(spark, f"{out}/volumes", "symbol", ["shares"]).collect()] == [105]
    assert [r.price for r in read_changelog_table(spark, f"{out}/tickers", "symbol", ["price"], deleted="deleted").collect()] == [2.5]
