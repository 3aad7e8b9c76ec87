"""Decoding JSON payloads: status of odd records and typed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rillet.operators.retail import decode_purchases
from rillet.sources.json_codec import CLICK_FIELDS, TRADE_FIELDS, decode_json

from helpers import LOG_SCHEMA, log_rows

# Made-up purchase payloads, including broken and unusual encodings.
GOOD = ('{"firstName":"Ann","lastName":"Lee","customerId":"c1","creditCardNumber":"1111-2222-3333-4444",'
        '"itemPurchased":"Mocha","department":"Coffee","employeeId":"000000","quantity":1,"price":4.5,'
        '"purchaseDate":"Jan 1, 2024 10:00:00 AM","zipCode":"97666","storeId":"100001"}')
VALUES = [
    GOOD,
    '{"customerId":"c2","creditCardNumber":"1","quantity":"2","price":"4.35","extra":{"a":1}}',
    '{"customerId":"c3","creditCardNumber":"1","department":"Books \\u0026 Electronics",'
    '"purchaseDate":"Jan 1, 2024, 3:04:05 PM"}',
    None, "", "null", "  ",
    '{"customerId":"c4","creditCardNumber":"1","itemPurch',
    "[1,2]",
    '{"customerId":"c5","quantity":3}',
    '{"customerId":"c6","creditCardNumber":"1","quantity":"two"}',
    '{"customerId":"c7","creditCardNumber":"1","quantity":2.0,"purchaseDate":"yesterday"}',
    '{}',
]


def decoded(spark):
    rows = log_rows("transactions", VALUES)
    return decode_purchases(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("offset").collect()


def test_status_of_each_record(spark):
    status = [r.status for r in decoded(spark)]
    assert status == ["ok", "ok", "ok", "empty", "empty", "empty", "empty", "invalid", "invalid",
                      "null_card", "invalid", "invalid", "null_card"]


def test_typed_values_and_defaults(spark):
    rows = decoded(spark)
    first, quoted, escaped = rows[0], rows[1], rows[2]
    assert first.quantity == 1 and first.price == 4.5
    assert first.purchaseDate == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert quoted.quantity == 2 and quoted.price == 4.35 and quoted.firstName is None
    assert quoted.purchaseDate is None
    assert escaped.department == "Books & Electronics"
    assert escaped.quantity == 0 and escaped.price == 0.0
    assert escaped.purchaseDate == dt.datetime(2024, 1, 1, 15, 4, 5)


def test_trade_decoding_defaults(spark):
    values = ['{"symbol":"AB","shares":"100","purchase":true,'
              '"transactionTimestamp":"Mar 2, 2026, 3:04:05 PM"}',
              '{"symbol":"AB"}', '{"symbol":"AB","purchase":"TRUE"}']
    df = spark.createDataFrame(log_rows("stock-transactions", values), LOG_SCHEMA)
    rows = decode_json(df, TRADE_FIELDS).orderBy("offset").collect()
    assert [(r.shares, r.sharePrice, r.purchase) for r in rows] == [
        (100, 0.0, True), (0, 0.0, False), (0, 0.0, True)]
    assert rows[0].transactionTimestamp == dt.datetime(2026, 3, 2, 15, 4, 5)


def test_record_key_kept_as_text(spark):
    from rillet.operators.market import decode_tickers
    rows = log_rows("stock-ticker", ['{"price":1.5}', None, "null", '{"symbol":"X"}', '{"pri'],
                    keys=["ABC", "ABC", "abc", None, "ABC"])
    out = decode_tickers(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("offset").collect()
    assert [(r.symbol, r.price, r.deleted, r.status) for r in out] == [
        ("ABC", 1.5, False, "ok"), ("ABC", None, True, "empty"), ("abc", None, True, "empty"),
        (None, 0.0, False, "ok"), ("ABC", None, False, "invalid")]
    assert F is not None


def test_text_after_the_object_is_invalid(spark):
    # Values made up for the test.
    values = ['{"symbol":"A"}', '{"symbol":"A"} \n', '{"symbol":"A"} xx', '{"symbol":"A"}}x']
    rows = spark.createDataFrame(log_rows("t", values), LOG_SCHEMA)
    found = decode_json(rows, [("symbol", "string")]).orderBy("offset").collect()
    assert [r.status for r in found] == ["ok", "ok", "invalid", "invalid"]


def test_only_whole_json_objects_are_trades(spark):
    # Made-up values around a valid object, and whether they hold exactly one.
    whole = {'{"symbol":"A"}': True, '\n\t{"symbol":"A"}\r\n ': True, '{"symbol":"A","more":{"x":[1,"}"]}}': True,
             '{}': True, '{"symbol":"A"} x}': False, '{"symbol":"A"}{"symbol":"B"}': False, "{'symbol':'A'}": False,
             '{"symbol":"A"},"length":14}': False, '{"symbol":"A"': False, '"text"': False, '12': False,
             '[{"symbol":"A"}]': False, '{"symbol":"A"}, {}': False, 'null null': False}
    df = spark.createDataFrame(log_rows("t", list(whole)), LOG_SCHEMA).withColumn("text", F.col("value").cast("string"))
    found = {r.text: r.status == "ok" for r in decode_json(df, TRADE_FIELDS).collect()}
    assert found == whole


def test_clicks_carry_an_instant(spark):
    # Made-up clicks: seconds and nanoseconds since 1970 as an object.
    values = ['{"timestamp":{"seconds":"60","nanos":5000000}}', '{"timestamp":{"seconds":60}}', '{"symbol":"A"}',
              '{"timestamp":{}}', '{"timestamp":60}', '{"timestamp":{"seconds":"x"}}', '{"timestamp":{"seconds":1e30}}']
    df = spark.createDataFrame(log_rows("t", values), LOG_SCHEMA).drop("timestamp")
    found = decode_json(df, CLICK_FIELDS).select("offset", "status", F.unix_millis("timestamp").alias("ms")).collect()
    assert [(r.status, r.ms) for r in sorted(found)] == [
        ("ok", 60005), ("ok", 60000), ("ok", None), ("ok", 0), ("invalid", None), ("invalid", None), ("invalid", None)]
