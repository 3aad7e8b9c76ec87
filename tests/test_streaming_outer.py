"""Streaming outer correlations emit the batch rows once the watermark has passed."""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.functions.dates import DATE_PATTERN
from rillet.plans import retail
from rillet.sources.sinks import read_topic_logs
from rillet.streaming import retail as sretail

from helpers import BASE_TIME, LOG_SCHEMA, spark_rows

LOG_ARROW = pa.schema([("offset", pa.int64()), ("partition", pa.int32()), ("topic", pa.string()),
                       ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()),
                       ("value", pa.binary())])
SENTINEL = "zz-sentinel"


def _sentinel_rows(start_offset: int) -> pd.DataFrame:
    """Made-up coffee and electronics purchases dated far in the future; they
    move the event-time watermark past every real purchase."""
    rows = []
    for i, dept in enumerate(["Coffee", "Electronics"]):
        value = {"customerId": SENTINEL, "creditCardNumber": "1111-2222-3333-4444",
                 "department": dept, "itemPurchased": "x", "price": 1.0, "quantity": 1,
                 "purchaseDate": "Jan 1, 2100 10:00:00 AM"}
        rows.append({"offset": start_offset + i, "partition": 0, "topic": "transactions",
                     "timestamp": pd.Timestamp("2100-01-01 10:00:00", tz="UTC"), "key": None,
                     "value": json.dumps(value).encode()})
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def outer(spark, data_root, tmp_path_factory):
    data = os.path.join(data_root, "sf0.001")
    run = tmp_path_factory.mktemp("outer")
    logs, out, ckpt = str(run / "log"), str(run / "out"), str(run / "ckpt")
    os.makedirs(logs)
    pdf = pd.read_parquet(os.path.join(data, "purchase_topic.parquet"))
    feeds = [pdf, _sentinel_rows(int(pdf["offset"].max()) + 1)]
    for step, part in enumerate(feeds):
        path = os.path.join(logs, f"part-{step}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=LOG_ARROW, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + step * 60, 1_700_000_000 + step * 60))
        queries = []
        for how in ("left", "full"):
            queries.append(sretail.start_outer_correlation(
                spark, sretail.TopicSource(logs), out, ckpt, in_topic="transactions", how=how))
        for q in queries:
            q.awaitTermination()
            assert q.exception() is None
    return data, out


def _streamed(spark, out, how):
    got = read_topic_logs(spark, out, [f"correlated_{how}"])
    v = F.col("value").cast("string")
    return got.select(
        "partition", "offset",
        F.get_json_object(v, "$.customerId").alias("customerId"),
        F.get_json_object(v, "$.totalAmount").cast("double").alias("total"),
        F.get_json_object(v, "$.firstPurchaseTime").alias("first"),
        F.get_json_object(v, "$.secondPurchaseTime").alias("second"),
    ).filter(F.col("customerId") != SENTINEL)


def _batch(df):
    return df.select(
        F.coalesce("coffee_partition", "electronics_partition").alias("partition"),
        F.coalesce("coffee_offset", "electronics_offset").alias("offset"),
        "customerId", F.col("totalAmount").alias("total"),
        F.date_format("firstPurchaseTime", DATE_PATTERN).alias("first"),
        F.date_format("secondPurchaseTime", DATE_PATTERN).alias("second"))


def test_left_outer_stream_equals_batch(spark, outer):
    data, out = outer
    want = _batch(retail.purchase_left_outer_correlation(spark, data))
    assert spark_rows(_streamed(spark, out, "left")) == spark_rows(want)


def test_full_outer_stream_equals_batch(spark, outer):
    data, out = outer
    want = _batch(retail.purchase_full_outer_correlation(spark, data))
    assert spark_rows(_streamed(spark, out, "full")) == spark_rows(want)


def test_late_purchases_go_out_alone(spark, tmp_path):
    # Purchases made up for the test: (customer, department, purchase date), one file each. The second
    # file's pair waits for its partner in the third; the fourth comes too late to pair.
    steps = [[("a", "Coffee", "Mar 1, 2024 10:00:00 AM"), ("a", "Electronics", "Mar 1, 2024 10:20:00 AM")],
             [("b", "Coffee", "Mar 9, 2024 10:00:00 AM")],
             [("b", "Electronics", "Mar 9, 2024 9:45:00 AM"), ("d", "Electronics", None)],
             [("a", "Coffee", "Mar 1, 2024 10:10:00 AM"), ("c", "Electronics", "Mar 1, 2024 9:00:00 AM")],
             [("z", "Books", "Mar 20, 2024 9:00:00 AM")]]
    logs, out, ckpt = (str(tmp_path / name) for name in ("log", "out", "ckpt"))
    offset = 0
    for step in steps:
        rows = []
        for customer, department, date in step:
            value = {"customerId": customer, "creditCardNumber": "1-2-3-4", "department": department,
                     "itemPurchased": "x", "price": 1.0, "quantity": 1, "purchaseDate": date}
            rows.append((offset, 0, "transactions5", BASE_TIME, None, json.dumps(value).encode()))
            offset += 1
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(logs)
        sretail.start_outer_correlation(spark, sretail.TopicSource(logs), out, ckpt, how="full").awaitTermination()
    got = read_topic_logs(spark, out, ["correlated_full"]).collect()
    records = {(r.offset, len(json.loads(r.value)["itemsPurchased"])) for r in got}
    assert records == {(0, 2), (2, 2), (4, 1), (5, 1), (6, 1)} and len(got) == 5
