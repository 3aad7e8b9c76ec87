"""Streaming results don't depend on where a log is cut into files, and jobs can start behind its end."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.operators.running import in_chunks, prefix_aggregate, time_cuts
from rillet.plans import  published, retail
from rillet.sources.positions import log_positions
from rillet.sources.sinks import read_topic_logs
from rillet.streaming import market as smarket
from rillet.streaming import retail as sretail

from helpers import BASE_TIME, LOG_SCHEMA, log_rows, spark_rows
from test_streaming_outer import LOG_ARROW, SENTINEL, _sentinel_rows


def write_in_files(pdf: pd.DataFrame, folder: str, n: int) -> None:
    """The log in arrival order, cut into ``n`` files."""
    os.makedirs(folder)
    pdf = pdf.sort_values(["timestamp", "partition", "offset"], kind="stable")
    for k in range(n):
        part = pdf.iloc[k * len(pdf) // n:(k + 1) * len(pdf) // n]
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=LOG_ARROW, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + k * 60, 1_700_000_000 + k * 60))


@pytest.mark.parametrize("files", [1, 3, 10])
def test_late_purchases_are_the_same_for_every_cut(spark, data_root, tmp_path, files):
    data = os.path.join(data_root, "sf0.001")
    pdf = pd.read_parquet(os.path.join(data, "purchase_topic.parquet"))
    pdf = pdf[pdf.topic == "transactions"]
    # Purchases of the year 2100 come last, so that every window closes.
    pdf = pd.concat([pdf, _sentinel_rows(int(pdf["offset"].max()) + 1)])
    logs, out, ckpt = (str(tmp_path / name) for name in ("log", "out", "ckpt"))
    write_in_files(pdf, logs, files)
    source = sretail.TopicSource(logs, options={"maxFilesPerTrigger": "1"})
    for query in (sretail.start_correlation(spark, source, out, ckpt, in_topic="transactions"),
                  sretail.start_outer_correlation(spark, source, out, ckpt, in_topic="transactions", how="full")):
        query.awaitTermination()
    real = ~F.col("value").cast("string").contains(SENTINEL)
    written = read_topic_logs(spark, out, ["correlation"]).where(real & (F.col("timestamp") < "2100-01-01"))
    got = written.where("topic not like '%.quarantine'").select(F.col("topic").alias("sink"), "partition", "offset")
    assert spark_rows(got) == spark_rows(retail.purchase_correlation_stream(spark, data).select(*got.columns))
    outer = read_topic_logs(spark, out, ["correlated_full"]).where(real)
    value = F.from_json(F.col("value").cast("string"), published.CORRELATED_FIELDS)
    outer = outer.select("partition", "offset", F.col("key").cast("string").alias("key"), value.alias("v")).select(
        "partition", "offset", "key", "v.*")
    want = published.outer_correlation_stream_output(spark, data).where("output = 'full'").select(
        F.coalesce("coffee_partition", "electronics_partition").alias("partition"),
        F.coalesce("coffee_offset", "electronics_offset").alias("offset"), *outer.columns[2:])
    assert spark_rows(outer) == spark_rows(want)


def test_start_at_the_latest_offset(spark, tmp_path):
    # Made-up quotes: five before the job's start, and later two more and one of a new partition.
    log, ends = str(tmp_path / "log"), str(tmp_path / "ends")
    quotes = log_rows("stock-ticker", [{"price": 1.0, "symbol": "A"}] * 7, ["A"] * 7)
    spark.createDataFrame(quotes[:5], LOG_SCHEMA).write.parquet(log)
    log_positions(spark.read.parquet(log)).write.parquet(ends)
    source = sretail.TopicSource(log, start=ends)
    for rows in ([], quotes[5:] + [(0, 1, *quotes[0][2:])]):
        if rows:
            spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(log)
        for query in smarket.start_stream_vs_table(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                                   processing_time=False):
            query.awaitTermination()
        got = read_topic_logs(spark, str(tmp_path / "out"), ["ticker_stream"]).select("partition", "offset").collect()
        assert sorted(map(tuple, got)) == ([(0, 5), (0, 6), (1, 0)] if rows else [])


def test_a_burst_is_cut_into_many_chunks(spark):
    # A third of the made-up rows arrive within one second of a day.
    times = [BASE_TIME + dt.timedelta(seconds=43 * k) for k in range(2000)]
    times += [BASE_TIME + dt.timedelta(hours=9, microseconds=900 * k) for k in range(1000)]
    log = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    chunks = in_chunks(log, time_cuts(log, rows=100)).groupBy("_chunk").count().collect()
    assert len(chunks) >= 30 and max(r["count"] for r in chunks) <= 200
    assert time_cuts(log.limit(0)) == []


def test_chunks_are_keys_that_spark_leaves_as_they_are(spark):
    times = [(BASE_TIME + dt.timedelta(minutes=k), k) for k in range(100)]
    log = spark.createDataFrame(times, "timestamp timestamp, v int")
    for cuts in ([], time_cuts(log, rows=10)):
        latest = prefix_aggregate(in_chunks(log, cuts), [], ["timestamp"], "_chunk", "v", "before", "max")
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" in plan and "normalizenanandzero" not in plan
