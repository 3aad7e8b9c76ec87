"""Records handed to sinks, keyed topics written from tables, and totals across replayed batches."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from rillet.plans import market, published, retail
from rillet.sources.sinks import sink_rows, write_topic_log
from rillet.sources.topic_log import read_topic_log
from rillet.streaming import retail as sretail
from rillet.streaming import state

from helpers import log_rows, spark_rows, write_log

# A purchase made up for the test.
PURCHASE = {"firstName": "Ann", "lastName": "Lee", "customerId": "c1", "price": 10.0, "quantity": 1,
            "department": "Coffee", "creditCardNumber": "1111-2222-3333-4444",
            "purchaseDate": "Mar 2, 2024 3:04:05 PM"}


def test_kafka_gets_the_partition_that_a_job_chooses(spark, tmp_path, monkeypatch):
    write_log(spark, log_rows("transactions4", [PURCHASE, "{broken"]), str(tmp_path), "log")
    handed = []
    monkeypatch.setattr(sretail, "start_topic_log_stream", lambda df, sink, *a, **k: handed.append((df, sink)))
    kafka = sretail.TopicSink(fmt="kafka", options={"kafka.bootstrap.servers": "example:9092"})
    source = sretail.TopicSource(str(tmp_path / "log.parquet"))
    sretail.start_customer_repartition(spark, source, kafka, str(tmp_path / "ckpt"), n=4)
    (df, sink), = handed
    assert (sink.fmt, sink.options) == (kafka.fmt, kafka.options)
    rows = sink_rows(df, sink.fmt)
    assert rows.columns == ["topic", "key", "value", "partition"]
    query = rows.writeStream.format("memory").queryName("handed").trigger(availableNow=True).start()
    query.awaitTermination()
    got = {r.topic: r.partition for r in spark.table("handed").collect()}
    # "c1" hashes to 99 * 31 + 49 = 3118; the quarantine leaves the choice to the producer.
    assert got == {"customer_transactions": 3118 % 4, "transactions4.quarantine": None}


def test_routing_removes_copies_once(spark, tmp_path):
    write_log(spark, log_rows("transactions3", [PURCHASE] * 5), str(tmp_path), "log")
    query = sretail.start_routing(spark, sretail.TopicSource(str(tmp_path / "log.parquet")),
                                  str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    progress = query.recentProgress[0]
    assert len(progress["stateOperators"]) == 1 and progress["numInputRows"] == 5


def test_totals_of_a_replayed_batch_stay_the_same(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "SNAPSHOT_EVERY", 2)
    path = str(tmp_path / "totals")
    seen = []
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        batch = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("b", 1, batch_id)], "name string, at int, points bigint")
        batch = batch.withColumn("at", F.timestamp_seconds("at"))
        rows = state.add_running_totals(batch, batch_id, path, "name", ["at"], "points", "total").collect()
        seen.append(sorted((r.name, r.total) for r in rows))
    expected = [[("a", 12 * n + 5), ("a", 12 * n + 12), ("b", sum(range(n + 1)))] for n in (0, 1, 1, 2, 2, 3, 4)]
    assert seen == expected


def test_tables_as_keyed_topics(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    text = lambda df: df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    for records, topic, want in (
            (published.client_directory_records, "clients", retail.client_name_directory),
            (market.company_directory_records, "companies", market.company_name_directory)):
        path = str(tmp_path / topic)
        write_topic_log(records(spark, tables), path)
        back = read_topic_log(spark, path, [topic])
        assert back.select("partition", "offset").distinct().count() == back.count()
        assert spark_rows(text(back)) == spark_rows(want(spark, tables))
    write_topic_log(market.company_quote_records(spark, tables), str(tmp_path / "quotes"))
    back = spark.read.parquet(str(tmp_path / "quotes"))
    quotes = {(r.topic, r.key.decode(), json.loads(r.value)["price"]) for r in back.collect()}
    assert quotes == {tuple(r) for r in market.publish_company_quotes(spark, tables).collect()}


def test_compacted_changelog_gives_the_same_balances(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    changelog = published.reward_changelog_records(spark, tables, interval_seconds=3600)
    write_topic_log(changelog, str(tmp_path / "log"))
    back = read_topic_log(spark, str(tmp_path / "log"))
    short = published.compacted(back)
    assert short.count() < back.count()
    want = spark_rows(published.reward_changelog_table(spark, tables))
    assert spark_rows(published.balances_from_changelog(back)) == want
    assert spark_rows(published.balances_from_changelog(short)) == want


def test_published_routed_purchases_match_their_sources(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = published.published_routed_purchases(spark, tables)
    routed = retail.routed_purchase_stream(spark, tables)
    key = F.upper(F.lpad(F.hex("key"), 16, "0"))
    assert spark_rows(got.select("topic", "partition", "offset", "key")) == spark_rows(
        routed.select("sink", "partition", "offset", key))
    rewards = retail.pattern_reward_stream(spark, tables).filter("sink = 'rewards'")
    fields = ["partition", "offset", "customerId", "purchaseTotal", "totalRewardPoints", "currentRewardPoints"]
    assert spark_rows(got.filter("topic = 'rewards3'").select(*fields)) == spark_rows(rewards.select(*fields))
