"""The hash that chooses a keyed record's partition, and file logs written by it."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.hashing import key_partition, murmur2
from rillet.sources.sinks import TopicSink, write_topic_log

from helpers import LOG_SCHEMA, log_rows

# Known values of the producers' hash.
KNOWN = {"21": -973932308, "foobar": -790332482, "a-little-bit-long-string": -985981536,
         "a-little-bit-longer-string": -1486304829, "lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971,
         "abc": 479470107}


def test_known_hashes(spark):
    df = spark.createDataFrame([(k.encode(),) for k in KNOWN], "key binary")
    assert {bytes(r.key).decode(): r.h for r in df.select("key", murmur2("key").alias("h")).collect()} == KNOWN
    empty = spark.createDataFrame([(None,), (b"",)], "key binary").select(murmur2("key").alias("h")).collect()
    assert [r.h for r in empty] == [None, 275646681]
    parts = df.where("key in (binary('21'), binary('abc'))").select(key_partition("key", 5).alias("p")).collect()
    assert sorted(r.p for r in parts) == [0, 2]


def test_a_written_key_lies_in_one_partition(spark, tmp_path):
    keys = [None, "a", "b", "c", "ß"] * 4
    rows = log_rows("t", ["v"] * 20, keys) + log_rows("t", ["v"] * 20, keys, partition=1)
    write_topic_log(spark.createDataFrame(rows, LOG_SCHEMA), TopicSink(str(tmp_path / "log"), key_partitions=3))
    log = spark.read.parquet(str(tmp_path / "log"))
    keyed = log.where("key is not null")
    places = keyed.groupBy("key").agg(F.collect_set("partition").alias("p"), F.count("*").alias("n")).collect()
    assert {r.n for r in places} == {8} and all(len(r.p) == 1 and 0 <= r.p[0] < 3 for r in places)
    assert keyed.select("partition", "offset").distinct().count() == 32
    assert log.where("key is null").select("partition", "offset").distinct().count() == 8
