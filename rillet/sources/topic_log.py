"""Topic logs: partitioned key/value records read as DataFrames.

A topic log has the columns of a Kafka record: ``topic, partition, offset,
timestamp, key, value``. It is read from Kafka (``format('kafka')``) or from
a Parquet directory with the same columns, in batch or as a stream. A
record is identified by ``(topic, partition, offset)``; its arrival order is
``(timestamp, partition, offset)``.

A file log may hold the same record more than once as identical rows
(redelivery); :func:`distinct_records` keeps one of each. Records that a
producer re-sent have new offsets and stay separate.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Copied records of a log, at most, whose ids are sent to every task: a few megabytes.
MOST_COPIES = 100_000

RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

TOPIC_LOG_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_topic_log(spark: SparkSession, path: str, topics: list[str] | None = None,
                   streaming: bool = False, fmt: str = "parquet",
                   options: dict[str, str] | None = None,
                   topic_pattern: str | None = None) -> DataFrame:
    """Read a topic log in batch or as a stream, keeping only ``topics``
    (or the topics whose whole name matches ``topic_pattern``).

    With ``fmt='kafka'`` the path is ignored and ``options`` carry the broker
    settings; the topics are subscribed (by list or pattern) and read from
    the earliest offset. For files, the topic filter is pushed into the
    Parquet scan (or prunes partitions when the log is partitioned by topic).
    """
    options = dict(options or {})
    if fmt == "kafka":
        if topic_pattern:
            options.setdefault("subscribePattern", topic_pattern)
        elif topics:
            options.setdefault("subscribe", ",".join(topics))
        options.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**options).load()
        return df.select(*[c.name for c in TOPIC_LOG_SCHEMA.fields])
    if streaming:
        df = spark.readStream.schema(TOPIC_LOG_SCHEMA).options(**options).parquet(path)
    else:
        df = spark.read.options(**options).parquet(path)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    if topic_pattern:
        df = select_topics_by_pattern(df, topic_pattern)
    return df


def distinct_records(df: DataFrame, delay: str | None = None,
                     shared: bool = False, time_col: str = "timestamp") -> DataFrame:
    """Keep one row per record id ``(topic, partition, offset)``.

    Copies of a record are identical rows, and stay identical under any
    deterministic projection, so in batch this is a plain ``distinct`` of
    the projected rows: a hash aggregate that drops copies map-side before
    the shuffle (``dropDuplicates`` on the id would plan a sort-based
    aggregate). Projecting first shrinks the shuffle to the columns a job
    needs; the rows must keep the record id. On a stream, every id is
    remembered in the query's state, so records may come in any order and at
    any age. Only with ``delay`` are ids forgotten after that much of
    ``time_col``, and older rows dropped: for joins that leave late rows out.

    Filters applied to the result are pushed below this shuffle, which
    shrinks it. With ``shared`` (the result feeds several branches of one
    job, each with its own filter) the rows leave through a generator that
    keeps those filters above it, so every branch reads the same shuffle and
    the log is scanned and decoded once.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"rows must keep the record id; missing {missing}")
    if df.isStreaming:
        if delay is None:
            return df.dropDuplicates(RECORD_ID)
        return df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(RECORD_ID)
    unique = df.distinct()
    if shared:
        unique = unique.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return unique


def decoded_once(log: DataFrame, decode: Callable[[DataFrame], DataFrame],
                 most_copies: int = MOST_COPIES) -> DataFrame:
    """``decode(log)`` with one row per record of a file log, read in batch.

    Copies are found by record id and place in the files, so only ids are shuffled. The few rows to leave out are then
    sent to every task, and the records themselves stay where they are read. A log with more than
    ``most_copies`` copied records is decoded first and collapsed by :func:`distinct_records`.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    copied = (log.select(*RECORD_ID, place.alias("place")).groupBy(*RECORD_ID)
              .agg(F.min("place").alias("kept"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    found = copied.limit(most_copies + 1).collect()
    if len(found) > most_copies:
        return distinct_records(decode(log))
    if not found:
        return decode(log)
    names = {c: f"_{c}" for c in RECORD_ID}
    copies = F.broadcast(log.sparkSession.createDataFrame(found, copied.schema).withColumnsRenamed(names))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
    rows = log.select(*log.columns, place.alias("_place")).join(copies, same, "left")
    return decode(rows.where("kept is null or kept = _place").select(*log.columns))


def arrival_struct(prefix: str = "") -> Column:
    """Arrival order as one comparable struct, for ``min_by`` / ``max_by``."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL_ORDER])


def select_topics_by_list(df: DataFrame, topic_list: str) -> DataFrame:
    """Records of the topics named in a comma-separated list (exact names)."""
    names = topic_list.split(",")
    return df.filter(F.col("topic").isin(names))


def select_topics_by_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Records of the topics whose whole name matches a Java regular expression."""
    return df.filter(F.col("topic").rlike(f"\\A(?:{pattern})\\z"))


def as_text_records(df: DataFrame) -> DataFrame:
    """topic, partition, offset and key/value as UTF-8 text."""
    return df.select("topic", "partition", "offset",
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))
