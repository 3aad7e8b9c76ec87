"""Writing topic records: a Parquet topic log partitioned by topic, or Kafka.

Output records have the topic-log columns ``topic, partition, offset,
timestamp, key, value``. A job's outputs (several topics plus its quarantine
topic) are one DataFrame with a ``topic`` column and are written once:
files land under ``topic=<name>/`` and Kafka routes each row by its
``topic`` column. The output keeps the source record's partition and offset,
so the log order carries over without numbering rows globally.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.hashing import key_partition
from rillet.sources.topic_log import TOPIC_LOG_SCHEMA

# Source partitions that a repartitioned file log can tell apart in its offsets.
OFFSET_SPAN = 1 << 16

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


@dataclass
class TopicSink:
    """Where a job writes its records: a folder of Parquet topic logs, or Kafka options.

    With ``key_partitions``, a file log has so many partitions for records with a key, and a key's records all
    lie in the one that a Kafka producer would choose. Their offsets are ``source offset * OFFSET_SPAN + source
    partition``, so that records keep distinct ids. Otherwise records keep their source's partition and offset.
    """

    path: str = ""
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    key_partitions: int = 0

    @classmethod
    def of(cls, out: TopicSink | str) -> TopicSink:
        """``out`` itself, or the folder that it names."""
        return out if isinstance(out, cls) else cls(out)

    def named(self, name: str) -> TopicSink:
        """The log ``name`` in the folder; Kafka has no folders."""
        return TopicSink(os.path.join(self.path, name) if self.path else "", self.fmt, self.options,
                         self.key_partitions)


def topic_record(topic: Column | str, key: Column | None, value: Column,
                 target: Column | None = None, offset: Column | None = None) -> Column:
    """One output record of a row, with the row's partition, offset and timestamp.

    ``target`` is the partition that the job itself chooses for the record, if it does.
    """
    return F.struct(
        (F.lit(topic) if isinstance(topic, str) else topic).alias("topic"),
        F.col("partition"), (F.lit(None) if target is None else target).cast("int").alias("target"),
        (F.col("offset") if offset is None else offset).alias("offset"), F.col("timestamp"),
        (F.lit(None) if key is None else key).cast("binary").alias("key"),
        value.cast("binary").alias("value"))


def emitted(df: DataFrame, *records: Column) -> DataFrame:
    """All records of every row, null ones left out, from one pass over ``df``."""
    return df.select(F.inline(F.array_compact(F.array(*records))))


def sink_rows(df: DataFrame, fmt: str, key_partitions: int = 0) -> DataFrame:
    """Records with the columns that a sink of format ``fmt`` takes.

    A partition that the job chose goes to both kinds of sink. Otherwise a file log keeps
    the source record's partition, or deals keys to ``key_partitions``, and Kafka's producer chooses one.
    """
    target = F.col("target") if "target" in df.columns else F.lit(None).cast("int")
    if fmt == "kafka":
        return df.select("topic", "key", "value", target.alias("partition"))
    if key_partitions:
        dealt = target.isNull() & F.col("key").isNotNull()
        df = df.withColumn("offset", F.when(dealt, F.col("offset") * OFFSET_SPAN + F.col("partition"))
                           .otherwise(F.col("offset")))
        target = F.coalesce(target, key_partition("key", key_partitions))
    return df.withColumn("partition", F.coalesce(target, "partition")).select(*TOPIC_COLUMNS)


def numbered(df: DataFrame) -> DataFrame:
    """Give table rows the partition, offset and timestamp of records, without a shuffle."""
    number = F.monotonically_increasing_id()
    return (df.withColumn("_n", number)
            .withColumn("partition", F.shiftright("_n", 33).cast("int"))
            .withColumn("offset", F.col("_n").bitwiseAND(F.lit((1 << 33) - 1)))
            .withColumn("timestamp", F.current_timestamp()).drop("_n"))


def write_topic_log(df: DataFrame, out: TopicSink | str, mode: str = "append") -> None:
    """Write output records in batch."""
    sink = TopicSink.of(out)
    rows = sink_rows(df, sink.fmt, sink.key_partitions)
    if sink.fmt == "kafka":
        rows.write.format("kafka").options(**sink.options).save()
    else:
        rows.write.mode(mode).options(**sink.options).partitionBy("topic").parquet(sink.path)


def start_topic_log_stream(df: DataFrame, out: TopicSink | str, checkpoint: str,
                           trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a streaming write of output records; the checkpoint makes it resumable.

    The file sink commits each micro-batch exactly once; the Kafka sink is
    at least once.
    """
    sink = TopicSink.of(out)
    writer = (sink_rows(df, sink.fmt, sink.key_partitions).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).options(**sink.options)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    if sink.fmt == "kafka":
        return writer.format("kafka").start()
    return writer.format("parquet").partitionBy("topic").option("path", sink.path).start()


def read_topic_logs(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Union of the topic logs ``<root>/<name>`` written by several streaming queries.

    A log that received no records yet reads as empty.
    """
    frames = [spark.read.schema(TOPIC_LOG_SCHEMA).parquet(os.path.join(root, n)) for n in names]
    out = frames[0].select(*TOPIC_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*TOPIC_COLUMNS))
    return out
