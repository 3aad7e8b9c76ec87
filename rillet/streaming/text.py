"""Streaming forms of the text-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.text import (
    CONSOLE_TOPIC,
    DEFAULT_TARGETS,
    DEFAULT_TOPIC_LIST,
    INPUT_TOPIC,
    OUTPUT_TOPIC,
)
from rillet.session import checkpoint_location
from rillet.sources import console
from rillet.sources.sinks import TopicSink, emitted, start_topic_log_stream, topic_record
from rillet.sources.topic_log import as_text_records
from rillet.streaming.retail import TopicSource


def start_uppercase(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                    checkpoint_root: str | None = None, in_topic: str = INPUT_TOPIC,
                    out_topic: str = OUTPUT_TOPIC,
                    trigger: dict | None = None) -> StreamingQuery:
    """Upper-case every line and publish it with the input key; counts records seen."""
    recs = source.distinct(source.read(spark, [in_topic]))
    recs = recs.observe("lines_seen", F.count(F.lit(1)).alias("lines"))
    lines = emitted(recs, topic_record(out_topic, F.col("key"), F.upper(F.col("value").cast("string"))))
    return start_topic_log_stream(lines, TopicSink.of(out).named("uppercase"),
                                  checkpoint_location(spark, checkpoint_root, "uppercase"),
                                  trigger, name="uppercase")


def start_console_lines_to_topics(spark: SparkSession, source: TopicSource, out: TopicSink | str,
                                  checkpoint_root: str | None = None,
                                  in_topic: str = CONSOLE_TOPIC, targets: str = DEFAULT_TARGETS,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Parse ``key:value`` lines and send each to every target topic; bad lines quarantined."""
    parsed = source.distinct(console.parse_key_value_lines(source.read(spark, [in_topic])))
    accepted = F.col("accepted")
    records = [F.when(accepted, topic_record(t, F.col("key"), F.col("value"))) for t in targets.split(",")]
    bad = F.when(~accepted, topic_record(f"{in_topic}.quarantine", None, F.col("line")))
    return start_topic_log_stream(emitted(parsed, *records, bad), TopicSink.of(out).named("console_lines"),
                                  checkpoint_location(spark, checkpoint_root, "console_lines"),
                                  trigger, name="console_lines")


def start_console_consumer(spark: SparkSession, source: TopicSource, out_path: str,
                           checkpoint_root: str | None = None,
                           topic_list: str = DEFAULT_TOPIC_LIST,
                           trigger: dict | None = None) -> StreamingQuery:
    """Render the records of a comma-separated list of topics as console lines in a text sink.

    Each line shows the key, value, offset and partition of a record, null
    key or value printed ``null``.
    """
    recs = source.distinct(source.read(spark, topic_list.split(",")))
    lines = as_text_records(recs).select(console.consumer_line().alias("value"))
    return (lines.writeStream.outputMode("append").format("text").option("path", out_path)
            .option("checkpointLocation",
                    checkpoint_location(spark, checkpoint_root, "console_consumer"))
            .trigger(**(trigger or {"availableNow": True})).queryName("console_consumer").start())
