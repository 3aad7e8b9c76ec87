"""Text-line jobs over a multi-topic log of free text and console input.

Each function takes a session and the folder holding ``text_topic`` and
returns the job's result. Every job is a narrow scan-filter-project followed
by the one shuffle that collapses redelivered copies of a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.routing import fan_out
from rillet.sources import console
from rillet.sources.topic_log import (
    as_text_records,
    distinct_records,
    read_topic_log,
    select_topics_by_list as by_list,
    select_topics_by_pattern as by_pattern,
    table_path,
)

# Topic names of the text jobs: the input and output topics of the upper-casing
# job, the default topic list and pattern of the readers, the console-line topic
# and the default fan-out targets.
INPUT_TOPIC = "YellingAppInput"
OUTPUT_TOPIC = "YellingAppOutput"
DEFAULT_TOPIC_LIST = "YellingAppInput,console-lines"
DEFAULT_TOPIC_PATTERN = "(src|console)-.*"
CONSOLE_TOPIC = "console-lines"
DEFAULT_TARGETS = "kv-left,kv-right"


def _log(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    return read_topic_log(spark, table_path(tables_dir, "text_topic"), topics)


def uppercase_text_stream(spark: SparkSession, tables_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Every line of ``topic`` upper-cased (full Unicode case mapping), key unchanged."""
    recs = distinct_records(_log(spark, tables_dir, [topic]).select(
        "topic", "partition", "offset", "timestamp", "value"))
    return recs.select("partition", "offset", F.upper(F.col("value").cast("string")).alias("value"))


def select_topics_by_list(spark: SparkSession, tables_dir: str,
                          topic_list: str = DEFAULT_TOPIC_LIST) -> DataFrame:
    """Records of a comma-separated list of topics, key and value as text."""
    recs = by_list(_log(spark, tables_dir), topic_list)
    return distinct_records(as_text_records(recs))


def select_topics_by_pattern(spark: SparkSession, tables_dir: str,
                             pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern``."""
    recs = by_pattern(_log(spark, tables_dir), pattern)
    return distinct_records(as_text_records(recs))


def parse_console_lines(spark: SparkSession, tables_dir: str, topic: str = CONSOLE_TOPIC) -> DataFrame:
    """``key:value`` console lines split into key and value; lines without a value are set aside."""
    recs = distinct_records(console.parse_key_value_lines(_log(spark, tables_dir, [topic])))
    return recs.filter(F.col("accepted")).select("partition", "offset", "key", "value")


def console_lines_to_topics(spark: SparkSession, tables_dir: str,
                            targets: str = DEFAULT_TARGETS) -> DataFrame:
    """Every accepted console line copied to each target topic."""
    lines = parse_console_lines(spark, tables_dir)
    return fan_out(lines, targets.split(",")).select("topic", "partition", "offset", "key", "value")


def console_consume_topics(spark: SparkSession, tables_dir: str,
                           topic_list: str = DEFAULT_TOPIC_LIST) -> DataFrame:
    """Records of a list of topics rendered as console lines."""
    recs = select_topics_by_list(spark, tables_dir, topic_list)
    return recs.select("topic", "partition", "offset", console.consumer_line().alias("line"))
