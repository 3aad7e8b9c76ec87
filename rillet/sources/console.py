"""Console-facing records: typed ``key:value`` lines and printed record lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_dropping_trailing

# Console line of a consumed record: key, value, offset and partition, in that order.
CONSUMER_LINE = "TypedConsoleConsumer: key = %s value = %s with offset = %s partition = %s"


def parse_key_value_lines(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Split each line on ``:`` (trailing empty parts dropped) into key and value.

    ``accepted`` is false for null lines and lines with fewer than two parts
    (``a``, ``a:``, ``:`` and the empty line); parts after the second are
    dropped. White space is kept. ``line`` keeps the original text.
    """
    line = F.col(value_col).cast("string")
    parts = split_dropping_trailing(line, ":")
    accepted = line.isNotNull() & (F.size(parts) >= 2)
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.when(accepted, F.get(parts, 0)).alias("key"),
        F.when(accepted, F.get(parts, 1)).alias("value"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        line.alias("line"))


def consumer_line(key: str = "key", value: str = "value", offset: str = "offset",
                  partition: str = "partition") -> Column:
    """The console line of a record; a null key or value is printed ``null``."""
    return F.format_string(CONSUMER_LINE,
                           F.coalesce(F.col(key), F.lit("null")),
                           F.coalesce(F.col(value), F.lit("null")),
                           F.col(offset).cast("string"), F.col(partition).cast("string"))


def labelled_line(label: str, key: Column, value: Column) -> Column:
    """``[label]: key, value`` as a record printer shows it; nulls printed ``null``."""
    return F.concat(F.lit(f"[{label}]: "), F.coalesce(key.cast("string"), F.lit("null")),
                    F.lit(", "), F.coalesce(value.cast("string"), F.lit("null")))
