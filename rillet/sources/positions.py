"""Where the partitions of file logs begin and end, so that jobs can start behind the records already there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_positions(log: DataFrame) -> DataFrame:
    """First offset, end offset and gaps of every topic partition of a log.

    ``endOffset`` is one past the largest offset. ``missing`` counts offsets in between that no record has, and
    ``copies`` the rows beyond the first of each record.
    """
    records = log.groupBy("topic", "partition", "offset").agg(F.count("*").alias("rows"),
                                                              F.max("timestamp").alias("timestamp"))
    ends = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("beginOffset"), (F.max("offset") + 1).alias("endOffset"),
        F.count("*").alias("records"), (F.sum("rows") - F.count("*")).alias("copies"),
        F.max("timestamp").alias("lastTimestamp"))
    return ends.select("topic", "partition", "beginOffset", "endOffset", "records",
                       (F.col("endOffset") - F.col("beginOffset") - F.col("records")).alias("missing"), "copies",
                       "lastTimestamp")


def records_after(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records of ``log``, in batch or as a stream, from the end offsets in ``positions`` on.

    Partitions without a position are new and read from their beginning.
    """
    ends = positions.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "endOffset")
    # One row per topic partition.
    known = log.join(F.broadcast(ends), (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")),
                     "left")
    return known.where("endOffset is null or offset >= endOffset").select(*log.columns)
