"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times. The
expectations are summed up along the source's documents, shifted by one random
offset per source, and a document is emitted once for each whole number its
stretch of the sum crosses. So a source's documents are taken evenly, and copies
of one document differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import written

# Rows of a source that are put in order together.
CHUNK_ROWS = 2048

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most_copies: int) -> DataFrame:
    """Add ``target`` to a table of ``key`` (a struct of ``source``) and ``source_size``.

    Sources in code point order, null last, take the weights in turn. The targets
    share the sum of all sizes by weight; none exceeds ``most_copies`` times its
    source, and what is cut off is shared by the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("key.source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size").cast("double") * most_copies
    # Sources are filled up in the order in which they reach their limits. The first
    # that stays below its limit settles the share per weight for all that follow.
    filled = Window.orderBy("reach", "key")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    below = F.when(F.col("share") < F.col("reach"), F.struct("reach", "key", "share"))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("reach", F.col("limit") / F.col("weight"))
            .withColumn("share", left / F.sum("weight").over(onward))
            .withColumn("share", F.min(below).over(everything)["share"])
            .withColumn("target", F.coalesce(F.least(F.col("limit"), F.col("share") * F.col("weight")),
                                             F.col("limit")))
            .drop("weight", "limit", "reach", "share"))


def plan_mix(docs: DataFrame, size: Column, weights: list[int], most_copies: int = 3,
             seed: int = 0, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: one row per input row.

    Returns ``doc`` (a struct of the input's columns), its ``size``, its source's
    ``source_size`` and ``target``, and ``copies``. A null size counts as 0. Documents
    without a source form a source of their own, and a source of size 0 is not
    taken. Only ``seed``, ids, sources and sizes decide, so reruns agree; rows equal in
    all of them are alike, and any of them may get the extra copy.
    """
    held = docs.select(F.struct(*docs.columns).alias("doc"),
                       F.struct(F.col(source_column).cast("string").alias("source")).alias("key"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.col(id_column), F.lit(seed)).alias("draw"))
    # Chunks of bounded size spread a large source over many tasks.
    sources = held.groupBy("key").agg(F.sum("size").alias("source_size"),
                                      F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    held = (held.join(written(source_targets(sources, weights, most_copies), "mix-targets"), "key")
            .withColumn("chunk", F.pmod("draw", "chunks")))
    starts = (held.groupBy("key", "chunk").agg(F.count("*").alias("rows"))
              .select("key", "chunk", (F.sum("rows").over(Window.partitionBy("key").orderBy("chunk"))
                                       - F.col("rows")).alias("start")))
    # Rising sizes in one chunk and falling ones in the next keep the sum of taken sizes
    # close to its target all along.
    snake = F.when(F.col("chunk") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    place = F.row_number().over(Window.partitionBy("key", "chunk").orderBy(snake, "draw"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    upto = F.col("start") + F.col("place")
    copies = F.floor(upto * rate + offset) - F.floor((upto - 1) * rate + offset)
    return (held.withColumn("place", place).join(written(starts, "mix-chunks"), ["key", "chunk"])
            .select("doc", "size", "source_size", "target", copies.cast("int").alias("copies")))


def mixed(planned: DataFrame) -> DataFrame:
    """The mix itself: the input's rows, each as often as ``plan_mix`` takes it."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return planned.where("copies > 0").select("doc", times).select("doc.*")
