"""Random order for a whole corpus, dealt to shards: a two-pass external shuffle.

The first pass scatters the documents over buckets by a seeded hash; a bucket fits
in a task's memory. The second pass puts each bucket into random order with a
Fisher-Yates shuffle. Buckets in sequence are then one random order of the corpus,
and the shards are equal runs of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import written


def document_bytes(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and 8 for its frame."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 8 << 20,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every row: ``doc`` (a struct of the input's columns), ``shard`` and ``slot``.

    Shards, counted from 0, differ by at most one row. Slots count from 0 in each shard,
    without gaps. The order depends on the rows, ``seed`` and ``bucket_bytes``, the aimed size
    of a bucket. Any column may be null, and equal rows stay separate documents.
    """
    total = docs.agg(F.sum(document_bytes(F.col(text_column)))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    # The text's length keeps rows apart that have no id.
    bucket = F.pmod(F.xxhash64(F.col(id_column), F.octet_length(text_column), F.lit(seed)),
                    F.lit(buckets)).cast("int")
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    starts = counts.select("bucket", (F.sum("rows").over(Window.orderBy("bucket"))
                                      - F.col("rows")).alias("start"),
                           F.sum("rows").over(Window.partitionBy()).alias("total"))
    # Each bucket is one partition, and its rows are sorted before the shuffle: a task that
    # runs again after a loss finds the same order.
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark"),
                   F.struct(*docs.columns).alias("doc"))
    return (docs.select(bucket.alias("bucket"), row.alias("row"))
            .repartitionById(buckets, "bucket")
            .groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
            .join(written(starts, "shard-buckets"), "bucket")
            .select("row.doc", (F.col("start") + F.col("at")).alias("at"), "total")
            .withColumn("shard", F.expr(f"cast(at * {shards} div total as int)"))
            .select("doc", "shard",
                    F.expr(f"at - (shard * total + {shards - 1}) div {shards}").alias("slot")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>`` below ``path``."""
    placed.select("doc", "slot", "shard").write.partitionBy("shard").parquet(path)
