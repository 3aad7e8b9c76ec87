"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``id`` and ``component``.

    ``links`` has two columns of ids. A component is named by its smallest id. The links are
    rewired until each node points straight at the smallest one: first every
    node's larger neighbours are tied to its smallest neighbour, then its
    smaller ones. The number of passes grows with the logarithm of the
    component's size. Nodes with very many links stay ordinary rows of a join,
    never a list.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    edges, before = written(edges, "links"), None
    while True:
        ways = edges.select("node", F.col("low").alias("near")).union(
            edges.select(F.col("low").alias("node"), F.col("node").alias("near")))
        lowest = ways.groupBy("node").agg(F.min("near").alias("low"))
        upward = (ways.join(lowest, "node").where("near > node")
                  .select(F.col("near").alias("node"), F.least("low", "node").alias("low"))
                  .distinct())
        upward = written(upward, "links")
        lowest = upward.groupBy("node").agg(F.min("low").alias("lowest"))
        edges = (upward.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("lowest").alias("low")),
                                           F.struct(F.col("low").alias("node"),
                                                    F.col("lowest").alias("low")))).alias("e"))
                 .select("e.*").where("node != low").distinct())
        edges = written(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("node").alias("id"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
