"""Hash tree over a corpus, with a proof for every row.

Rows are the leaves of one tree per group, and the roots of these trees are the leaves of a tree over all groups.
A node's label is its tree, level and place. Nodes are handled in the order of their labels: digests travel
up from children to parents, then proofs travel down from the root to the leaves. The queue that delivers them is
Spark's sorted shuffle, and each delivery carries a block of neighbouring nodes, several levels high.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import written

BRANCHES = 3

STEPS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof_text(proof: Column) -> Column:
    """All digests of a proof in one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), "")


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s.before, digest, s.after), 256))


def merkle_proofs(docs: DataFrame, digest: Column, group: str = "source", order: str = "doc_id",
                  levels: int = 8) -> DataFrame:
    """Every row as ``doc`` (a struct of the input's columns) with its place in the hash tree.

    ``digest`` is the row's own digest, as text. In each ``group``, leaves ascend by ``order``; up to ``BRANCHES``
    neighbours have a parent, whose digest is that of their joined digests. Returns ``leaf``, ``subroot`` (the group's
    root), ``root`` and ``proof``: on each level, the digests ``before`` and ``after`` the leaf's branch. ``levels`` of a tree
    are handled at once, in blocks of ``BRANCHES ** levels`` nodes.

    A null group is a group of its own and comes first. Rows without an ``order`` come first in their group, and rows
    that share one follow in the order of their digests. A group with one row has its leaf as root. An empty
    table has no rows and no root.
    """
    leaves = docs.select(F.struct(*docs.columns).alias("doc"), F.col(group).cast("string").alias("tree"),
                         F.col(order).alias("rank"), digest.alias("digest"))
    leaves = _placed(leaves, ["rank", "digest"]).drop("rank")
    rounds = _roots(leaves, levels)
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = _roots(_placed(groups, ["group"]), levels)
    above = tops[-1].select("tree", F.col("at").alias("block"), F.array().cast(STEPS).alias("proof"),
                            F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _delivered(tops, above, levels).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), "proof",
        F.col("digest").alias("subroot"), "root")
    return _delivered(rounds, above, levels).select("doc", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` among the ``n`` nodes of its tree.

    Nodes are sorted by ranges, so a tree of any size is spread over many tasks; only the number of nodes
    per tree and range is summed up in one place.
    """
    keys = ["tree", *order]
    held = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("line", F.monotonically_increasing_id()), "tree-leaves")
    held = held.withColumn("part", F.shiftright("line", 33))
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (held.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("size"))
            .select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"),
                    (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("size").over(by_tree).alias("n")))
    return (held.join(runs, (F.col("part") == F.col("run_part")) & F.col("tree").eqNullSafe(F.col("run_tree")))
            .withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "run_tree", "run_part", "shift"))


def _digests(digests: list[str], n: int, levels: int) -> list[list[str]]:
    """Digests of a block, level by level, up to the block's own one."""
    found = [digests]
    while len(found) <= levels and (n > BRANCHES ** levels or len(found[-1]) > 1):
        below = found[-1]
        found.append([sha256("".join(below[i:i + BRANCHES]).encode()).hexdigest()
                      for i in range(0, len(below), BRANCHES)])
    return found


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BRANCHES ** levels).cast("long"))


def _roots(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, then the nodes above each of their blocks, and so on up to the root of every tree."""
    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        n = table.column("n")[0].as_py()
        top = _digests(table.column("digest").to_pylist(), n, levels)[-1]
        return pa.table({"tree": table.column("tree").slice(0, 1), "at": table.column("block").slice(0, 1),
                         "n": pa.array([-(-n // BRANCHES ** levels)], pa.int64()), "digest": pa.array(top, pa.string())})

    rounds = [nodes]
    while True:
        blocks = _in_blocks(rounds[-1].select("tree", "at", "n", "digest"), levels)
        rounds.append(written(blocks.groupBy("tree", "block").applyInArrow(
            up, "tree string, at long, n long, digest string"), "tree-blocks"))
        if rounds[-1].where("n > 1").isEmpty():
            return rounds


def _delivered(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes of ``rounds`` with their proofs; ``above`` has those of the roots."""
    def down(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        found = _digests(nodes.column("digest").to_pylist(), nodes.column("n")[0].as_py(), levels)
        rest = [(s["before"], s["after"]) for s in parent.column("proof")[0].as_py()]
        before, after = [], []
        for i in range(len(nodes)):
            for level in found[:-1]:
                first = i - i % BRANCHES
                before.append("".join(level[first:i]))
                after.append("".join(level[i + 1:first + BRANCHES]))
                i //= BRANCHES
            before += [b for b, _ in rest]
            after += [a for _, a in rest]
        size = len(found) - 1 + len(rest)
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                           ["before", "after"])
        ends = pa.array(range(0, size * len(nodes) + 1, size) if size else [0] * (len(nodes) + 1), pa.int32())
        nodes = nodes.drop_columns(["block"]).append_column("proof", pa.ListArray.from_arrays(ends, steps))
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([parent.column(name)[0].as_py()] * len(nodes), pa.string()))
        return nodes

    for k, nodes in enumerate(reversed(rounds[:-1])):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
        if k:
            above = above.select("tree", F.col("at").alias("block"), "proof", "subroot", "root")
        above = (_in_blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
                 .applyInArrow(down, f"{schema}, proof {STEPS}, subroot string, root string"))
    return above
