"""Near-copy detection: documents whose word shingles overlap by a given Jaccard similarity.

The join is exact. It runs in three steps:

1. **Partition similar documents.** Two sets of at most ``n`` shingles that are
   similar enough differ in at most ``e`` of them. Cut into ``e + 1`` parts by
   shingle hash, they agree in one whole part. Sets that leave too many parts empty
   for this are compared by single shingles: in one order of all shingles, the first
   few of both sets have one in common. Documents that share a part or such a
   shingle go to one family; no link can leave a family. Documents with equal sets
   are one class and enter once.
2. **Token-group matrix.** Families are split into groups of bounded size. A
   group's matrix lists its token union and the members that hold each token.
3. **Bound and open.** A document's overlap with a group's token union bounds its
   overlap with every member. Only groups that reach the needed overlap are
   opened, and there the exact similarity decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import components
from rillet.llm.key_filter import key_filter, shared_keys
from rillet.llm.memory import frugal, frugal_group
from rillet.llm.storage import written
from rillet.llm.text_arrays import distinct, gathered, mix, shingle_sets

# A shingle is common when more than one document in so many holds it.
COMMON_SHARE = 1000
# Most members of a group of the token-group matrix.
GROUP_SIZE = 256
# Hash seeds tried with common shingles left out, before all shingles are used.
RARE_SEEDS = 4
# Hash seeds tried in all, before single shingles are used.
SEEDS = 12


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of near copies of every document.

    Two documents link when ``100 * common >= percent * all`` distinct shingles of
    ``words`` words (letters A to Z folded). Returns ``doc_id``, ``n_shingles`` (size
    of its set), ``component_id`` (smallest id reachable over links, its own if
    none) and ``n_links`` (linked classes of equal sets other than its own), one
    row per input row.

    A shorter text is one shingle; a null, empty or blank text has none and links
    with nothing. Rows without an id link with nothing and get a null component.
    Rows that share an id are told apart by their texts.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    common = _common_shingles(docs, words)

    # Most parts belong to one document only; they are left out before parts are written and compared.
    part_keys = _part_keys(words, percent, common)
    repeated = shared_keys(docs.where("doc_id is not null"), "text", lambda texts: (k for *_, k in part_keys(texts)))
    seen = docs.sparkSession.sparkContext.broadcast(key_filter(repeated))
    rows = written(docs.mapInArrow(frugal(_shared_parts(part_keys, seen)),
                                   "doc_id long, n_shingles long, mark_a long, mark_b long, "
                                   "keys array<long>"), "shingle-parts")
    equal = ["n_shingles", "mark_a", "mark_b"]
    classes = written(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*equal)
                      .agg(F.min("doc_id").alias("id")), "shingle-classes")
    parts = (rows.withColumn("id", F.col("doc_id"))
             .join(classes, ["id", *equal]).select("id", F.explode("keys").alias("key")))
    shared = (parts.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
              .where("leader != last").select("key", "leader"))
    families = components(parts.join(shared, "key").where("id != leader").select("id", "leader"))

    links = written(_links(docs, classes, families, words, percent), "near-copy-links")
    named = components(links.select("id", "low"))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = classes.join(named, "id", "left").join(counts, "id", "left")
    # One id may stand for several classes when rows repeat it with other texts.
    return (rows.drop("keys").join(classes, equal, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(),
                           F.coalesce("component", "id", "doc_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that at least one document in ``COMMON_SHARE`` holds, sorted.

    Their number is at most ``COMMON_SHARE`` times a document's mean number of
    shingles, so it doesn't grow with the corpus. They only steer which parts are
    compared; links don't depend on them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A shingle takes two bytes or more, but for the last one of a text.
            most = batch.column(0).nbytes // 2 + len(batch)
            for tokens in gathered((s for _, s in shingle_sets(batch.column(0), words)), most):
                tokens.sort()
                others = max(2, len(batch) // COMMON_SHARE) - 1
                found = distinct(tokens[others:][tokens[others:] == tokens[:-others]])
                times = np.searchsorted(tokens, found, "right") - np.searchsorted(tokens, found)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["key", "times"])

    least = docs.count() / COMMON_SHARE
    found = (docs.select("text").mapInArrow(frugal(count), "key long, times long").groupBy("key")
             .agg(F.sum("times").alias("times")).where(F.col("times") > max(least, 8)).select("key"))
    return np.sort(found.toPandas()["key"].to_numpy(np.int64).view(np.uint64))


def _part_counts(largest: float, smallest: float, percent: int) -> tuple[int, int]:
    """Number of parts for sets of ``smallest`` to ``largest`` shingles, and how many may be empty.

    The number is 0 if so many parts would be empty that parts are of no use.
    """
    differ = int((100 - percent) / (100 + percent) * 2 * largest + 1e-6)
    if not differ:
        return 1, 0
    spare = 1 + differ // 16
    while True:
        n_parts = differ + 1 + spare
        if n_parts > smallest:
            return 0, 0
        # Expected empty parts of the smallest set, with a margin for chance.
        needed = math.ceil(n_parts * math.exp(-smallest / n_parts) * 17 / 16)
        if spare >= needed:
            return n_parts, spare
        spare = needed


def _part_keys(words: int, percent: int, common: np.ndarray):
    """Function that yields every text's set size, two set hashes and part keys."""
    step = -math.log(percent / 100) * 1.000001 if percent < 100 else 1.0

    def keys(tokens: np.ndarray) -> np.ndarray:
        if percent == 100:
            return mix(tokens[:1])
        is_common = np.zeros(len(tokens), bool)
        if len(common):
            at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
            is_common = common[at] == tokens
        rare, found, single = tokens[~is_common], [], False
        band = int(math.log(len(tokens)) / step)
        # Similar sets lie in one size band or in neighbouring ones.
        for b in (band, band + 1):
            n_parts, spare = _part_counts(math.exp((b + 1) * step), math.exp((b - 1) * step), percent)
            for seed in range(SEEDS if n_parts else 0):
                # At least 1 + spare parts are equal. If so many parts are empty, the equal
                # ones may be the empty ones; both documents then go on with another seed.
                held = rare if seed < RARE_SEEDS else tokens
                salt = np.uint64((b << 16) + seed + 1)
                hashes = mix(held ^ mix(np.array([salt]))[0])
                part = (hashes % np.uint64(n_parts)).astype(np.int64)
                sums = np.zeros(n_parts, np.uint64)
                np.add.at(sums, part, mix(hashes))
                full = np.flatnonzero(np.bincount(part, minlength=n_parts))
                found.append(mix(sums[full] + mix(full.astype(np.uint64) * np.uint64(1 << 20) + salt)))
                if n_parts - len(full) <= spare:
                    break
            else:
                single = True
        if single:
            # Similar sets have at least ``least`` shingles in common, so the first of these
            # comes before the last ``least - 1`` shingles of either set.
            least = -(-percent * len(tokens) // 100)
            found.append(mix(np.concatenate([rare, tokens[is_common]])[:len(tokens) - max(least, 1) + 1]))
        return np.concatenate(found)

    def run(texts: pa.Array) -> Iterator[tuple[int, np.uint64, np.uint64, np.ndarray]]:
        for _, tokens in shingle_sets(texts, words):
            yield (len(tokens), mix(tokens).sum(dtype=np.uint64), mix(tokens + np.uint64(1)).sum(dtype=np.uint64),
                   keys(tokens) if len(tokens) else tokens)
    return run


def _shared_parts(part_keys: Callable, seen: Broadcast):
    """Function for mapInArrow: every document's set size, set hash, and part keys that pass the broadcast filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, found = [], [], [], []
            for size, mark_a, mark_b, keys in part_keys(batch.column(1)):
                sizes.append(size)
                a.append(mark_a)
                b.append(mark_b)
                found.append(keys[seen.value.passes(keys)])
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "keys"])
    return run


def _links(docs: DataFrame, classes: DataFrame, families: DataFrame, words: int,
           percent: int) -> DataFrame:
    """Links inside families: for each linked class the lowest id of its group that it
    reaches, and the number of its links there.

    A family over ``GROUP_SIZE`` is dealt to groups, and each pair of groups is
    compared once, by one task.
    """
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    groups = F.ceil(F.col("members") / GROUP_SIZE).cast("int")
    members = families.join(sizes, "component").select(
        "id", "component", groups.alias("groups"),
        F.pmod(F.xxhash64("id"), groups).cast("int").alias("own"))
    # Only texts of family members are sent; the filter knows their ids.
    seen = docs.sparkSession.sparkContext.broadcast(
        key_filter(members.select(F.xxhash64("id").alias("key"))))

    def of_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(seen.value.passes(batch.column("key").to_numpy())))

    keyed = docs.where("doc_id is not null").withColumn("key", F.xxhash64("doc_id"))
    held = (keyed.mapInArrow(frugal(of_members), keyed.schema).join(members, F.col("doc_id") == members.id)
            .join(classes.select("id", "n_shingles"), "id"))
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    held = (held.select("id", "n_shingles", "text", "component", "own", other.alias("other"))
            .select("id", "n_shingles", "text",
                    (F.col("own") <= F.col("other")).alias("first"),
                    F.struct("component", F.least("own", "other").alias("i"),
                             F.greatest("own", "other").alias("j")).alias("pair")))
    bins = max(docs.sparkSession.sparkContext.defaultParallelism,
               math.ceil(families.count() / (2 * GROUP_SIZE)))
    held = held.select(F.pmod(F.xxhash64("pair"), F.lit(bins)).alias("bin"),
                       F.xxhash64("pair").alias("pair"),
                       (F.col("pair.i") == F.col("pair.j")).alias("inner"), "first",
                       "id", "n_shingles", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for _, s in shingle_sets(table.column("text").combine_chunks(), words)]
        frame = table.select(["pair", "inner", "first", "id", "n_shingles"]).to_pandas()
        found = []
        for at in frame.groupby("pair").indices.values():
            # A repeated id may bring a text of another class; its set size tells.
            at = np.array([i for i in at if len(sets[i]) == frame.n_shingles.iat[i]], np.int64)
            side = frame["first"].to_numpy()[at]
            inner = len(at) and frame.inner.iat[at[0]]
            found += _linked(frame.id.to_numpy()[at], [sets[i] for i in at],
                             None if inner else side, percent)
        return pa.Table.from_pandas(pd.DataFrame(found, columns=["id", "low", "n_links"])
                                    .astype("int64"), preserve_index=False)

    return held.groupBy("bin").applyInArrow(frugal_group(compare), "id long, low long, n_links long")


def _linked(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray | None,
            percent: int) -> list[tuple[int, int, int]]:
    """Per linked member: its id, the lowest id that it reaches here, its number of links.

    ``side`` tells the two groups apart; without it, all members form one group.
    """
    asks = np.arange(len(ids)) if side is None else np.flatnonzero(side)
    group = np.arange(len(ids)) if side is None else np.flatnonzero(~side)
    if not len(asks) or not len(group):
        return []
    sizes = np.array([len(s) for s in sets])
    # The group's matrix: its token union and, token by token, the members holding it.
    tokens = np.concatenate([sets[i] for i in group])
    holder = np.repeat(group, sizes[group])
    order = np.argsort(tokens, kind="stable")
    tokens, holder = tokens[order], holder[order]
    union = distinct(tokens)
    first = np.searchsorted(tokens, union)
    last = np.append(first[1:], len(tokens))
    low, links = ids.copy(), np.zeros(len(ids), np.int64)
    for q in asks:
        at = np.minimum(np.searchsorted(union, sets[q]), len(union) - 1)
        at = at[union[at] == sets[q]]
        if 100 * len(at) < percent * sizes[q]:
            continue
        spans = last[at] - first[at]
        opened = np.repeat(first[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        both = np.bincount(holder[opened], minlength=len(ids))
        near = np.flatnonzero(100 * both >= percent * (sizes[q] + sizes - both))
        near = near[(near != q) & (both[near] > 0) & (ids[near] != ids[q])]
        if len(near):
            joined = np.isin(low, low[np.append(near, q)])
            low[joined] = low[joined].min()
            links[q] += len(near)
            if side is not None:
                links[near] += 1
    return [(int(ids[i]), int(low[i]), int(links[i])) for i in np.flatnonzero(links)]
