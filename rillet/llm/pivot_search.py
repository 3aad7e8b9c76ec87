"""Exact top-k search by inner product with pivot elimination.

All vectors are lifted to one length by an extra component, so that a larger inner product means
a smaller distance. Distances of every vector to a set of pivots are computed once; by the
triangle inequality, the largest difference of two vectors' pivot distances bounds their
own distance from below. A query evaluates its candidates in the order of that bound and stops
as soon as the next bound can't beat its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import written

PIVOTS = 32
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
# Candidates evaluated between two looks at the bound.
STEP = 512


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    Components are integers; sums must stay below 2**53. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Rows without an id or a vector, or with a null
    component, take no part. Shorter vectors count as filled up with zeros. Rows with the query's own id are
    not its candidates; other repeated rows count one by one.
    """
    held = written(vectors.select(F.col(id_column).cast("long").alias("id"),
                                  F.col(vector_column).cast("array<double>").alias("vector"),
                                  is_query.alias("asks"))
                   .where("id is not null and vector is not null and not exists(vector, x -> x is null)"),
                   "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    most = held.agg(F.max(square), F.max(F.size("vector")), F.count("*"), F.count_if("asks")).first()
    longest, width, n_rows, n_queries = (x or 0 for x in most)
    # A fixed number of vectors, spread by hash.
    pivots = _matrix([r["vector"] for r in held.orderBy(F.xxhash64("id"), "vector").limit(PIVOTS).collect()],
                     width)
    pivots = _lifted(pivots, longest)

    def blocks(rows: int, size: int) -> int:
        return max(1, math.ceil(rows / size))

    asked, offered = blocks(n_queries, QUERY_BLOCK), blocks(n_rows, CANDIDATE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = held.where("asks").select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(asked)).cast("int").alias("q"),
                                        every(offered).alias("c"))
    candidates = held.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(offered)).cast("int").alias("c"),
                             every(asked).alias("q"))

    def search(asking: pa.Table, offering: pa.Table) -> pa.Table:
        found = _search(asking, offering, pivots, longest, width, k)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    best = (queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that brings all to the length of the longest."""
    rest = np.maximum(longest - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack((vectors, np.sqrt(rest)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _search(asking: pa.Table, offering: pa.Table, pivots: np.ndarray, longest: float, width: int,
            k: int) -> tuple[list, list, list]:
    """Query ids, ids and scores of each query's best candidates in one block."""
    own, ids = asking.column("id").to_numpy(), offering.column("id").to_numpy()
    queries, vectors = (_matrix(t.column("vector").to_pylist(), width) for t in (asking, offering))
    # Rows in the order of their ids make ties go to the smaller id.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    flat = np.column_stack((queries, np.zeros(len(queries))))
    from_queries, from_vectors = _distances(flat, pivots), _distances(_lifted(vectors, longest), pivots).T.copy()
    found: tuple[list, list, list] = ([], [], [])
    for query, query_id, to_pivots in zip(queries, own, from_queries):
        apart = np.zeros(len(ids))
        for mine, theirs in zip(to_pivots, from_vectors):
            np.maximum(apart, np.abs(theirs - mine), out=apart)
        # Highest score that the distance allows, with room for rounding.
        square = query @ query
        bound = (square + longest - apart ** 2) / 2 + 1 + 1e-9 * (square + longest)
        bound[ids == query_id] = -np.inf
        nearest = np.argsort(-bound, kind="stable")
        nearest = nearest[:len(ids) - int((ids == query_id).sum())]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        for first in range(0, len(nearest), STEP):
            if len(best) >= k and bound[nearest[first]] < scores[k - 1]:
                break
            more = nearest[first:first + STEP]
            best, scores = np.append(best, more), np.append(scores, vectors[more] @ query)
            kept = np.lexsort((best, -scores))[:k]
            best, scores = best[kept], scores[kept]
        found[0].extend([query_id] * len(best))
        found[1].extend(ids[best].tolist())
        found[2].extend(scores.astype(np.int64).tolist())
    return found
