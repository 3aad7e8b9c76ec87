"""Text quality as ordered grades: cumulative-link regression on hashed text.

One weight vector scores a text, and ordered thresholds cut the score into grades:
``P(grade >= k) = sigmoid(score - threshold[k])``. The features are relative
frequencies of hashed words, of word shapes (``Aa,`` for ``Hello,``) and of words that repeat
the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.memory import frugal, give_back
from rillet.llm.sampling import labelled_sample
from rillet.llm.text_arrays import Words, span_hashes, words

BITS = 18
# Letters and digits count as classes of their own in a word's shape, other signs as themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")
_REPEATED = 0


def _features(piece: Words) -> np.ndarray:
    """Three hashed features per word: the word, its shape, and whether it repeats.

    Every run of one class counts once in a shape.
    """
    shape = _SHAPE[piece.data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[piece.starts] = True
    at = np.concatenate(([0], np.cumsum(keep)))
    shapes = span_hashes(shape[keep], at[piece.starts], at[piece.ends])
    repeats = np.zeros(len(piece.hashes), bool)
    repeats[1:] = piece.hashes[1:] == piece.hashes[:-1]
    top = np.uint64(64 - BITS)
    features = np.stack([piece.hashes >> top, (shapes * np.uint64(3)) >> top,
                         np.where(repeats, np.uint64(_REPEATED), np.uint64(_REPEATED + 1))], axis=1)
    return features.astype(np.int32)


@dataclass
class GradeModel:
    """Weights shared by all grades, and the rising thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for every score and each ``k`` from 1."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _collect_features(sample: DataFrame) -> tuple[np.ndarray, ...]:
    """Text number, feature and relative frequency of all sampled texts, and their grades."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words(batch.column(0), lower=False):
                features, found, shares = _features(piece), [], []
                for a, b in zip(piece.first, piece.first[1:]):
                    feature, times = np.unique(features[a:b], return_counts=True)
                    found.append(feature)
                    shares.append((times / max(b - a, 1)).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(piece.row, len(piece)),
                     pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                    ["label", "feature", "share"])

    table = sample.select("text", "label").mapInArrow(
        frugal(count), "label int, feature array<int>, share array<float>").toArrow().combine_chunks()
    features = table.column("feature").combine_chunks()
    text = np.repeat(np.arange(len(table)), np.diff(features.offsets.to_numpy()))
    return (text, features.flatten().to_numpy(),
            table.column("share").combine_chunks().flatten().to_numpy(), table.column("label").to_numpy())


def fit_grades(docs: DataFrame, labels: DataFrame, grade: Column, limit: int = 10_000,
               steps: int = 150, penalty: float = 1e-5) -> GradeModel:
    """Fit the model on at most ``limit`` rated documents (``grade`` from 0, null: unrated).

    Without ratings, the weights are 0 and every text gets the same grade.
    """
    text, feature, share, grades = _collect_features(labelled_sample(docs, labels, grade, limit))
    weights = np.zeros(1 << BITS)
    if not len(grades) or grades.max() < 1:
        return GradeModel(weights, np.zeros(1))
    used, feature = np.unique(feature, return_inverse=True)
    # Start from the grades' frequencies; gaps between thresholds stay positive as exponentials.
    above = np.clip([np.mean(grades >= k) for k in range(1, grades.max() + 1)], 1e-3, 1 - 1e-3)
    base = np.log((1 - above) / above)
    free = np.concatenate((np.zeros(len(used)), base[:1],
                           np.log(np.maximum(np.diff(base), 1e-2))))
    n = len(used)
    speed, size = np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        gaps = np.exp(free[n + 1:])
        edges = free[n] + np.concatenate(([0], np.cumsum(gaps)))
        score = np.bincount(text, share * free[feature], len(grades))
        tail = 1 / (1 + np.exp(np.clip(edges - score[:, None], -50, 50)))
        tail = np.hstack((np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))))
        low, high = tail[rows, grades], tail[rows, grades + 1]
        # Slopes of log(low - high), the likelihood of each text's own grade.
        pull = 1 - low - high
        inside = np.maximum(low - high, 1e-9)
        by_edge = np.zeros(len(edges) + 2)
        np.add.at(by_edge, grades, -low * (1 - low) / inside)
        np.add.at(by_edge, grades + 1, high * (1 - high) / inside)
        by_edge = by_edge[1:-1]
        later = np.cumsum(by_edge[::-1])[::-1]
        slope = -np.concatenate((np.bincount(feature, share * pull[text], n),
                                 later[:1], later[1:] * gaps)) / len(grades)
        slope[:n] += penalty * free[:n]
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        free -= 0.3 * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    weights[used] = free[:n]
    return GradeModel(weights, free[n] + np.concatenate(([0], np.cumsum(np.exp(free[n + 1:])))))


def graded(docs: DataFrame, model: GradeModel, text_column: str = "text") -> DataFrame:
    """Every row as ``doc`` (a struct of the input's columns) with its grade.

    ``expected_grade`` is the mean of the grade's distribution, and ``tails`` lists the
    probability of each grade from 1 or a better one. A null, empty or blank text has score 0.
    """
    # The model's size is fixed by the number of hash bits.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(texts: pa.Array) -> pa.Array:
        held, scores = shared.value, [np.zeros(0)]
        for piece in words(texts, lower=False):
            sums = np.concatenate(([0.0], np.cumsum(held.weights[_features(piece)].sum(axis=1))))
            counts = np.diff(piece.first)
            scores.append(np.diff(sums[piece.first]) / np.maximum(counts, 1))
        tails = held.tails(np.concatenate(scores))
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))], ["expected_grade", "tails"])

    def frugal_grade(texts: pa.Array) -> pa.Array:
        found = grade(texts)
        give_back()
        return found

    # Only texts go to the Python workers; the other columns wait where they are.
    rated = F.arrow_udf(frugal_grade, "expected_grade double, tails array<double>")
    return docs.select(F.struct(*docs.columns).alias("doc"),
                       rated(F.col(text_column).cast("string")).alias("grade")).select("doc", "grade.*")
