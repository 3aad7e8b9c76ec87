"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes ratios.

Every n-gram counts once per text, with the log ratio of its shares in toxic and in clean texts
as its value. A logistic regression on these values weighs the n-grams that tell the classes
apart best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.sampling import labelled_sample
from rillet.llm.text_arrays import LOWER, distinct, pieces

BITS = 20
SIZES = (3, 4, 5, 6)


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of all n-grams of UTF-8 bytes, one size at a time; none crosses two texts."""
    data = LOWER[data].astype(np.uint32)
    hashes = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        hashes = hashes[:max(len(data) - size + 1, 0)] * np.uint32(0x01000193) + (
            data[size - 1:] + np.uint32(1))
        if size in SIZES:
            inside = np.ones(len(hashes), bool)
            for k in range(1, size):
                cut = bounds[1:-1] - k
                inside[cut[(cut >= 0) & (cut < len(hashes))]] = False
            found = ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            yield np.flatnonzero(inside), found[inside]


def _held(column: pa.Array, wanted: np.ndarray | None) -> Iterator[np.ndarray]:
    """For every text, its distinct n-gram hashes, of those ``wanted`` if given."""
    for _, data, bounds in pieces(column):
        texts, grams = [], []
        for start, gram in _ngrams(data, bounds):
            if wanted is not None:
                chosen = wanted[gram]
                start, gram = start[chosen], gram[chosen]
            texts.append(np.searchsorted(bounds, start, "right") - 1)
            grams.append(gram)
        pairs = distinct((np.concatenate(texts).astype(np.int64) << BITS) + np.concatenate(grams))
        cuts = np.searchsorted(pairs, np.arange(len(bounds), dtype=np.int64) << BITS)
        for a, b in zip(cuts, cuts[1:]):
            yield pairs[a:b] & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """A weight per hashed n-gram, most of them 0, and the score of a text without any."""

    weights: np.ndarray
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: Column, limit: int = 20_000,
                 features: int = 2_000, steps: int = 200, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents (``label`` 1 is toxic, 0 clean, null unlabelled).

    ``features`` is the number of hashed n-grams that get a weight: those whose shares
    in the two classes differ most, measured in standard errors. With one class only,
    every text gets the same score.
    """
    sample = labelled_sample(docs, labels, label, limit)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    bias = float(np.log((toxic + 1) / (clean + 1)))
    if not clean or not toxic:
        return ToxicityModel(np.zeros(1 << BITS), bias)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text_label, grams in zip(batch.column(1).to_numpy(), _held(batch.column(0), None)):
                times[text_label, grams] += 1
        seen = np.flatnonzero(times.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, times[:, seen])],
                                         ["gram", "clean", "toxic"])

    tasks = max(1, sample.sparkSession.sparkContext.defaultParallelism)
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    apart = (F.abs(F.col("toxic") / toxic - F.col("clean") / clean)
             / F.sqrt(share * (1 - share) + 1e-9))
    chosen = (sample.select("text", "label").repartition(tasks)
              .mapInArrow(count, "gram long, clean long, toxic long")
              .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .orderBy(apart.desc(), "gram").limit(features).toPandas().sort_values("gram"))
    ratio = np.log((chosen.toxic + 1) / (toxic + 2)) - np.log((chosen.clean + 1) / (clean + 2))
    wanted = np.zeros(1 << BITS, bool)
    wanted[chosen.gram] = True

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.astype(np.int32) for g in _held(batch.column(0), wanted)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(grams, pa.list_(pa.int32()))],
                                             ["label", "grams"])

    table = sample.select("text", "label").mapInArrow(find, "label int, grams array<int>").toArrow()
    grams = table.column("grams").combine_chunks()
    text = np.repeat(np.arange(len(table)), np.diff(grams.offsets.to_numpy()))
    gram = np.searchsorted(chosen.gram.to_numpy(), grams.flatten().to_numpy())
    ratio = ratio.to_numpy()
    weights, bias = _logistic(text, gram, ratio[gram], table.column("label").to_numpy(), len(ratio),
                              bias, steps, penalty)
    spread = np.zeros(1 << BITS)
    spread[chosen.gram] = weights * ratio
    return ToxicityModel(spread, bias)


def _logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, columns: int,
              bias: float, steps: int, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, by scaled gradient steps."""
    free = np.append(np.zeros(columns), bias)
    speed, size = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * free[column], len(label)) + free[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - label
        slope = np.append(np.bincount(column, value * miss[row], columns), miss.sum()) / len(label)
        slope[:-1] += penalty * free[:-1]
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        free -= 0.01 * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return free[:-1], float(free[-1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every row's whole text.

    A null or empty text has no n-grams and gets the score of an unknown text.
    """
    # The model's size is fixed by the number of hash bits.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        wanted = held.weights != 0
        for batch in batches:
            sums = np.array([held.weights[g].sum() for g in _held(batch.column(1), wanted)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums + held.bias, -50, 50))))],
                ["doc_id", "score"])

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(score, "doc_id long, score double"))
