"""Benchmark items that leaked into documents, copied or paraphrased.

Latent semantic retrieval: benchmark passages become TF-IDF vectors, weighted by word counts
of the whole corpus. A distributed randomised SVD finds the space that they span.
Where a document holds some of an item's rarest words close together, the passages there are
projected into it. A passage is a candidate if it holds as much of the item's weight as the
lightest words that could make a copy; words around the copy don't count against it. A
candidate counts if enough of the item's words stand close together in the item's order, the rare
ones among them, and, where an item has a known answer and the copy is loose, the answer stands there too. Both
steps before that only leave out passages that can't hold enough of the item's words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.memory import frugal
from rillet.llm.text_arrays import Words, words

# Words of a document passage; each starts half a passage after the one before.
PASSAGE = 32
# Rare words of an item that must stand close together before its passages are projected.
RARE_WORDS = 3
# Benchmark items handled in one pass over the documents. The SVD keeps as many dimensions, so
# products with these items lose nothing.
ITEMS = 512
# Rows of a matrix that are added up and sent together.
SLICE_ROWS = 1 << 9
# A copy of n words spans at most STRETCH * n + 2 words of the document.
STRETCH = 1.5
# Part of an item's weight that the words of a copy hold at least; common words weigh little.
LEAST_WEIGHT = 1 / 3
# From this share of an item's words on, a copy counts as literal and needs no answer.
LITERAL = 0.9


@dataclass
class Items:
    """Benchmark items of one pass in latent space."""

    ids: list
    texts: list[np.ndarray]     # word hashes
    answers: list[np.ndarray]   # word hashes, empty if unknown
    vocabulary: np.ndarray      # sorted word hashes
    weights: np.ndarray         # inverse document frequency of each word
    basis: np.ndarray           # latent vector of each word
    latent: np.ndarray          # unit vector of each item
    least: np.ndarray           # product with each item that any copy of it reaches
    n_rare: np.ndarray          # how many of each item's rare words any copy of it holds
    rare_first: np.ndarray      # items that a word is rare in: rare_items[rare_first[w]:rare_first[w + 1]]
    rare_items: np.ndarray


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    return [p.hashes[a:b] for p in words(pa.array(texts, pa.string()))
            for a, b in zip(p.first, p.first[1:])]


def _positions(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of the vocabulary stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for piece in words(batch.column(0)):
                at = _positions(vocabulary, piece.hashes)
                held = np.flatnonzero(at >= 0)
                text = np.searchsorted(piece.first, held, "right") - 1
                pairs = np.unique(text * len(vocabulary) + at[held])
                times += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        seen = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times[seen])], ["word", "times"])

    counts = np.zeros(len(vocabulary), np.int64)
    found = (docs.select("text").mapInArrow(frugal(count), "word long, times long")
             .groupBy("word").agg(F.sum("times").alias("times")).toPandas())
    counts[found.word] = found.times
    return counts


def _summed(rows: DataFrame, matrix: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``matrix`` makes of each task's rows, added up in slices."""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = matrix(batches)
        for first in range(0, len(total), SLICE_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([total[first:first + SLICE_ROWS].tobytes()])],
                                             ["first", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t.as_buffer()) for t in table.column("total"))
        return pa.table({"first": table.column("first")[:1], "total": pa.array([total.tobytes()])})

    schema = "first long, total binary"
    found = rows.mapInArrow(frugal(slices), schema).groupBy("first").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r["total"]) for r in sorted(found)])


def latent_basis(passages: DataFrame, vocabulary: np.ndarray, weights: np.ndarray,
                 rank: int, seed: int = 0) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix: a row of ``rank`` values per word.

    Each task sketches its own passages with random combinations and adds up small
    matrices; the passages never meet in one place.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for text in _hashes(batch.column(0).to_pylist()):
                at = _positions(vocabulary, text)
                row = np.bincount(at[at >= 0], minlength=len(vocabulary)) * weights
                yield row / max(np.linalg.norm(row), 1e-12)

    def sketch(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        draw = np.random.default_rng([seed, TaskContext.get().partitionId()])
        total = np.zeros((len(vocabulary), rank))
        for row in rows(batches):
            held = np.flatnonzero(row)
            total[held] += row[held, None] * draw.standard_normal(rank)
        return total

    texts = passages.select("text")
    spanned, _ = np.linalg.qr(_summed(texts, sketch).reshape(-1, rank))

    def square(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((spanned.shape[1],) * 2)
        for row in rows(batches):
            inner = row @ spanned
            total += np.outer(inner, inner)
        return total

    _, turned = np.linalg.eigh(_summed(texts, square).reshape((spanned.shape[1],) * 2))
    return spanned @ turned[:, ::-1]


def _items(docs: DataFrame, part: DataFrame, n_docs: int, least_share: float) -> Items | None:
    rows = part.orderBy("item_id", "text").collect()
    texts = _hashes([r["text"] for r in rows])
    vocabulary = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]))
    if not len(vocabulary):
        return None
    weights = np.log((n_docs + 1) / (_document_counts(docs, vocabulary) + 0.5))
    weights = np.maximum(weights, 0.01)
    basis = latent_basis(part, vocabulary, weights, min(len(rows), len(vocabulary)))
    matrix = np.stack([np.bincount(_positions(vocabulary, t), minlength=len(vocabulary)) * weights
                       for t in texts])
    norms = np.maximum(np.linalg.norm(matrix, axis=1), 1e-12)
    least, n_rare, rare = np.zeros(len(texts)), np.ones(len(texts), np.int64), []
    for i, text in enumerate(texts):
        at = _positions(vocabulary, text)
        at = at[np.lexsort((at, weights[at]))]
        needed = max(math.ceil(least_share * len(at) - 1e-9), 1)
        least[i] = (weights[at[:needed]] ** 2).sum() / norms[i]
        # A copy lacks at most len(at) - needed words, so it holds n_rare of this many.
        n_rare[i] = min(RARE_WORDS, needed)
        words_of_item = np.unique(at[needed - n_rare[i]:])
        rare.append(np.stack([words_of_item, np.full(len(words_of_item), i)]))
    word, item = np.concatenate(rare, axis=1)
    order = np.argsort(word, kind="stable")
    return Items([r["item_id"] for r in rows], texts, _hashes([r["answer"] for r in rows]), vocabulary,
                 weights, basis, matrix / norms[:, None] @ basis, least, n_rare,
                 np.searchsorted(word[order], np.arange(len(vocabulary) + 1)), item[order])


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    masks: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        held = row & masks.get(word, 0)
        row = ((row + held) | (row - held)) & full
    return len(a) - row.bit_count()


def closest_copy(item: np.ndarray, weights: np.ndarray, text: np.ndarray) -> float:
    """Largest part of an item's words that stand in order in a short stretch of text with its rare words.

    ``weights`` are those of the item's words.
    """
    span, best, most = int(STRETCH * len(item)) + 2, 0, common_subsequence(item, text)
    for start in np.flatnonzero(np.isin(text, item)).tolist():
        near = text[start:start + span]
        held = common_subsequence(item, near)
        if held > best and weights[np.isin(item, near)].sum() >= LEAST_WEIGHT * weights.sum():
            best = held
            if best == most:
                break
    return best / len(item)


def _holds(text: np.ndarray, answer: np.ndarray) -> bool:
    runs = np.flatnonzero(text[:len(text) - len(answer) + 1] == answer[0]) if len(answer) <= len(text) else []
    return any(np.array_equal(text[i:i + len(answer)], answer) for i in runs)


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.6,
                 id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                 answer_column: str | None = None) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    Returns ``doc_id``, ``item_id``, ``cosine`` of the best passage and ``share``, the part of the
    item's words that stand in a short stretch of it in order. Words are compared with A to Z folded. Null
    or blank texts hold nothing, and blank items are never found. A repeated row gives its result again.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = benchmark.select(F.col(item_column).alias("item_id"),
                             F.col(item_text_column).cast("string").alias("text"),
                             answer.cast("string").alias("answer")).where("length(trim(text)) > 0")
    schema = "doc_id long, item_id long, cosine double, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    n_docs, parts = docs.count(), math.ceil(items.count() / ITEMS)
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k)
        held = _items(docs, part, n_docs, least_share)
        if held:
            found = found.union(docs.mapInArrow(frugal(_search(held, least_share)), schema))
    return found


def _search(items: Items, least_share: float):
    """Function for mapInArrow that finds ``items`` in texts."""
    unknown = items.weights.max()
    lengths = np.array([len(t) for t in items.texts])

    def near(item: int, start: int, first: int, end: int) -> slice:
        """Neighbourhood of a passage in which an item is compared, inside its text."""
        return slice(max(first, start - lengths[item]), min(end, start + PASSAGE + lengths[item]))

    def passages(piece: Words, at: np.ndarray) -> set[tuple[int, int, int]]:
        """Text, item and start of the passages with enough of an item's rare words around them."""
        known = np.flatnonzero(at >= 0)
        begin = items.rare_first[at[known]]
        times = items.rare_first[at[known] + 1] - begin
        place = np.repeat(known, times)
        item = items.rare_items[np.repeat(begin - np.cumsum(times) + times, times) + np.arange(len(place))]
        text = np.searchsorted(piece.first, place, "right") - 1
        order = np.lexsort((place, item, text))
        text, item, place = text[order], item[order], place[order]
        last = np.arange(len(place)) + items.n_rare[item] - 1
        inside = np.flatnonzero(last < len(place))
        last = last[inside]
        close = ((text[last] == text[inside]) & (item[last] == item[inside])
                 & (place[last] - place[inside] < PASSAGE + 2 * lengths[item[inside]]))
        found, step = set(), PASSAGE // 2
        for a, b in zip(inside[close].tolist(), last[close].tolist()):
            first, end = int(piece.first[text[a]]), int(piece.first[text[a] + 1])
            # All passages whose neighbourhood holds these rare words.
            low = max(0, int(place[b]) - first - PASSAGE - int(lengths[item[a]]) + 1)
            high = min(int(place[a]) - first + int(lengths[item[a]]), max(end - first - step - 1, 0))
            found.update((int(text[a]), int(item[a]), first + start)
                         for start in range(-(-low // step) * step, high + 1, step))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in words(batch.column(1)):
                at, best = _positions(items.vocabulary, piece.hashes), {}
                for i, item, start in sorted(passages(piece, at)):
                    first, end = int(piece.first[i]), int(piece.first[i + 1])
                    around = near(item, start, first, end)
                    held = np.unique(at[around])
                    held = held[held >= 0]
                    if items.latent[item] @ (items.weights[held] @ items.basis[held]) < items.least[item] * (1 - 1e-6):
                        continue
                    text, wanted, answer = piece.hashes[around], items.texts[item], items.answers[item]
                    if common_subsequence(wanted, text) < least_share * len(wanted):
                        continue
                    share = closest_copy(wanted, items.weights[_positions(items.vocabulary, wanted)], text)
                    if share >= least_share and (share >= LITERAL or not len(answer) or _holds(text, answer)):
                        passage = at[start:min(start + PASSAGE, end)]
                        norm = np.linalg.norm(np.where(passage >= 0, items.weights[passage], unknown))
                        passage = passage[passage >= 0]
                        cosine = items.latent[item] @ (items.weights[passage] @ items.basis[passage]) / norm
                        best[i, item] = max(best.get((i, item), (0, 0)), (share, float(cosine)))
                rows += [(piece.row + i, items.ids[item], cosine, share)
                         for (i, item), (share, cosine) in best.items()]
            at, ids, cosines, shares = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(ids, pa.int64()),
                 pa.array(cosines, pa.float64()), pa.array(shares, pa.float64())],
                ["doc_id", "item_id", "cosine", "share"])
    return run
