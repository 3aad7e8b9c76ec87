"""Which tokens of two tokenizers stand for the same text.

The first tokenizer is a byte-level BPE, the second a sentencepiece model with byte pieces. Every token decodes to
bytes, and where these add up to the text, their lengths tell the span of each token, also within a character.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillet.llm.storage import written
from rillet.llm.text_arrays import distinct

# Bytes of text in which repeated strings are aligned once, and strings that are encoded in one call.
BATCH_BYTES = 1 << 23
CALL_STRINGS = 1 << 13
# A table with so many pairs of tokens is small enough to be sent to every executor.
SMALL_PAIRS = 1 << 21
# Texts are cut before a single space that a character follows: no token of either kind reaches over that place.
_CUT = re.compile(r"(?<=[^ ])(?= \S)")
# ASCII strings between two such cuts.
_JOINS = re.compile(r" [!-~](?:[\x00-\x7F]*[!-~])?")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the entries of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(0x100 + k): b for k, b in enumerate(others)}}


class Aligner:
    """Aligns both tokenizers' tokens of many texts at once. Strings that repeat among them are aligned once."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        code = _byte_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for entry, i in self.a.get_vocab().items():
            if all(c in code for c in entry):
                self.a_bytes[i] = bytes(code[c] for c in entry)
        entries = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(e[3:5], 16)]) if self.b.is_byte(i) else e.replace("▁", " ").encode()
                        for i, e in enumerate(entries)]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        # A piece with a space after another character could reach over a cut.
        self.cuts = not any(re.search("[^▁]▁", e) for e in entries)
        # Ids as text, with each mark that may follow them.
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.size)]

    def _align(self, strings: list[str], joined: bool) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Counts and groups of every string, and the links of all, in their order.

        If the strings are ``joined``, they are ASCII and may follow one another in a text: the first tokenizer
        is faster on them as one. A string that isn't given back has no tokens.
        """
        text = "".join(strings)
        # The second model puts a space before the text itself.
        found_b = self.b.encode([s[1:] for s in strings], num_threads=1)
        found_a = [e.ids for e in self.a.encode_batch_fast([text] if joined else strings, add_special_tokens=False)]
        if any(b"".join([table[i] for i in chain.from_iterable(found)]) != text.encode()
               for found, table in ((found_a, self.a_bytes), (found_b, self.b_bytes))):
            if joined:
                return self._align(strings, False)
            for k, s in enumerate(strings):
                if not (b"".join([self.a_bytes[i] for i in found_a[k]]) == b"".join([self.b_bytes[i] for i in found_b[k]])
                        == s.encode()):
                    found_a[k], found_b[k] = [], []

        def placed(found: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
            owner = np.repeat(np.arange(len(found)), [len(ids) for ids in found])
            ids = np.fromiter(chain.from_iterable(found), np.int64, len(owner))
            return ids, owner, np.cumsum(sizes[ids])

        a, owner_a, a_ends = placed(found_a, self.a_sizes)
        if joined:
            owner_a = np.searchsorted(np.cumsum([len(s) for s in strings]), a_ends)
        return self._linked(len(strings), a, owner_a, a_ends, *placed(found_b, self.b_sizes))

    def _linked(self, n: int, a: np.ndarray, owner_a: np.ndarray, a_ends: np.ndarray, b: np.ndarray,
                owner_b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Groups and links of ``n`` strings from the ids, strings and ends of all tokens."""
        counts = np.zeros((n, 4), np.int64)
        counts[:, 0], counts[:, 1] = np.bincount(owner_a, minlength=n), np.bincount(owner_b, minlength=n)
        if not len(a):
            return counts, [""] * n, a
        # Between two neighbouring ends lies text of one token of each kind: a link.
        edges = distinct(np.concatenate((a_ends, b_ends)))
        in_a, in_b = np.searchsorted(a_ends, edges), np.searchsorted(b_ends, edges)
        counts[:, 3] = np.bincount(owner_a[in_a], minlength=n)
        # A group closes where tokens of both kinds end.
        close_a, close_b = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        counts[:, 2] = np.bincount(owner_a[close_a], minlength=n)
        last_b = np.append(owner_b[1:] != owner_b[:-1], True)
        name = np.concatenate((a + self.size * close_a, b + self.size * (2 * close_b + last_b)))
        group = np.concatenate((2 * (np.cumsum(close_a) - close_a), 2 * (np.cumsum(close_b) - close_b) + 1))
        texts = iter("".join([self.names[k] for k in name[np.argsort(group, kind="stable")].tolist()]).split("\n"))
        return counts, [next(texts) if held else "" for held in counts[:, 0]], a[in_a] * len(self.b_bytes) + b[in_b]

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """Counts, groups, and distinct links with their times, of every text."""
        # Strings get numbers in the order in which they first occur.
        place: dict[str, int] = defaultdict(count().__next__)
        cut = [np.fromiter(map(place.__getitem__, _CUT.split(" " + t) if self.cuts else [" " + t]), np.int64)
               if t else np.zeros(0, np.int64) for t in texts]
        strings = list(place)
        joins = np.array([self.cuts and _JOINS.fullmatch(s) is not None for s in strings], bool)
        order = np.argsort(~joins, kind="stable")
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        strings, n = [strings[k] for k in order.tolist()], int(joins.sum())
        parts = [self._align(strings[k:min(k + CALL_STRINGS, end)], joined)
                 for joined, first, end in ((True, 0, n), (False, n, len(strings)))
                 for k in range(first, end, CALL_STRINGS)] or [self._align([], False)]
        counts, groups, links = (np.concatenate([p[0] for p in parts]), [g for p in parts for g in p[1]],
                                 np.concatenate([p[2] for p in parts]))
        first = np.concatenate(([0], np.cumsum(counts[:, 3])))
        for own in cut:
            own = number[own]
            if not len(own) or not counts[own, 0].all():
                yield np.zeros(4, np.int64), "", links[:0], links[:0]
                continue
            size = counts[own, 3]
            upto = np.cumsum(size)
            held = links[np.repeat(first[own] - upto + size, size) + np.arange(upto[-1])]
            held.sort()
            new = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
            yield (counts[own].sum(axis=0), ";".join([groups[k] for k in own.tolist()]),
                   held[new], np.diff(np.append(new, len(held))))


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One per worker process, so that its tasks share the vocabularies."""
    # Spark runs a task per core; threads of the tokenizer's own would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level, pieces)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Tokens of both tokenizers for every text, cut into groups that cover the same bytes.

    ``byte_level`` is the content of a byte-level BPE tokenizer's JSON file, ``pieces`` that of a sentencepiece
    model with byte pieces. Both encode the text with a space before it, without special tokens. Returns the
    id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share a byte), ``groups`` (token ids,
    as ``a1,a2|b1;a3|b2``), and the distinct ``links`` with their ``times``. A link is ``a * size of the second
    vocabulary + b``.

    A null or empty text has no tokens, nor has one that a tokenizer doesn't give back byte for byte.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            texts = batch.column(1)
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
            first = 0
            while first < len(batch):
                before = sizes[first - 1] if first else 0
                last = max(int(np.searchsorted(sizes, before + BATCH_BYTES)), first + 1)
                found = list(aligner.align(texts.slice(first, last - first).to_pylist()))
                counts = np.array([f[0] for f in found], np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *map(pa.array, counts),
                     pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.list_(pa.int64())),
                     pa.array([f[3] for f in found], pa.list_(pa.int64()))],
                    [batch.schema.names[0], *COUNTS, "groups", "links", "times"])
                first = last

    held = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    kind = held.schema[0].dataType.simpleString()
    return held.mapInArrow(align, f"`{id_column}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
                           + ", groups string, links array<long>, times array<long>")


def with_link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Add to aligned rows how common their links are in all of them.

    A link's count is the number of rows that hold it. ``count_sum`` adds up the counts of a row's links, repeats
    included, and ``n_best`` counts those links whose first token has no link of a higher count. ``b_size`` is the
    size of the second vocabulary. Rows without links have 0.
    """
    held = written(aligned.withColumn("line", F.monotonically_increasing_id()), "aligned-tokens")
    counts = held.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("rows"))
    first = Window.partitionBy(F.floor(F.col("link") / b_size))
    counts = written(counts.withColumn("best", F.col("rows") == F.max("rows").over(first)), "link-counts")
    if counts.count() <= SMALL_PAIRS:
        counts = F.broadcast(counts)
    each = held.select("line", F.explode(F.arrays_zip("links", "times")).alias("own"))
    sums = (each.select("line", F.col("own.links").alias("link"), F.col("own.times").alias("times"))
            .join(counts, "link").groupBy("line")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("rows")).alias("count_sum")))
    return (held.join(sums, "line", "left").drop("line", "links", "times")
            .withColumn("n_best", F.coalesce("n_best", F.lit(0)))
            .withColumn("count_sum", F.coalesce("count_sum", F.lit(0))))
