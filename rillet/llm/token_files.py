"""Token files: a corpus as Huffman-coded token ids in document order.

A token file folder holds two Parquet tables:

- ``code``: ``id`` and ``bits``, the code length of every token id that occurs. The lengths define the
  canonical code.
- ``segments``: runs of whole documents in ascending id order. ``part`` and ``segment`` order
  them; ``doc_ids`` and ``n_tokens`` list their documents; ``data`` is the bit string and
  ``checkpoints`` the bit at which each block of tokens starts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.huffman import code_lengths, decode, encode
from rillet.llm.text_arrays import SEPARATOR, Words, distinct, span_hashes, words

# Tokens after which a segment ends with the current document.
SEGMENT_TOKENS = 1 << 20
# Words whose tokens a task remembers at most.
MEMORY_WORDS = 1 << 20
# Last bytes of characters that a tokenizer takes for white space besides the ASCII ones.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()[-2:], "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])

# Punctuation marks that never share a token with a letter before them.
_STOPS, _LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_STOPS[list(b".,;:!?)")] = True
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _longer(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` values, at least doubled if it has to grow."""
    if size <= len(values):
        return values
    return np.concatenate((values, np.zeros(max(size - len(values), len(values)), values.dtype)))


class WordTokens:
    """Tokenizes whole texts word by word, with a memory of words already seen.

    Byte-level BPE splits texts before white space that follows a word, so a word with the
    white space before it has the same tokens in any text; it also splits between a letter and a mark like a comma. Texts with white
    space beyond ASCII are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        # Bytes behind each token. In a byte-level vocabulary, a character stands for a byte.
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.splits = not any(re.search(rb"[A-Za-z][.,;:!?)]", t) for t in added.values())
        entries = {i: entry for entry, i in self.tokenizer.get_vocab(with_added_tokens=False).items()} | added
        self.sizes = np.zeros(max(entries, default=0) + 1, np.int64)
        self.sizes[list(entries)] = [len(entry) for entry in entries.values()]
        self._forget()

    def _forget(self) -> None:
        # Word ``i`` has the tokens ``pool[first[i]:first[i + 1]]``.
        self.place: dict[int, int] = {}
        self.pool, self.first = np.zeros(1 << 16, np.int32), np.zeros(1 << 12, np.int64)

    def _apart(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words that end at ``ends``, and where those of each word end. Words are encoded one by one."""
        text, ends = data.tobytes(), ends.tolist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            [text[a:b].decode() for a, b in zip([0, *ends], ends)], add_special_tokens=False)]
        upto = np.cumsum([len(ids) for ids in found], dtype=np.int64)
        return np.fromiter(chain.from_iterable(found), np.int32), upto

    def _joined(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_apart``, for words that may follow one another in a text: encoding them as one is faster."""
        found = self.tokenizer.encode_batch_fast([data.tobytes().decode()], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.int32)
        reached = np.cumsum(self.sizes[ids])
        upto = np.searchsorted(reached, ends)
        # An added token may take white space of the next word.
        if len(ids) and reached[-1] == len(data) and np.array_equal(reached[upto], ends):
            return ids, upto + 1
        return self._apart(data, ends)

    def _learn(self, keys: np.ndarray, ids: np.ndarray, upto: np.ndarray) -> None:
        known = len(self.place)
        start = self.first[known]
        self.first = _longer(self.first, known + len(keys) + 1)
        self.pool = _longer(self.pool, int(start) + len(ids))
        self.pool[start:start + len(ids)] = ids
        self.first[known + 1:known + 1 + len(keys)] = start + upto
        self.place.update(zip(keys.tolist(), range(known, known + len(keys))))

    def encode(self, piece: Words) -> list[np.ndarray]:
        """Token ids of every text of a piece, each with the end id behind them."""
        bounds = piece.bounds
        if len(self.place) > MEMORY_WORDS:
            self._forget()
        # A span runs from the end of the word before to the end of this one; white space
        # at a text's end is a span of its own, and so are marks behind a letter.
        stops = np.flatnonzero(_STOPS[piece.data[1:]] & _LETTERS[piece.data[:-1]]) + 1
        ends = distinct(np.concatenate((piece.ends, bounds[1:], stops if self.splits else stops[:0])))
        ends = ends[ends > 0]
        starts = np.concatenate(([0], ends[:-1]))[:len(ends)]
        hashes = span_hashes(piece.data, starts, ends)
        last = piece.data[np.maximum(ends - 1, 0)]
        wide = np.isin(piece.data[np.maximum(ends - 2, 0)].astype(np.int64) << 8 | last, _WIDE_SPACES)
        keys, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = self.place
        new = np.array([k not in place for k in keys.tolist()], bool)
        joins = (SEPARATOR[piece.data[starts]] & ~SEPARATOR[last] & ~wide)[where]
        for some, tokens in ((new & joins, self._joined), (new & ~joins, self._apart)):
            if some.any():
                begin, size = starts[where[some]], (ends - starts)[where[some]]
                upto = np.cumsum(size)
                data = piece.data[np.repeat(begin - upto + size, size) + np.arange(upto[-1])]
                self._learn(keys[some], *tokens(data, upto))
        at = np.fromiter(map(place.__getitem__, keys.tolist()), np.int64, len(keys))[back]
        begin, size = self.first[at], self.first[at + 1] - self.first[at]
        upto = np.concatenate(([0], np.cumsum(size)))
        ids = self.pool[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(ends, bounds, "right")]
        whole = set((np.searchsorted(bounds, ends[wide], "left") - 1).tolist())
        found = []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            text = ids[a:b]
            if i in whole:
                text = self.tokenizer.encode(piece.data[bounds[i]:bounds[i + 1]].tobytes().decode(),
                                             add_special_tokens=False).ids
            found.append(np.append(text, self.end_id).astype(np.int32))
        return found


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str, end_id: int) -> WordTokens:
    """One per worker process, so that its tasks share what it remembers."""
    # Spark runs a task per core; threads of the tokenizer's own would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(tokenizer_json, end_id)


def _sorted_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, kind: str, id_column: str,
                   text_column: str) -> RDD:
    """Ids and tokens of all documents, dealt to partitions by ranges of ids.

    ``kind`` is the numpy type in which token ids travel.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokens(tokenizer_json, end_id)
        for batch in batches:
            for piece in words(batch.column(1), lower=False):
                found = encoder.encode(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.row, len(piece)),
                     pa.array([t.astype(kind).tobytes() for t in found], pa.binary())], ["doc_id", "tokens"])

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    edges = held.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 1 / (4 * parts))
    edges = np.unique(np.array(edges, np.int64))
    return (held.mapInArrow(tokens, "doc_id long, tokens binary").rdd
            .map(lambda r: (r[0], bytes(r[1])))
            .partitionBy(len(edges) + 1, lambda i: 0 if i is None else int(np.searchsorted(edges, i, "right"))))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write all documents' tokens below ``path``, in ascending order of ids, null first.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file. ``end_id`` follows each
    document. A null text is empty. Rows that share an id follow one another in the order of their tokens.
    """
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    tokens = _sorted_tokens(docs, tokenizer_json, end_id, kind, id_column, text_column)

    def count(part: Iterator) -> Iterator[np.ndarray]:
        times = np.zeros(size, np.int64)
        for _, found in part:
            times += np.bincount(np.frombuffer(found, kind), minlength=size)
        yield times

    # The shuffle's files serve both passes: counting here, coding below.
    limit = max(16, (size - 1).bit_length())
    lengths = code_lengths(tokens.mapPartitions(count).treeReduce(np.add), limit)

    def segments(number: int, part: Iterator) -> Iterator[tuple]:
        held, n_held, segment = [], 0, 0
        rows = sorted(part, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        for k, (doc_id, found) in enumerate(rows):
            held.append((doc_id, np.frombuffer(found, kind)))
            n_held += len(held[-1][1])
            if n_held >= SEGMENT_TOKENS or k == len(rows) - 1:
                data, checkpoints = encode(np.concatenate([t for _, t in held]), lengths)
                yield (number, segment, [i for i, _ in held], [len(t) for _, t in held],
                       bytearray(data), checkpoints.tolist())
                held, n_held, segment = [], 0, segment + 1

    spark = docs.sparkSession
    used = np.flatnonzero(lengths)
    (spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, bits int")
     .coalesce(1).write.parquet(f"{path}/code"))
    spark.createDataFrame(tokens.mapPartitionsWithIndex(segments),
                          "part int, segment int, doc_ids array<long>, n_tokens array<long>, "
                          "data binary, checkpoints array<long>").write.parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file folder: ``doc_id``, ``start`` (tokens before it) and ``tokens``.

    ``tokens`` are the ids as little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code.id.max()) + 1 if len(code) else 1, np.int64)
    lengths[code.id] = code.bits
    segments = spark.read.parquet(f"{path}/segments")
    held = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    starts = segments.select("part", "segment", held.alias("held")).select(
        "part", "segment", (F.sum("held").over(Window.orderBy("part", "segment")) - F.col("held")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                sizes = np.array(row["n_tokens"].as_py(), np.int64)
                found = decode(row["data"].as_py(), np.array(row["checkpoints"].as_py(), np.int64),
                               int(sizes.sum()), lengths).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - sizes),
                     pa.array([found[b - n:b].tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "start", "tokens"])

    return segments.join(starts, ["part", "segment"]).mapInArrow(unpack, "doc_id long, start long, tokens binary")
