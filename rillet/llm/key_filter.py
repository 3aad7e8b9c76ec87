"""A filter of bounded size that tells tasks which 64-bit keys are worth sending.

It may let other keys pass, which costs some work, but it never holds back a key of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.memory import frugal, frugal_group
from rillet.llm.storage import written
from rillet.llm.text_arrays import gathered

# Most bits of a filter: 32 MB.
MOST_BITS = 28
SLICE_BITS = 6
# Text whose keys meet in one group on average, and keys that a task packs at once.
GROUP_BYTES = 1 << 23
PACKED_KEYS = 1 << 22


@dataclass
class KeyFilter:
    """One bit per range of keys."""

    bits: int
    held: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = (keys.view(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.held[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def key_filter(keys: DataFrame) -> KeyFilter:
    """The filter for all rows of ``keys``, a DataFrame with the column ``key``."""
    keys = written(keys.select("key"), "filter-keys")
    bits = min(MOST_BITS, max(16, (16 * keys.count()).bit_length()))
    inner = bits - SLICE_BITS

    def pack(table: pa.Table) -> pa.Table:
        place = table.column("place").to_numpy()
        held = np.zeros(1 << inner, bool)
        held[place & (len(held) - 1)] = True
        return pa.table({"slice": pa.array([int(place[0]) >> inner], pa.int64()),
                         "bits": pa.array([np.packbits(held, bitorder="little").tobytes()], pa.binary())})

    slices = (keys.select(F.shiftrightunsigned("key", 64 - bits).alias("place")).distinct()
              .groupBy(F.shiftright("place", inner).alias("slice"))
              .applyInArrow(pack, "slice long, bits binary").collect())
    held = np.zeros((1 << SLICE_BITS, 1 << (inner - 3)), np.uint8)
    for r in slices:
        held[r["slice"]] = np.frombuffer(r["bits"], np.uint8)
    return KeyFilter(bits, held.reshape(-1))


def _packed(keys: np.ndarray, prefix: int) -> pa.RecordBatch:
    """Keys as one row per group: the ``prefix`` leading bits, and the next 32 bits of all its keys.

    Overwrites ``keys``, which are too many to copy.
    """
    keys.sort()
    keys >>= np.uint64(32 - prefix)
    # Two equal keys tell as much as many.
    needed = np.ones(len(keys), bool)
    needed[2:] = keys[2:] != keys[:-2]
    keys = keys[needed].astype("<u8", copy=False).view("<u4")
    low, group = keys[::2].copy(), keys[1::2]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ends = (4 * np.append(first, len(low))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(group[first].astype(np.int64)), pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer(ends), pa.py_buffer(low)])], ["group", "keys"])


def shared_keys(docs: DataFrame, text_column: str,
                keys_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """Keys that more than one text has, as the column ``key``, with their last bits set to 0.

    ``keys_of`` yields the 64-bit hashes of a column of texts, each once for every text that has it. They travel in
    four bytes each, without ids. Keys that differ in their last bits only count as equal, which a filter allows.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    prefix = min(31, max(4, (size // GROUP_BYTES).bit_length()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in gathered((k for batch in batches for k in keys_of(batch.column(0))), PACKED_KEYS):
            yield _packed(keys, prefix)

    def repeated(table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), "<u4"))
        keys = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.uint64)
        keys |= np.uint64(table.column("group")[0].as_py() << 32)
        return pa.table({"key": (keys << np.uint64(32 - prefix)).view(np.int64)})

    return (docs.select(text_column).mapInArrow(frugal(pack), "group long, keys binary")
            .groupBy("group").applyInArrow(frugal_group(repeated), "key long"))


def may_hold(keys: DataFrame, key: Column) -> Column:
    """Whether ``key`` may be one of ``keys``; false only if it isn't. Keys must be hashes.

    Rows without a match can so be told before a join, which then needn't move them.
    """
    seen = keys.sparkSession.sparkContext.broadcast(key_filter(keys))

    def passes(keys: pa.Array) -> pa.Array:
        return pa.array(seen.value.passes(keys.to_numpy()))

    return F.arrow_udf(passes, "boolean")(key)
