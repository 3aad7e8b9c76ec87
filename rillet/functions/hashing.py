"""Hashes by which producers spread keyed records over partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import col_of

# Constants of the 32-bit MurmurHash2, and the seed that producers use.
_FACTOR = 0x5BD1E995
_SEED = 0x9747B28C
_WORD = 0xFFFFFFFF


def _times(x: Column) -> Column:
    return (x * F.lit(_FACTOR)).bitwiseAND(F.lit(_WORD))


def _folded(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def murmur2(key: Column | str) -> Column:
    """The signed 32-bit MurmurHash2 of a binary key; null stays null.

    Bytes are read as hexadecimal text, four at a time.
    """
    digits = F.hex(col_of(key).cast("binary"))
    size = F.octet_length(col_of(key).cast("binary")).cast("bigint")
    blocks = F.regexp_extract_all(digits, F.lit("(.{8})"), F.lit(1))
    # The first byte of a block is its lowest one.
    blocks = F.transform(blocks, lambda b: F.concat(*[F.substring(b, k, 2) for k in (7, 5, 3, 1)]))
    blocks = F.transform(blocks, lambda b: _times(F.conv(b, 16, 10).cast("bigint")))
    blocks = F.transform(blocks, lambda b: _times(_folded(b, 24)))
    left = F.substring(digits, F.length(digits) - 2 * (size % 4).cast("int") + 1, 2 * (size % 4).cast("int"))
    tail = F.conv(F.concat(*[F.substring(left, k, 2) for k in (5, 3, 1)]), 16, 10).cast("bigint")
    start = F.lit(_SEED).cast("bigint").bitwiseXOR(size)

    def finish(h: Column) -> Column:
        h = F.when(size % 4 == 0, h).otherwise(_times(h.bitwiseXOR(tail)))
        return _folded(_times(_folded(h, 13)), 15)

    h = F.aggregate(blocks, start, lambda h, b: _times(h).bitwiseXOR(b), finish)
    return F.shiftright(F.shiftleft(h, 32), 32).cast("int")


def key_partition(key: Column | str, n: int) -> Column:
    """The partition of a keyed record in a topic of ``n`` partitions; null without a key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % n).cast("int")
