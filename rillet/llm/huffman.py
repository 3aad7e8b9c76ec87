"""Canonical Huffman codes of bounded length over arrays of symbol numbers."""

from __future__ import annotations

import numpy as np

# Symbols between two checkpoints; each such block can be decoded on its own.
BLOCK = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol in the best prefix code without codes over ``limit`` bits.

    Symbols that never occur get 0. This is the package-merge method: at every
    bit depth, pairs of the cheapest items are packaged and merged with the symbols again.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit into codes of {limit} bits")
    leaves = counts[used].astype(np.float64)
    items, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        packages = items[0:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((leaves, packages))
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(used) - 2
    for flags in reversed(is_leaf):
        n_leaves = int(flags[:take].sum())
        lengths[used[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol; the lengths alone define them."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=1))
    # Each code takes a share of 2**top according to its length; shares are laid end to end.
    shares = np.uint64(1) << (top - lengths[order]).astype(np.uint64)
    codes[order] = (np.cumsum(shares) - shares) >> (top - lengths[order]).astype(np.uint64)
    return codes


def encode(symbols: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The symbols' codes as one bit string, and the bit at which each block starts."""
    bits = lengths[symbols]
    starts = np.cumsum(bits) - bits
    total = int(bits.sum())
    word = starts >> 5
    # A code of at most 32 bits lies in two neighbouring 32-bit words. Codes don't overlap, so sums
    # of their parts are exact.
    wide = canonical_codes(lengths)[symbols] << (64 - (starts & 31) - bits).astype(np.uint64)
    n_words = total // 32 + 2
    high = np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), n_words)
    low = np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    return (high + low).astype(np.uint64).astype(">u4").tobytes()[:-(-total // 8)], starts[::BLOCK]


def decode(data: bytes, checkpoints: np.ndarray, n_symbols: int, lengths: np.ndarray) -> np.ndarray:
    """Undo ``encode``. All blocks advance side by side, one table look-up per symbol."""
    if not n_symbols:
        return np.zeros(0, np.int64)
    top = int(lengths.max())
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order, 1 << (top - lengths[order]))
    table = np.append(table, np.full((1 << top) - len(table), order[-1]))
    raw = np.frombuffer(data + bytes(BLOCK * top // 8 + 8), np.uint8).astype(np.uint64)
    wide = np.zeros(len(raw) - 4, np.uint64)
    for k in range(5):
        wide = (wide << np.uint64(8)) | raw[k:len(raw) - 4 + k]
    at, out = checkpoints.astype(np.int64), np.zeros((BLOCK, len(checkpoints)), np.int64)
    mask = np.uint64((1 << top) - 1)
    for step in range(BLOCK):
        seen = (wide[np.minimum(at >> 3, len(wide) - 1)] >> (40 - top - (at & 7)).astype(np.uint64)) & mask
        out[step] = table[seen.astype(np.int64)]
        at = at + lengths[out[step]]
    return out.T.reshape(-1)[:n_symbols]
