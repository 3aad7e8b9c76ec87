"""Words and shingles of Arrow text columns as numpy arrays of 64-bit hashes.

Words are runs of bytes other than space and U+0009 to U+000D, so UTF-8 text
need not be decoded. A null text is empty. All functions work on pieces of
about a megabyte of whole texts, which bounds their memory for any batch; only
a single longer text makes a longer piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    high = x >> np.uint64(33)
    x = x ^ high
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x *= np.uint64(factor)
        np.right_shift(x, np.uint64(33), out=high)
        x ^= high
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def gathered(arrays: Iterable[np.ndarray], most: int) -> Iterator[np.ndarray]:
    """The values of many arrays of hashes in new ones of at most ``most`` values; only a longer array makes a longer one.

    Small arrays that are kept for long scatter over a process's memory, which then can't be given back.
    """
    held, n_held = np.empty(most, np.uint64), 0
    for values in arrays:
        if n_held and n_held + len(values) > most:
            yield held[:n_held]
            held, n_held = np.empty(most, np.uint64), 0
        if len(values) > most:
            yield values.copy()
        else:
            held[n_held:n_held + len(values)] = values
            n_held += len(values)
    if n_held:
        yield held[:n_held]


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = self.inverse
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_POWERS = _Powers(_BASE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and where each text starts and the last one ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    whole = np.frombuffer(data, np.uint8, int(bounds[-1] - bounds[0]), int(bounds[0]))
    return whole, bounds - bounds[0]


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into pieces: the first row, the bytes and the text bounds."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes before each place, weighted by rising powers, and the inverse powers."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = data
    sums[1:] += np.uint64(1)
    sums[1:] *= up[:len(data)]
    return np.cumsum(sums, out=sums), down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums, down = _sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """``span_hashes`` of the ``width`` bytes from each place on."""
    sums, down = _sums(data)
    hashes = sums[width:] - sums[:-width]
    hashes *= down[:len(hashes)]
    return mix(hashes)


@dataclass
class Words:
    """Words of several texts. ``first[i]:first[i + 1]`` are those of text ``i``."""

    row: int                # row of the first text in its column
    data: np.ndarray        # bytes, lower-cased if asked for
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray      # where each text starts in ``data`` and the last one ends

    def __len__(self) -> int:
        return len(self.first) - 1


def words(column: pa.Array, lower: bool = True) -> Iterator[Words]:
    """The words of every text, piece by piece; ``lower`` folds the letters A to Z."""
    for row, data, bounds in pieces(column):
        if lower:
            data = LOWER[data]
        inside = ~SEPARATOR[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(row, data, starts, ends, np.searchsorted(starts, bounds),
                    span_hashes(data, starts, ends), bounds)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every row, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    for piece in words(column):
        hashes = piece.hashes
        runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(_BASE) + hashes[k:k + len(runs)]
        runs = mix(runs)
        for i in range(len(piece)):
            a, b = int(piece.first[i]), int(piece.first[i + 1])
            if b - a >= size:
                yield piece.row + i, distinct(runs[a:b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for h in hashes[a:b]:
                        whole = whole * np.uint64(_BASE) + h
                yield piece.row + i, mix(np.array([whole]))
            else:
                yield piece.row + i, np.zeros(0, np.uint64)
