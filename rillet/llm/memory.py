"""Memory of Python workers, which live on between tasks.

The C library keeps what large arrays leave free for the next ones. An idle worker then still takes it
from the executor, while the steps that follow need it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return free memory of this process to the system, where the C library can."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``step``, a function for mapInArrow, that gives memory back after every batch and at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in step(batches):
            yield batch
            del batch
            give_back()
        give_back()
    return run


def frugal_group(step: Callable[[pa.Table], pa.Table]):
    """``step``, a function for applyInArrow, that gives memory back after every group."""
    def run(table: pa.Table) -> pa.Table:
        found = step(table)
        give_back()
        return found
    return run
