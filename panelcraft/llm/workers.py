"""What keeps Spark's Python workers fast and small."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Python doesn't look for reference cycles inside the block. For work that
    makes many objects and no cycles, where the search takes up to a fifth of the time."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


def release_memory() -> None:
    """Gives memory that is no longer used back to the system. Workers stay
    alive, and would otherwise keep what their largest task took beside later work."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
