"""Words of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than space and the control characters from tab to
carriage return, with A-Z in lower case. Since UTF-8 never uses those bytes
inside a character, the texts' bytes can be worked on as one numpy array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# A random value for each byte, the same for upper and lower case, and powers of an odd base.
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)

# Texts are worked on in runs of about this many bytes.
RUN_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, modulo 2**64, as many as asked for so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64)), dtype=np.uint64)
                                  for b in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def text_runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts with their bytes and the place where each text begins and
    the last one ends. A missing text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(places, places[start] + most, "right")) - 1)
        yield slice(start, end), data[places[start]:places[end]], places[start:end + 1] - places[start]
        start = end


def word_hashes(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a run of texts, and where each text's words begin and the last's end."""
    visible = ~SPACES[data]
    opens = visible.copy()
    opens[1:] &= ~visible[:-1]
    inner = places[:-1][places[:-1] < len(data)]
    opens[inner] = visible[inner]
    closes = visible.copy()
    closes[:-1] &= ~visible[1:]
    last = places[1:][places[1:] > 0] - 1
    closes[last] = visible[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, places)
