"""Whole-text tokenization that encodes each distinct unit of text once.

Byte-level BPE never merges across a single space between two visible
characters: the space opens the next word. Texts can therefore be cut there
into units, each distinct unit encoded once, and the ids put together again
without changing the result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcraft.llm.workers import no_cycle_search

# Unicode white space, as the split patterns of the tokenizers define it.
SPACE = "\t-\r \x85\xa0  -     　"
_OTHER = SPACE.replace(" ", "", 1)
_WHITE = frozenset(filter(re.compile(f"[{SPACE}]").match, map(chr, range(0x3001))))
_JOINT = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")
_RUN = re.compile(f"[{_OTHER}](?:(?<= [{_OTHER}])| )")

# Marks that form one token or more of their own after a letter. An apostrophe can open a short form.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# Texts are encoded in runs of about this many characters.
RUN_CHARS = 1 << 19
# A :class:`ColumnEncoder` takes longer runs, in which more words come up again.
COLUMN_CHARS = 1 << 21


def cut(text: str) -> list[str]:
    """The units of a text. The first of a line starts with an added space, which
    marks that none stood before it, as does a line break; every other unit lost one."""
    lines = text.split("\n")
    if len(lines) == 1 or any(not line or line[0] in _WHITE or line[-1] in _WHITE for line in lines):
        return _cut_line(text)
    # A single line break between visible characters is a token of its own.
    parts = _cut_line(lines[0])
    for line in lines[1:]:
        parts.append(" \n")
        parts += _cut_line(line)
    return parts


def _cut_line(text: str) -> list[str]:
    parts = text.split(" ")
    if "" in parts or _RUN.search(text):
        parts = _JOINT.split(text)
    parts[0] = " " + parts[0]
    return parts


def plain(unit: str) -> str:
    """The text that a unit of :func:`cut` stands for."""
    return unit[1:] if unit[0] == " " else " " + unit


def runs(texts: Sequence[str | None], most: int = RUN_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``most`` characters, one text at least."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text or "") > most:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def text_lists(texts: pa.Array, most: int = RUN_CHARS) -> Iterator[list[str | None]]:
    """The texts of a column as lists of about ``most`` characters, one text at
    least, so that only one run at a time is held as Python strings."""
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        before = ends[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, end - start).to_pylist()
        start = end


class _Slots(dict):
    """Numbers new keys as they are looked up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        self[unit] = slot = len(self)
        self.new.append(unit)
        return slot


class UnitEncoder:
    """Encodes texts through ``encode``, which maps a list of unit texts to
    their ids, one after another, and the number of ids of each.

    Once the memory of known units holds ``most_units`` of them or ``most_chars``
    characters, only those that came up again are kept, or none if they are more
    than half, so it stays bounded however many texts pass.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 most_units: int = 300_000, most_chars: int = 12 << 20) -> None:
        self.encode, self.most_units, self.most_chars = encode, most_units, most_chars
        self.forget()

    def forget(self) -> None:
        """Empties the memory of known units."""
        self.slots, self.chars = _Slots(), 0
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.again = np.zeros(0, bool)

    def _thin(self) -> None:
        """Forgets the units that came up in one run of texts only."""
        known = np.flatnonzero(self.again)
        units = [unit for unit, again in zip(self.slots, self.again.tolist()) if again]
        chars = sum(map(len, units))
        ids, counts = self._take(known)
        self.forget()
        if 2 * len(units) > self.most_units or 2 * chars > self.most_chars:
            return
        for unit in units:
            self.slots[unit]
        self.slots.new.clear()
        self.chars = chars
        self.starts, self.counts, self.again = (np.zeros(len(units), t) for t in (np.int64, np.int64, bool))
        self._add(np.arange(len(units)), ids, counts)

    def _add(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[slots] = self.used + np.cumsum(counts) - counts
        self.counts[slots] = counts
        self.used += len(ids)

    def _take(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts[slots]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[slots] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[at], counts

    def _learn(self) -> None:
        """Encodes the units seen for the first time. Tokens never reach from a
        letter into the marks after it, so units that close with marks are made
        of the unit without them and the marks."""
        new = self.slots.new
        if not new:
            return
        first = len(self.slots) - len(new)
        closed = [(first + i, self.slots[bare], self.slots[" " + u[len(bare):]])
                  for i, u in enumerate(new[:]) if u[-1] in MARKS and (bare := u.rstrip(MARKS))[-1:].isalpha()]
        more = len(self.slots) - len(self.starts)
        self.starts, self.counts = (np.concatenate([x, np.zeros(more, np.int64)]) for x in (self.starts, self.counts))
        made = np.array(closed, np.int64).reshape(-1, 3)
        # A unit without its marks can itself be new, and it never ends in one.
        rest = np.setdiff1d(np.arange(first, len(self.slots)), made[:, 0])
        self._add(rest, *self.encode([plain(new[i]) for i in rest - first]))
        if closed:
            ids, counts = self._take(made[:, 1:].ravel())
            self._add(made[:, 0], ids, counts.reshape(-1, 2).sum(axis=1))
        self.chars += sum(map(len, new))
        new.clear()

    @no_cycle_search()
    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and each text's count.
        A missing text has none."""
        if len(self.slots) > self.most_units or self.chars > self.most_chars:
            self._thin()
        known = len(self.slots)
        units: list[str] = []
        ends = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            if text:
                units += cut(text)
            ends[i + 1] = len(units)
        slots = np.fromiter(map(self.slots.__getitem__, units), np.int64, len(units))
        self._learn()
        self.again = np.concatenate([self.again, np.zeros(len(self.slots) - len(self.again), bool)])
        self.again[slots[slots < known]] = True
        ids, counts = self._take(slots)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])


def _pairs(chars: Iterable[str], end: bool) -> np.ndarray:
    """For every pair of bytes, whether it can be the last (``end``) or the
    first two bytes of a text that ends or begins with one of ``chars``."""
    table = np.zeros((256, 256), bool)
    for code in map(str.encode, chars):
        if len(code) > 1:
            table[tuple(code[-2:] if end else code[:2])] = True
        else:
            table[(slice(None), code[0]) if end else code[0]] = True
    return table


# Some visible characters share their pair with white space. No cut is made beside them, which changes no ids.
_WHITE_BEFORE, _WHITE_AFTER = _pairs(_WHITE, end=True), _pairs(_WHITE, end=False)
_LETTER_BEFORE = _pairs(filter(str.isalpha, map(chr, range(0x800))), end=True)
_IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))


def unit_starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where the units of texts begin, whose UTF-8 bytes lie one after another
    and begin at ``borders``. A unit begins with each text, with a single space
    or line break between visible characters, after such a line break, and with
    a mark after a letter. No token reaches across these places."""
    padded = np.pad(data, 2)
    first = np.zeros(len(data) + 1, bool)
    first[borders] = True
    gaps = np.flatnonzero((data == 32) | (data == 10))
    gaps = gaps[~(_WHITE_BEFORE[padded[gaps], padded[gaps + 1]] | _WHITE_AFTER[padded[gaps + 3], padded[gaps + 4]])]
    first[gaps] = True
    first[gaps[data[gaps] == 10] + 1] = True
    marks = np.flatnonzero(_IS_MARK[data])
    first[marks[_LETTER_BEFORE[padded[marks], padded[marks + 1]]]] = True
    return np.flatnonzero(first[:-1])


class ColumnEncoder(UnitEncoder):
    """A :class:`UnitEncoder` that cuts and numbers units as Arrow columns, so
    only units seen for the first time are made into Python strings. Each call
    numbers the known units again, which pays for runs of ``COLUMN_CHARS``."""

    def forget(self) -> None:
        super().forget()
        self.slots = pa.array([], pa.large_string())

    def _thin(self) -> None:
        known = np.flatnonzero(self.again)
        units, (ids, counts) = self.slots.take(pa.array(known)), self._take(known)
        self.forget()
        if 2 * len(units) <= self.most_units and 2 * units.nbytes <= self.most_chars:
            self._keep(units, ids, counts)

    def _keep(self, units: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Adds units that are not known yet."""
        first, more = len(self.slots), len(units)
        self.slots = pa.concat_arrays([self.slots, units])
        self.chars = self.slots.nbytes
        self.starts, self.counts, self.again = (
            np.concatenate([x, np.zeros(more, x.dtype)]) for x in (self.starts, self.counts, self.again))
        self._add(np.arange(first, first + more), ids, counts)

    @no_cycle_search()
    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.slots) > self.most_units or self.chars > self.most_chars:
            self._thin()
        known = len(self.slots)
        _, borders, data = pa.array([text or "" for text in texts], pa.large_string()).buffers()
        borders = np.frombuffer(borders, np.int64)[:len(texts) + 1]
        starts = unit_starts(np.frombuffer(data, np.uint8)[:borders[-1]], borders)
        units = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, borders[-1])), data])
        units = units.dictionary_encode()
        # Known units come first and differ, so each gets its slot as its number again.
        numbered = pa.concat_arrays([self.slots, units.dictionary]).dictionary_encode()
        found = numbered.indices.to_numpy()[known:]
        self.again[found[found < known]] = True
        slots = found[units.indices.to_numpy()]
        if new := numbered.dictionary[known:].to_pylist():
            self._keep(pa.array(new, pa.large_string()), *self.encode(new))
        ids, counts = self._take(slots)
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(ends[np.searchsorted(starts, borders)])
