"""Byte-level BPE encoding and decoding that reproduces the merges of a rank file.

Instead of merging pair by pair, the encoder walks a piece of text once. An
Aho-Corasick automaton over the vocabulary, with bytes mapped to Latin-1
characters, names the longest token at every position. The walk takes the
longest token and backs off to shorter ones, or drops the last token taken,
whenever two neighbours could not stand side by side. Two tokens can exactly
when merging their joined bytes gives the same two back; that answer is kept for
each pair. A sequence whose neighbours are all compatible is the one that
merging gives, and every position is left for good once, so the time is linear
in the text. Many pieces are walked side by side, a token of each at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.files import tokenizer_file
from panelcraft.llm.units import SPACE, UnitEncoder, text_lists
from panelcraft.llm.workers import release_memory
from panelcraft.sources.tables import table_path

# The split pattern of the rank files: contractions, words, numbers, marks, space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
         .replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pieces of up to this many bytes are walked side by side, longer ones alone.
SHORT = 64
# Places for answers about pairs of tokens, a power of two. A new answer may take the place of another.
PAIRS = 1 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # The longest other token that each token starts with.
        self.shorter = {rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token, rank in ranks.items()}
        self.split: dict[int, tuple[int, int] | None] = {}
        self.unit = UnitEncoder(self.encode_units)
        self.base = max(ranks.values()) + 2  # -1 and every id fit below it
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.size = np.zeros(self.base, np.int64)
        self.next = np.full(self.base, -1)
        for rank, size in self.sizes.items():
            self.size[rank], self.next[rank] = size, -1 if self.shorter[rank] is None else self.shorter[rank]
        self.pairs = np.full(PAIRS, -1)

    def merge(self, data: bytes) -> list[int]:
        """The ids of a short byte string by merging the lowest-ranked pair, again and again."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            i = ranked.index(best := min(ranked))
            if best == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merging last joined into this one. A single byte
        is (-1, -1), and a token that merging never gives has none."""
        if token not in self.split:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
                i = ranked.index(best := min(ranked))
                if best == len(self.ranks):
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.split[token] = (-1, -1) if len(parts) == 1 else (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.split[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps ``left`` and ``right`` apart and whole; -1 as
        ``left`` stands for the start of a piece.

        Undoing the merges at the border from the last one back shows every pair
        that stood there. None may have been due before the merge that ended it.
        Of equal merges the one farther left comes first.
        """
        known = self.halves(right) is not None and (left < 0 or self.halves(left) is not None)
        if known and left >= 0:
            a, b, due = left, right, len(self.ranks)
            while True:
                if self.ranks.get(self.tokens[a] + self.tokens[b], due) < due:
                    known = False
                    break
                (_, inner), (outer, _) = self.halves(a), self.halves(b)
                if outer >= 0 and (b >= a or inner < 0):
                    b, due = outer, b + 1
                elif inner >= 0:
                    a, due = inner, a
                else:
                    break
        return known

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`compatible` for many pairs. Answers are kept in a table of fixed size."""
        pair = (left + 1) * self.base + right
        place = ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - PAIRS.bit_length())).astype(np.int64)
        known = self.pairs[place]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            asked, where = np.unique(pair[new], return_inverse=True)
            answers = np.array([self.compatible(p // self.base - 1, p % self.base) for p in asked.tolist()])
            known[new] = 2 * pair[new] + answers[where]
            self.pairs[place[new]] = known[new]
        return (known & 1).astype(bool)

    def longest(self, data: bytes) -> np.ndarray:
        """The longest token that begins at each byte."""
        found = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        best = self.bytes[np.frombuffer(data, np.uint8)]
        best[found[:, 0] + 1 - self.size[found[:, 1]]] = found[:, 1]  # ends ascend, so the longest stays
        return best

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        longest, fits = self.longest(data).tolist(), {}
        sizes, shorter, full = self.sizes, self.shorter, len(data)
        closed: set[int] = set()  # positions that no way leads through
        taken: list[int] = []
        at, last, token = 0, -1, longest[0]
        while True:
            while token is not None:
                end = at + sizes[token]
                if end not in closed:
                    if (last, token) not in fits:
                        fits[last, token] = self.compatible(last, token)
                    if fits[last, token]:
                        break
                token = shorter[token]
            if token is None:
                closed.add(at)
                token = taken.pop()
                at -= sizes[token]
                last = taken[-1] if taken else -1
            else:
                taken.append(token)
                if end == full:
                    return taken
                at, last, token = end, token, longest[end]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many pieces, one after another, and the number of ids of each.

        All pieces take their next token, or go back to a shorter one, at once.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = b"".join(pieces)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        starts = found[:, 0] + 1 - self.size[found[:, 1]]
        inside = owner[starts] == owner[found[:, 0]]
        longest = np.append(self.bytes[np.frombuffer(data, np.uint8)], 0)
        longest[starts[inside]] = found[inside, 1]

        alone = np.flatnonzero(sizes > SHORT)
        single = [self.encode_piece(pieces[i]) for i in alone.tolist()]
        depth = np.zeros(len(pieces), np.int64)
        taken = np.zeros((len(pieces), min(SHORT, sizes.max()) + 1), np.int32)
        taken[:, 0] = -1  # the start of a piece
        closed = np.zeros(len(pieces), np.uint64)  # a bit for each place that no way leads through
        start, piece = np.cumsum(sizes) - sizes, np.flatnonzero(sizes <= SHORT)
        at, token, one = np.zeros(len(piece), np.int64), longest[start[piece]], np.uint64(1)
        while len(piece):
            end = at + self.size[token]
            fit = (closed[piece] >> (end - 1).astype(np.uint64)) & one == 0
            fit[fit] = self.fit(taken[piece[fit], depth[piece[fit]]].astype(np.int64), token[fit])
            on = piece[fit]
            depth[on] += 1
            taken[on, depth[on]] = token[fit]
            at = np.where(fit, end, at)
            token = np.where(fit, longest[start[piece] + at], self.next[token])
            back = np.flatnonzero(token < 0)
            if len(back):
                off = piece[back]
                closed[off] |= one << (at[back] - 1).astype(np.uint64)
                token[back] = taken[off, depth[off]]
                at[back] -= self.size[token[back]]
                depth[off] -= 1
            going = at < sizes[piece]
            piece, at, token = piece[going], at[going], token[going]
        depth[alone] = [len(x) for x in single]
        ids = np.empty(depth.sum(), np.uint32)
        own = np.repeat(sizes <= SHORT, depth)
        ids[own] = taken[:, 1:][(np.arange(taken.shape[1] - 1) < depth[:, None]) & (sizes <= SHORT)[:, None]]
        ids[~own] = np.fromiter(chain.from_iterable(single), np.uint32)
        return ids, depth

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces: list[bytes] = []
        ends = np.zeros(len(units) + 1, np.int64)
        for i, unit in enumerate(units):
            if unit[1:].isalpha() and unit[0] == " ":  # a word is one match
                pieces.append(unit.encode())
            else:
                pieces += [p.encode() for p in self.pieces(unit)]
            ends[i + 1] = len(pieces)
        if not pieces:
            return np.empty(0, np.uint32), np.zeros(len(units), np.int64)
        ids, counts = self.encode_pieces(pieces)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteBpe:
    """One codec for each vocabulary and Python worker."""
    return ByteBpe(read_ranks(content))


def encode(docs: DataFrame, rank_file: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` as an array in column ``ids``.

    A missing or empty text has no ids. All other columns stay; a column
    already called ``ids`` is replaced. ``rank_file`` defaults to the
    multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_file(rank_file or RANK_FILE))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(content.value)
        for texts in batches:
            found = [codec.unit(part) for part in text_lists(texts)]
            counts = np.concatenate([c for _, c in found]) if found else np.empty(0, np.int64)
            values = np.concatenate([i for i, _ in found]) if found else np.empty(0, np.uint32)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, values.view(np.int32))
            del texts, found, counts, values, ends
        codec.unit.forget()  # the worker may serve other operators next
        release_memory()

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, rank_file: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the array ``ids`` stands for in column
    ``decoded``. Missing ids give no bytes; an id outside the vocabulary is an
    error."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_file(rank_file or RANK_FILE))

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        codec = _codec(content.value)
        return pa.array([codec.decode(np.asarray(row.values)) if row.is_valid else b"" for row in column], pa.binary())

    return docs.withColumn(decoded, joined(F.col(ids)))


def document_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document and decodes it again. One row per document: its
    token count and digests of the ids, as decimals joined by commas, and of
    the decoded bytes, which tell at once whether two runs or vocabularies agree."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    coded = decode(encode(docs))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
