"""Token operators against the tokenizers' own libraries, and exact round trips."""

from __future__ import annotations

import gc
import os
import random
import sys
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcraft.llm import byte_bpe, section_tokens, token_store
from panelcraft.llm.files import tokenizer_file, whole_text_encoder
from panelcraft.llm.units import ColumnEncoder, UnitEncoder, unit_starts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file(byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_library_and_decodes(docs, texts, ranks):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row["_found"] == 1


def test_random_strings_of_awkward_characters(ranks):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_bpe.ByteBpe(ranks), random.Random(5)
    made = ["".join(rng.choices("ab the\n\t  \x1c\x85　é日🙂'sS'll12½.,!", k=rng.randint(0, 50))) for _ in range(3000)]
    ids, counts = codec.unit(made)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [own.encode_ordinary(t) for t in made]


def test_whole_texts_equal_library_with_little_memory(library):
    encode, rng = whole_text_encoder.__wrapped__(tokenizer_file(token_store.TOKENIZER)), random.Random(6)
    encode.most_units = 1000
    for _ in range(8):
        # Made up for the test.
        made = ["".join(rng.choices("ab the\n\t  \x85　éñ日🙂'sS'll12½.,!$%-_&", k=rng.randint(0, 50))) for _ in range(400)]
        ids, counts = encode(made)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library(t) for t in made]


def test_units_that_came_up_again_are_encoded_once():
    seen = []

    def encode(units):
        seen.extend(units)
        return np.array([len(u) for u in units], np.uint32), np.ones(len(units), np.int64)

    encoder = UnitEncoder(encode, most_units=20)
    for i in range(10):
        encoder(["common words " + " ".join(f"rare{i}x{j}" for j in range(10))])
    assert seen.count("common") == seen.count(" words") == 1
    assert len(encoder.slots) <= 20 + 12


def test_repeated_words_are_not_made_into_strings():
    encoder, held = whole_text_encoder.__wrapped__(tokenizer_file(token_store.TOKENIZER)), []
    encode = encoder.encode

    def counted(units):
        held.append(sys.getallocatedblocks())
        return encode(units)

    encoder.encode = counted
    text = "some words " * 50_000
    before = sys.getallocatedblocks()
    encoder([text])
    assert held[0] - before < 10_000


def test_whole_texts_equal_library_beside_marks_and_rare_spaces(library):
    encode, rng = whole_text_encoder.__wrapped__(tokenizer_file(token_store.TOKENIZER)), random.Random(7)
    # Made up for the test.
    made = ["".join(rng.choices("aZß×÷жकी語“”—…\u2003\u3000\u1680\xa0\x1c\x85 \n,.'!-9", k=rng.randint(0, 30))) for _ in range(4000)]
    made += ["", None, " ", "\n", ",", "a\n", "\na", " a", "a "]
    ids, counts = encode(made)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library(t) for t in made]


def test_units_begin_with_single_spaces_line_breaks_and_closing_marks():
    texts = ["One two, été.", "", "a  b\nc", "\n\nd's"]
    data = "".join(texts).encode()
    borders = np.cumsum([0, *(len(t.encode()) for t in texts)])
    starts = [*unit_starts(np.frombuffer(data, np.uint8), borders), len(data)]
    units = [data[a:b].decode() for a, b in zip(starts, starts[1:])]
    assert units == ["One", " two", ",", " été", ".", "a  b", "\n", "c", "\n\nd's"]


def test_column_encoder_keeps_units_that_came_up_again():
    seen = []

    def encode(units):
        seen.extend(units)
        return np.array([len(u) for u in units], np.uint32), np.ones(len(units), np.int64)

    encoder = ColumnEncoder(encode, most_units=20)
    for i in range(10):
        text = "common words " + " ".join(f"rare{i}x{j}" for j in range(10))
        ids, counts = encoder([text, None])
        assert (ids.tolist(), counts.tolist()) == ([6, 6] + [8] * 10, [12, 0])
    assert seen.count("common") == seen.count(" words") == 1
    assert len(encoder.slots) <= 20 + 12


def test_no_search_for_cycles_while_encoding():
    searching = []

    def encode(units):
        searching.append(gc.isenabled())
        return np.zeros(len(units), np.uint32), np.ones(len(units), np.int64)

    UnitEncoder(encode)(["some words"])
    assert searching == [False] and gc.isenabled()


def test_empty_table(no_docs, spark, scratch):
    assert byte_bpe.decode(byte_bpe.encode(no_docs)).count() == 0
    assert section_tokens.count_by_section(no_docs, section_tokens.line_spans(F.col("text"))).count() == 0
    token_store.write_store(no_docs, f"{scratch}/store")
    assert token_store.read_store(spark, f"{scratch}/store").count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_store_gives_ids_back_in_order(docs, texts, library, spark, scratch, bits):
    token_store.write_store(docs, f"{scratch}/store", bits=bits)
    rows = token_store.read_store(spark, f"{scratch}/store").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        wanted = np.array([*library(text), 0], "<u4")
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(wanted.tobytes()))
        start += len(wanted)


@pytest.mark.parametrize("n", [1, 7, 8, 1000])
@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(n, bits):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
    assert (token_store.join_planes(token_store.shuffle_planes(ids, bits), n) == ids).all()


def test_tokens_of_lines(docs, texts, library):
    rows = section_tokens.count_by_section(docs, section_tokens.line_spans(F.col("text"))).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library(text)) == sum(row.section_tokens)
        assert len(row.section_tokens) == len(text.splitlines()) if text.isascii() else True


def test_rules_for_crossing_tokens():
    sizes, starts, ends = np.array([2, 4, 1]), np.array([0, 3]), np.array([3, 7])
    count = lambda rule: section_tokens.attribute(sizes, starts, ends, rule).tolist()
    assert (count("first"), count("last"), count("split")) == ([2, 1], [1, 2], [1.25, 1.75])
