"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from panelcraft.llm.units import ColumnEncoder


def tokenizer_file(name: str) -> bytes:
    """The content of a vocabulary file: a path, or a name in the folder that
    the environment variable TOKENIZER_DIR gives. Jobs read it where they are
    planned and broadcast it, a megabyte or two, so executors need no copy."""
    path = name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        return file.read()


def _byte_letters() -> np.ndarray:
    """The code of the character by which a byte-level vocabulary writes each
    byte: its own where that is visible, else one of those from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return np.array([b if b in visible else next(others) for b in range(256)], "<u4")


def _splits_words(content: bytes) -> bool:
    """Whether a tokenizer file leaves texts as they are and splits them by the
    byte-level pattern alone, which never parts letters in a row."""
    file = json.loads(content)
    split = file["pre_tokenizer"] or {}
    return (file["normalizer"] is None and file["truncation"] is None and file["padding"] is None
            and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and (file["post_processor"] or split)["type"] == "ByteLevel" and all(t["special"] for t in file["added_tokens"]))


@lru_cache(maxsize=2)
def whole_text_encoder(content: bytes) -> ColumnEncoder:
    """Encodes texts with a byte-level tokenizer file of the tokenizers
    library, without special tokens. One for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    model, letters, direct = tokenizer.model, _byte_letters(), _splits_words(content)

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A word of letters is one piece of the split pattern, so the model gets
        it at once. All other units are split by the tokenizer."""
        found: list[list[int]] = [[]] * len(units)
        words = [i for i, u in enumerate(units) if (u[1:] if u[:1] == " " else u).isalpha()] if direct else []
        data = np.frombuffer("\n".join([units[i] for i in words]).encode(), np.uint8)
        written = letters[data].tobytes().decode("utf-32-le")
        for i, word in zip(words, written.split(chr(letters[10]))):
            found[i] = [token.id for token in model.tokenize(word)]
        rest = [i for i, ids in enumerate(found) if not ids]
        for i, e in zip(rest, tokenizer.encode_batch_fast([units[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    return ColumnEncoder(encode)


@lru_cache(maxsize=2)
def token_sizes(content: bytes) -> np.ndarray:
    """The number of bytes that each id of a byte-level tokenizer file stands for."""
    tokenizer = Tokenizer.from_buffer(content)
    sizes = np.ones(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():  # one character stands for one byte
        sizes[i] = len(token)
    return sizes
