"""Token counts of the sections of a text, from one encoding of the whole.

Encoding each section by itself would miscount, since tokens form across
section borders. Here the whole text is encoded once. The ids' byte lengths
give each token's place in the text, and the places are joined to the sections'
intervals. A token that crosses a border is allocated by an explicit rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import spare_name
from panelcraft.llm.files import token_sizes, tokenizer_file, whole_text_encoder
from panelcraft.llm.token_store import TOKENIZER
from panelcraft.llm.units import COLUMN_CHARS, runs
from panelcraft.sources.tables import table_path

SPANS = "array<struct<start: int, end: int>>"
RULES = ("first", "last", "split")


def attribute(sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens for each of the byte intervals ``[start, end)``, which ascend and
    don't overlap, when token i covers ``sizes[i]`` bytes after those before it."""
    borders = np.concatenate([[0], np.cumsum(sizes)])
    if rule == "split":
        through = np.interp(np.stack([starts, ends]), borders, np.arange(len(borders)))
        return through[1] - through[0]
    places = borders[:-1] if rule == "first" else borders[1:] - 1
    return (np.searchsorted(places, ends) - np.searchsorted(places, starts)).astype(float)


def count_by_section(docs: DataFrame, sections: Column, rule: str = "first", tokenizer: str | None = None,
                     text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole text, and
    ``section_tokens``, an array with the tokens of each of its ``sections``.

    ``sections`` gives each text's sections as character spans, start included
    and end not, in ascending order without overlap; gaps between them are
    allowed, and their tokens count for no section. ``rule`` allocates a token
    that crosses a border: to the section of its ``first`` byte, of its
    ``last`` byte, or ``split`` in proportion to its bytes in each. A missing
    text counts as empty; missing sections give an empty array. Columns of the
    two names are replaced, all others stay.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer or TOKENIZER))

    @F.arrow_udf("struct<n_tokens: bigint, section_tokens: array<double>>")
    def counted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        encode, width = whole_text_encoder(content.value), token_sizes(content.value)
        texts = texts.to_pylist()
        bounds = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = spans.flatten()
        first, last = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        borders = np.concatenate([[0], np.cumsum(bounds)])
        totals, shares = [], []
        for part in runs(texts, COLUMN_CHARS):
            ids, counts = encode(texts[part])
            ends = np.cumsum(counts)
            for i, (a, b) in enumerate(zip(ends - counts, ends), part.start):
                start, end = first[borders[i]:borders[i + 1]], last[borders[i]:borders[i + 1]]
                if texts[i] and not texts[i].isascii():  # characters to bytes
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                    start, end = place[np.minimum(start, len(place) - 1)], place[np.minimum(end, len(place) - 1)]
                shares.append(attribute(width[ids[a:b]], start, end, rule))
            totals.append(counts)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(totals) if totals else [], pa.int64()),
             pa.ListArray.from_arrays(pa.array(borders, pa.int32()),
                                      pa.array(np.concatenate(shares) if shares else [], pa.float64()))],
            names=["n_tokens", "section_tokens"])

    both = spare_name(docs, "counted")
    found = docs.withColumn(both, counted(F.col(text), sections))
    return found.withColumns({c: F.col(f"{both}.{c}") for c in ("n_tokens", "section_tokens")}).drop(both)


def line_spans(text: Column) -> Column:
    """The lines of a text as character spans, each with its line break. A missing or empty text has none."""

    @F.arrow_udf(SPANS)
    def lines(texts: pa.Array) -> pa.Array:
        starts, ends, borders = [], [], [0]
        for value in texts.to_pylist():
            sizes = np.array([len(line) + 1 for line in (value or "").split("\n")])
            sizes[-1] -= 1
            sizes = sizes[sizes > 0]
            ends.append(np.cumsum(sizes))
            starts.append(ends[-1] - sizes)
            borders.append(borders[-1] + len(sizes))
        sides = [pa.array(np.concatenate([*x, np.empty(0, np.int64)]), pa.int32()) for x in (starts, ends)]
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()),
                                        pa.StructArray.from_arrays(sides, names=["start", "end"]))

    return lines(text)


def document_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document spread over its lines, a token across a
    line break counting for the line it begins in. One row per document:
    its tokens, its lines and the tokens of each line."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    counted = count_by_section(docs, line_spans(F.col("text")))
    return counted.select("doc_id", "n_tokens", F.size("section_tokens").alias("n_lines"),
                          F.col("section_tokens").cast("array<bigint>").alias("line_tokens"))
