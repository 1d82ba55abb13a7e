"""Text quality by pairwise ranking, after Bradley and Terry.

Labelled texts give preference pairs: a good text is to rank above a bad one.
The chance that it does is the logistic function of the difference of their
strengths, and a text's strength is a weighted sum of what can be counted in it.
The weights follow from the logistic loss over the feature differences of all pairs.
How a text fares against all of the other kind depends on its strength alone, so a
histogram of strengths stands for the pairs. A quantile of the labelled texts'
strengths then tells good from bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.words import SPACES, text_runs, word_hashes
from panelcraft.session import materialize
from panelcraft.sources.tables import table_path

# Labelled texts whose measures are kept together.
PACK = 1 << 17
# Strengths, from their mean, at which texts are counted to find how others fare against them.
GRID = np.arange(-16, 16, 1 / 8) + 1 / 16
# Bends of the curve that turns a measure into its share of the strength.
KNOTS = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98)
PENALTY = 1e-3

# The score from which a text counts as good.
GOOD = 0.7

MEASURES = ("capitals", "digits", "marks", "exclamations", "breaks", "other bytes", "word length", "words",
            "distinct words", "distinct word pairs", "repeated neighbours", "commonest word")

_KIND = np.full(256, 5)  # letters in lower case and spaces have no measure of their own
_KIND[ord("A"):ord("Z") + 1] = 0
_KIND[ord("0"):ord("9") + 1] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_KIND[ord("!")] = 3
_KIND[ord("\n")] = 4
_KIND[128:] = 6


@dataclass(frozen=True)
class QualityModel:
    """The knots of each measure, the weights of their hinges, and the strength that stands for :data:`GOOD`."""

    knots: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of measures; :data:`GOOD` or more at and above the threshold."""
        odds = GOOD / (1 - GOOD) * np.exp(np.clip(_hinges(found, self.knots) @ self.weights - self.threshold, -500, 500))
        return odds / (1 + odds)


def measures(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A row of :data:`MEASURES` for each text of a run; all 0 for an empty one."""
    n = len(places) - 1
    owner = np.repeat(np.arange(n), np.diff(places))
    kinds = np.bincount(owner * 7 + _KIND[data], minlength=7 * n).reshape(n, 7)
    visible = np.bincount(owner[~SPACES[data]], minlength=n)
    hashes, borders = word_hashes(data, places)
    words = np.diff(borders)
    text = np.repeat(np.arange(n), words)
    same = text[1:] == text[:-1]
    repeated = np.bincount(text[1:][same & (hashes[1:] == hashes[:-1])], minlength=n)
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[same]

    def distinct(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many different values each text has, and how often its commonest one occurs."""
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        first = np.ones(len(values), bool)
        first[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        starts, most = np.flatnonzero(first), np.zeros(n, np.int64)
        np.maximum.at(most, owners[starts], np.diff(np.append(starts, len(values))))
        return np.bincount(owners[starts], minlength=n), most

    kept, commonest = distinct(hashes, text)
    kept_pairs, _ = distinct(pairs, text[1:][same])
    size, count = np.maximum(visible, 1), np.maximum(words, 1)
    return np.column_stack([
        *(kinds[:, k] / size for k in (0, 1, 2, 3, 4, 6)), np.log1p(visible / count), np.log1p(words),
        kept / count ** 0.9, kept_pairs / np.maximum(words - 1, 1), repeated / count, commonest / count])


def _hinges(found: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """The measures and what each has above its knots, in units of the knots' range."""
    spread = np.maximum(knots[:, -1:] - knots[:, :1], 1e-3)
    above = np.concatenate([found[:, :, None], np.maximum(found[:, :, None] - knots, 0)], axis=2)
    return np.minimum(above / spread, 20).reshape(len(found), -1)


def _places(strengths: np.ndarray) -> np.ndarray:
    """The nearest place on :data:`GRID` of each strength."""
    return np.clip(np.floor((strengths - GRID[0]) / (GRID[1] - GRID[0]) + 0.5), 0, len(GRID) - 1).astype(np.int64)


def _summed(packs: DataFrame, part: Callable[[np.ndarray, int], np.ndarray], size: int) -> np.ndarray:
    """``part``, ``size`` numbers for the measures of some texts and their quality,
    summed for the bad texts and for the good. The order of the sum is fixed."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                total = np.zeros((2, size))
                for kind, name in enumerate(("bad", "good")):
                    found = np.frombuffer(batch.column(name)[row].as_py()).reshape(-1, len(MEASURES))
                    for start in range(0, len(found), 8192):
                        total[kind] += part(found[start:start + 8192], kind)
                yield pa.RecordBatch.from_arrays([batch.column("pack").slice(row, 1), pa.array([total.tobytes()])], names=["pack", "sums"])

    table = packs.mapInArrow(sums, "pack bigint, sums binary").toArrow().sort_by("pack")
    return sum((np.frombuffer(t.as_py()).reshape(2, size) for t in table["sums"]), np.zeros((2, size)))


def _counted(packs: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each column of ``values`` of all measures its different values to three
    digits, ascending, and how many texts have at most that."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in ("bad", "good"):
                for data in batch.column(name).to_pylist():
                    for i, column in enumerate(values(np.frombuffer(data).reshape(-1, len(MEASURES))).T):
                        part, power = np.frexp(column)
                        found, n = np.unique(np.ldexp(np.round(part * 4096) / 4096, power), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i)), pa.array(found), pa.array(n)], names=["column", "value", "n"])

    table = (packs.mapInArrow(counts, "column bigint, value double, n bigint").groupBy("column", "value").agg(F.sum("n").alias("n"))
             .toArrow().sort_by([("column", "ascending"), ("value", "ascending")]))
    column, value, n = (table[c].to_numpy() for c in ("column", "value", "n"))
    return {int(i): (value[column == i], np.cumsum(n[column == i])) for i in np.unique(column)}


def rank_pairs(packs: DataFrame, rounds: int = 30) -> QualityModel:
    """A model from the measures of all good and bad texts, in :func:`measured_packs`.

    Every good text is compared with every bad one. The weights have the smallest
    logistic loss over these pairs, found by Newton steps. The threshold is the
    strength that as many labelled texts stay below as are bad. Without texts of
    both kinds nothing can be preferred, and every text scores :data:`GOOD`.
    """
    n = _summed(packs, lambda found, kind: np.array([len(found)]), 1)[:, 0]
    if not n.all():
        return QualityModel(np.zeros((len(MEASURES), 1)), np.zeros(2 * len(MEASURES)), 0.0)
    knots = np.array([values[np.searchsorted(upto, np.array(KNOTS) * upto[-1])] for _, (values, upto) in sorted(_counted(packs, lambda found: found).items())])
    size, places = len(MEASURES) * (1 + len(KNOTS)), len(GRID)
    mean = _summed(packs, lambda found, kind: _hinges(found, knots).sum(axis=0), size).sum(axis=0) / n.sum()
    loses = 1 / (1 + np.exp(GRID[None, :] - GRID[:, None]))  # the chance that a text of the first strength is preferred to one of the second
    weights = np.zeros(size)
    for _ in range(rounds):
        bad, good = _summed(packs, lambda found, kind: np.bincount(_places((_hinges(found, knots) - mean) @ weights), minlength=places), places) / n[:, None]
        wrong = loses @ good, -(bad @ loses)  # of a bad text against all good ones, and of a good one
        sure = loses * (1 - loses)
        bends = sure @ good, bad @ sure

        def sums(found: np.ndarray, kind: int) -> np.ndarray:
            x = _hinges(found, knots) - mean
            strengths = x @ weights
            at = _places(strengths)
            among = (at[:, None] == np.arange(places)).astype(np.float64)
            return np.concatenate([np.interp(strengths, GRID, wrong[kind]) @ x, ((x * bends[kind][at, None]).T @ x).ravel(), (among.T @ x).ravel()])

        slopes, squares, parts = np.split(_summed(packs, sums, size + size ** 2 + places * size) / n[:, None], [size, size + size ** 2], axis=1)
        low, high = parts.reshape(2, places, size)
        both = low.T @ sure @ high
        bend = squares.sum(axis=0).reshape(size, size) - both - both.T + PENALTY * np.eye(size)
        step = np.linalg.solve(bend, -slopes.sum(axis=0) - PENALTY * weights)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    values, upto = _counted(packs, lambda found: (_hinges(found, knots) @ weights)[:, None])[0]
    below = np.searchsorted(upto, n[0])
    return QualityModel(knots, weights, float(values[below:below + 2].mean()))


def measured_packs(docs: DataFrame, labels: DataFrame, size: int = PACK) -> DataFrame:
    """The measures of all labelled texts in packs of about ``size``: ``pack``, ``bad`` and ``good``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, places in text_runs(batch.column(1)):
                found = pa.array(measures(data, places).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, part.stop - part.start),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(found) + 1, len(MEASURES)), pa.int32()), found)],
                    names=["doc_id", "measures"])

    def packed(table: pa.Table) -> pa.Table:
        found = np.array(table["measures"].combine_chunks().flatten()).reshape(-1, len(MEASURES))
        order = np.lexsort(found.T)  # rows arrive in no set order
        found, good = found[order], np.array(table["quality"])[order] == 1
        return pa.table({"pack": table["pack"][:1], "bad": pa.array([found[~good].tobytes()]), "good": pa.array([found[good].tobytes()])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, measures array<double>").join(labels, "doc_id"))
    packs = max(1, -(-rows.count() // size))
    return materialize(rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(packs)).alias("pack"), "quality", "measures")
                       .groupBy("pack").applyInArrow(packed, "pack bigint, bad binary, good binary"))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the ``text`` of ``docs`` and ``labels``, whose ``quality`` is
    1 for the ids of good texts and 0 for those of bad ones.

    Other labels and labels without a text don't count, repeated ones count
    once, and an id labelled both ways counts as both. A missing text counts as
    empty. All labelled texts are read whole, and the driver receives sums only.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int")).distinct()
    return rank_pairs(measured_packs(docs, labels))


def score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole ``text`` from 0 to 1 in column
    ``name``, which replaces one of that name. A missing text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(measures(data, places)) for _, data, places in text_runs(texts)]
        return pa.array(np.concatenate(found) if found else np.empty(0))

    return docs.withColumn(name, scored(F.col(text)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document by the quality labels of others. Three quarters of
    the ids, by a checksum, may train the model; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out)
    model = train(docs, labels)
    return (score(docs, model).select("doc_id", "held_out", "score")
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
