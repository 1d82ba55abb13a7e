"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it.
Its hard negatives for a positive are the best rows of other labels whose score
lies in a window below the positive's. Rows are kept in blocks with one sorted
list for each dimension. For an anchor the lists are read from the end that its
component's sign prefers, every row met is scored in full, and the values at the
current depth bound what any row not met yet could score. Reading stops once that
bound is strictly below the last place of every window, so no tie is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores this many percent of its positive's score.
LOWEST, HIGHEST = 30, 90

# Rows in a block of candidates, and in one of anchors. Larger tables have more blocks, not larger ones.
BLOCK = 8192
ANCHORS = 2048

_CANDIDATES = "size int, block int, ids binary, labels binary, parts binary, lists binary"
_QUERIES = "size int, asked int, anchors binary, kinds binary, wholes binary, positives binary, lows binary, highs binary"
_FOUND = "anchor_id bigint, positive_id bigint, found_id bigint, score bigint"
_NO_LIMIT = 1 << 62


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and ``parts``, the components times
    ``scale`` rounded down, of the rows that take part."""
    values = F.col("embedding").cast("array<double>")
    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("values"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("values") > 0)
                   & F.forall("values", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .select("vec_id", F.struct("label", F.transform("values", lambda x: F.floor(x * scale)).alias("parts")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row"))
            .select("vec_id", "row.label", F.size("row.parts").alias("size"), "row.parts"))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.ascontiguousarray(column.to_numpy().astype(np.int64))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.array(column.combine_chunks().flatten()).astype(np.int64).reshape(rows, -1)


def candidate_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """The rows in blocks of equal vector length, with the ascending order of each dimension."""

    def packed(table: pa.Table) -> pa.Table:
        parts = _matrix(table["parts"], table.num_rows)
        lists = np.argsort(parts, axis=0, kind="stable").astype(np.int32).T
        return pa.table({"size": table["size"][:1], "block": table["block"][:1], "ids": [_numbers(table["vec_id"]).tobytes()],
                         "labels": [_numbers(table["label"]).tobytes()], "parts": [parts.tobytes()],
                         "lists": [np.ascontiguousarray(lists).tobytes()]}, schema=pa.schema([
                             ("size", pa.int32()), ("block", pa.int32()), *((n, pa.binary()) for n in ("ids", "labels", "parts", "lists"))]))

    return (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("size", "block").applyInArrow(packed, _CANDIDATES))


def query_blocks(queries: DataFrame, blocks: int) -> DataFrame:
    """The anchors in blocks, one entry for each window (``low`` to ``high``) of an anchor."""
    names = {"vec_id": "anchors", "label": "kinds", "positive_id": "positives", "low": "lows", "high": "highs"}

    def packed(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("vec_id", "ascending"), ("positive_id", "ascending")])
        made = {new: [_numbers(table[old]).tobytes()] for old, new in names.items()}
        made["wholes"] = [_matrix(table["parts"], table.num_rows).tobytes()]
        made |= {"size": table["size"][:1], "asked": table["asked"][:1]}
        order = ["size", "asked", "anchors", "kinds", "wholes", "positives", "lows", "highs"]
        return pa.table([pa.array(made[n], pa.binary()) if n not in ("size", "asked") else made[n] for n in order], names=order)

    return (queries.withColumn("asked", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("size", "asked").applyInArrow(packed, _QUERIES))


def best_in_windows(anchor: np.ndarray, allowed: np.ndarray, parts: np.ndarray, lists: np.ndarray,
                    windows: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window the rows among the ``allowed`` ones whose score lies in
    it, with their scores: all that can be among its ``most`` highest, ties included."""
    used = np.flatnonzero(anchor)
    rising = anchor[used] < 0  # a negative component prefers small values
    total, depth, step = len(parts), 0, 32
    seen = np.zeros(total, bool)
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    while True:
        end = min(total, depth + step)
        places = np.arange(depth, end)
        met = lists[used[:, None], np.where(rising[:, None], places, total - 1 - places)]
        fresh = np.zeros(total, bool)
        fresh[met.ravel()] = True
        fresh &= ~seen
        seen |= fresh
        if 2 * seen.sum() > total or not len(used):  # the lists hold few new rows by now, so the rest is read at once
            fresh |= ~seen
            end = total
        new = np.flatnonzero(fresh & allowed)
        rows, scores = np.append(rows, new), np.append(scores, parts[new] @ anchor)
        bound = -_NO_LIMIT if end == total else int((parts[met[:, -1], used] * anchor[used]).sum())
        found, open_ = [], False
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            last = low
            if len(inside) > most:
                last = np.partition(scores[inside], len(inside) - most)[len(inside) - most]
                inside = inside[scores[inside] >= last]
            elif len(inside) == most:
                last = scores[inside].min()
            found.append((rows[inside], scores[inside]))
            open_ |= bound >= last
        if not open_:
            return found
        depth, step = end, 2 * step


def search(candidates: DataFrame, queries: DataFrame, blocks: tuple[int, int], same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of each query's window, by score and then id:
    ``anchor_id``, ``positive_id``, ``found_id``, ``score`` and ``rank``.

    Every block of anchors meets every block of candidates, each pair in a row of
    its own that Spark can place anywhere; an anchor's best rows of all blocks
    are merged afterwards.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {n: np.frombuffer(batch.column(n)[row].as_buffer(), np.int32 if n == "lists" else np.int64)
                      for n in batch.schema.names if n not in ("size", "block", "asked")}
                ids, labels, anchors = at["ids"], at["labels"], at["anchors"]
                parts, lists, wholes = at["parts"].reshape(len(ids), -1), at["lists"].reshape(-1, len(ids)), at["wholes"].reshape(len(anchors), -1)
                if np.abs(parts).max() * float(np.abs(wholes).max()) * parts.shape[1] >= 1 << 53:
                    raise ValueError("components are too large for exact scores")
                exact = parts.astype(np.float64)  # whole numbers below 2**53 are exact and multiply faster
                out = []
                starts = np.flatnonzero(np.diff(anchors, prepend=anchors[0] - 1))
                for start, end in zip(starts, np.append(starts[1:], len(anchors))):
                    allowed = (labels == at["kinds"][start]) == same_label
                    allowed &= ids != anchors[start]
                    windows = list(zip(at["lows"][start:end].tolist(), at["highs"][start:end].tolist()))
                    for i, (found, scores) in enumerate(best_in_windows(wholes[start].astype(np.float64), allowed, exact, lists, windows, most)):
                        out.append((np.full(len(found), anchors[start]), np.full(len(found), at["positives"][start + i]), ids[found],
                                    scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["anchor_id", "positive_id", "found_id", "score"])

    count, asked = blocks
    left = candidates.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    right = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return (left.join(right, ["size", "block", "asked"]).mapInArrow(searched, _FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def _part(score: Column, percent: int) -> Column:
    """``percent`` of a whole number, rounded down, without leaving whole numbers."""
    times = score * F.lit(percent).cast("long")
    return F.call_function("div", times - F.pmod(times, F.lit(100)), F.lit(100))


def mine(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``,
    ``embedding``) whose ``vec_id`` meets the condition ``anchors``.

    Scores are inner products of the components times 256, rounded down; higher
    ones come first, equal ones by ``vec_id``. For each anchor and each of its
    ``positives`` best rows of the same label, returns the ``negatives`` best rows
    of other labels that score ``lowest`` to ``highest`` percent of the positive:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. Fewer, or none, if there are no more.

    Rows without id, label or vector take no part, nor do those with a missing or
    non-finite component. Vectors meet only those of their own length. Of several
    rows with one id the smallest by label and components counts.
    """
    rows = materialize(integer_vectors(vectors))
    chosen = rows.where(anchors)
    blocks = max(1, -(-rows.count() // BLOCK)), max(1, -(-chosen.count() // ANCHORS))
    candidates = materialize(candidate_blocks(rows, blocks[0]))

    unlimited = chosen.select("*", F.lit(0).alias("positive_id"), F.lit(-_NO_LIMIT).alias("low"), F.lit(_NO_LIMIT).alias("high"))
    best = materialize(search(candidates, query_blocks(unlimited, blocks[1]), blocks, True, positives)
                       .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = chosen.join(best, chosen["vec_id"] == best["anchor_id"]).select(
        "vec_id", "label", "size", "parts", "positive_id", (-_part(-F.col("positive_score"), lowest)).alias("low"),
        _part(F.col("positive_score"), highest).alias("high"))
    found = search(candidates, query_blocks(windows, blocks[1]), blocks, False, negatives)
    return (found.join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
