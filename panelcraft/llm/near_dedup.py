"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a text's sketch keeps the smallest k
of its own. Texts that hold mostly the same shingles share many retained values,
so lists of the texts that retain a value (inverted lists) bring likely pairs
together. The sketch of a pair's union then estimates the similarity, and the full
shingle sets decide. The groups of linked texts are what counts, so pairs whose
texts are already linked through others are never compared: a group of copies
costs a few comparisons for each of them, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.words import mix, text_runs, word_hashes
from panelcraft.llm.workers import release_memory
from panelcraft.operators.components import connected_components
from panelcraft.session import materialize
from panelcraft.sources.tables import table_path

WIDTH = 5
PERCENT = 80
SKETCH = 64
# Bits of a set's parity.
PARITY = 1024

# Marks by which documents are picked, in words of 64.
MARKS = 1 << 24

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(data: np.ndarray, places: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The hashes of each text's distinct shingles in ascending order: every
    ``width`` words in a row, or all words of a shorter text."""
    words, borders = word_hashes(data, places)
    joined = words
    for n in range(1, min(width, len(words))):
        joined = mix(joined[:len(words) - n] * _STEP + words[n:])
    for start, end in zip(borders, borders[1:]):
        if end - start >= width:
            yield np.unique(joined[start:end - width + 1])
        elif end > start:
            whole = words[start:start + 1]
            for word in words[start + 1:end]:
                whole = mix(whole * _STEP + word)
            yield whole
        else:
            yield words[:0]


def parity(shingles: np.ndarray) -> np.ndarray:
    """Of each of :data:`PARITY` parts of the hash range, whether an odd number of shingles falls there, as packed bits."""
    counts = np.bincount((shingles & np.uint64(PARITY - 1)).astype(np.int64), minlength=PARITY)
    return np.packbits(counts & 1).view(np.int64)


def sketch_texts(docs: DataFrame, width: int, size: int | None = None) -> DataFrame:
    """For each text the number of its distinct shingles, two sums that tell
    equal sets, the ``size`` smallest shingle hashes, or all, and the set's parity."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, places in text_runs(batch.column(1)):
                sets = list(shingle_sets(data, places, width))
                kept = [s[:size] for s in sets]
                sums = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for salt in (1, 2)]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in kept])])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.start, part.stop - part.start),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64))),
                    pa.array([parity(s) for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "sum_1", "sum_2", "sketch", "parity"])
                del data, places, sets, kept
            del batch
        release_memory()

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sketched, "doc_id bigint, n_shingles bigint, sum_1 bigint, sum_2 bigint, sketch array<bigint>, parity array<bigint>"))


def picked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, without a shuffle of all texts.

    Each id sets one of :data:`MARKS` marks, about ten megabytes at most, which go
    to every task. Only documents whose mark is set meet the ids themselves.
    """
    mark = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    bit = F.expr("shiftleft(1L, CAST(mark % 64 AS INT))")
    marks = (ids.select(mark.alias("mark")).groupBy(F.shiftright("mark", 6).alias("word")).agg(F.bit_or(bit).alias("bits")))
    likely = (docs.withColumn("mark", mark).withColumn("word", F.shiftright("mark", 6)).join(F.broadcast(marks), "word")
              .where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns))
    # Not a semi join, which Spark would move ahead of the marks.
    return likely.join(ids.distinct(), "doc_id").select(*docs.columns)


def run_length(percent: int, size: int, missed: float = 2e-6) -> int:
    """How many neighbours in a row two similar texts surely share somewhere
    among ``size`` retained values of their union. Each is shared with a chance
    of ``percent``; the longest run that is absent no likelier than ``missed``."""
    part, length = percent / 100, 1
    while length < size:
        absent = [1.0] * (length + 1)  # the chance of no run that is one longer, by the values seen so far
        while len(absent) <= size:
            absent.append(sum((1 - part) * part ** i * absent[-1 - i] for i in range(length + 1)))
        if absent[size] > missed:
            break
        length += 1
    return length


def inverted_lists(sketches: DataFrame, percent: int, size: int) -> DataFrame:
    """Which texts retain what: ``value``, ``id``.

    A text with more shingles than its sketch holds is listed under each few
    values that it retains in a row. Similar texts share such a row somewhere;
    those that have a passage or common words alike hardly ever do. A sketch
    that holds all shingles is listed under the rarest only, as many as two
    similar texts can't all miss. Texts just under ``size`` are listed in both ways.
    """
    length = run_length(percent, size)
    rows = F.transform(F.sequence(F.lit(1), F.size("sketch") - length + 1), lambda i: F.xxhash64(F.slice("sketch", i, length)))
    longer = (sketches.where((F.col("n") * 100 >= size * percent) & (F.size("sketch") >= length))
              .select(F.explode(rows).alias("value"), "id"))

    values = sketches.where(F.col("n") <= size).select("id", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ranked = (values.join(shared, "value").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("common")))  # a sketch at most
    # Values of one text alone come first.
    listed = F.size("common") - F.ceil(F.col("n") * percent / 100) + 1
    short = ranked.where(listed > 0).select(F.explode(F.slice("common", 1, listed.cast("int"))).alias("entry"), "id")
    return longer.union(short.select("entry.value", "id"))


def _estimated(pairs: DataFrame, sketches: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose union's sketch leaves them a chance, with the ``estimate``."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    both = F.array_intersect("sketch_a", "sketch_b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size)
    estimate = F.size(F.array_intersect(union, both)) / F.size(union)
    spread = 5 * (percent / 100 * (1 - percent / 100) / size) ** 0.5
    return pairs.select("a", "b", estimate.alias("estimate")).where(F.col("estimate") >= percent / 100 - spread)


def _linked(candidates: DataFrame, links: DataFrame | None, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``links`` and those found among the candidates, on the full sets: first
    every text ``a`` with its likeliest ``b``, then all pairs that are not linked by then."""
    candidates = materialize(candidates)
    for likeliest in (True, False):
        if candidates.isEmpty():
            break
        chosen = candidates.select("a", "b")
        if likeliest:
            chosen = materialize(candidates.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b")))
        named = chosen.select(F.col("a").alias("doc_id")).union(chosen.select("b"))
        sets = materialize(sketch_texts(picked(docs, named), width)
                           .select("doc_id", F.col("sketch").alias("shingles")))
        pairs = chosen
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        common = F.size(F.array_intersect("set_a", "set_b"))
        found = (pairs.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
                 .where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b"))
        links = materialize(found if links is None else links.union(found))
        if not likeliest:
            break
        labels = connected_components(links)
        rest = candidates.join(chosen, ["a", "b"], "left_anti")
        for side in "ab":
            rest = rest.join(labels.select(F.col("id").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
        candidates = materialize(rest.where("group_a IS NULL OR group_b IS NULL OR group_a != group_b").select("a", "b", "estimate"))
    return links


def crossing_pairs(texts: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a`` < ``b`` of ``texts`` (``id``, ``n``, ``group``) in different groups that can still be similar.

    All shingles are put in one order, the rarest first. If the first that two
    texts share comes late in either, too few are left for them to be similar.
    Texts that share a common passage or were edited from one source begin with
    shingles of their own. Two texts also differ in at least as many shingles as
    their parities differ in bits, which parts most texts of one source.
    """
    sets = materialize(sketch_texts(picked(docs, texts.select(F.col("id").alias("doc_id"))), width)
                       .select(F.col("doc_id").alias("id"), "sketch", "parity"))
    values = sets.select("id", F.explode("sketch").alias("value"))
    groups = values.join(texts, "id").groupBy("value").agg(
        F.count(F.lit(1)).alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
    shared = groups.where("texts > 1").select("value", "texts", (F.col("low") < F.col("high")).alias("mixed"))
    ranked = values.join(shared, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "value", "mixed"))).alias("common"))
    # ``left`` counts the shingles of a text from this one on; those of one text alone come first.
    entries = materialize(
        ranked.select("id", F.size("common").alias("shared"), F.posexplode("common"))
        .select("id", "col.value", "col.mixed", (F.col("shared") - F.col("pos")).alias("left")).where("mixed").drop("mixed")
        .join(texts, "id").where(F.col("left") * 100 >= F.col("n") * percent).join(sets.select("id", "parity"), "id"))

    # One of two groups that meet is not the largest there, so large groups never meet themselves.
    main = (entries.groupBy("value", "group").count().groupBy("value")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    sides = [entries.select("value", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "group", "n", "left", "parity"))) for side in "ab"]
    both = F.col("n_a") + F.col("n_b")
    room = F.least("left_a", "left_b") * (100 + percent) >= both * percent
    differing = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (sides[0].join(main, "value").where("group_a != main").join(sides[1], "value")
            .where((F.col("group_a") != F.col("group_b")) & room & (differing * (100 + percent) <= both * (100 - percent)))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, size: int = SKETCH) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles are alike: 100
    times their intersection is at least ``percent`` times their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, its own included)
    and ``kept``, true for the one document of each group that has this id.
    Missing texts and texts without words have no shingles and no links. Ids
    must be unique and not null.
    """
    prints = materialize(sketch_texts(docs, width, size).drop("parity"))
    equal = ["n_shingles", "sum_1", "sum_2"]
    distinct = materialize(prints.where("n_shingles > 0").groupBy(*equal)
                           .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
                           .select("first.doc_id", *equal, "first.sketch"))
    sketches = distinct.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")

    # Every text of a list against one of them. Lists of the same texts choose among eight.
    entries = inverted_lists(sketches, percent, size)
    heads = entries.groupBy("value").agg(F.min_by("id", F.xxhash64("id", F.pmod("value", F.lit(8)))).alias("head"), F.count(F.lit(1)).alias("texts"))
    lists = materialize(entries.join(heads.where("texts > 1"), "value").select("value", "id", "head"))
    pairs = lists.where("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    links = _linked(_estimated(pairs, sketches, percent, size), None, docs, width, percent)

    # What is left in a list: texts of different groups.
    if links is None:
        labels = sketches.select("id", F.col("id").alias("component")).limit(0)
    else:
        labels = connected_components(links)
    grouped = materialize(lists.join(labels, "id", "left").select("value", "id", F.coalesce("component", "id").alias("group")))
    mixed = grouped.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    parted = grouped.join(mixed.select("value"), "value", "left_semi").select("id", "group").distinct()
    crossing = (crossing_pairs(materialize(sketches.select("id", "n").join(parted, "id")), docs, width, percent)
                .join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    more = _linked(_estimated(crossing, sketches, percent, size), links, docs, width, percent)
    if more is not links:
        labels = connected_components(more)

    first = (distinct.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .select(*equal, F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.select("doc_id", *equal).join(first, equal, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs. Pairs
    are a loose fit, which also catches texts with many small edits."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"), width=2)
