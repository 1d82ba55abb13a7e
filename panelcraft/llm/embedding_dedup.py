"""Near-duplicate embeddings by binary codes with correction factors.

A random rotation spreads each unit vector evenly over its coordinates, whose
signs are its code. Beside the code stands one factor, the inner product of the
vector with its code. From both follow an unbiased estimate of the inner product
with any other vector and bounds around it, and only pairs whose bounds reach the
threshold are computed again in double precision.

Vectors are laid out in blocks around pivots, and two blocks meet only if their
centres and radii allow a pair as close as the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.operators.components import connected_components
from panelcraft.session import materialize
from panelcraft.sources.tables import table_path

THRESHOLD = 0.9

# Vectors in a block. A larger table has more blocks, not larger ones.
BLOCK = 4096

# Shares that the blocks are dealt into, at least, and the most bytes of unit vectors in one.
SHARES = 8
SHARE_BYTES = 256 << 20

# Standard deviations of the estimate's error that the confidence bound allows for.
CONFIDENCE = 7.0

BLOCKS = "block bigint, ids binary, vectors binary, centre array<double>, radius double"


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors after rotation, packed to bits, and their correction factors."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def may_reach(codes: np.ndarray, factors: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which coded vectors (rows) may have an inner product of ``threshold`` with
    the rotated unit vectors ``others`` (columns)."""
    size = others.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
    seen = signs @ others.T.astype(np.float32)
    lost = np.sqrt(np.maximum(0, 1 - factors ** 2))
    # The estimate is seen / factor, its error normal with this deviation.
    likely = factors * (threshold - CONFIDENCE * lost / factors / math.sqrt(max(1, size - 1)))
    # No vector at all that is closer to another can be farther than this from its code.
    near = min(1.0, threshold)
    certain = near * factors - math.sqrt(1 - near ** 2) * lost
    return seen >= (np.maximum(likely, certain) - 1e-5)[:, None]


def compare(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows whose inner product is ``threshold`` or more, in runs of
    rows of ``left``. In a block with itself, each pair once."""
    turn = rotation(left.shape[1])
    codes, factors = encode(left @ turn)
    turned, found = right @ turn, []
    for start in range(0, len(left), 256):
        rows = slice(start, start + 256)
        a, b = np.nonzero(may_reach(codes[rows], factors[rows], turned, threshold))
        a += start
        if same:
            a, b = a[b > a], b[b > a]
        for part in range(0, len(a), 1 << 16):
            x, y = a[part:part + (1 << 16)], b[part:part + (1 << 16)]
            close = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            found.append((x[close].astype(np.int32), y[close].astype(np.int32)))
    return found


def join_groups(n: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest place that each of ``n`` places is linked with, directly or not."""
    group = np.arange(n)
    while True:
        before = group.copy()
        for a, b in links:
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, a, low)
            np.minimum.at(group, b, low)
        group = group[group]
        if (group == before).all():
            return group


def columns_of(vectors: DataFrame) -> str:
    """The schema of ``vec_id`` and ``embedding``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)


def usable(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors of ``size`` components, none missing or non-finite and not all zero, as they are stored."""

    def pointing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            yield batch.filter(pa.array(np.isfinite(values).all(axis=1) & values.any(axis=1)))

    return vectors.where(F.size("embedding") == size).mapInArrow(pointing, columns_of(vectors))


def unit_vectors(values: np.ndarray, size: int) -> np.ndarray:
    """The directions of stored vectors in double precision."""
    values = values.reshape(-1, size).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values ** 2).sum(axis=1, keepdims=True))


def blocks_of(vectors: DataFrame, size: int, total: int, block: int = BLOCK) -> DataFrame:
    """About ``total`` usable vectors, packed as stored into blocks of those that share a nearest pivot.

    The pivots are as many vectors as there will be blocks, chosen by their ids; a
    pivot with many vectors around it gets several blocks.
    """
    wanted = max(1, min(1024, round(total / block)))
    chosen = [r["embedding"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(wanted).collect()]
    pivots = unit_vectors(np.array(chosen), size) if chosen else np.zeros((1, size))
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # 1,024 vectors at most

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch.column(1).flatten().to_numpy(), size)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((units @ shared.value.T).argmax(axis=1))], names=["vec_id", "embedding", "pivot"])

    placed = materialize(vectors.mapInArrow(near, f"{columns_of(vectors)}, pivot bigint"))
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    numbered = (placed.join(F.broadcast(parts), "pivot")  # a row for each pivot
                .withColumn("block", F.shiftleft("pivot", 32) + F.pmod(F.xxhash64("vec_id"), F.col("parts"))))

    def packed(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        stored = table["embedding"].combine_chunks().flatten().to_numpy()
        units = unit_vectors(stored, size)
        centre = units.mean(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-12)
        radius = float(np.arccos(np.clip((units @ centre).min(), -1, 1)))
        return pa.table({"block": table["block"][:1], "ids": pa.array([table["vec_id"].to_numpy().tobytes()]),
                         "vectors": pa.array([stored.tobytes()]), "centre": pa.array([centre.tolist()]), "radius": [radius]})

    return numbered.select("block", "vec_id", "embedding").groupBy("block").applyInArrow(packed, BLOCKS)


def meeting_blocks(blocks: DataFrame, shares: int, threshold: float) -> DataFrame:
    """The blocks dealt into ``shares``, each sent to the ``cell`` of its own share
    and every other where a block may hold a vector close enough to one of its own.

    ``meets`` names those blocks. The blocks of one share of the cell come first, marked ``hold``.
    """
    order = Window.orderBy("block")  # a row for each block
    names = materialize(blocks.select("block", "centre", "radius", F.pmod(F.row_number().over(order), F.lit(shares)).alias("share")))
    left, right = (names.select(*(F.col(c).alias(f"{c}_{side}") for c in names.columns)) for side in ("left", "right"))
    cosine = F.aggregate(F.zip_with("centre_left", "centre_right", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))) - F.col("radius_left") - F.col("radius_right")
    near = (F.col("block_left") == F.col("block_right")) | (apart <= math.acos(min(1.0, threshold)) + 1e-6)
    low, high = F.least("share_left", "share_right"), F.greatest("share_left", "share_right")
    meetings = (left.join(F.broadcast(right), near)
                .groupBy((high * (high + 1) / 2 + low).cast("int").alias("cell"), F.col("block_left").alias("block"),
                         (F.col("share_left") == low).alias("hold"))
                .agg(F.collect_set("block_right").alias("meets")))
    return (blocks.select("block", "ids", "vectors").join(F.broadcast(meetings), "block")  # numbers of blocks alone
            .repartitionById(shares * (shares + 1) // 2, F.col("cell")).sortWithinPartitions("cell", F.desc("hold"), "block"))


class Cell:
    """The links between the blocks of two shares, or within one, found as the blocks arrive."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold
        self.held: list[tuple[int, int, np.ndarray]] = []
        self.ids, self.counts, self.group = (np.empty(0, np.int64) for _ in range(3))

    def add(self, block: int, ids: np.ndarray, units: np.ndarray, meets: set[int], hold: bool) -> None:
        """Compares a block with those held whose number is in ``meets``, itself included."""
        start = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.counts = np.concatenate([self.counts, np.zeros(len(ids), np.int64)])
        if hold:
            self.held.append((block, start, units))
        links = [(np.arange(start), self.group)]
        for other, at, others in self.held:
            if other not in meets:
                continue
            same = other == block
            shift = 0 if same else len(others)
            found = [(a, b + shift) for a, b in compare(others, units, self.threshold, same)]
            places = np.arange(at, at + len(others))
            if not same:
                places = np.concatenate([places, np.arange(start, start + len(ids))])
            for ends in found:
                self.counts[places] += np.bincount(np.concatenate(ends), minlength=len(places))
            nearest = join_groups(len(places), found)
            moved = np.flatnonzero(nearest != np.arange(len(places)))
            links.append((places[moved], places[nearest[moved]]))
        self.group = join_groups(len(self.ids), links)

    def linked(self) -> pa.RecordBatch:
        """Each linked vector, its number of links here, and one vector of its group."""
        some = np.flatnonzero(self.counts)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[some]), pa.array(self.counts[some]), pa.array(self.ids[self.group[some]])],
                                          names=["vec_id", "n", "near"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Links vectors whose cosine is ``threshold`` or more (above 0) and groups them.

    ``vectors`` has ``vec_id`` (unique, not null) and ``embedding``. Returns for
    each row ``vec_id``, ``n_links`` (vectors it is linked with directly),
    ``component_id`` (the smallest id reachable, its own included) and ``kept``.
    Vectors that are missing or zero, hold a missing or non-finite component, or
    are of another length than most, are linked with nothing.

    The blocks are dealt into a few shares, and every two shares meet in one task.
    A vector is thus sent once for each share, however many blocks there are.
    """
    stored = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    sized = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{stored}>"))
    sizes = sized.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    blocks = materialize(blocks_of(usable(sized, size), size, total, block))
    cells = meeting_blocks(blocks, max(SHARES, -(-total * size * 8 // SHARE_BYTES)), threshold)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, cell = None, Cell(threshold)
        for batch in batches:
            for row in range(batch.num_rows):
                at = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if at["cell"] != number:
                    yield cell.linked()
                    number, cell = at["cell"], Cell(threshold)
                units = unit_vectors(np.frombuffer(at["vectors"], np.float32 if stored == "float" else np.float64), size)
                cell.add(at["block"], np.frombuffer(at["ids"], np.int64), units, set(at["meets"]), at["hold"])
        yield cell.linked()

    found = materialize(cells.mapInArrow(linked, "vec_id bigint, n bigint, near bigint"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (sized.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups all embeddings, whatever their labels, whose cosine is 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding"))
