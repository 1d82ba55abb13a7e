"""Clustering of integer vectors around centroids with bit-plane popcounts.

A vector of 64 integers is kept as bit planes: the lowest bits of all components
make one 64-bit word, the next bits another, and so on, the signs last. The inner
product of two vectors is then a weighted sum of popcounts, one for each pair of
planes ANDed together, and squared distances follow from it. All of it is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.session import materialize
from panelcraft.sources.tables import table_path

# Components of a vector: one for each bit of a plane.
SIZE = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2

# Components must stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def to_planes(values: np.ndarray) -> np.ndarray:
    """The planes of rows of 64 integers, lowest bits first: as few as their
    two's complement needs, the last of which holds the signs."""
    bits = int(max(np.abs(values.astype(np.int64)).max(initial=0), 1)).bit_length() + 1
    split = (values[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(split.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last one is negative."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The rows of 64 integers that :func:`to_planes` took apart."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2)
    return np.einsum("npc,p->nc", bits, plane_weights(planes.shape[1]))


def inner_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The inner product of every row with the one vector ``other``, from popcounts."""
    total = np.zeros(len(planes), np.int64)
    for i, up in enumerate(plane_weights(planes.shape[1])):
        for j, weight in enumerate(plane_weights(len(other))):
            if other[j]:
                total += np.bitwise_count(planes[:, i] & other[j]) * (up * weight)
    return total


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest centroid, the first of equals, and its squared
    distance. ``squares`` are the rows' inner products with themselves."""
    best, cluster = np.full(len(planes), np.iinfo(np.int64).max), np.zeros(len(planes), np.int32)
    for number, centroid in enumerate(centroids):
        distance = squares - 2 * inner_products(planes, to_planes(centroid[None])[0]) + int((centroid * centroid).sum())
        closer = distance < best
        best[closer], cluster[closer] = distance[closer], number
    return cluster, best


def plane_table(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``planes`` and ``square`` (the inner product with itself) of
    the vectors that :func:`cluster` keeps."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(SCALE * np.array(batch.column(1).flatten())).reshape(-1, SIZE)
            if np.abs(scaled).max(initial=0) >= LARGEST:
                raise ValueError(f"components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
            values = scaled.astype(np.int64)
            planes = to_planes(values)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([row.tobytes() for row in planes], pa.binary()), pa.array((values * values).sum(axis=1))],
                names=["vec_id", "planes", "square"])

    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("values")).where(
        (F.size("values") == SIZE) & F.forall("values", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    return kept.mapInArrow(packed, "vec_id bigint, planes binary, square bigint")


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the rows with the same number of planes, and their planes."""
    column = batch.column("planes").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    words = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].view(np.uint64)
    starts, sizes = (ends[:-1] - ends[0]) // 8, np.diff(ends) // 8
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, words[starts[at][:, None] + np.arange(size)]


def first_centroids(table: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids, behind the seed and a colon, have the smallest
    SHA-256 in hexadecimal, in that order. Fewer if there are not enough."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = table.where("vec_id IS NOT NULL").orderBy(order, "planes").select("planes").limit(clusters).collect()
    return np.array([from_planes(np.frombuffer(r["planes"], np.uint64)[None])[0] for r in rows], np.int64).reshape(-1, SIZE)


def moved_centroids(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the mean of the vectors nearest to it, rounded down; one without any stays.

    Each batch of vectors is reduced to one sum for each cluster before the
    shuffle, so the size of a cluster doesn't matter.
    """
    shared = table.sparkSession.sparkContext.broadcast(centroids)  # clusters x 64 numbers

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(shared.value), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for at, planes in _groups(batch):
                cluster, _ = nearest(planes, np.array(batch.column("square"))[at], shared.value)
                np.add.at(sums, cluster, from_planes(planes))
                counts += np.bincount(cluster, minlength=len(counts))
        some = np.flatnonzero(counts)
        for c in some:
            yield pa.RecordBatch.from_arrays([pa.array([c] * SIZE, pa.int32()), pa.array(range(SIZE), pa.int32()), pa.array(sums[c]),
                                              pa.array([counts[c]] * SIZE)], names=["cluster", "place", "total", "n"])

    rows = (table.mapInArrow(summed, "cluster int, place int, total bigint, n bigint").groupBy("cluster", "place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for r in rows:
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def assign(table: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id`` with its nearest ``cluster`` and squared ``distance``."""
    shared = table.sparkSession.sparkContext.broadcast(centroids)  # clusters x 64 numbers

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, planes in _groups(batch):
                cluster, distance = nearest(planes, np.array(batch.column("square"))[at], shared.value)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at)), pa.array(cluster), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(assigned, "vec_id bigint, cluster int, distance bigint")


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``vectors`` (``vec_id``, ``embedding``) and returns the
    assignment of :func:`assign` and the centroids.

    Components x become floor(256 x). Vectors that are missing, of another
    length than 64, or hold a missing or non-finite component take no part.
    Repeated rows count each time; a row without an id is clustered, but never a
    first centroid. Without any vector there are no centroids and no rows.
    """
    table = materialize(plane_table(vectors))
    centroids = first_centroids(table, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = moved_centroids(table, centroids)
        if (moved == centroids).all():
            break  # every later round gives the same
        centroids = moved
    if not len(centroids):
        table = table.where("false")
    return assign(table, centroids), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters all embeddings. One row per vector, with the summed distances of
    its cluster and of all, and a digest that tells whether two runs found the same centroid."""
    found, centroids = cluster(spark.read.parquet(table_path(root, "embeddings")))
    found = materialize(found)
    sums = {r["cluster"]: int(r["total"]) for r in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # a row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
