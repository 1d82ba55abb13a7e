"""Clustering and hard negatives of made-up vectors against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm import centroid_clusters, hard_negatives

ODD = [None, [], [0.0] * 63, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] + [0.0] * 63]
SCHEMA = "vec_id bigint, embedding array<double>, label int, cluster string, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: spread, in groups, repeated, zero, and six odd ones first."""
    rng = np.random.default_rng(5)
    near = rng.normal(size=(4, 64))
    rows = [*rng.normal(size=(150, 64)), *(near[i % 4] + rng.normal(size=64) / 3 for i in range(150)), *[np.ones(64)] * 20, np.zeros(64)]
    table = [(i, v if v is None else list(map(lambda x: x if x is None else float(x), v)), i % 5 if i % 11 else None, "x", 1)
             for i, v in enumerate([*ODD, *rows])]
    return spark.createDataFrame(table, SCHEMA).repartition(3), [(i, np.floor(256 * np.array(v)).astype(int), label)
                                                                  for i, v, label, *_ in table[len(ODD):]]


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    values = rng.integers(-1000, 1000, (50, 64))
    planes = centroid_clusters.to_planes(values)
    assert (centroid_clusters.from_planes(planes) == values).all()
    other = rng.integers(-5, 5, 64)
    assert (centroid_clusters.inner_products(planes, centroid_clusters.to_planes(other[None])[0]) == values @ other).all()
    for lowest in ([-1] * 64, [0] * 64, [-(1 << 26)] * 64):
        assert (centroid_clusters.from_planes(centroid_clusters.to_planes(np.array([lowest]))) == lowest).all()


@pytest.mark.parametrize("clusters", [7, 1000])
def test_clusters(vectors, clusters):
    table, rows = vectors
    ids, values = [i for i, _, _ in rows], np.array([v for _, v, _ in rows])
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())
    centroids = values[order[:clusters]]
    for step in range(4):
        apart = ((values[:, None] - centroids) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if step < 3:
            centroids = np.array([values[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    found, moved = centroid_clusters.cluster(table, clusters, rounds=3)
    assert (moved == centroids).all()
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (own[k], apart[k].min()) for k, i in enumerate(ids)}


def test_clusters_of_nothing(vectors):
    found, centroids = centroid_clusters.cluster(vectors[0].where("false"))
    assert found.count() == 0 and len(centroids) == 0


def test_components_too_large_for_exact_distances(spark):
    table = spark.createDataFrame([(1, [1e9] * 64)], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="components must lie between"):
        centroid_clusters.cluster(table)


@pytest.mark.parametrize("block", [8192, 60])
def test_hard_negatives(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 6)
    table, rows = vectors
    rows = [r for r in rows if r[2] is not None]
    wanted = set()
    for anchor, a, label in rows:
        if anchor % 3:
            continue
        ranked = sorted((-int(a @ v), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:4]:
            hard = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:6]
            wanted |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(hard)}
    found = hard_negatives.mine(table.union(table), F.col("vec_id") % 3 == 0, positives=4, negatives=6).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_hard_negatives_of_nothing(vectors):
    assert hard_negatives.mine(vectors[0].where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine(vectors[0], F.lit(False)).count() == 0


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(i, [float(i)] * (2 + i % 2), i // 2 % 2) for i in range(1, 40)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = hard_negatives.mine(table, F.col("vec_id") == 20).collect()
    assert found and all(r.positive_id % 2 == 0 and r.negative_id % 2 == 0 for r in found)
