"""Centroid clusters against plain k-means in Python's whole numbers."""

import hashlib
from math import floor

import numpy as np
import pytest

from shelfline.llm.centroids import cluster_embeddings, clusters, far_apart, nearest, to_pivots

DDL = "vec_id long, embedding array<float>"


def brute_force(rows, k, width, rounds):
    kept = [(i, [floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[place(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted((i, place(v)[1], place(v)[0]) for i, v in kept), centroids


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + 0.3 * rng.normal(size=6)).tolist()) for i in range(300)]
    rows += [(i, rng.integers(-1, 2, 6).astype(float).tolist()) for i in range(300, 500)]  # many ties
    rows += [(i, [0.5] * 6) for i in range(500, 600)]  # one very common vector
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [1.0] * 7)]
    got, centroids = clusters(spark.createDataFrame(rows, DDL).repartition(7), k=8, width=6, rounds=4)
    members, expected = brute_force(rows, 8, 6, 4)
    assert centroids == expected
    assert sorted(map(tuple, got.collect())) == members


def test_the_bound_spares_most_distances():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (8, 64))
    x = np.repeat(centroids, 200, axis=0) + rng.integers(-20, 20, (1600, 64))
    pivots = far_apart(x, 12)
    cluster, distance, exact = nearest(x, to_pivots(x, pivots), centroids, to_pivots(centroids, pivots))
    plain = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
    assert exact < 2 * len(x)


def test_odd_tables(spark):
    members, centroids = clusters(spark.createDataFrame([], DDL), width=2)
    assert members.count() == 0 and centroids == []
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0])]
    members, centroids = clusters(spark.createDataFrame([(*r, 0) for r in rows], DDL + ", cluster int"), width=2)
    assert members.count() == 3 and len(centroids) == 3 and {r.distance for r in members.collect()} == {0}
    with pytest.raises(Exception, match="64 bits"):
        clusters(spark.createDataFrame([(1, [1e9, 0.0])], DDL), width=2)


def test_totals_of_a_folder(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(60)]
    spark.createDataFrame(rows, DDL).write.parquet(f"{scratch}/embeddings.parquet")
    got = cluster_embeddings(spark, scratch).collect()
    members, centroids = brute_force(rows, 8, 64, 10)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == members
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in members if c == r.cluster) and r.inertia == sum(d for _, _, d in members)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
