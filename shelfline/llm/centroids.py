"""Centroid clustering (k-means) in exact whole numbers, with a table of distances to fixed pivots.

Each vector's distances to a few pivots are computed once and stored with it. By the triangle
inequality, a vector and a centroid are at least as far apart as their distances to any pivot differ. In each
round this bound rules most centroids out; only the others get an exact distance. The result equals that of
comparing every vector with every centroid.

A task sends one row of sums for each cluster and component, so what leaves the vectors' tasks doesn't
grow with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import saved

#: Larger whole numbers could give a squared distance that no long holds.
LARGEST = 1 << 27
#: The pivots are chosen among this many vectors; the choice changes the speed, never the result.
PIVOT_SAMPLE = 1024


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component x."""
    out = np.floor(vectors.astype(np.float64) * scale)
    if out.size and np.abs(out).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST // scale:,} or more in size give distances beyond 64 bits")
    return out.astype(np.int64)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each with the largest total distance to those before it."""
    chosen, total = [0], np.zeros(len(points))
    while len(chosen) < min(count, len(points)):
        total += np.sqrt(squared(points, points[chosen[-1]]))
        total[chosen[-1]] = -np.inf
        chosen.append(int(total.argmax()))
    return points[chosen]


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(squared(points, p)) for p in pivots], axis=1)


def nearest(points: np.ndarray, marks: np.ndarray, centroids: np.ndarray, centroid_marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (the first of equals), its squared distance, and how many distances that took.

    ``marks`` are distances to the pivots. Their rounding errors are far below the slack given to the bound.
    """
    low = np.zeros((len(points), len(centroids)))
    for pivot in range(marks.shape[1]):
        np.maximum(low, np.abs(marks[:, pivot, None] - centroid_marks[None, :, pivot]), out=low)
    low = np.maximum(low - 1e-12 * (marks.max(axis=1, initial=0)[:, None] + centroid_marks.max(initial=0)), 0) ** 2
    cluster = low.argmin(axis=1)
    best = squared(points, centroids[cluster])
    exact = len(points)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((low[:, c] <= best * (1 + 1e-12)) & (cluster != c))
        distance = squared(points[rows], centroid)
        better = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = c, distance[better]
        exact += len(rows)
    return cluster, best, exact


def _opened(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and pivot distances of a batch of the stored table."""
    points = np.frombuffer(b"".join(batch.column("point").to_pylist()), "<i4").reshape(-1, width)
    marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), "<f8").reshape(len(points), -1)
    return points.astype(np.int64), marks


def clusters(vectors: DataFrame, k: int = 8, width: int = 64, rounds: int = 10, scale: int = 1024, seed: int = 3, pivots: int = 12) -> tuple[DataFrame, list[list[int]]]:
    """Group ``vectors`` (columns vec_id and embedding) around ``k`` centroids.

    Returns vec_id, cluster and distance (squared) of every vector, and the final centroids. Components become
    whole numbers, ``floor(scale * x)``. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``. In each round a centroid moves to the rounded-down mean of its vectors; one without
    vectors stays. Vectors that are null, not ``width`` long, or hold null or non-finite components take no part.
    Repeated rows each count; a null vec_id takes part like any other. With fewer than ``k`` vectors there
    are fewer centroids, with none the result is empty.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where((F.size("embedding") == width) & finite)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    drawn = kept.orderBy(draw, "embedding").limit(max(k, PIVOT_SAMPLE)).collect()
    if not drawn:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    sample = whole_numbers(np.array([r.embedding for r in drawn]), scale)
    centroids, fixed = sample[:k], far_apart(sample, pivots)

    def store(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            points = whole_numbers(batch.column(1).flatten().to_numpy().reshape(-1, width), scale)
            columns = (points.astype("<i4"), to_pivots(points, fixed))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([x.tobytes() for x in c], pa.binary()) for c in columns]], names=["vec_id", "point", "marks"])

    points = saved(kept.mapInArrow(store, "vec_id long, point binary, marks binary"), "pivot-distances")

    def sums_of(centroids: np.ndarray):
        def add(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts
            for batch in stream:
                if batch.num_rows:
                    x, marks = _opened(batch, width)
                    cluster = nearest(x, marks, centroids, to_pivots(centroids, fixed))[0]
                    for c in np.unique(cluster):
                        total[c, :-1] += x[cluster == c].sum(axis=0)
                        total[c, -1] += np.count_nonzero(cluster == c)
            c, at = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(c.astype("i4")), pa.array(at.astype("i4")), pa.array(total[c, at])], names=["cluster", "at", "total"])

        return add

    for _ in range(rounds):
        parts = points.select("point", "marks").mapInArrow(sums_of(centroids), "cluster int, at int, total long")
        found = {(r.cluster, r.at): int(r.total) for r in parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        moved = [[found.get((c, at), 0) // found[c, width] for at in range(width)] if (c, width) in found else centroid for c, centroid in enumerate(centroids.tolist())]
        if moved == centroids.tolist():
            break
        centroids = np.array(moved)

    def assign(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows:
                cluster, distance, _ = nearest(*_opened(batch, width), centroids, to_pivots(centroids, fixed))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype("i4")), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return saved(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids.tolist()


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with each cluster's total distance and a checksum of its centroid."""
    members, centroids = clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    totals = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = [
        (c, totals.get(c, 0), sum(totals.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(centroids)
    ]
    named = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
