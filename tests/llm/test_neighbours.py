"""Nearest neighbours against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm.neighbours import nearest, neighbour_graph

DDL = "vec_id long, embedding array<float>"


def brute_force(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    width = max((len(v) for v in usable.values()), default=0)
    x = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    return {q: sorted(((-float(x[q] @ x[i]), i) for i in x if i != q))[:k] for q in x if q % 5 == 0}


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(200)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0, 0.0, 3.0]) for i in range(200, 290)]  # one very common vector
    rows += [(1000, None), (1005, []), (1010, [0.0] * 6), (1015, [1.0, None]), (1020, [float("nan")] * 6), (1025, [float("inf")]), (1030, [2.0, 1.0])]
    got = nearest(spark.createDataFrame(rows, DDL).withColumn("point", F.lit("clash")), F.col("vec_id") % 5 == 0, k=7).collect()
    expected = brute_force(rows, 7)
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == expected


def test_descent_finds_nearly_all(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 24)).astype("f4")
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], DDL)
    got = nearest(frame, F.col("vec_id") % 50 == 0, k=20).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    true = {(q, i) for q in range(0, 6000, 50) for i in np.argsort(-scores[q])[:20].tolist()}
    assert len(got) == len(true) and len(true & {(r.query_id, r.vec_id) for r in got}) > 0.9 * len(true)


def test_graph_holds_where_many_link_to_a_few(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 24)) * np.exp(0.3 * rng.normal(size=(6000, 1)))  # the longest vectors are near to hundreds
    scale = np.abs(x).max(axis=1) / 127
    codes = np.round(x / scale[:, None]).astype(np.int8)
    points = spark.createDataFrame([(i, c.tobytes(), float(s)) for i, (c, s) in enumerate(zip(codes, scale, strict=True))], "point long, code binary, scale float")
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    true = {(i, j) for i, row in enumerate(np.argpartition(-scores, 10, axis=1)[:, :10].tolist()) for j in row}
    found = {(r.a, r.b) for r in neighbour_graph(points, k=10).collect()}
    assert len(true & found) > 0.9 * len(true)


def test_odd_tables(spark):
    ask = F.lit(True)
    assert nearest(spark.createDataFrame([], DDL), ask).count() == 0
    assert nearest(spark.createDataFrame([(1, [1.0])], DDL), ask).count() == 0
    rows = nearest(spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [3.0]), (None, [1.0])], DDL), ask).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(rows)] == [(1, 2), (2, 1)]
    assert neighbour_graph(spark.createDataFrame([], "point long, code binary, scale float")).count() == 0
