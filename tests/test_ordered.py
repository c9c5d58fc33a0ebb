"""changes_in_order equals a per-key window lag, also for a key with most rows and an unused column."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators.ordered import changes_in_order


def test_matches_window_lag(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.7 else rng.randrange(300), rng.randrange(40), i, rng.randrange(4), f"extra {i}") for i in range(8000)]
    rows += [(None, 5, 1, 1, None), (None, 6, 2, 2, None), (7, 3, 1, None, "")]
    df = spark.createDataFrame(rows, "k int, day int, place int, v int, extra string").repartition(5)
    copied = df.unionByName(df.filter("day % 5 = 0"))
    w = Window.partitionBy("k").orderBy("day", "place")
    want = df.filter("v is not null").select("k", "day", F.lag("v").over(w).alias("old"), F.col("v").alias("new")).filter("old <> new")
    for given in (df, copied):
        got = changes_in_order(given, "k", ["day"], ["place"], "v")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_empty_table(spark):
    assert changes_in_order(spark.createDataFrame([], "k int, day int, place int, v int"), "k", ["day"], ["place"], "v").count() == 0
