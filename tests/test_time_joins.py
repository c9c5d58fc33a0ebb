"""Joins by time against a comparison of every pair, and counts from stored user sketches."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfline.operators.aggregates import subtotals
from shelfline.operators.intervals import as_of_join, interval_join

START = dt.date(2026, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_as_of_join_finds_the_last_value(spark):
    rng = random.Random(1)
    values = sorted({(rng.randrange(4), day(rng.randrange(400))) for _ in range(60)})
    events = [(i, rng.randrange(6), day(rng.randrange(-20, 420))) for i in range(500)] + [(900, None, day(3)), (901, 1, None)]
    got = as_of_join(
        spark.createDataFrame(events, "id int, k int, at date"), spark.createDataFrame([(k, d, f"{k} {d}") for k, d in values], "k int, since date, name string"), "k", "at", "since")
    want = {}
    for i, k, at in events:
        known = [d for key, d in values if key == k and at is not None and d <= at]
        want[i] = (max(known), f"{k} {max(known)}") if known else (None, None)
    rows = got.collect()
    assert len(rows) == len(events) and {r.id: (r.since, r.name) for r in rows if r.id < 900} == {i: w for i, w in want.items() if i < 900}


def test_interval_join_equals_every_pair(spark):
    rng = random.Random(2)
    ranges = [(i, rng.randrange(3), day(a := rng.randrange(100)), day(a + rng.choice([-1, 0, 3, 10, 90]))) for i in range(80)]
    points = [(i, rng.randrange(4), day(rng.randrange(-5, 200))) for i in range(300)]
    got = interval_join(spark.createDataFrame(points, "p int, k int, at date"), spark.createDataFrame(ranges, "r int, k int, a date, b date"), "k", "at", "a", "b", width=7)
    assert sorted((x.p, x.r) for x in got.collect()) == sorted((p, r) for p, k, at in points for r, key, a, b in ranges if k == key and a <= at <= b)


def test_subtotals_tell_null_groups_apart(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", "x", 2), (None, None, 4)], "g string, h string, v int")
    got = {(r.grouped_by, r.g, r.h): r.total for r in subtotals(rows, ["g", "h"], F.sum("v").alias("total")).collect()}
    assert got == {
        ("", None, None): 7, ("g", "a", None): 3, ("g", None, None): 4, ("h", None, None): 5, ("h", None, "x"): 2,
        ("g,h", "a", None): 1, ("g,h", "a", "x"): 2, ("g,h", None, None): 4,
    }
