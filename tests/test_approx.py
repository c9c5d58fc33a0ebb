"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.plans import catalog, landing, price_records


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_users_within_5_percent(spark, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    est = price_records.approx_distinct_users(spark, folder).collect()[0]["approx_users"]
    parsed = price_records.parse_price_records(spark.read.parquet(f"{folder}/price_records.parquet"), ["user_id"])
    exact = parsed.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_products_per_type_within_5_percent(spark, sf001):
    est = {r["product_type_id"]: r["approx_products"] for r in landing.approx_distinct_products_per_type(spark, sf001).collect()}
    exact = {r["product_type_id"]: r["n"] for r in landing.valid_lines(spark, sf001, []).groupBy("product_type_id")
             .agg(F.count_distinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_price_quantiles_rank_within_1_percent(spark, odd):
    got = {r["product_type_id"]: r for r in catalog.approx_price_quantiles_per_type(spark, odd).collect()}
    prices = {}
    for r in spark.read.parquet(f"{odd}/catalog_products.parquet").filter("price is not null").collect():
        prices.setdefault(r["product_type_id"], []).append(r["price"])
    assert got.keys() == prices.keys()
    for k, values in prices.items():
        values.sort()
        n = len(values)
        assert got[k]["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[k][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{name} of type {k} is not a price of the group"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_heavy_users_bounds(spark, sf001):
    rows = {r["user_id"]: r["est_records"] for r in price_records.approx_heavy_users(spark, sf001).collect()}
    recs = price_records.distinct_records(spark, sf001, ["user_id"])
    total = recs.count()
    exact = {r["user_id"]: r["n"] for r in recs.filter("user_id is not null").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for user, n in exact.items():
        if n >= 0.02 * total:
            assert user in rows
        if n < 0.01 * total:
            assert user not in rows
    for user, est in rows.items():
        assert abs(est - exact[user]) <= 0.005 * total
