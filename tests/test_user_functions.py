"""Each UDF form returns what its built-in twin returns, on the full tables and the odd rows."""

from __future__ import annotations

import pytest

from shelfline.plans import catalog, user_functions
from tests.compare import assert_same_bag, spark_rows

TWINS = {
    "udf_upper_names": (user_functions.udf_upper_names,
                        lambda s, f: catalog.stamp_catalog_rows(s, f).select("product_id", "product_name")),
    "udtf_prefix_rows": (user_functions.udtf_prefix_rows, catalog.catalog_prefix_filter),
    "udf_price_routes": (user_functions.udf_price_routes, catalog.catalog_split_by_price),
    "udf_above_mean": (user_functions.udf_above_mean, catalog.catalog_above_mean),
    "udaf_price_sum": (user_functions.udaf_price_sum, catalog.catalog_price_sum),
    "udf_totals_per_type": (user_functions.udf_totals_per_type, catalog.catalog_total_per_type),
    "composite_price_counts": (user_functions.composite_price_counts, catalog.count_per_price),
}


@pytest.mark.parametrize("name", sorted(TWINS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_udf_equals_builtin(spark, name, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    udf_query, builtin = TWINS[name]
    assert_same_bag(spark_rows(udf_query(spark, folder)), spark_rows(builtin(spark, folder)), name)


def test_udaf_on_uneven_partitions(spark):
    """A sum split over uneven partitions equals the plain sum; the mean is never taken of means."""
    from pyspark.sql import functions as F

    from shelfline.operators.udfs import udaf_combine

    df = spark.createDataFrame([(1,), (2,), (3,)], "price int").repartition(3)
    out = udaf_combine(df.union(spark.createDataFrame([], "price int")), "price",
                       lambda s: int(s.sum()), lambda s: int(s.sum()), "bigint", "bigint", "total")
    assert out.collect()[0]["total"] == 6
    assert df.agg(F.avg("price")).collect()[0][0] == 2.0


def test_per_group_without_combine(spark):
    import pandas as pd

    from shelfline.operators.udfs import udf_per_group

    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 5.0)], "k int, v double")

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "v": [pdf["v"].sum()]})

    got = sorted(tuple(r) for r in udf_per_group(df, ["k"], total, "k int, v double").collect())
    assert got == [(1, 5.0), (2, 5.0)]
