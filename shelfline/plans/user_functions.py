"""Catalogue jobs written with user-defined functions.

Each computes what a built-in query computes (named in its docstring), with Python logic in the
vectorized UDF forms of ``shelfline.operators.udfs``. They exist for teams whose logic needs
Python; the built-in twins are the faster choice when expressions suffice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import aggregates as agg
from shelfline.operators import udfs
from shelfline.plans.catalog import SPLIT_PRICE
from shelfline.sources.tables import catalog_products, catalog_types

PRODUCT_SCHEMA = "product_id bigint, product_name string, product_type_id int, price int"


def _upper(names: pd.Series) -> pd.Series:
    return names.str.upper()


def udf_upper_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names upper-cased by a pandas UDF (twin of ``F.upper``)."""
    upper = udfs.udf_map(_upper, "string")
    return catalog_products(spark, folder).select("product_id", upper("product_name").alias("product_name"))


def _rice_rows(batch: pd.DataFrame) -> pd.DataFrame:
    names = batch["product_name"].fillna("").str.strip("".join(chr(c) for c in range(0x21)))
    return batch[names.str[:4].str.lower() == "rice"]


def udtf_prefix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows emitted only when the trimmed name starts with 'rice' in any case (twin of
    ``catalog_prefix_filter``)."""
    return udfs.udtf_emit(catalog_products(spark, folder), _rice_rows, PRODUCT_SCHEMA)


def _above_split(prices: pd.Series) -> pd.Series:
    return (prices > SPLIT_PRICE).fillna(False)


def udf_price_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route 1 when a Python predicate says price > 550, else 2 (twin of ``catalog_split_by_price``)."""
    above = udfs.udf_predicate(_above_split)
    products = catalog_products(spark, folder)
    return products.withColumn("route", F.when(above("price"), F.lit(1)).otherwise(F.lit(2)))


def _at_or_above(prices: pd.Series, mean: pd.Series) -> pd.Series:
    return (prices >= mean).fillna(False)


def udf_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose price is at or above the table mean, the mean read by the UDF as a side value
    (twin of ``catalog_above_mean``)."""
    products = catalog_products(spark, folder)
    mean = products.agg(agg.exact_mean(products, "price")).scalar()
    keep = F.pandas_udf(_at_or_above, "boolean")
    return (udfs.with_side_value(products, mean, "__mean").filter(keep("price", "__mean"))
            .drop("__mean"))


def _sum_partial(values: pd.Series) -> int:
    return int(values.dropna().astype("int64").sum())


def _sum_combine(partials: pd.Series) -> int:
    return int(partials.sum())


def udaf_price_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The 64-bit sum of all prices by a two-level user reduction (twin of ``catalog_price_sum``)."""
    return udfs.udaf_combine(catalog_products(spark, folder), "price", _sum_partial, _sum_combine,
                             "bigint", "bigint", "total")


def _type_total(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pdf["product_type_id"].iloc[0]
    return pd.DataFrame({"product_type_id": [key], "total_price": [float(pdf["total_price"].sum())]})


def udf_totals_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total price per type row by a per-group Python function, 0.0 for empty types
    (twin of ``catalog_total_per_type``).

    Each batch's slice of a type is summed in pandas map-side and the partial sums are combined
    per type, so a type holding a large share of the catalogue is reduced in every task first.
    """
    products = (catalog_products(spark, folder).filter(F.col("product_type_id").isNotNull())
                .select("product_type_id", F.col("price").cast("double").alias("total_price")))
    totals = udfs.udf_per_group(products, ["product_type_id"], _type_total,
                                "product_type_id int, total_price double", combine=_type_total)
    types = catalog_types(spark, folder)
    return (types.join(totals, "product_type_id", "left")
            .select("product_type_id", "product_type",
                    F.coalesce(F.col("total_price"), F.lit(0.0)).alias("total_price")))


def _prices(df: DataFrame) -> DataFrame:
    return df.select("price")


def _counted(df: DataFrame) -> DataFrame:
    return agg.count_per_value(df, "price", name="n")


# A reusable sub-pipeline: project the price, then count each value.
PRICE_COUNTS = udfs.composite(_prices, _counted)


def composite_price_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each price through a composite transform (twin of ``count_per_price``)."""
    return catalog_products(spark, folder).transform(PRICE_COUNTS)
