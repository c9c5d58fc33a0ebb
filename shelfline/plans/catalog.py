"""Queries over the typed catalogue (``catalog_products``) and the type dimension (``catalog_types``).

``catalog_types`` is a small dimension (tens of rows) on the left of every catalogue join;
``catalog_products`` is the fact table. Joins broadcast the dimension after checking its size and
never shuffle the fact table, so a product type holding a large share of products is no hot spot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import render_fields
from shelfline.operators import aggregates as agg
from shelfline.operators import joins, rows
from shelfline.sources.tables import catalog_products, catalog_types

PRODUCT_COLUMNS = ["product_id", "product_name", "product_type_id", "price"]
JOINED_COLUMNS = ["product_id", "product_name", "price", "product_type_id", "product_type"]
KEY = "product_type_id"

# Price threshold of the two-way split: above it is route 1, everything else route 2.
SPLIT_PRICE = 550
# Labels of the two price routes.
ROUTE_LABELS = [(1, "above 550"), (2, "550 or less")]
DEFAULT_RUN_DATE = dt.date(2026, 4, 1)


def price_route(price: str = "price", threshold: int = SPLIT_PRICE):
    """1 when price > threshold (strict), else 2; a null price takes route 2."""
    return F.when(F.col(price) > F.lit(threshold), F.lit(1)).otherwise(F.lit(2))


def catalog_total_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total price per type row, 0.0 for a type without priced products; unknown types left out."""
    out = agg.total_per_dimension(catalog_types(spark, folder), catalog_products(spark, folder),
                                  KEY, "price", "total_price")
    return out.select(KEY, "product_type", "total_price")


def catalog_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Count of priced rows and their mean price, as one row."""
    return agg.global_mean(catalog_products(spark, folder), "price").withColumnRenamed("mean", "mean_price")


def catalog_price_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all prices as one 64-bit value; 0 for an empty table."""
    return agg.global_sum(catalog_products(spark, folder), "price", "total")


def count_per_price(spark: SparkSession, folder: str) -> DataFrame:
    """How often each price occurs; null is one value."""
    return agg.count_per_value(catalog_products(spark, folder), "price", name="n")


def catalog_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Rows priced at or above the table's mean price."""
    return agg.filter_vs_global(catalog_products(spark, folder), "price", ">=")


def catalog_prefix_filter(spark: SparkSession, folder: str, prefix: str = "rice") -> DataFrame:
    """Rows whose trimmed name starts with ``prefix``, ignoring case."""
    return rows.filter_prefix(catalog_products(spark, folder), "product_name", prefix)


def catalog_split_by_price(spark: SparkSession, folder: str, threshold: int = SPLIT_PRICE) -> DataFrame:
    """Every row with its route: 1 above the threshold, 2 otherwise (550 and null included)."""
    return catalog_products(spark, folder).withColumn("route", price_route("price", threshold))


def stamp_catalog_rows(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Upper-cased names and the run date stamped as yyyyMMdd."""
    products = catalog_products(spark, folder).select("product_id", "product_name", "price")
    return rows.derive_columns(products, "product_name", "inserted_date", run_date)


def route_labels(spark: SparkSession) -> DataFrame:
    """The literal route label table (two rows)."""
    return spark.createDataFrame(ROUTE_LABELS, "route int, route_label string")


def label_price_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's price route with its label from a literal two-row table (broadcast; fixed size)."""
    routed = catalog_products(spark, folder).select("product_id", "price", price_route().alias("route"))
    return routed.join(F.broadcast(route_labels(spark)), "route", "left").select("product_id", "price", "route", "route_label")


def render_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each row as 'id,name,type,price' text, nulls spelled null, names as stored."""
    return catalog_products(spark, folder).select(render_fields(PRODUCT_COLUMNS).alias("line"))


def price_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each price as plain decimal text (null stays null)."""
    return rows.to_text(catalog_products(spark, folder), "price", "price_text", keep=["product_id"])


def key_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows keyed by type id: (key, value) with the whole row as the value."""
    return rows.key_by(catalog_products(spark, folder), KEY, "int")


def flat_map_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's price as a one-item list, flattened: one price row per catalogue row."""
    return rows.flat_map_values(catalog_products(spark, folder), F.array("price"), "price", ["product_id"])


def _types_join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    out = joins.dimension_join(catalog_types(spark, folder), catalog_products(spark, folder), KEY, how)
    return out.select(*JOINED_COLUMNS)


def types_inner_join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every (type row, product row) pair with equal type id."""
    return _types_join(spark, folder, "inner")


def types_left_join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner pairs plus type rows without products."""
    return _types_join(spark, folder, "left")


def types_right_join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner pairs plus products of null or unknown type."""
    return _types_join(spark, folder, "right")


def types_full_join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner pairs plus unmatched rows of both sides."""
    return _types_join(spark, folder, "full")


def join_nested_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Full join of types and products, each side one struct that is null when the side is missing."""
    types = catalog_types(spark, folder)
    products = catalog_products(spark, folder)
    t = types.select(F.col(KEY).alias("__k"), F.struct(*types.columns).alias("type_row"))
    p = products.select(F.col(KEY).alias("__k"), F.struct(*products.columns).alias("product_row"))
    return joins.dimension_join(t, p, "__k", "full").select("type_row", "product_row")


def cogroup_type_bags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per type id in either table, with the bag of type names and the bag of products."""
    return joins.cogroup(
        {"type_names": catalog_types(spark, folder), "products": catalog_products(spark, folder)},
        KEY, {"type_names": ["product_type"], "products": ["product_id", "product_name", "price"]})


def collect_products_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted product ids per type id (null one group), with the list length."""
    out = agg.group_collect(catalog_products(spark, folder), KEY, "product_id", "product_ids")
    return out.withColumn("n", F.size("product_ids").cast("bigint"))


def orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows whose type id is null or missing from the types table."""
    type_ids = catalog_types(spark, folder).select(KEY).distinct()
    products = catalog_products(spark, folder)
    return products.join(joins.maybe_broadcast(type_ids), KEY, "left_anti").select(*products.columns)


def empty_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type rows no product uses (a twice-listed empty id gives two rows)."""
    used = catalog_products(spark, folder).select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    return catalog_types(spark, folder).join(used, KEY, "left_anti")


def repeated_type_ids(types: DataFrame) -> DataFrame:
    """Type ids listed more than once, with the row count and their distinct labels sorted."""
    return (types.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("product_type")).alias("labels"))
            .filter(F.col("rows") > 1))


def check_type_ids_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated type id; no rows means the ids are unique."""
    return repeated_type_ids(catalog_types(spark, folder))


def require_unique_type_ids(types: DataFrame) -> None:
    """Fail the calling job when a type id repeats."""
    repeated = repeated_type_ids(types).limit(10).collect()
    if repeated:
        ids = ", ".join(str(r[KEY]) for r in repeated)
        raise ValueError(f"product_type_id repeats in the types table: {ids}")


def duplicate_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids stored more than once: total rows and distinct rows (nulls equal)."""
    per_row = catalog_products(spark, folder).groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("product_id")
            .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def above_type_mean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rows priced at or above the mean price of their own type, with that mean."""
    return agg.filter_vs_group_mean(catalog_products(spark, folder), KEY, "price", "type_mean")


def approx_price_quantiles_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: priced rows and approximate median, 90th and 99th percentile price."""
    return agg.approx_quantiles_per_key(catalog_products(spark, folder), KEY, "price",
                                        [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=10_000)
