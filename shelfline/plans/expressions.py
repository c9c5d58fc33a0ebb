"""Scalar expressions the catalogue jobs use, applied to whole tables in one projection each.

String handling (split, trim, case, prefix and substring tests, emptiness, joining with a null
token), casts and date stamps (text to int and double, numbers to text, yyyyMMdd stamps) and
logic over values and collections (arithmetic, comparison, conditionals, null defaults, array
index and size, map lookup, struct field access). All are built-in expressions: no Python runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import parse_decimal_number, parse_integer, render_fields, starts_with_ignore_case, trim_control
from shelfline.plans.catalog import DEFAULT_RUN_DATE, ROUTE_LABELS, SPLIT_PRICE, price_route
from shelfline.sources.tables import catalog_products, landing_lines


def scalar_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue row: word count, trimmed, upper and lower name, prefix and substring tests,
    emptiness, length and the rendered line."""
    name = F.col("product_name")
    trimmed = trim_control(name)
    return catalog_products(spark, folder).select(
        "product_id",
        F.size(F.split(trimmed, " ")).alias("name_words"),
        trimmed.alias("name_trimmed"),
        F.upper(name).alias("name_upper"),
        F.lower(name).alias("name_lower"),
        starts_with_ignore_case(trimmed, "rice").alias("starts_with_rice"),
        F.coalesce(F.lower(name).contains("rice"), F.lit(False)).alias("contains_rice"),
        F.coalesce(trimmed == F.lit(""), F.lit(False)).alias("name_is_empty"),
        F.length(name).alias("name_length"),
        render_fields(["product_id", "product_name", "product_type_id", "price"]).alias("line"))


def scalar_casts_dates(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per landed data line: the price field parsed as int and as a decimal number, numbers
    rendered back as text, and date stamps as yyyyMMdd."""
    lines = landing_lines(spark, folder)
    price_text = trim_control(F.get(F.split("value", ","), 3))
    price_int = parse_integer(price_text, "int")
    price_num = parse_decimal_number(price_text)
    return lines.select(
        "line_id",
        price_text.alias("price_text"),
        price_int.alias("price_int"),
        price_num.alias("price_double"),
        price_int.cast("string").alias("price_int_text"),
        price_num.cast("string").alias("price_double_text"),
        F.date_format("snapshot_date", "yyyyMMdd").alias("snapshot_stamp"),
        F.date_format(F.lit(run_date), "yyyyMMdd").alias("run_stamp"))


def scalar_logic_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue row: arithmetic and comparisons on the price, a conditional route, null
    defaults, array index and size, a map lookup of the route label and struct field access."""
    labels = F.create_map(*[x for route, label in ROUTE_LABELS for x in (F.lit(route), F.lit(label))])
    price = F.col("price")
    parts = F.array("product_id", F.col("product_type_id").cast("bigint"), price.cast("bigint"))
    row = F.struct("product_id", "product_name", "product_type_id", "price")
    return catalog_products(spark, folder).select(
        "product_id",
        (price.cast("bigint") + F.lit(100)).alias("price_plus_100"),
        (price / F.lit(2)).alias("price_half"),
        (price > F.lit(SPLIT_PRICE)).alias("above_split"),
        ((price >= F.lit(100)) & ~(price > F.lit(1000))).alias("mid_range"),
        price_route().alias("route"),
        F.coalesce(price, F.lit(0)).alias("price_or_zero"),
        price.isNull().alias("price_missing"),
        F.get(parts, 1).alias("second_field"),
        F.size(parts).alias("n_fields"),
        labels[price_route()].alias("route_label"),
        row.getField("product_name").alias("name_from_row"))
