"""Values at the edges of parsing and arithmetic; all rows here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.functions.text import exceeds, is_integer, parse_decimal_number
from shelfline.functions.time import parse_iso_utc, parse_utc_timestamp
from shelfline.operators.aggregates import exact_mean, filter_vs_global


def test_text_ending_in_a_line_break_is_no_number_or_time(spark):
    row = spark.range(1).select(
        is_integer(F.lit("12\n")).alias("i"), parse_decimal_number(F.lit("1.5\n")).alias("d"),
        parse_iso_utc(F.lit("2026-01-01T00:00:00Z\n")).alias("iso"), parse_utc_timestamp(F.lit("2026-01-01 00:00:00 UTC\n")).alias("utc"),
    ).first()
    assert tuple(row) == (False, None, None, None)


@pytest.mark.parametrize("text, above", [
    ("550", False), ("550.000", False), ("550.00000000000000001", True), ("551", True), ("549.99", False), ("+0550.1", True), ("-551", False), ("9" * 60, True), ("0099", False),
])
def test_numbers_of_any_length_compare_exactly(spark, text, above):
    assert spark.range(1).select(exceeds(F.lit(text), 550)).first()[0] is above


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_the_mean_does_not_depend_on_the_split(spark, partitions):
    price = (F.lit(9_007_199_254_740_000) + F.col("id") % 3).cast("bigint").alias("price")
    rows = spark.range(0, 30_000, 1, partitions).select(price)
    assert rows.agg(exact_mean(rows, "price")).first()[0] == 9_007_199_254_740_001.0
    assert filter_vs_global(rows, "price").count() == 20_000
    assert rows.filter("false").agg(exact_mean(rows, "price")).first()[0] is None
