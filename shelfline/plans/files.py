"""Jobs that read delimited product files straight from a landing folder.

A landing folder holds the delivered ``products-*.csv`` files as text (possibly in sub-folders
such as ``file_name=.../``). Lines are scanned with their file path for lineage, blank and header
lines dropped, and the rest parsed with the same rules as landed lines in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfline.sources.product_lines import PRODUCT_COLUMNS, PRODUCT_HEADER, product_lines
from shelfline.sources.text import drop_header_lines, load_typed, scan_lines_tagged

# Declared schema of a product file, by position.
PRODUCT_FILE_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("product_type_id", IntegerType()),
    StructField("price", IntegerType()),
])


def load_product_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Valid product lines of every file under ``paths``, each with its ``source`` file path.

    Lines that fail to parse are left out (``quarantine_product_files`` lists them).
    """
    lines = drop_header_lines(scan_lines_tagged(spark, paths, "source"), PRODUCT_HEADER)
    return product_lines(lines, ["source"]).select(*PRODUCT_COLUMNS, "source")


def load_catalog_file(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """A regular product file (header optional) typed by position; ``strict`` fails on a bad line."""
    lines = drop_header_lines(scan_lines_tagged(spark, paths, "source"), PRODUCT_HEADER)
    return load_typed(lines, PRODUCT_FILE_SCHEMA, strict=strict, keep=["source"])


def file_name_of(path_col: str = "source"):
    """The last path element of a file path column."""
    return F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)
