"""Table access by name under a folder of Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import state_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; filters and projections push down into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_types")


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_products")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def price_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_records")


def vote_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vote_exports")


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared state folder and read from there, so that several uses compute it once."""
    path = f"{state_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
