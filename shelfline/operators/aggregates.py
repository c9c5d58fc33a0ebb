"""Grouped and global aggregates.

All use built-in aggregate functions, which Spark computes in two phases (partial per task, final
after the shuffle), so a hot key is pre-aggregated before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import assert_unique


def group_collect(df: DataFrame, key: str | list[str], value: Column | str, name: str = "values",
                  sort: bool = True) -> DataFrame:
    """Every value per key in one array, duplicates kept; sorted ascending (nulls first) by default.

    Use only where the array is the result: a key's whole bag ends up in one row.
    """
    keys = [key] if isinstance(key, str) else key
    bag = F.collect_list(value)
    return df.groupBy(*keys).agg((F.sort_array(bag) if sort else bag).alias(name))


def total_per_dimension(dim: DataFrame, fact: DataFrame, key: str, value: str,
                        name: str = "total", require_unique: bool = False) -> DataFrame:
    """One row per dimension row with the sum of ``value`` over fact rows of its key, as double.

    A dimension row without fact rows totals 0.0; fact rows of unknown key are left out. The fact
    table is aggregated before the join, so only one row per key crosses the shuffle. With
    ``require_unique`` a repeated dimension key fails the job instead of giving two rows.
    """
    if require_unique:
        assert_unique(dim, key)
    totals = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias(name))
    return (dim.join(totals, key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("double")))


def exact_mean(df: DataFrame, c: str) -> Column:
    """The mean of ``c`` as double. Whole numbers are summed exactly, so it doesn't depend on how rows are split up."""
    whole = dict(df.dtypes)[c] in ("tinyint", "smallint", "int", "bigint")
    total = F.sum(F.col(c).cast("decimal(20,0)") if whole else F.col(c))
    return F.try_divide(total.cast("double"), F.count(c))


def global_mean(df: DataFrame, c: str) -> DataFrame:
    """One row: n = count of non-null values, mean = their mean (null for none)."""
    return df.agg(F.count(c).alias("n"), exact_mean(df, c).alias("mean"))


def global_sum(df: DataFrame, c: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of a column, 0 for no rows."""
    return df.agg(F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint")).alias(name))


def count_per_value(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Occurrences of each distinct value (null is one value)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def filter_vs_global(df: DataFrame, c: str, op: str = ">=") -> DataFrame:
    """Rows whose ``c`` compares to the table mean of ``c`` by ``op``; ties pass for ``>=``.

    The mean is an uncorrelated scalar subquery: Spark computes it once and every task reads the
    value; no row passes through the driver. With no non-null value the mean is null and no row
    passes.
    """
    mean = df.agg(exact_mean(df, c)).scalar()
    ops = {">=": F.col(c) >= mean, ">": F.col(c) > mean, "<=": F.col(c) <= mean, "<": F.col(c) < mean}
    return df.filter(ops[op])


def filter_vs_group_mean(df: DataFrame, key: str, c: str, name: str = "group_mean") -> DataFrame:
    """Rows whose ``c`` is at or above the mean of ``c`` over rows of their own ``key``.

    Means are aggregated per key (partial aggregation, so a hot key stays cheap) and joined back;
    no window puts a whole key into one task. AQE broadcasts the means when their measured size
    is small and otherwise splits skewed join partitions; no separate job measures them first.
    """
    means = df.filter(F.col(key).isNotNull()).groupBy(key).agg(exact_mean(df, c).alias(name))
    return (df.join(means, key, "inner")
            .filter(F.col(c) >= F.col(name))
            .select(*df.columns, name))


def approx_distinct_per_key(df: DataFrame, key: str, c: str, rsd: float = 0.01,
                            name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``c`` per key; ``rsd`` is the relative standard error."""
    return df.groupBy(key).agg(F.approx_count_distinct(c, rsd).cast("double").alias(name))


def approx_quantiles_per_key(df: DataFrame, key: str, c: str, quantiles: list[float],
                             names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count and approximate quantiles (each an observed value) of non-null ``c``.

    The rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col(c), quantiles, accuracy)
    agg = df.filter(F.col(c).isNotNull()).groupBy(key).agg(F.count(c).alias("n"), q.alias("__q"))
    return agg.select(key, "n", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def subtotals(df: DataFrame, dimensions: list[str], *measures: Column) -> DataFrame:
    """``measures`` for every subset of ``dimensions``, from one pass.

    ``grouped_by`` names a row's subset, joined by commas and empty for the grand total. It tells a group whose value is
    null from a subtotal, where the column is null because it isn't grouped by.
    """
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in dimensions])
    return df.cube(*dimensions).agg(named.alias("grouped_by"), *measures)
