"""User-defined functions: the forms for logic that column expressions cannot state.

Column expressions come first; these run Python on Arrow batches (never row at a time). Each
helper keeps the distribution: functions see one batch, one partition or one key group at a time,
and whole-table reductions are combined in two levels so no task receives the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

HELD_ROWS = 100_000


def udf_map(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """A vectorized one-in, one-out column function (pandas Series to Series)."""
    return F.pandas_udf(fn, return_type)


def udtf_emit(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each input batch to its output rows."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(per_batch, schema)


def udf_predicate(fn: Callable[[pd.Series], pd.Series]) -> Callable[..., Column]:
    """A vectorized boolean function, for ``filter`` or for routing with ``F.when``."""
    return F.pandas_udf(fn, "boolean")


def with_side_value(df: DataFrame, value: Column, name: str = "side_value") -> DataFrame:
    """Attach a computed scalar (e.g. ``other.agg(...).scalar()``) to every row, for a UDF to read.

    The value is an uncorrelated scalar subquery: computed once, read by every task.
    """
    return df.withColumn(name, value)


def udaf_combine(df: DataFrame, column: str, partial: Callable[[pd.Series], object],
                 combine: Callable[[pd.Series], object], partial_type: str, result_type: str,
                 name: str = "value") -> DataFrame:
    """A user reduction over the whole table, in two levels.

    ``partial`` reduces each batch of values; ``combine`` reduces partials to one of their kind, first after
    every batch, then over all partitions. The function must be associative and commutative (e.g. a sum, not a mean:
    carry a sum and a count instead). A task holds one batch, and only one partial per partition meets in one task.
    """

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = partial(pd.Series([], dtype="float64"))
        for batch in batches:
            held = combine(pd.Series([held, partial(batch[column])]))
        yield pd.DataFrame({"partial": [held]})

    def combine_partials(values: pd.Series) -> int:
        return combine(values)

    partials = df.select(column).mapInPandas(per_partition, f"partial {partial_type}")
    final = F.pandas_udf(combine_partials, result_type)
    return partials.groupBy().agg(final(F.col("partial")).alias(name))


def udf_per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                  combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Apply ``fn`` to each key group as one pandas DataFrame.

    With ``combine``, ``fn`` first runs map-side on each key's slice of every input batch, and
    ``combine`` merges a key's partial results (rows of ``schema``), after every batch and again after the
    shuffle. Only the partials move, one per key and task, so a key holding a third of the table is reduced in
    every task before it meets in one. A task with over ``HELD_ROWS`` partial rows passes them on early. Without ``combine`` a key's whole group meets in one
    task; use that only for groups of bounded size.
    """
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fn, schema)
    out_columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def merged(reduce: Callable[[pd.DataFrame], pd.DataFrame], rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([reduce(group) for _, group in rows.groupby(keys, dropna=False, sort=False)], ignore_index=True)[out_columns]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if len(batch):
                new = merged(fn, batch)
                held = new if held is None else merged(combine, pd.concat([held, new], ignore_index=True))
                if len(held) > HELD_ROWS:
                    yield held
                    held = None
        if held is not None:
            yield held

    partials = df.mapInPandas(partial, schema)
    return partials.groupBy(*keys).applyInPandas(combine, schema)


def udf_per_cogroup(left: DataFrame, right: DataFrame, key: str,
                    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each key's rows from two inputs; both groups of a key meet in one task."""
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(fn, schema)


def composite(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A named, reusable sub-pipeline: the steps applied in order with ``DataFrame.transform``."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run
