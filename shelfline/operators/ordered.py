"""Changes of a value along a key's rows in order, without putting a whole key into one task.

A window over a key alone sends all its rows to one task, so a key holding a third of the table would be
processed serially. ``changes_in_order`` compares neighbours within (key, block) first, a block being
one file or one day of the key's rows. Only the first row of each block then looks for the last
value of the key's block before, among one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes_in_order(df: DataFrame, key: str, blocks: list[str], order: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` differs from the one before of the same ``key``: key, blocks, old and new.

    Rows are ordered by ``blocks``, then ``order``, then ``value``, so exact copies make no change. A
    key's first row is no change; rows with a null value are left out.
    """
    block = Window.partitionBy(key, *blocks)
    inside = block.orderBy(*order, value)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.col("__place") == 1
    rows = df.filter(F.col(value).isNotNull()).select(
        key, *blocks, F.col(value).alias("new"), F.lag(value).over(inside).alias("__before"),
        F.row_number().over(inside).alias("__place"), F.last(value).over(whole).alias("__last"),
    ).filter(first | (F.col("__before") != F.col("new")))
    # First rows of all the key's blocks meet in one window; other rows stay with their own block.
    across = Window.partitionBy(key, F.when(~first, F.struct(*blocks))).orderBy(*blocks)
    old = F.when(first, F.lag("__last").over(across)).otherwise(F.col("__before"))
    return rows.select(key, *blocks, old.alias("old"), "new").filter(F.col("old") != F.col("new"))
