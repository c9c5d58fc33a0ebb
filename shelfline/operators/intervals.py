"""Joins by time: the value in force at an event, and events inside ranges.

Neither puts a key's whole history into one row or one task, and neither compares every event with every range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, values: DataFrame, key: str, at: str, value_at: str, block: Column | None = None) -> DataFrame:
    """Each event with the columns of its key's last row of ``values`` at or before it; null before the first.

    Values are carried forward within a key's ``block`` first (an expression over a column named ``at``; a calendar
    month unless given), so a task sorts one block at a time. What a block begins with comes from the blocks before it,
    of which a key has one row each. ``values`` holds at most one row for each key and time.
    """
    carried = [c for c in values.columns if c != key]
    value = F.struct(*carried)
    rows = values.select(key, F.col(value_at).alias("at"), value.alias("value"), F.lit(None).cast(events.schema).alias("event")).unionByName(
        events.select(key, F.col(at).alias("at"), F.lit(None).cast(values.select(value).schema[0].dataType).alias("value"), F.struct(*events.columns).alias("event")))
    rows = rows.withColumn("block", F.trunc("at", "month") if block is None else block)
    inside = Window.partitionBy(key, "block").orderBy("at", F.col("event").isNotNull())
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = rows.groupBy(key, "block").agg(F.max_by("value", F.when(F.col("value").isNotNull(), F.col("at"))).alias("last")).select(
        key, "block", F.last("last", ignorenulls=True).over(before).alias("opening"))
    met = rows.withColumn("value", F.last("value", ignorenulls=True).over(inside)).where("event is not null")
    found = met.join(opening, [key, "block"], "left").select("event.*", F.coalesce("value", "opening").alias("value"))
    return found.select(*events.columns, *[F.col("value")[c].alias(c) for c in carried])


def interval_join(points: DataFrame, ranges: DataFrame, key: str, at: str, start: str, end: str, width: int) -> DataFrame:
    """Every pair of a point and a range of the same ``key`` with ``start`` <= ``at`` <= ``end`` (dates).

    Time is cut into buckets of ``width`` days. A range goes to each bucket it touches, a point to its own, so only
    rows of one key and bucket meet. A ``width`` near the usual length of a range keeps both few.
    """

    def bucket(day: str) -> Column:
        return F.floor(F.unix_date(F.col(day)) / width)

    spread = ranges.where(F.col(start) <= F.col(end)).withColumn("__bucket", F.explode(F.sequence(bucket(start), bucket(end))))
    met = points.withColumn("__bucket", bucket(at)).join(spread, [key, "__bucket"])
    return met.where(F.col(at).between(F.col(start), F.col(end))).drop("__bucket")
