"""Intervals of days: merging those of a key that touch, and finding the rows that lie in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(intervals: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """The fewest intervals per key that cover the same days; both ends belong to an interval."""
    before = Window.partitionBy(*keys).orderBy(first, last).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(last).over(before)
    new = reached.isNull() | (F.col(first) > F.date_add(reached, 1))
    so_far = Window.partitionBy(*keys).orderBy(first, last).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (intervals.withColumn("_new", new.cast("int")).withColumn("_island", F.sum("_new").over(so_far))
            .groupBy(*keys, "_island").agg(F.min(first).alias(first), F.max(last).alias(last)).drop("_island"))


def within(day: str | Column, intervals: str) -> Column:
    """Whether a day lies in one of the (first, last) structs of an array; false where the array is NULL."""
    day = F.col(day) if isinstance(day, str) else day
    return F.coalesce(F.exists(intervals, lambda i: day.between(i["first"], i["last"])), F.lit(False))
