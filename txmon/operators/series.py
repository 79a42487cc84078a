"""Daily resampling of sparse quotes, with gaps carried forward."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmon import config


def daily_series(quotes: DataFrame, key: str, day: str, value: str, fill_to: str | dt.date | None = None,
                 known: str | None = None) -> DataFrame:
    """One row per ``key`` and calendar day from the key's first to its last quote, or on to ``fill_to``.

    Same-day quotes are averaged; a day without a quote takes the latest earlier day's value. Each quoted day
    is expanded over the days up to the next quoted day, so the fill needs one ordered pass per key and no join
    back to a calendar. A key's rows are bounded by its span of days. ``known`` names a column for the day on which the
    value is known: a gap is filled only once the next quote is there, so that is the first quoted day on or after ``day``.
    """
    daily = quotes.groupBy(key, day).agg(F.avg(value).alias(value))
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    last = F.greatest(F.col(day), F.lit(None if fill_to is None else config.as_date(fill_to)).cast("date"))
    spans = daily.withColumn("_next", nxt).withColumn("_until", F.coalesce(F.date_sub("_next", 1), last))
    each = spans.select(key, F.explode(F.sequence(F.col(day), F.col("_until"))).alias("_each"), value, day, "_next")
    known_on = F.when(F.col("_each") == F.col(day), F.col(day)).otherwise(F.col("_next"))
    return each.select(key, F.col("_each").alias(day), value, *([known_on.alias(known)] if known else []))


def series_gaps(quotes: DataFrame, key: str, day: str) -> DataFrame:
    """Per key: first and last quoted day, quoted days, carried-forward days and the longest carried stretch."""
    days = quotes.select(key, day).distinct()
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    gaps = days.withColumn("_gap", F.coalesce(F.datediff(nxt, F.col(day)) - 1, F.lit(0)))
    return gaps.groupBy(key).agg(
        F.min(day).alias("first_quote"),
        F.max(day).alias("last_quote"),
        F.count(F.lit(1)).alias("quote_days"),
        F.sum("_gap").cast("long").alias("filled_days"),
        F.max("_gap").cast("long").alias("longest_gap"),
    )
