"""As-of lookups by merged order: the latest earlier entry for each row, without a calendar and without a range join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmon import config


def as_of(rows: DataFrame, entries: DataFrame, keys: list[str], at: str) -> DataFrame:
    """``rows`` with the other columns of the entry in force: that of the same ``keys`` with the greatest ``at`` up to the row's.

    Rows and entries are merged into one order, cut into ranges, and each range is filled forward by itself; it begins with
    the last entry of the ranges before it. A key may so be spread over many tasks, even where all its rows share one ``at``.
    Rows without an earlier entry, or with a NULL in ``keys`` or ``at``, get NULLs. Of entries with equal ``keys`` and
    ``at``, the greatest counts. Columns of ``rows`` named like an entry's are replaced.
    """
    found = [c for c in entries.columns if c not in (*keys, at)]
    kept = [c for c in rows.columns if c not in found]
    facts = entries.dropna(subset=[*keys, at]).select(
        *keys, at, F.struct(*found).alias("_entry"), F.lit(False).alias("_asks"), F.lit(0).cast("long").alias("_spread"))
    asking = rows.select(*kept, F.lit(True).alias("_asks"), F.xxhash64(*kept).alias("_spread"))
    order = [at, "_asks", "_spread"]
    # stored, since a repeated sampling could draw other ranges
    placed = (asking.unionByName(facts, allowMissingColumns=True).repartitionByRange(*keys, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))

    latest = F.max(F.when(~F.col("_asks"), F.struct(at, "_entry")))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy(*keys, "_range").agg(latest.alias("_latest"))
               .select(*keys, "_range", F.last("_latest._entry", ignorenulls=True).over(before).alias("_carried")))
    own = Window.partitionBy(*keys, "_range").orderBy(*order, "_entry").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("_entry", F.last("_entry", ignorenulls=True).over(own)).where("_asks")
            .join(carried, [*keys, "_range"], "left")
            .withColumn("_entry", F.coalesce("_entry", "_carried"))
            .select(*kept, *[F.col("_entry")[c].alias(c) for c in found]))


def quote_as_of(
    rows: DataFrame, quotes: DataFrame, key: str, day: str, value: str, fill_to: str | dt.date | None = None
) -> DataFrame:
    """``rows`` with the quote in force on their ``day``: what a join to the daily series gives, without building the series.

    Same-day quotes are averaged. After a key's last quote there is no value, or none after ``fill_to`` if that is later.
    """
    daily = quotes.groupBy(key, day).agg(F.avg(value).alias(value))
    last = F.lead(day).over(Window.partitionBy(key).orderBy(day)).isNull()
    end = F.greatest(F.col(day), F.lit(None if fill_to is None else config.as_date(fill_to)).cast("date"))
    found = as_of(rows, daily.withColumn("_until", F.when(last, end)), [key], day)
    in_force = F.col("_until").isNull() | (F.col(day) <= F.col("_until"))
    return found.withColumn(value, F.when(in_force, F.col(value))).drop("_until")
