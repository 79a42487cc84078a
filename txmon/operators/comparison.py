"""Recent-against-prior-year comparison of a measure, for every as-of date of a calendar in one plan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmon import config
from txmon.functions.dates import as_of_bounds, first_as_of_after
from txmon.functions.rules import increase_ratio, rounded

def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n)


def _with_running_values(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Adds to each key's trading days its latest one (``_latest``), and the year of the next one and the maximum from there to the
    end of that year (``_later``); the first day also gets its own year and maximum (``_whole``)."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("_day"))
    # The greatest negative year is the earliest, so the maximum is that of the year in which the days begin.
    peak = F.struct((-F.year("_day")).alias("year"), F.col("_peak").alias("peak"))
    return partials.select(
        "*",
        F.max(peak).over(latest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("_later"),
        F.when(F.lead("_day").over(latest_first).isNull(), F.max(peak).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .alias("_whole"),
        F.first("_day").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_latest"),
    )


def _with_as_of_dates(days: DataFrame, end: Column) -> DataFrame:
    """Each trading day once for every as-of date up to ``end`` on which it changes windows: it enters the trigger window
    (``_step`` 0), passes to the lookback window (1) or leaves that (2). Between such dates all windows stay equal."""
    passes, leaves = first_as_of_after(F.col("_day"))
    steps = F.array(*[F.struct(F.lit(i).alias("_step"), d.alias("_from")) for i, d in enumerate((F.col("_day"), passes, leaves))])
    return days.select("*", F.inline(F.filter(steps, lambda s: s["_from"] <= end)))


def _with_window_values(dated: DataFrame, keys: list[str]) -> DataFrame:
    """One row per stretch of as-of dates with equal windows, from ``_from`` to the day before ``_next``, with the totals, counts
    and maxima of both windows. All are running values over one order of the dates on which the windows change.

    A lookback window covers the end of one calendar year and the beginning of the next, so its maximum is the larger of that from
    its start to the end of the year (``_peak_to_year_end``) and that from New Year's Day on (``_peak_from_new_year``).
    """
    by_date = Window.partitionBy(*keys).orderBy("_from", "_day")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.col("_step")

    def inside(value: Column, enters: int) -> Column:
        return F.sum(F.when(step == enters, value).when(step == enters + 1, -value)).over(so_far)

    remaining = F.when(step == 2, F.struct(F.col("_later").alias("of"))).when(
        (step == 0) & F.col("_whole").isNotNull(), F.struct(F.col("_whole").alias("of")))
    passed = F.when(step == 1, F.struct(F.year("_day").alias("year"), F.col("_peak").alias("peak")))
    m, y = as_of_bounds(F.col("_from"))
    return (
        dated.select(
            *keys, "_from", "_step", "_peak",
            F.lead("_from").over(by_date).alias("_next"),
            inside(F.lit(1), 0).alias("_trigger_days"),
            *[inside(F.col(f"_{v}"), i).alias(f"_{window}_{v}") for i, window in enumerate(("trigger", "lookback")) for v in ("total", "n")],
            F.last(remaining, ignorenulls=True).over(so_far).alias("_remaining"),
            F.max(passed).over(so_far).alias("_passed"),
        )
        .where(F.col("_next").isNull() | (F.col("_next") > F.col("_from")))
        .withColumn("_m", m).withColumn("_y", y)
    )


def window_comparison(
    rows: DataFrame,
    keys: list[str],
    as_of_end: str | dt.date,
    as_of_days: int,
    no_history: float,
    value: str = "amount_usd",
    day: str = "trade_date",
    idle: bool = False,
    only: Callable[[Column], Column] | None = None,
    every_date: bool = True,
) -> DataFrame:
    """Trigger and lookback statistics of ``value`` per key for each of ``as_of_days`` dates ending ``as_of_end``.

    For as-of date ``d`` (bounds in :func:`txmon.functions.dates.as_of_bounds`): ``trigger_avg`` is the mean of
    the values in ``(m, d]``, ``trigger_peak`` the maximum on ``d`` itself, and ``lookback_avg`` and
    ``lookback_peak`` the mean and maximum over ``(y, m]``. NULL values are skipped. One row per as-of date and
    key that has a row in its trigger window; rows with a NULL key are ignored. ``increase_avg`` and
    ``increase_peak`` are :func:`txmon.functions.rules.increase_ratio` with default ``no_history``. With ``idle``, a key
    has a row for every as-of date from its first row on, also where nothing stands in the trigger window. ``only`` tells which
    as-of dates a key is compared for, where keys differ in that; it is given the date and may use the key's columns. Without
    ``every_date``, as-of dates in a row with the same statistics may share the row of the first, for callers that want distinct values.

    Plan: rows are reduced to one partial per key and day (combined map-side, so a hot key is cut to one row per
    day before the shuffle), then partitioned by key once; every later step stays in that partitioning. A trading day
    changes the windows on three as-of dates: when it enters the trigger window, passes to the lookback window and leaves
    that. These dates are put in order, and running values over them are the windows' statistics until the next such date.
    So the sorted rows are at most three per trading day, whatever the length of the windows and the number of as-of dates,
    which are only filled in at the end, after the ratios are computed once for all of them. Keys that last traded before the first
    trigger window are left out of that order. Sums are exact decimals, so the means do not depend on summation order.
    """
    end = F.lit(config.as_date(as_of_end)).cast("date")
    start = F.date_sub(end, as_of_days - 1)
    before_triggers, earliest = as_of_bounds(start)

    kept = rows.where(F.col(day).isNotNull() & (F.col(day) > earliest) & (F.col(day) <= end))
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())

    partials = kept.groupBy(*keys, F.col(day).alias("_day")).agg(
        F.count(value).alias("_n"),
        F.coalesce(F.sum(F.col(value).cast(config.AMOUNT_DECIMAL)), F.lit(0).cast(config.AMOUNT_DECIMAL)).alias("_total"),
        F.max(value).alias("_peak"),
    )
    # A trading day becomes up to 31 rows further on, so partitions that look small here are not merged.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = partials.repartition(partitions, *keys)
    compared = _with_running_values(by_key, keys).where(F.lit(idle) | (F.col("_latest") > before_triggers))
    values = _with_window_values(_with_as_of_dates(compared, end), keys)
    first, last = F.greatest("_from", start), F.least(F.date_sub("_next", 1), end)
    stretches = values.where((F.lit(idle) | (F.col("_trigger_days") > 0)) & (first <= last))
    # Only the first date of a stretch can be a trading day, which alone has a trigger peak; the others are alike.
    if only is None:
        dates = F.sequence(first, last if every_date else F.least(last, F.date_add(first, 1)))
    else:
        dates = F.filter(F.sequence(first, last), only)
        dates = dates if every_date else F.slice(dates, 1, 2)
    remaining, passed = F.col("_remaining.of"), F.col("_passed")
    stats = stretches.select(
        *keys,
        F.when(F.col("_step") == 0, F.col("_from")).alias("_traded"),
        dates.alias("_dates"),
        rounded(_mean(F.col("_trigger_total"), F.col("_trigger_n"))).alias("trigger_avg"),
        rounded("_peak").alias("_peak"),
        rounded(_mean(F.col("_lookback_total"), F.col("_lookback_n"))).alias("lookback_avg"),
        rounded(F.greatest(F.when(remaining["year"] == -F.year("_y"), remaining["peak"]),
                           F.when(passed["year"] == F.year("_m"), passed["peak"]))).alias("lookback_peak"),
    )
    ratios = stats.select(
        "*", rounded(increase_ratio("trigger_avg", "lookback_avg", no_history)).alias("increase_avg"),
        rounded(increase_ratio("_peak", "lookback_peak", no_history)).alias("_increase_peak"),
    )
    traded = F.col("as_of") == F.col("_traded")
    return ratios.withColumn("as_of", F.explode("_dates")).select(
        *keys, "as_of", "trigger_avg", F.when(traded, F.col("_peak")).alias("trigger_peak"), "lookback_avg", "lookback_peak",
        "increase_avg", F.when(traded, F.col("_increase_peak")).otherwise(F.lit(0.0)).alias("increase_peak"),
    )
