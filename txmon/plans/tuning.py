"""Figures for choosing the monitoring settings: rating column, custom statistics, threshold drift, alert volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon import config
from txmon.functions.rules import rounded
from txmon.operators.quantiles import lower_quantiles, quantiles_without
from txmon.plans.calibration import (
    CALIBRATION_KEYS, METRICS, SEGMENT_PAIR, behaviour_comparison, calibration_comparison, calibration_ledger, long_points,
    segmented_calibration_ledger,
)
from txmon.plans.detection import DETECTION_KEYS, comparison_and_matrix
from txmon.plans.segmentation import attach_segments, segments_for
from txmon.sources.tables import Registry

PHASE_KEYS = {"thresholds": CALIBRATION_KEYS, "detection": DETECTION_KEYS}
LOOKBACK_STATISTICS = (("lookback_avg", "mean"), ("lookback_peak", "max"))


def rating_column_profile(holders: DataFrame, info: DataFrame, columns: list[str]) -> DataFrame:
    """Per candidate rating column and the rating it gives: distinct holders, and whether the rating can alert."""
    each = [F.struct(F.lit(c).alias("rating_column"), F.coalesce(F.col(c), F.lit(config.DEFAULT_RISK_RATING)).alias("risk_rating"))
            for c in columns]
    return (
        holders.select("holder_id").join(info.select("holder_id", *columns), "holder_id", "left")
        .select("holder_id", F.inline(F.array(*each)))
        .groupBy("rating_column", "risk_rating")
        .agg(F.countDistinct("holder_id").alias("holders"))
        .withColumn("can_alert", F.col("risk_rating").isin(*config.RISK_TIER_PERCENTILES))
    )


def _statistic(kind: str, value: str) -> Column:
    """A statistic of the non-NULL values; sums are exact decimals, so they do not depend on row order."""
    n, total = F.count(value), F.sum(F.col(value).cast(config.AMOUNT_DECIMAL)).cast("double")
    return {
        "mean": rounded(F.when(n > 0, total / n)),
        "max": rounded(F.max(value)),
        "min": rounded(F.min(value)),
        "sum": rounded(F.coalesce(total, F.lit(0.0))),
        "count": n,
    }[kind]


def named_range_aggregates(segmented: DataFrame, start: str | dt.date, end: str | dt.date, phase: str = "thresholds",
                           statistics=LOOKBACK_STATISTICS) -> DataFrame:
    """Statistics of ``amount_usd`` from ``start`` to ``end``, both inclusive, one column per ``(name, statistic)``.

    ``phase`` chooses the key: 'thresholds' that of calibration, 'detection' the one with the risk rating. An unknown
    phase gives no rows. Rows with a NULL in the key drop.
    """
    keys = PHASE_KEYS.get(phase, CALIBRATION_KEYS)
    in_range = F.col("trade_date").between(config.as_date(start), config.as_date(end)) & F.lit(phase in PHASE_KEYS)
    return segmented.where(in_range).dropna(subset=keys).groupBy(*keys).agg(
        *[_statistic(kind, "amount_usd").alias(name) for name, kind in statistics])


def year_over_year(thresholds: DataFrame, years: list[int]) -> DataFrame:
    """Each year's thresholds beside those of the year before, for the given years; either may be missing."""
    key = ["metric", *SEGMENT_PAIR, "percentile", "year"]
    before = thresholds.withColumn("year", F.col("year") + 1).withColumnRenamed("threshold", "previous_threshold")
    return (
        thresholds.join(before, key, "full").where(F.col("year").isin(years))
        .select(*key, "previous_threshold", "threshold", (F.col("threshold") / F.col("previous_threshold")).alias("drift"))
    )


def yearly_thresholds(reg: Registry, segments: DataFrame, years: list[int]) -> DataFrame:
    """Thresholds calibrated on each calendar year by itself, with the same segments throughout."""
    points = None
    for year in years:
        first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
        segmented = attach_segments(calibration_ledger(reg, first, last), segments)
        own = long_points(behaviour_comparison(segmented, last, (last - first).days + 1, every_date=False)).withColumn("year", F.lit(year))
        points = own if points is None else points.unionByName(own)
    return lower_quantiles(points.checkpoint(eager=True), ["metric", *SEGMENT_PAIR, "year"], "increase")


def threshold_influence(points: DataFrame) -> DataFrame:
    """Each segment pair's thresholds beside those that would hold without one of its holders, for every holder with points.

    ``shift`` is their quotient: far from 1 where a single investor sets the threshold, NULL where no other has points.
    """
    return quantiles_without(points, ["metric", *SEGMENT_PAIR], "holder_id", "increase").withColumn(
        "shift", F.col("threshold_without") / F.col("threshold"))


def percentile_alert_volumes(comparison: DataFrame, matrix: DataFrame) -> DataFrame:
    """Holder-fund pairs and holders that each risk list would flag at each calibrated percentile.

    A pair is flagged when its greatest ratio of any as-of date is above the threshold, so the comparison is first reduced
    to one row per pair. The matrix has one row per segment pair and is broadcast.
    """
    cells = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(q).alias("percentile"), F.col(f"{m}_p{int(round(q * 100))}").alias("threshold"))
        for m in METRICS for q in config.PERCENTILES])
    thresholds = matrix.select(*SEGMENT_PAIR, F.inline(cells))
    ratios = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_{m}").alias("ratio")) for m in METRICS])
    greatest = (
        comparison.where(F.col("risk_rating").isin(*config.RISK_TIER_PERCENTILES)).groupBy(*DETECTION_KEYS)
        .agg(*[F.max(f"increase_{m}").alias(f"_{m}") for m in METRICS])
        .select(*DETECTION_KEYS, F.inline(ratios))
    )
    group = ["metric", *SEGMENT_PAIR, "risk_rating", "percentile"]
    flagged = (
        greatest.join(F.broadcast(thresholds), ["metric", *SEGMENT_PAIR]).where("ratio > threshold").groupBy(*group)
        .agg(F.count(F.lit(1)).alias("cases"), F.countDistinct("holder_id").alias("holders"))
    )
    lists = F.array(*[F.struct(F.lit(name).alias("risk_rating"), F.lit(q).alias("_used"))
                      for name, q in config.RISK_TIER_PERCENTILES.items()])
    none = F.lit(0).cast("long")
    return thresholds.select("*", F.inline(lists)).join(flagged, group, "left").select(
        *group, "threshold", F.coalesce("cases", none).alias("cases"), F.coalesce("holders", none).alias("holders"),
        (F.col("percentile") == F.col("_used")).alias("in_force"))


# ---------------------------------------------------------------------------------------------- jobs


def rating_column_profile_job(spark: SparkSession, folder: str,
                              columns: tuple[str, ...] = ("info_29", "info_01", "info_12")) -> DataFrame:
    """Ratings that each candidate column of the extra information would give, to choose the rating column."""
    reg = Registry(spark, folder)
    return rating_column_profile(reg.unit_holders, reg.holder_extra_info, list(columns))


def named_range_aggregates_job(spark: SparkSession, folder: str, start="2015-12-01", end="2016-11-30",
                               phase: str = "thresholds", statistics=LOOKBACK_STATISTICS) -> DataFrame:
    """Caller-named statistics over the calibration ledger, for custom behaviour measures."""
    return named_range_aggregates(segmented_calibration_ledger(Registry(spark, folder)), start, end, phase, statistics)


def threshold_drift_job(spark: SparkSession, folder: str, first: int = 2015, last: int = 2017) -> DataFrame:
    """Thresholds of consecutive calibration years side by side, to spot drift."""
    reg = Registry(spark, folder)
    years = list(range(first, last + 1))
    segments = segments_for(reg).checkpoint(eager=True)
    return year_over_year(yearly_thresholds(reg, segments, years), years[1:])


def percentile_alert_volumes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each risk list would flag at each percentile in the detection period, to tune the lists."""
    return percentile_alert_volumes(*comparison_and_matrix(spark, folder))


def threshold_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each holder's own trading moves the thresholds of its segment pair."""
    return threshold_influence(long_points(calibration_comparison(Registry(spark, folder))))
