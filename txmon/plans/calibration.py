"""Calibration: per-segment percentiles of growth ratios over a year of as-of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon import config, schemas
from txmon.operators.comparison import window_comparison
from txmon.operators.quantiles import approx_lower_quantiles, lower_quantiles
from txmon.plans.ledger import usd_ledger
from txmon.plans.segmentation import attach_segments, segments_for
from txmon.sources.files import read_headed, write_headed
from txmon.sources.snapshots import read_ledger, write_ledger
from txmon.sources.store import run_folder
from txmon.sources.tables import Registry

SEGMENT_PAIR = ["qualitative_segment", "quantitative_segment"]
CALIBRATION_KEYS = [*SEGMENT_PAIR, "holder_id", "fund_id"]
METRICS = ("avg", "peak")


def calibration_ledger(reg: Registry, start=config.CALIBRATION_PERIOD.start, end=config.CALIBRATION_PERIOD.end,
                       segments: DataFrame | None = None):
    return usd_ledger(reg, config.CIB, start, end, segments=segments)


def behaviour_comparison(
    segmented: DataFrame,
    end=config.CALIBRATION_PERIOD.end,
    as_of_days: int = config.CALIBRATION_AS_OF_DAYS,
    keys: list[str] = CALIBRATION_KEYS,
    no_history: float = config.NO_HISTORY_CALIBRATION,
    every_date: bool = True,
) -> DataFrame:
    """Growth per key and as-of date; for growth points, which count once however many dates have them, not ``every_date`` is needed."""
    return window_comparison(segmented, keys, end, as_of_days, no_history, every_date=every_date)


def calibration_points(comparison: DataFrame, metric: str, keys: list[str] = CALIBRATION_KEYS) -> DataFrame:
    """Distinct positive growth points of one metric; a point repeated on several as-of dates counts once."""
    inc = f"increase_{metric}"
    return (
        comparison.where(F.col(inc) > 0)
        .select(*keys, f"trigger_{metric}", f"lookback_{metric}", inc)
        .distinct()
    )


def long_points(comparison: DataFrame, metrics: tuple[str, ...] = METRICS, keys: list[str] = CALIBRATION_KEYS) -> DataFrame:
    """Points of the given metrics in one table (``metric``, keys, ``increase``), from one pass over the comparison."""
    each = [
        F.struct(F.lit(m).alias("metric"), F.col(f"trigger_{m}").alias("_trigger"), F.col(f"lookback_{m}").alias("_lookback"),
                 F.col(f"increase_{m}").alias("increase"))
        for m in metrics
    ]
    return (
        comparison.select(*keys, F.explode(F.array(*each)).alias("_point"))
        .select("_point.*", *keys)
        .where(F.col("increase") > 0)
        .distinct()
        .select("metric", *keys, "increase")
    )


def thresholds(points: DataFrame, approximate: bool = False) -> DataFrame:
    """Lower 50th/75th/95th percentiles of ``increase`` per metric and segment pair."""
    fn = approx_lower_quantiles if approximate else lower_quantiles
    return fn(points, ["metric", *SEGMENT_PAIR], "increase")


def threshold_matrix(long_thresholds: DataFrame, by: list[str] = SEGMENT_PAIR) -> DataFrame:
    """Both metrics' thresholds side by side per segment pair, or per ``by``; several rows for one cell are averaged."""
    cells = []
    for m in METRICS:
        for q in config.PERCENTILES:
            hit = (F.col("metric") == F.lit(m)) & (F.col("percentile") == F.lit(q))
            cells.append(F.avg(F.when(hit, F.col("threshold"))).alias(f"{m}_p{int(round(q * 100))}"))
    return long_thresholds.groupBy(*by).agg(*cells)


def metric_thresholds(long_thresholds: DataFrame, metric: str) -> DataFrame:
    return long_thresholds.where(F.col("metric") == F.lit(metric)).select(*SEGMENT_PAIR, "percentile", "threshold")


def with_metric(thresholds_df: DataFrame, metric: str) -> DataFrame:
    return thresholds_df.select(F.lit(metric).alias("metric"), *SEGMENT_PAIR, "percentile", "threshold")


def segmented_calibration_ledger(reg: Registry, segments: DataFrame | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """The calibration ledger, or a stored one, with each holder's segment."""
    segments = segments_for(reg) if segments is None else segments
    return calibration_ledger(reg, segments=segments) if ledger is None else attach_segments(ledger, segments)


def calibration_comparison(reg: Registry, segments: DataFrame | None = None, ledger: DataFrame | None = None,
                           every_date: bool = True) -> DataFrame:
    return behaviour_comparison(segmented_calibration_ledger(reg, segments, ledger), every_date=every_date)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialises an expensive intermediate in the shared checkpoint folder and cuts its lineage."""
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------------------------- jobs


def ledger_snapshot_cib_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the 2016 calibration ledger (CIB) by trade month and returns it read back."""
    return write_ledger(calibration_ledger(Registry(spark, folder)), out or run_folder(spark, "ledger-cib"))


def segmented_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return segmented_calibration_ledger(Registry(spark, folder)).select(
        "txn_no", "holder_id", "fund_id", "trade_date", "txn_type", "qualitative_segment", "risk_rating",
        "amount_usd", "quantitative_segment",
    )


def behaviour_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return calibration_comparison(Registry(spark, folder))


def calibration_points_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return calibration_points(calibration_comparison(Registry(spark, folder), every_date=False), "avg")


def calibration_points_peak_job(spark: SparkSession, folder: str) -> DataFrame:
    return calibration_points(calibration_comparison(Registry(spark, folder), every_date=False), "peak")


def all_thresholds(reg: Registry, approximate: bool = False, segments: DataFrame | None = None,
                   metrics: tuple[str, ...] = METRICS, ledger: DataFrame | None = None) -> DataFrame:
    """Thresholds of the given metrics; ``segments`` and ``ledger`` default to those of the default years."""
    points = _checkpointed(long_points(calibration_comparison(reg, segments, ledger, every_date=False), metrics))
    return thresholds(points, approximate)


def _thresholds_job(spark: SparkSession, folder: str, metric: str, out: str | None, snapshot: str | None) -> DataFrame:
    path = out or run_folder(spark, f"thresholds-{metric}")
    ledger = read_ledger(spark, snapshot) if snapshot else None
    write_headed(metric_thresholds(all_thresholds(Registry(spark, folder), metrics=(metric,), ledger=ledger), metric), path)
    return read_headed(spark, path, schemas.THRESHOLDS)


def thresholds_avg_job(spark: SparkSession, folder: str, out: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Average-growth thresholds, written as a headed file and read back.

    ``snapshot`` is the folder of a stored calibration ledger, which is then not built again.
    """
    return _thresholds_job(spark, folder, "avg", out, snapshot)


def thresholds_peak_job(spark: SparkSession, folder: str, out: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Peak-growth thresholds, written as a headed file and read back; ``snapshot`` as in :func:`thresholds_avg_job`."""
    return _thresholds_job(spark, folder, "peak", out, snapshot)


def approx_thresholds_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_thresholds(all_thresholds(Registry(spark, folder), approximate=True, metrics=("avg",)), "avg")


def approx_thresholds_peak_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_thresholds(all_thresholds(Registry(spark, folder), approximate=True, metrics=("peak",)), "peak")


def threshold_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_matrix(all_thresholds(Registry(spark, folder)))


def threshold_support_job(spark: SparkSession, folder: str) -> DataFrame:
    """Points, distinct holders and ratio range behind each segment pair's thresholds, per metric."""
    points = long_points(calibration_comparison(Registry(spark, folder), every_date=False))
    return points.groupBy("metric", *SEGMENT_PAIR).agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("holder_id").alias("holders"),
        F.min("increase").alias("min_ratio"),
        F.max("increase").alias("max_ratio"),
    )


def risk_tier_thresholds(matrix: DataFrame) -> DataFrame:
    """The threshold in force per segment pair and risk list, for both metrics."""
    tiers = [
        F.struct(
            F.lit(name).alias("risk_rating"),
            F.col(f"avg_p{int(round(q * 100))}").alias("avg_threshold"),
            F.col(f"peak_p{int(round(q * 100))}").alias("peak_threshold"),
        )
        for name, q in config.RISK_TIER_PERCENTILES.items()
    ]
    return matrix.select(*SEGMENT_PAIR, F.explode(F.array(*tiers)).alias("_t")).select(*SEGMENT_PAIR, "_t.*")


def risk_tier_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    return risk_tier_thresholds(threshold_matrix_job(spark, folder))
