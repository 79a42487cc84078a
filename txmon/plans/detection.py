"""Detection: growth of recent trading against the prior year, tested against each segment's thresholds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmon import config, schemas
from txmon.functions.rules import risk_threshold
from txmon.operators.comparison import window_comparison
from txmon.plans.calibration import (
    METRICS, SEGMENT_PAIR, all_thresholds, metric_thresholds, threshold_matrix, with_metric,
)
from txmon.plans.ledger import usd_ledger
from txmon.plans.segmentation import attach_segments, segments_for
from txmon.sources.files import read_headed, write_headed
from txmon.sources.store import read_if_written, run_folder
from txmon.sources.tables import Registry

DETECTION_KEYS = [*SEGMENT_PAIR, "risk_rating", "holder_id", "fund_id"]
ALERT_COLUMNS = schemas.ALERT_COLUMNS
THRESHOLD_COLUMNS = ALERT_COLUMNS[8:]
MARK = T.StructType([T.StructField("id", T.LongType(), True)])


def detection_comparison(
    ledger: DataFrame,
    segments: DataFrame | None = None,
    end=config.DETECTION_PERIOD.end,
    as_of_days: int = config.DETECTION_AS_OF_DAYS,
) -> DataFrame:
    """Comparisons per as-of date with the risk rating in the key; no history counts as a 1,000,000 ratio.

    ``segments`` are left out where the ledger was built with them.
    """
    segmented = ledger if segments is None else attach_segments(ledger, segments)
    return window_comparison(segmented, DETECTION_KEYS, end, as_of_days, config.NO_HISTORY_DETECTION)


def all_raised(comparison: DataFrame, matrix: DataFrame, run: list[str] | None = None, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Comparison rows whose ratio is strictly above the threshold of the holder's risk list, with metric and as-of date.

    All metrics are judged in one pass, so the comparison is made once.

    The threshold matrix has at most one row per segment pair, so it is broadcast. Ratings outside the three
    lists, and missing thresholds, never alert. ``run`` names columns that tell several runs' thresholds apart.
    """
    run = run or []
    each = [
        F.struct(F.lit(m).alias("metric"), F.col(f"trigger_{m}").alias("trigger_value"), F.col(f"lookback_{m}").alias("lookback_value"),
                 F.col(f"increase_{m}").alias("increase"),
                 risk_threshold("risk_rating", *[f"{m}_p{int(round(q * 100))}" for q in config.PERCENTILES]).alias("_limit"))
        for m in metrics
    ]
    judged = comparison.join(F.broadcast(matrix), [*run, *SEGMENT_PAIR]).select(
        *run, *DETECTION_KEYS, *THRESHOLD_COLUMNS, "as_of", F.inline(F.array(*each)))
    return judged.where(F.col("increase") > F.col("_limit")).select(*run, "metric", *ALERT_COLUMNS, "as_of")


def raised_alerts(comparison: DataFrame, matrix: DataFrame, metric: str, run: list[str] | None = None) -> DataFrame:
    """The rows of :func:`all_raised` for one metric."""
    return all_raised(comparison, matrix, run, (metric,)).drop("metric")


def alerts(comparison: DataFrame, matrix: DataFrame, metric: str) -> DataFrame:
    """Distinct alerts of one metric over all as-of dates; the as-of date is not part of an alert."""
    return raised_alerts(comparison, matrix, metric).select(*ALERT_COLUMNS).distinct()


def all_alerts(comparison: DataFrame, matrix: DataFrame) -> DataFrame:
    """Distinct alerts of both metrics, from one pass over the comparison."""
    return all_raised(comparison, matrix).select("metric", *ALERT_COLUMNS).distinct()


def combined(avg_alerts: DataFrame, peak_alerts: DataFrame) -> DataFrame:
    return avg_alerts.withColumn("metric", F.lit("avg")).unionByName(
        peak_alerts.withColumn("metric", F.lit("peak"))
    ).select("metric", *ALERT_COLUMNS)


def first_last_dates(comparison: DataFrame, matrix: DataFrame) -> DataFrame:
    """Each distinct alert of both metrics with the first and last as-of date that raised it."""
    return (
        all_raised(comparison, matrix)
        .groupBy("metric", *ALERT_COLUMNS)
        .agg(F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"))
    )


def threshold_matrix_from_files(spark: SparkSession, avg_path: str, peak_path: str) -> DataFrame:
    """The threshold matrix of two headed threshold files."""
    t_avg = with_metric(read_headed(spark, avg_path, schemas.THRESHOLDS), "avg")
    t_peak = with_metric(read_headed(spark, peak_path, schemas.THRESHOLDS), "peak")
    return threshold_matrix(t_avg.unionByName(t_peak))


# ---------------------------------------------------------------------------------------------- stages


class DetectionInputs:
    """Segments and thresholds of one run, handed over as headed files under ``base``."""

    def __init__(self, spark: SparkSession, folder: str, base: str):
        self.spark, self.reg, self.base = spark, Registry(spark, folder), base
        self.segments_path, self.mark_path = f"{base}/segments", f"{base}/complete"
        self.avg_path, self.peak_path = f"{base}/thresholds_avg", f"{base}/thresholds_peak"

    def write(self) -> "DetectionInputs":
        write_headed(segments_for(self.reg), self.segments_path)
        long = all_thresholds(self.reg, segments=self.segments())
        write_headed(metric_thresholds(long, "avg"), self.avg_path)
        write_headed(metric_thresholds(long, "peak"), self.peak_path)
        self.spark.range(1).write.mode("overwrite").parquet(self.mark_path)
        return self

    def written(self) -> bool:
        """Whether all inputs are there; a stop while they are written leaves this false."""
        return read_if_written(self.spark, self.mark_path, MARK).count() > 0

    def segments(self) -> DataFrame:
        return read_headed(self.spark, self.segments_path, schemas.SEGMENTS)

    def matrix(self) -> DataFrame:
        return threshold_matrix_from_files(self.spark, self.avg_path, self.peak_path)


def detection_comparison_for(inputs: DetectionInputs, end=config.DETECTION_PERIOD.end,
                             as_of_days: int = config.DETECTION_AS_OF_DAYS,
                             start: dt.date | None = None) -> DataFrame:
    start = start or config.year_ending(end).start
    ledger = usd_ledger(inputs.reg, config.CIB, start, end, segments=inputs.segments())
    return detection_comparison(ledger, end=end, as_of_days=as_of_days)


# ---------------------------------------------------------------------------------------------- jobs


def behaviour_comparison_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    reg = Registry(spark, folder)
    return detection_comparison(usd_ledger(reg, segments=segments_for(reg)))


def _alerts_job(spark: SparkSession, folder: str, metric: str, out: str | None) -> DataFrame:
    inputs = DetectionInputs(spark, folder, out or run_folder(spark, f"alerts-{metric}")).write()
    result = alerts(detection_comparison_for(inputs), inputs.matrix(), metric)
    path = f"{inputs.base}/alerts_{metric}"
    write_headed(result, path)
    return read_headed(spark, path, schemas.ALERTS)


def alerts_avg_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Average-growth alerts; segments and thresholds are read from headed files, alerts written as one."""
    return _alerts_job(spark, folder, "avg", out)


def alerts_peak_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Peak-growth alerts; segments and thresholds are read from headed files, alerts written as one."""
    return _alerts_job(spark, folder, "peak", out)


def comparison_and_matrix(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The detection comparison and the threshold matrix it is judged by."""
    inputs = DetectionInputs(spark, folder, run_folder(spark, "alerts")).write()
    return detection_comparison_for(inputs), inputs.matrix()


def combined_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return all_alerts(*comparison_and_matrix(spark, folder))


def alert_first_last_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    comparison, matrix = comparison_and_matrix(spark, folder)
    return first_last_dates(comparison, matrix)


def new_activity_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised by trading with no lookback history, for a separate review queue."""
    return combined_alerts_job(spark, folder).where(F.col("increase") == F.lit(config.NO_HISTORY_DETECTION))


def alert_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return (
        combined_alerts_job(spark, folder)
        .groupBy("metric", *SEGMENT_PAIR, "risk_rating")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.countDistinct("holder_id").alias("holders"),
            F.sum(F.when(F.col("increase") != F.lit(config.NO_HISTORY_DETECTION), 1).otherwise(0))
            .cast("long")
            .alias("with_history"),
        )
    )


def threshold_file_handoff_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes segments and both threshold tables as headed files and rebuilds the matrix from them."""
    inputs = DetectionInputs(spark, folder, out or run_folder(spark, "handoff")).write()
    inputs.segments().count()
    return inputs.matrix()
