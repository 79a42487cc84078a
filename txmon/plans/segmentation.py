"""Holder segmentation: value and volume quadrants against the mean of each holder's class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon import config, schemas
from txmon.functions.rules import value_volume_quadrant
from txmon.operators.spread import spread_left_join
from txmon.plans.ledger import admitted_deliveries, usd_ledger
from txmon.sources.files import read_headed, write_headed
from txmon.sources.snapshots import write_ledger
from txmon.sources.store import run_folder
from txmon.sources.tables import Registry

ACTIVITY_COLUMNS = [f.name for f in schemas.ACTIVITY.fields]


def daily_activity(ledger: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per class, holder and day: exact USD total (``_total``) and ledger rows (``_rows``).

    Partials of the same day combine by summing, so they can be built batch by batch, or apart for each value of ``by``.
    """
    rows = ledger.where(F.col("qualitative_segment").isNotNull() & F.col("holder_id").isNotNull())
    return rows.groupBy("qualitative_segment", "holder_id", "trade_date", *(by or [])).agg(
        F.sum(F.col("amount_usd").cast(config.AMOUNT_DECIMAL)).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
    )


def holder_activity(ledger: DataFrame) -> DataFrame:
    """Per class and holder: total USD, trade count, distinct trading days and daily averages.

    Rows are first combined per holder and day (map-side, so a holder with a third of all rows still reaches
    the shuffle as one row per day), then per holder. An all-missing total is 0; unpriced rows still count.
    """
    return activity_from_daily(daily_activity(ledger))


def combined_days(partials: DataFrame, run: list[str] | None = None) -> DataFrame:
    """Adds up partials of :func:`daily_activity` that share a class, holder and day."""
    return partials.groupBy(*(run or []), "qualitative_segment", "holder_id", "trade_date").agg(
        F.sum("_total").alias("_total"), F.sum("_rows").alias("_rows"))


def activity_from_daily(daily: DataFrame, run: list[str] | None = None) -> DataFrame:
    """Activity from one row per class, holder and day; ``run`` names columns that tell several periods apart.

    A holder has at most one row a day, so all of them go to one task. The number of tasks is given, since these rows compress
    so well that Spark would merge more of them than a task should hold.
    """
    run = run or []
    partitions = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_holder = daily.repartition(partitions, *run, "qualitative_segment", "holder_id")
    per_holder = by_holder.groupBy(*run, "qualitative_segment", "holder_id").agg(
        F.coalesce(F.sum("_total"), F.lit(0)).cast("double").alias("total_amount"),
        F.sum("_rows").cast("long").alias("trade_count"),
        F.count(F.lit(1)).cast("long").alias("trade_days"),
    )
    return per_holder.select(
        *run, "qualitative_segment", "holder_id", "total_amount", "trade_count", "trade_days",
        (F.col("total_amount") / F.col("trade_days")).alias("avg_daily_amount"),
        (F.col("trade_count") / F.col("trade_days")).alias("avg_daily_count"),
    )


def peer_means(activity: DataFrame, run: list[str] | None = None) -> DataFrame:
    """Unweighted mean of both daily rates per class, from exact decimals so that equal rates equal their mean."""
    mean = {c: F.avg(F.col(f"avg_daily_{c}").cast("decimal(32,8)")).cast("double").alias(f"mean_daily_{c}")
            for c in ("amount", "count")}
    return activity.groupBy(*(run or []), "qualitative_segment").agg(mean["amount"], mean["count"])


def holder_segmentation(activity: DataFrame, run: list[str] | None = None) -> DataFrame:
    """Quadrant per holder, and per ``run``. The peer table has one row per class (two classes), so it is broadcast."""
    run = run or []
    means = F.broadcast(peer_means(activity, run))
    return activity.join(means, [*run, "qualitative_segment"]).select(
        *run, "holder_id",
        value_volume_quadrant(
            "avg_daily_amount", "mean_daily_amount", "avg_daily_count", "mean_daily_count"
        ).alias("quantitative_segment"),
    )


def approx_holders() -> Column:
    """Distinct ``holder_id`` by a theta sketch of 2^14 entries: exact up to that many, then with a relative standard error
    of 0.8%. The sketch passes over empty text, so ids get a prefix."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), "holder_id"), 14)).cast("long")


def segmentation_ledger(reg: Registry, start=config.SEGMENTATION_PERIOD.start, end=config.SEGMENTATION_PERIOD.end):
    return usd_ledger(reg, config.CLSTR, start, end)


def attach_segments(ledger: DataFrame, segments: DataFrame) -> DataFrame:
    """Ledger rows with each holder's quadrant (NULL when the holder has none)."""
    return spread_left_join(ledger, segments.select("holder_id", "quantitative_segment"), "holder_id", "fund_id")


def segments_for(reg: Registry, start=config.SEGMENTATION_PERIOD.start, end=config.SEGMENTATION_PERIOD.end):
    return holder_segmentation(stored_activity(reg, start, end))


def stored_activity(reg: Registry, start=config.SEGMENTATION_PERIOD.start, end=config.SEGMENTATION_PERIOD.end) -> DataFrame:
    """Activity of a period, stored: segmentation reads it twice, and the ledger behind it should be valued once."""
    return holder_activity(segmentation_ledger(reg, start, end)).checkpoint(eager=True)


# ---------------------------------------------------------------------------------------------- jobs


def ledger_snapshot_clstr_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the 2017 segmentation ledger (CLSTR) by trade month and returns it read back."""
    return write_ledger(segmentation_ledger(Registry(spark, folder)), out or run_folder(spark, "ledger-clstr"))


def holder_activity_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Activity from the reloaded segmentation snapshot, written as a headed file and read back."""
    base = out or run_folder(spark, "activity")
    ledger = ledger_snapshot_clstr_job(spark, folder, f"{base}/ledger")
    path = f"{base}/activity"
    write_headed(holder_activity(ledger), path)
    return read_headed(spark, path, schemas.ACTIVITY)


def peer_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return peer_means(holder_activity(segmentation_ledger(Registry(spark, folder))))


def holder_segmentation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Segments from the 2017 snapshot; activity and segments are written as headed files."""
    base = out or run_folder(spark, "segmentation")
    activity = holder_activity_job(spark, folder, base)
    write_headed(holder_segmentation(activity), f"{base}/segments")
    return read_headed(spark, f"{base}/segments", schemas.SEGMENTS)


def segment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    activity = stored_activity(Registry(spark, folder))
    return (
        holder_segmentation(activity)
        .join(activity.select("holder_id", "qualitative_segment"), "holder_id")
        .groupBy("qualitative_segment", "quantitative_segment")
        .agg(F.countDistinct("holder_id").alias("holders"))
    )


def segment_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each holder's quadrant in 2016 beside its quadrant in 2017."""
    reg = Registry(spark, folder)
    prior = config.year_ending("2016-12-31")
    s16 = segments_for(reg, prior.start, prior.end).withColumnRenamed("quantitative_segment", "segment_2016")
    s17 = segments_for(reg).withColumnRenamed("quantitative_segment", "segment_2017")
    return s16.join(s17, "holder_id", "full").select("holder_id", "segment_2016", "segment_2017")


def approx_active_holders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trading holders per month and class.

    See :func:`approx_holders` for the error.
    """
    ledger = segmentation_ledger(Registry(spark, folder))
    rows = ledger.where(F.col("holder_id").isNotNull() & F.col("qualitative_segment").isNotNull())
    return rows.groupBy(F.trunc("trade_date", "month").alias("trade_month"), "qualitative_segment").agg(
        approx_holders().alias("holders"))


def approx_active_holders_by_fund_job(spark: SparkSession, folder: str, start="2015-01-01", end="2017-12-31") -> DataFrame:
    """Approximate distinct trading holders per fund and month, for capacity reports.

    Every transaction admitted to segmentation counts, whether or not its holder and fund are in the masters. A repeated
    delivery names the same holder, so it needs no removal.
    """
    txns = admitted_deliveries(Registry(spark, folder).fund_txns, config.CLSTR, start, end)
    return (txns.where("holder_id is not null and fund_id is not null")
            .groupBy(F.trunc("trade_date", "month").alias("trade_month"), "fund_id").agg(approx_holders().alias("holders")))
