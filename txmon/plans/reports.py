"""Operational reports: feed quality, admission audit, ledger fan-out, unpriced rows and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmon import config
from txmon.functions.dates import as_of_bounds
from txmon.functions.rules import no_nan, rounded
from txmon.operators.series import series_gaps
from txmon.plans.calibration import SEGMENT_PAIR, all_thresholds, threshold_matrix
from txmon.plans.detection import DETECTION_KEYS
from txmon.plans.ledger import (
    current_fund_currency, daily_fx_series, daily_nav_series, eligibility_rules, eligible_transactions,
    fund_rules, holder_profiles, ledger_lookups, nav_positive_quotes, usd_ledger,
)
from txmon.plans.segmentation import attach_segments, segments_for
from txmon.sources.tables import Registry

# Records loaded more than this many days after allotment count as late.
LATE_AFTER_DAYS = 7


def feed_quality(txns: DataFrame, holders: DataFrame) -> DataFrame:
    """Per load day: rows, distinct transactions, late rows, missing dates and unknown holders."""
    known = holders.select(F.col("holder_id").alias("_known")).distinct()
    rows = txns.join(known, F.col("holder_id") == F.col("_known"), "left")
    load_day = F.to_date("load_ts")
    return rows.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("txn_no").alias("distinct_txns"),
        F.sum(F.when(F.datediff(load_day, F.to_date("date_alloted")) > LATE_AFTER_DAYS, 1).otherwise(0))
        .cast("long").alias("late_rows"),
        F.sum(F.when(F.col("date_alloted").isNull(), 1).otherwise(0)).cast("long").alias("null_dates"),
        F.sum(F.when(F.col("holder_id").isNotNull() & F.col("_known").isNull(), 1).otherwise(0))
        .cast("long").alias("unknown_holders"),
    )


def eligibility_audit(txns: DataFrame, scenario=config.CIB, start=config.DETECTION_PERIOD.start,
                      end=config.DETECTION_PERIOD.end) -> DataFrame:
    """Per distinct transaction: the first admission rule it fails, or 'eligible'."""
    outcome = None
    for name, rule in eligibility_rules(scenario, start, end):
        fails = ~F.coalesce(rule, F.lit(False))
        outcome = F.when(fails, F.lit(name)) if outcome is None else outcome.when(fails, F.lit(name))
    return txns.dropDuplicates(["txn_no"]).select(
        "txn_no", outcome.otherwise(F.lit("eligible")).alias("outcome"),
        F.trunc(F.to_date("date_alloted"), "month").alias("trade_month"),
    )


def fanout(ledger: DataFrame, reg: Registry) -> DataFrame:
    """Transactions with several ledger rows, and how many dimension rows each join matched."""
    profiles = holder_profiles(reg.unit_holders, reg.holder_extra_info).groupBy("holder_id").agg(
        F.count(F.lit(1)).alias("profile_rows"))
    currencies = current_fund_currency(reg.fund_profiles).groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("currency_rows"))
    rules = fund_rules(reg.fund_dealing_rules, reg.fund_txn_limits).groupBy("fund_id", "txn_type").agg(
        F.count(F.lit(1)).alias("rule_rows"))
    multi = ledger.groupBy("txn_no", "holder_id", "fund_id", "txn_type").agg(
        F.count(F.lit(1)).alias("ledger_rows")).where(F.col("ledger_rows") > 1)
    one = F.lit(1).cast("long")
    return (
        multi.join(profiles, "holder_id", "left")
        .join(currencies, "fund_id", "left")
        .join(rules, ["fund_id", "txn_type"], "left")
        .select(
            "txn_no", "ledger_rows",
            F.coalesce("profile_rows", one).alias("profile_rows"),
            F.coalesce("currency_rows", one).alias("currency_rows"),
            F.coalesce("rule_rows", one).alias("rule_rows"),
        )
    )


def minimum_breaches(eligible: DataFrame, funds: DataFrame, limits: DataFrame, daily_fx: DataFrame) -> DataFrame:
    """Trades under the minimum amount or units of their fund and type in force on the trade date.

    Limits dated the same day are in force together until the next date, so each has a span of days, and a trade meets only
    the limits of its own fund and type. Of several minimums the smallest counts; a missing value breaks no minimum.
    """
    own = ["fund_id", "txn_type"]
    dated = limits.where(F.col("rule_effective_date").isNotNull())
    days = dated.select(*own, "rule_effective_date").distinct()
    until = F.lead("rule_effective_date").over(Window.partitionBy(*own).orderBy("rule_effective_date"))
    spans = dated.join(days.withColumn("_until", until), [*own, "rule_effective_date"]).groupBy(*own, "rule_effective_date", "_until").agg(
        F.min(no_nan("min_txn_amount")).alias("_amount"), F.min(no_nan("min_txn_units")).alias("min_units"))
    rate = daily_fx.select(F.col("day").alias("trade_date"), "currency", "rate")
    trades = (eligible.join(rate.withColumnsRenamed({"currency": "txn_currency", "rate": "_rate"}), ["txn_currency", "trade_date"], "left")
              .withColumn("amount_usd", rounded(F.col("settlement_amount") * F.col("_rate")))
              .withColumn("units", F.when(F.col("units_confirmed") > 0, F.col("units_confirmed"))
                          .when(F.col("units_alloted") > 0, F.col("units_alloted"))))
    in_force = (F.col("trade_date") >= F.col("rule_effective_date")) & (F.col("_until").isNull() | (F.col("trade_date") < F.col("_until")))
    currency = current_fund_currency(funds).distinct().withColumnRenamed("base_currency", "currency")
    minimum = (trades.join(spans, own).where(in_force).join(currency, "fund_id", "left").join(rate, ["currency", "trade_date"], "left")
               .groupBy("txn_no", "holder_id", "fund_id", "trade_date", "txn_type", "amount_usd", "units", "min_units")
               .agg(F.min(rounded(F.col("_amount") * F.col("rate"))).alias("min_amount_usd")))
    below_amount = F.coalesce((F.col("amount_usd") > 0) & (F.col("amount_usd") < F.col("min_amount_usd")), F.lit(False))
    below_units = F.coalesce(F.col("units") < F.col("min_units"), F.lit(False))
    return minimum.select("txn_no", "holder_id", "fund_id", "trade_date", "txn_type", "amount_usd", "min_amount_usd", "units", "min_units",
                          below_amount.alias("below_amount"), below_units.alias("below_units")).where("below_amount or below_units")


# ---------------------------------------------------------------------------------------------- jobs


def fund_minimum_breaches_job(spark: SparkSession, folder: str, start="2016-01-01", end="2017-12-31") -> DataFrame:
    """Accepted trades below the fund's minimum amount or units, for compliance follow-up."""
    reg = Registry(spark, folder)
    return minimum_breaches(eligible_transactions(reg.fund_txns, config.CIB, start, end), reg.fund_profiles, reg.fund_txn_limits,
                            daily_fx_series(reg.fx_rates, end))


def feed_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    reg = Registry(spark, folder)
    return feed_quality(reg.fund_txns, reg.unit_holders)


def eligibility_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility_audit(Registry(spark, folder).fund_txns).select("txn_no", "outcome")


def exclusion_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    audit = eligibility_audit(Registry(spark, folder).fund_txns)
    return audit.groupBy("trade_month", "outcome").agg(F.countDistinct("txn_no").alias("txns"))


def ledger_fanout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    reg = Registry(spark, folder)
    return fanout(usd_ledger(reg, keep=["txn_no", "holder_id", "fund_id", "txn_type"]), reg)


def unpriced_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows without a USD value and the first missing factor."""
    reg = Registry(spark, folder)
    ledger = usd_ledger(reg, keep=["txn_no", "fund_id", "trade_date", "txn_type", "amount_usd", "base_currency",
                                   "settlement_amount", "txn_currency"])
    unpriced = ledger.where(F.col("amount_usd").isNull())
    nav = daily_nav_series(reg.nav_prices).select("fund_id", F.col("day").alias("trade_date"),
                                                   F.lit(True).alias("_has_nav"))
    fx = daily_fx_series(reg.fx_rates)
    fund_fx = fx.select(F.col("currency").alias("base_currency"), F.col("day").alias("trade_date"),
                        F.lit(True).alias("_has_fund_rate"))
    with_facts = unpriced.join(nav, ["fund_id", "trade_date"], "left").join(
        fund_fx, ["base_currency", "trade_date"], "left")
    transfer = F.col("txn_type") == F.lit(config.TRANSFER_TYPE)
    reason = (
        F.when(transfer & F.col("_has_nav").isNull(), F.lit("no_nav"))
        .when(transfer & F.col("_has_fund_rate").isNull(), F.lit("no_fund_rate"))
        .when(transfer, F.lit("no_fund_rate"))
        .when(F.col("settlement_amount").isNull(), F.lit("no_amount"))
        .otherwise(F.lit("no_rate"))
    )
    return with_facts.select("txn_no", "fund_id", "trade_date", "txn_type", reason.alias("reason"))


def nav_gap_report_job(spark: SparkSession, folder: str) -> DataFrame:
    quotes = nav_positive_quotes(Registry(spark, folder).nav_prices, config.SEGMENTATION_PERIOD.end)
    return series_gaps(quotes, "fund_id", "effective_date")


def late_arrival_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detection as-of dates evaluated before a late transaction arrived, whose windows include it.

    Each transaction is paired only with the at most 32 calendar dates, so the broadcast calendar is bounded.
    """
    reg = Registry(spark, folder)
    first_load = reg.fund_txns.groupBy("txn_no").agg(F.min("load_ts").alias("_load"))
    eligible = eligible_transactions(reg.fund_txns).select("txn_no", "trade_date").join(first_load, "txn_no")
    end = F.lit(config.DETECTION_PERIOD.end).cast("date")
    calendar = spark.range(config.DETECTION_AS_OF_DAYS).select(F.date_sub(end, F.col("id").cast("int")).alias("as_of"))
    _, y = as_of_bounds(F.col("as_of"))
    calendar = calendar.withColumn("_start", F.date_add(y, 1))
    joined = eligible.join(
        F.broadcast(calendar),
        (F.col("as_of") < F.to_date("_load")) & (F.col("trade_date") >= F.col("_start"))
        & (F.col("trade_date") <= F.col("as_of")),
    )
    return joined.select("txn_no", "as_of")


def unmonitored_holders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holders trading in the detection period who can never alert, with the first reason."""
    reg = Registry(spark, folder)
    segments = segments_for(reg)
    matrix = threshold_matrix(all_thresholds(reg))
    ledger = attach_segments(usd_ledger(reg, keep=["holder_id", "fund_id", "qualitative_segment", "risk_rating"]), segments)
    pairs = ledger.where(F.col("holder_id").isNotNull()).select(
        "holder_id", "risk_rating", "qualitative_segment", "quantitative_segment").distinct()
    # One row per segment pair.
    joined = pairs.join(F.broadcast(matrix), SEGMENT_PAIR, "left")
    listed = F.col("risk_rating").isin(*config.RISK_TIER_PERCENTILES)
    has_threshold = None
    for name, q in config.RISK_TIER_PERCENTILES.items():
        p = int(round(q * 100))
        c = (F.col("risk_rating") == F.lit(name)) & (F.col(f"avg_p{p}").isNotNull() | F.col(f"peak_p{p}").isNotNull())
        has_threshold = c if has_threshold is None else has_threshold | c
    reason = (
        F.when(F.col("qualitative_segment").isNull(), F.lit("no_profile"))
        .when(F.col("quantitative_segment").isNull(), F.lit("no_segment"))
        .when(~F.coalesce(listed, F.lit(False)), F.lit("unlisted_rating"))
        .when(~F.coalesce(has_threshold, F.lit(False)), F.lit("no_threshold"))
    )
    return joined.select("holder_id", "risk_rating", reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .distinct()


def range_aggregate_job(spark: SparkSession, folder: str, start="2017-01-01", end="2017-01-31") -> DataFrame:
    """Mean, maximum and row count of USD amounts per segment pair, rating, holder and fund within a range."""
    reg = Registry(spark, folder)
    s, t = config.as_date(start), config.as_date(end)
    # Only the range's transactions are valued, at the prices and rates of the whole detection ledger.
    s, t = max(s, config.DETECTION_PERIOD.start), min(t, config.DETECTION_PERIOD.end)
    ledger = attach_segments(usd_ledger(reg, start=s, end=t, lookups=ledger_lookups(reg)), segments_for(reg))
    for k in DETECTION_KEYS:
        ledger = ledger.where(F.col(k).isNotNull())
    return ledger.groupBy(*DETECTION_KEYS).agg(
        F.when(
            F.count("amount_usd") > 0,
            F.sum(F.col("amount_usd").cast(config.AMOUNT_DECIMAL)).cast("double") / F.count("amount_usd"),
        ).alias("avg_amount"),
        F.max("amount_usd").alias("max_amount"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("avg_amount", F.round("avg_amount", config.VALUE_SCALE))
