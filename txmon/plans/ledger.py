"""The USD ledger: eligible transactions enriched with holder and fund data and valued in US dollars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon import config
from txmon.functions.rules import amount_usd, effective_units, holder_class, no_nan
from txmon.operators.asof import quote_as_of
from txmon.operators.series import daily_series
from txmon.operators.spread import dealt, spread_left_join
from txmon.operators.versioned import latest_rows
from txmon.sources.tables import Registry

ELIGIBLE_COLUMNS = [
    "txn_no", "holder_id", "fund_id", "trade_date", "txn_type", "settlement_amount", "txn_currency",
    "units_confirmed", "units_alloted",
]
LEDGER_COLUMNS = [
    "txn_no", "holder_id", "fund_id", "trade_date", "txn_type", "qualitative_segment", "risk_rating",
    "price_frequency", "min_amount", "min_units", "amount_usd",
]
DateLike = str | dt.date


def _lit_date(d: DateLike) -> Column:
    return F.lit(config.as_date(d)).cast("date")


# ---------------------------------------------------------------------------------------------- eligibility


def type_rule(scenario: str) -> Column:
    """Admitted transaction types and sub-types; codes compare exactly and a NULL sub-type passes. NULL for a NULL type."""
    t, sub = F.col("txn_type"), F.col("txn_subtype")
    allowed = dict(config.CORE_TYPE_EXCLUSIONS)
    if scenario != config.CIB:
        allowed[config.TRANSFER_TYPE] = config.TRANSFER_EXCLUDED_SUBTYPES
    cond = None
    for code, excluded in allowed.items():
        c = (t == F.lit(code)) & (sub.isNull() | ~sub.isin(*excluded))
        cond = c if cond is None else cond | c
    return cond


def remarks_rule() -> Column:
    """Remarks NULL, or containing none of the excluded words in any letter case."""
    r = F.upper(F.col("remarks"))
    hit = None
    for word in config.EXCLUDED_REMARK_WORDS:
        c = r.contains(word)
        hit = c if hit is None else hit | c
    return F.col("remarks").isNull() | ~hit


def flag_rule() -> Column:
    return F.col("alloted_flag") == F.lit(config.ALLOTTED_FLAG)


def ref_type_rule() -> Column:
    return F.col("ref_type").isNull() | ~F.col("ref_type").isin(*config.EXCLUDED_REF_TYPES)


def eligibility_rules(scenario: str, start: DateLike, end: DateLike) -> list[tuple[str, Column]]:
    """The admission rules in the order they are reported; each column is true when the row passes.

    A rule is NULL where the value it tests is missing, which a filter takes as not passed.
    """
    day = F.to_date(F.col("date_alloted"))
    return [
        ("no_date", F.col("date_alloted").isNotNull()),
        ("out_of_period", day.between(_lit_date(start), _lit_date(end))),
        ("type", type_rule(scenario)),
        ("remarks", remarks_rule()),
        ("flag", flag_rule()),
        ("ref_type", ref_type_rule()),
    ]


def admitted_deliveries(
    txns: DataFrame, scenario: str = config.CIB, start: DateLike = config.DETECTION_PERIOD.start,
    end: DateLike = config.DETECTION_PERIOD.end,
) -> DataFrame:
    """Delivered records in scope for a scenario and an inclusive period, repeated deliveries included.

    The rules are one conjunctive filter, pushed into the scan. NaN amounts read as NULL.
    """
    cond = None
    for _, rule in eligibility_rules(scenario, start, end):
        cond = rule if cond is None else cond & rule
    return txns.where(cond).select(
        "txn_no", "holder_id", "fund_id", F.to_date("date_alloted").alias("trade_date"), "txn_type",
        no_nan("settlement_amount").alias("settlement_amount"), "txn_currency",
        no_nan("units_confirmed").alias("units_confirmed"), no_nan("units_alloted").alias("units_alloted"),
        F.to_date("load_ts").alias("load_date"),
    )


def eligible_transactions(
    txns: DataFrame, scenario: str = config.CIB, start: DateLike = config.DETECTION_PERIOD.start,
    end: DateLike = config.DETECTION_PERIOD.end,
) -> DataFrame:
    """Transactions in scope for a scenario and an inclusive period, one row per transaction number.

    Repeated deliveries are identical rows under one transaction number; they are dropped after the admission rules,
    so only admitted rows are shuffled.
    """
    return admitted_deliveries(txns, scenario, start, end).dropDuplicates(["txn_no"])


# ---------------------------------------------------------------------------------------------- dimensions


def holder_profiles(holders: DataFrame, info: DataFrame, rating_column: str = config.RATING_COLUMN) -> DataFrame:
    """Class and risk rating per holder: one row per holder and each of its information rows."""
    extra = info.select("holder_id", F.col(rating_column).alias("_rating"))
    return holders.select("holder_id", "qualitative_segment").join(extra, "holder_id", "left").select(
        "holder_id",
        holder_class("qualitative_segment").alias("qualitative_segment"),
        F.coalesce(F.col("_rating"), F.lit(config.DEFAULT_RISK_RATING)).alias("risk_rating"),
    )


def current_fund_currency(funds: DataFrame) -> DataFrame:
    return funds.where(F.col("latest_rule") == 1).select("fund_id", "base_currency")


def latest_dealing_rule(rules: DataFrame) -> DataFrame:
    return latest_rows(rules, ["fund_id", "txn_type"], "rule_effective_date").select(
        "fund_id", "txn_type", "price_frequency"
    )


def latest_txn_limits(limits: DataFrame) -> DataFrame:
    return latest_rows(limits, ["fund_id", "txn_type"], "rule_effective_date").select(
        "fund_id", "txn_type", F.col("min_txn_amount").alias("min_amount"), F.col("min_txn_units").alias("min_units")
    )


def fund_rules(rules: DataFrame, limits: DataFrame) -> DataFrame:
    """Latest dealing cycles and minimums combined per fund and type (full outer join; ties multiply)."""
    return latest_dealing_rule(rules).join(latest_txn_limits(limits), ["fund_id", "txn_type"], "full").select(
        "fund_id", "txn_type", "price_frequency", "min_amount", "min_units"
    )


def fund_terms(currencies: DataFrame, rules: DataFrame) -> DataFrame:
    """Currency and rules per fund and admitted transaction type, so that one join finds both for a transaction."""
    types = F.array(*map(F.lit, (*config.CORE_TYPE_EXCLUSIONS, config.TRANSFER_TYPE)))
    return currencies.withColumn("txn_type", F.explode(types)).join(rules, ["fund_id", "txn_type"], "full")


# ---------------------------------------------------------------------------------------------- prices


def fx_usd_quotes(fx: DataFrame, end: DateLike = config.DETECTION_PERIOD.end) -> DataFrame:
    """Positive buy rates into US dollars (pair code in any letter case) up to ``end``."""
    rate = no_nan("buy_rate")
    return fx.where(
        (F.upper(F.col("pair_currency")) == F.lit(config.REPORTING_CURRENCY))
        & (rate > 0)
        & (F.col("effective_date") <= _lit_date(end))
    ).select(F.col("ref_currency").alias("currency"), "effective_date", "buy_rate")


def nav_positive_quotes(nav: DataFrame, end: DateLike = config.DETECTION_PERIOD.end) -> DataFrame:
    price = no_nan("declared_nav")
    return nav.where((price > 0) & (F.col("effective_date") <= _lit_date(end))).select(
        "fund_id", "effective_date", F.col("declared_nav").alias("nav")
    )


def daily_nav_series(nav: DataFrame, end: DateLike = config.DETECTION_PERIOD.end, known: str | None = None) -> DataFrame:
    """Daily price per fund; ``known`` names a column for the day on which each price is known."""
    quotes = nav_positive_quotes(nav, end).withColumnRenamed("effective_date", "day")
    return daily_series(quotes, "fund_id", "day", "nav", known=known)


def identity_rates(spark: SparkSession, end: DateLike, days: int = config.IDENTITY_RATE_DAYS) -> DataFrame:
    """Rate 1.0 for the reporting currency on each of ``days`` days ending ``end``."""
    return spark.range(days).select(
        F.lit(config.REPORTING_CURRENCY).alias("currency"),
        F.date_sub(_lit_date(end), F.col("id").cast("int")).alias("effective_date"),
        F.lit(1.0).alias("buy_rate"),
    )


def usd_rate_quotes(fx: DataFrame, end: DateLike, identity_days: int = config.IDENTITY_RATE_DAYS) -> DataFrame:
    """Quoted USD rates together with the reporting currency's rates of 1."""
    return fx_usd_quotes(fx, end).unionByName(identity_rates(fx.sparkSession, end, identity_days))


def daily_fx_series(
    fx: DataFrame, end: DateLike = config.DETECTION_PERIOD.end, identity_days: int = config.IDENTITY_RATE_DAYS,
    known: str | None = None,
) -> DataFrame:
    """Daily USD rate per currency; the identity quotes are averaged with any real USD quote of the day.

    ``known`` names a column for the day on which each rate is known.
    """
    quotes = usd_rate_quotes(fx, end, identity_days)
    return daily_series(quotes.withColumnRenamed("effective_date", "day"), "currency", "day", "buy_rate", known=known).withColumnRenamed(
        "buy_rate", "rate")


# ---------------------------------------------------------------------------------------------- ledger


def ledger_lookups(reg: Registry, scenario: str = config.CIB, end: DateLike = config.DETECTION_PERIOD.end) -> dict[str, DataFrame]:
    """What a ledger looks up for its transactions, with prices and rates up to ``end``.

    Prices are there only for a scenario that admits transfers. Stored once, these tables serve any number of ledgers.
    """
    found = _dimensions(reg) | {"fx": daily_fx_series(reg.fx_rates, end, known="known_on")}
    return found if scenario == config.CIB else found | {"nav": daily_nav_series(reg.nav_prices, end, known="known_on")}


def _dimensions(reg: Registry) -> dict[str, DataFrame]:
    return {"holders": holder_profiles(reg.unit_holders, reg.holder_extra_info),
            "funds": fund_terms(current_fund_currency(reg.fund_profiles), fund_rules(reg.fund_dealing_rules, reg.fund_txn_limits))}


def dimension_enrich(eligible: DataFrame, reg: Registry) -> DataFrame:
    """Eligible transactions with holder profile, fund currency and fund rules; see :func:`enriched`."""
    return enriched(eligible, _dimensions(reg))


def enriched(eligible: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Eligible transactions left-joined to holder profile, fund currency and fund rules.

    Every match gives a row, so repeated dimension rows multiply a transaction. An omnibus holder's transactions, which can
    be a large share of all, are spread over tasks by fund. The dimension tables are far smaller than the feed and are
    broadcast when their measured size allows.
    """
    return spread_left_join(eligible, lookups["holders"], "holder_id", "fund_id").join(lookups["funds"], ["fund_id", "txn_type"], "left")


def value_in_usd(enriched: DataFrame, daily_nav: DataFrame | None, daily_fx: DataFrame) -> DataFrame:
    """Adds ``amount_usd``: transfers from units, price and fund-currency rate; others from settlement. ``known_on`` is the
    day on which the price and the rate that it takes are both known.

    Only transfers need a fund price and a fund-currency rate, so only they find a match in those joins. Without
    ``daily_nav`` the rows hold no transfers, and both joins are left out. The rates have one row per currency and day, however
    many transactions and quotes there are, so they are broadcast.
    """
    txn_rate = daily_fx.select(
        F.col("currency").alias("txn_currency"), F.col("day").alias("trade_date"), F.col("rate").alias("_txn_rate"),
        F.col("known_on").alias("_txn_known"),
    )
    rated = enriched.join(F.broadcast(txn_rate), ["txn_currency", "trade_date"], "left")
    if daily_nav is None:
        unknown = F.lit(None).cast("double")
        rated = rated.withColumn("_nav", unknown).withColumn("_fund_rate", unknown).withColumn("known_on", F.col("_txn_known"))
    else:
        transfer = F.lit(config.TRANSFER_TYPE)
        fund_rate = daily_fx.select(
            transfer.alias("txn_type"), F.col("currency").alias("base_currency"), F.col("day").alias("trade_date"),
            F.col("rate").alias("_fund_rate"), F.col("known_on").alias("_fund_known"),
        )
        nav = daily_nav.select(
            transfer.alias("txn_type"), "fund_id", F.col("day").alias("trade_date"), F.col("nav").alias("_nav"),
            F.col("known_on").alias("_nav_known"),
        )
        rated = rated.join(F.broadcast(fund_rate), ["txn_type", "base_currency", "trade_date"], "left")
        # One type has prices, so Spark joins by fund and day.
        rated = dealt(rated, "fund_id", "trade_date").join(
            nav, ["txn_type", "fund_id", "trade_date"], "left"
        ).withColumn("known_on", F.when(F.col("txn_type") == transfer, F.greatest("_nav_known", "_fund_known")).otherwise(F.col("_txn_known")))
    return rated.withColumn(
        "amount_usd",
        amount_usd(
            "txn_type", "settlement_amount", "_txn_rate",
            effective_units("units_confirmed", "units_alloted"), "_nav", "_fund_rate",
        ),
    )


def usd_ledger(
    reg: Registry, scenario: str = config.CIB, start: DateLike = config.DETECTION_PERIOD.start,
    end: DateLike = config.DETECTION_PERIOD.end, keep: list[str] | None = None,
    lookups: dict[str, DataFrame] | None = None, segments: DataFrame | None = None,
) -> DataFrame:
    """The enriched ledger valued in US dollars; prices and rates are taken up to ``end``.

    ``lookups`` are stored :func:`ledger_lookups` of the same scenario and end. With ``segments``, rows also have their holder's
    ``quantitative_segment``, found together with the profile; a ledger without it would have to be joined by holder again.
    """
    lookups = lookups or ledger_lookups(reg, scenario, end)
    keep = keep or LEDGER_COLUMNS
    if segments is not None:
        lookups = lookups | {"holders": lookups["holders"].join(segments.select("holder_id", "quantitative_segment"), "holder_id", "full")}
        keep = [*keep, "quantitative_segment"]
    eligible = eligible_transactions(reg.fund_txns, scenario, start, end)
    # Days before the period have no transaction to value.
    nav, fx = (None if t is None else t.where(F.col("day") >= _lit_date(start)) for t in (lookups.get("nav"), lookups["fx"]))
    return value_in_usd(enriched(eligible, lookups), nav, fx).select(*keep)


# ---------------------------------------------------------------------------------------------- jobs


def eligible_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_transactions(Registry(spark, folder).fund_txns).select(*ELIGIBLE_COLUMNS)


def holder_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    reg = Registry(spark, folder)
    return holder_profiles(reg.unit_holders, reg.holder_extra_info)


def current_fund_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_fund_currency(Registry(spark, folder).fund_profiles)


def latest_dealing_rule_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_dealing_rule(Registry(spark, folder).fund_dealing_rules)


def latest_txn_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_txn_limits(Registry(spark, folder).fund_txn_limits)


def fund_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    reg = Registry(spark, folder)
    return fund_rules(reg.fund_dealing_rules, reg.fund_txn_limits)


def fx_usd_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    return fx_usd_quotes(Registry(spark, folder).fx_rates)


def nav_positive_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    return nav_positive_quotes(Registry(spark, folder).nav_prices)


def daily_nav_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_nav_series(Registry(spark, folder).nav_prices)


def daily_fx_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_fx_series(Registry(spark, folder).fx_rates)


def dimension_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    reg = Registry(spark, folder)
    return dimension_enrich(eligible_transactions(reg.fund_txns), reg).select(
        "txn_no", "holder_id", "fund_id", "txn_type", "qualitative_segment", "risk_rating", "base_currency",
        "price_frequency", "min_amount", "min_units",
    )


def _transfers_2017(reg: Registry) -> DataFrame:
    p = config.SEGMENTATION_PERIOD
    e = eligible_transactions(reg.fund_txns, config.CLSTR, p.start, p.end)
    return e.where(F.col("txn_type") == F.lit(config.TRANSFER_TYPE))


def nav_in_force(trades: DataFrame, nav: DataFrame, end: DateLike, fill_to: DateLike | None = None) -> DataFrame:
    """Adds ``nav``, the price of ``fund_id`` on ``trade_date``; after a fund's last quote NULL, unless ``fill_to`` is later."""
    quotes = nav_positive_quotes(nav, end).withColumnRenamed("effective_date", "trade_date")
    return quote_as_of(trades, quotes, "fund_id", "trade_date", "nav", fill_to)


def rate_in_force(trades: DataFrame, fx: DataFrame, currency: str, end: DateLike, fill_to: DateLike | None = None) -> DataFrame:
    """Adds ``rate``, the USD rate on ``trade_date`` of the currency in column ``currency``; ``fill_to`` as for prices."""
    quotes = usd_rate_quotes(fx, end).select(
        F.col("currency").alias(currency), F.col("effective_date").alias("trade_date"), F.col("buy_rate").alias("rate"))
    return quote_as_of(trades, quotes, currency, "trade_date", "rate", fill_to)


def nav_lookup_job(spark: SparkSession, folder: str, fill_to: DateLike | None = None) -> DataFrame:
    """Fund price in force on each 2017 transfer's allotment date."""
    reg = Registry(spark, folder)
    trades = _transfers_2017(reg).select("txn_no", "fund_id", "trade_date")
    return nav_in_force(trades, reg.nav_prices, config.SEGMENTATION_PERIOD.end, fill_to)


def txn_fx_lookup_job(spark: SparkSession, folder: str, fill_to: DateLike | None = None) -> DataFrame:
    """USD rate of each eligible transaction's own currency on its allotment date."""
    reg = Registry(spark, folder)
    trades = eligible_transactions(reg.fund_txns).select("txn_no", "txn_currency", "trade_date")
    return rate_in_force(trades, reg.fx_rates, "txn_currency", config.DETECTION_PERIOD.end, fill_to)


def fund_fx_lookup_job(spark: SparkSession, folder: str, fill_to: DateLike | None = None) -> DataFrame:
    """USD rate of each 2017 transfer's fund base currency on its allotment date."""
    reg = Registry(spark, folder)
    trades = _transfers_2017(reg).join(current_fund_currency(reg.fund_profiles), "fund_id", "left").select(
        "txn_no", "fund_id", "base_currency", "trade_date")
    return rate_in_force(trades, reg.fx_rates, "base_currency", config.SEGMENTATION_PERIOD.end, fill_to)


def usd_ledger_build_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Builds the default detection ledger and writes it partitioned by trade month; returns the written rows."""
    from txmon.sources.snapshots import write_ledger
    from txmon.sources.store import run_folder

    ledger = usd_ledger(Registry(spark, folder))
    return write_ledger(ledger, out or run_folder(spark, "usd-ledger"))
