"""Feed ingest and keyed amendments: the transaction table as later stages should see it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmon import config, schemas
from txmon.functions.rules import no_nan
from txmon.plans.ledger import usd_ledger
from txmon.sources.snapshots import read_ledger_month, replace_month, write_ledger
from txmon.sources.store import run_folder
from txmon.sources.tables import Registry
from txmon.sources.versions import month_of, read_months, write_months

# Earliest allotment date accepted by the ingest.
EARLIEST_ALLOTMENT = dt.date(2000, 1, 1)

TXN_COLUMNS = [
    "txn_no", "holder_id", "fund_id", "date_alloted", "txn_type", "txn_subtype", "settlement_amount",
    "txn_currency", "units_confirmed", "units_alloted", "remarks", "alloted_flag", "ref_type", "load_ts",
]
CLEAN_COLUMNS = [*TXN_COLUMNS[:4], "trade_date", *TXN_COLUMNS[4:]]


def quarantine_reason(date_alloted: str = "date_alloted", load_ts: str = "load_ts") -> Column:
    """Why a record cannot be ingested, or NULL: no date, a date before 2000, or a date after its load date."""
    d = F.col(date_alloted)
    return (
        F.when(d.isNull(), F.lit("no_date"))
        .when(F.to_date(d) < F.lit(EARLIEST_ALLOTMENT), F.lit("too_early"))
        .when(F.to_date(d) > F.to_date(F.col(load_ts)), F.lit("after_load"))
    )


def with_clean_values(txns: DataFrame) -> DataFrame:
    """Trade date added and NaN amounts read as NULL; text stays as delivered."""
    return txns.select(
        *TXN_COLUMNS[:4],
        F.to_date("date_alloted").alias("trade_date"),
        "txn_type", "txn_subtype", no_nan("settlement_amount").alias("settlement_amount"), "txn_currency",
        no_nan("units_confirmed").alias("units_confirmed"), no_nan("units_alloted").alias("units_alloted"),
        "remarks", "alloted_flag", "ref_type", "load_ts",
    )


def split_feed(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): re-deliveries dropped, one row per transaction number in either part."""
    unique = txns.dropDuplicates(["txn_no"]).withColumn("reason", quarantine_reason())
    clean = with_clean_values(unique.where(F.col("reason").isNull()))
    quarantined = unique.where(F.col("reason").isNotNull())
    return clean, quarantined


def write_clean_feed(clean: DataFrame, path: str) -> None:
    clean.withColumn("trade_month", F.trunc("trade_date", "month")).write.mode("overwrite").partitionBy(
        "trade_month"
    ).parquet(path)


def txn_feed_ingest_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingests the feed: quarantined records are written with a reason, the clean table by trade month."""
    base = out or run_folder(spark, "ingest")
    clean, quarantined = split_feed(Registry(spark, folder).fund_txns)
    quarantined.write.mode("overwrite").parquet(f"{base}/quarantine")
    write_clean_feed(clean, f"{base}/clean")
    return spark.read.schema(clean.schema).parquet(f"{base}/clean").select(*CLEAN_COLUMNS)


def latest_amendments(amendments: DataFrame) -> DataFrame:
    """Per transaction, the amendment with the latest ``amended_at``, ties to the greatest ``amendment_id``."""
    w = Window.partitionBy("txn_no").orderBy(F.col("amended_at").desc(), F.col("amendment_id").desc())
    return amendments.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _corrects() -> Column:
    """Whether an amendment has a positive amount or units; others mean no correction."""
    return (no_nan("settlement_amount") > 0) | (no_nan("units_confirmed") > 0) | (no_nan("units_alloted") > 0)


def applicable_amendments(amendments: DataFrame) -> DataFrame:
    """The latest amendment of each transaction, where it corrects anything."""
    return latest_amendments(amendments).where(_corrects())


def apply_amendments(txns: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row per distinct transaction; when the applicable amendment has a positive amount or units, the
    settlement amount becomes the amendment's (possibly NULL or 0). Units stay."""
    latest = latest_amendments(amendments).select(
        "txn_no",
        F.col("settlement_amount").alias("_amt"),
        _corrects().alias("_applies"),
    )
    joined = txns.dropDuplicates(["txn_no"]).join(latest, "txn_no", "left")
    applies = F.coalesce(F.col("_applies"), F.lit(False))
    return joined.select(
        *[
            F.when(applies, F.col("_amt")).otherwise(F.col(c)).alias(c) if c == "settlement_amount" else F.col(c)
            for c in TXN_COLUMNS
        ],
        applies.alias("amended"),
    )


def orphan_amendments(txns: DataFrame, amendments: DataFrame) -> DataFrame:
    """Amendments naming no transaction."""
    return amendments.join(txns.select("txn_no"), "txn_no", "left_anti")


@dataclass(frozen=True)
class Rule:
    """Sets transaction column ``target`` to an amendment's column ``value`` where ``condition`` (SQL) holds for the amendment."""

    condition: str
    target: str
    value: str


def _where_positive(column: str) -> Rule:
    return Rule(f"nanvl({column}, null) > 0", column, column)


CORRECTIONS = tuple(map(_where_positive, ("settlement_amount", "units_confirmed", "units_alloted")))
_AMENDED = T.StructType([*schemas.FUND_TXNS.fields, T.StructField("amended", T.BooleanType(), True)])


def _checked(amendments: DataFrame, rules: Sequence[Rule]) -> None:
    """Raises an error for a rule that names an unknown column."""
    for rule in rules:
        if rule.target not in TXN_COLUMNS or rule.target in ("txn_no", "date_alloted"):
            raise ValueError(f"a rule can't set {rule.target!r}")
        if rule.value not in amendments.columns:
            raise ValueError(f"amendments have no column {rule.value!r}")
        amendments.select(F.expr(rule.condition)).schema  # an unknown column in the condition fails here


def apply_rules(txns: DataFrame, amendments: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Transactions after their latest amendment; rules run in order, so the last one to set a column wins.

    ``amended`` says whether any rule applied to the transaction, even if it changed nothing.
    """
    facts = [F.struct(F.coalesce(F.expr(r.condition), F.lit(False)).alias("applies"), F.col(r.value).alias("value")).alias(f"_rule{i}")
             for i, r in enumerate(rules)]
    joined = txns.join(latest_amendments(amendments).select("txn_no", *facts), "txn_no", "left")
    new, amended = {c: F.col(c) for c in TXN_COLUMNS}, F.lit(False)
    for i, rule in enumerate(rules):
        applies = F.coalesce(F.col(f"_rule{i}.applies"), F.lit(False))
        new[rule.target] = F.when(applies, F.col(f"_rule{i}.value")).otherwise(new[rule.target])
        amended = amended | applies
    return joined.select(*[value.alias(c) for c, value in new.items()], amended.alias("amended"))


def update_transactions(spark: SparkSession, store: str, amendments: DataFrame, rules: Sequence[Rule] = CORRECTIONS) -> None:
    """Corrects the transactions in ``store``, writing only the trade months that have one with an applicable amendment."""
    _checked(amendments, rules)
    applicable = latest_amendments(amendments).where(" or ".join(f"({r.condition})" for r in rules)) if rules else amendments.limit(0)
    stored = read_months(spark, store, _AMENDED)
    touched = stored.join(applicable, "txn_no", "left_semi").select(month_of("date_alloted")).distinct().collect()
    if touched:
        rows = read_months(spark, store, _AMENDED, [r[0] for r in touched])
        write_months(apply_rules(rows.drop("amended"), amendments, rules), store, "date_alloted")


def txn_rule_update_job(spark: SparkSession, folder: str, store: str | None = None, rules: Sequence[Rule] = CORRECTIONS) -> DataFrame:
    """Corrects stored transactions by rules; the store is made from the feed first when none is given."""
    reg = Registry(spark, folder)
    _checked(reg.txn_amendments, rules)
    if store is None:
        store = run_folder(spark, "txn-store")
        write_months(reg.fund_txns.dropDuplicates(["txn_no"]).withColumn("amended", F.lit(False)), store, "date_alloted")
    update_transactions(spark, store, reg.txn_amendments, rules)
    return read_months(spark, store, _AMENDED)


def txn_amendment_merge_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the amended transaction table as a new version beside a report of unmatched amendments."""
    reg = Registry(spark, folder)
    base = out or run_folder(spark, "amended")
    orphan_amendments(reg.fund_txns, reg.txn_amendments).write.mode("overwrite").parquet(f"{base}/unmatched")
    apply_amendments(reg.fund_txns, reg.txn_amendments).write.mode("overwrite").parquet(f"{base}/fund_txns")
    return spark.read.parquet(f"{base}/fund_txns")


def amended_usd_ledger_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The default ledger built from the amended transaction version, written by trade month."""
    base = out or run_folder(spark, "amended-ledger")
    reg = Registry(spark, folder)
    amended = txn_amendment_merge_job(spark, folder, f"{base}/txns").drop("amended")
    return write_ledger(usd_ledger(reg.replace(fund_txns=amended)), f"{base}/ledger")


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def refresh_ledger_month(reg: Registry, store: str, month: str = "2017-01", scenario: str = config.CIB) -> DataFrame:
    """Replaces one trade month of a stored ledger; prices and rates end on the month's last day."""
    first, last = month_bounds(month)
    replace_month(usd_ledger(reg, scenario, first, last), store, first)
    return read_ledger_month(reg.spark, store, first)


def ledger_month_refresh_job(spark: SparkSession, folder: str, month: str = "2017-01",
                             store: str | None = None) -> DataFrame:
    """Refreshes one month of the stored detection ledger, creating the store first when none is given."""
    reg = Registry(spark, folder)
    if store is None:
        store = run_folder(spark, "ledger-store")
        write_ledger(usd_ledger(reg), store)
    return refresh_ledger_month(reg, store, month)
