"""Questions that investigators ask about alerts: what they rest on, what caused them, and what corrections change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmon import config, schemas
from txmon.functions.dates import as_of_bounds, lookback_start
from txmon.functions.rules import increase_ratio, risk_threshold, rounded
from txmon.operators.comparison import window_comparison
from txmon.operators.intervals import merged_intervals, within
from txmon.plans.calibration import METRICS, SEGMENT_PAIR
from txmon.plans.detection import DETECTION_KEYS, DetectionInputs, detection_comparison, first_last_dates
from txmon.plans.detection import all_raised as _all_raised
from txmon.plans.ingest import apply_amendments, applicable_amendments
from txmon.plans.ledger import LEDGER_COLUMNS, usd_ledger
from txmon.plans.segmentation import attach_segments
from txmon.sources.files import read_headed, write_headed
from txmon.sources.snapshots import write_ledger
from txmon.sources.store import run_folder

EVIDENCE = schemas.struct_of(
    ("qualitative_segment", schemas.S), ("quantitative_segment", schemas.S), ("risk_rating", schemas.S), ("holder_id", schemas.S),
    ("fund_id", schemas.S), ("txn_no", schemas.S), ("trade_date", schemas.DT), ("txn_type", schemas.S), ("amount_usd", schemas.D),
    ("in_trigger", schemas.B), ("in_lookback", schemas.B))
#: Two values of a measure further apart than this are different.
TOLERANCE = 0.00001


# ---------------------------------------------------------------------------------------------- cases


def alert_cases(raised: DataFrame) -> DataFrame:
    """Unbroken stretches of alerting days per holder and fund, numbered by date; ``raised`` has metric, as_of and increase."""
    pair = ["holder_id", "fund_id"]
    days = raised.groupBy(*pair, "as_of").agg(*[F.max(F.col("metric") == F.lit(m)).alias(m) for m in METRICS], F.max("increase").alias("increase"))
    by_day = Window.partitionBy(*pair).orderBy("as_of")
    opens = F.coalesce(F.date_sub("as_of", 1) != F.lag("as_of").over(by_day), F.lit(True)).cast("int")
    return (days.withColumn("_opens", opens).withColumn("case_no", F.sum("_opens").over(by_day).cast("int"))
            .groupBy(*pair, "case_no").agg(
                F.min("as_of").alias("opened_on"), F.max("as_of").alias("last_on"), F.count(F.lit(1)).cast("int").alias("days"),
                F.when(F.max("avg") & F.max("peak"), "both").when(F.max("avg"), "avg").otherwise("peak").alias("metrics"),
                F.max("increase").alias("max_increase")))


def alert_cases_job(spark: SparkSession, folder: str, end="2017-12-31", days: int = 365, out: str | None = None) -> DataFrame:
    """The cases of a year of as-of dates, each judged over its full lookback year."""
    inputs = DetectionInputs(spark, folder, out or run_folder(spark, "cases")).write()
    last = config.as_date(end)
    ledger = usd_ledger(inputs.reg, config.CIB, lookback_start(last - dt.timedelta(days=days - 1)), last, segments=inputs.segments())
    comparison = detection_comparison(ledger, end=last, as_of_days=days)
    return alert_cases(_all_raised(comparison, inputs.matrix()))


# ---------------------------------------------------------------------------------------------- evidence


def alert_evidence(segmented: DataFrame, raised: DataFrame) -> DataFrame:
    """Ledger rows in the trigger or lookback window of an alert of their key, each once however many alerts it serves.

    ``raised`` has ``metric`` and ``as_of`` per alert. The windows of a key's alerts overlap from day to day, so they are
    merged first; a key keeps a few intervals in one row, and the join doesn't multiply ledger rows.
    """
    m, y = as_of_bounds(F.col("as_of"))
    trigger_start = F.when(F.col("metric") == F.lit("peak"), F.col("as_of")).otherwise(F.date_add(m, 1))
    windows = raised.select(*DETECTION_KEYS, F.inline(F.array(
        F.struct(F.lit("trigger").alias("part"), trigger_start.alias("first"), F.col("as_of").alias("last")),
        F.struct(F.lit("lookback").alias("part"), F.date_add(y, 1).alias("first"), m.alias("last")))))
    merged = merged_intervals(windows.distinct(), [*DETECTION_KEYS, "part"], "first", "last")
    interval = F.struct("first", "last")
    by_key = merged.groupBy(*DETECTION_KEYS).agg(*[
        F.collect_list(F.when(F.col("part") == F.lit(part), interval)).alias(f"_{part}") for part in ("trigger", "lookback")])
    return (segmented.join(by_key, DETECTION_KEYS)
            .withColumn("in_trigger", within("trade_date", "_trigger")).withColumn("in_lookback", within("trade_date", "_lookback"))
            .where("in_trigger or in_lookback").select(*EVIDENCE.names))


def _detection_run(spark: SparkSession, folder: str, base: str) -> tuple[DetectionInputs, DataFrame, DataFrame]:
    """Segments and thresholds, the stored detection ledger with segments, and the comparison over it."""
    inputs = DetectionInputs(spark, folder, f"{base}/inputs").write()
    segmented = write_ledger(usd_ledger(inputs.reg, segments=inputs.segments()), f"{base}/ledger", schemas.SEGMENTED_LEDGER)
    return inputs, segmented, detection_comparison(segmented)


def alert_evidence_export_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The transactions behind the alerts, exported in date order per holder and fund and read back."""
    base = out or run_folder(spark, "evidence")
    inputs, segmented, comparison = _detection_run(spark, folder, base)
    evidence = alert_evidence(segmented, _all_raised(comparison, inputs.matrix()))
    write_headed(evidence, f"{base}/evidence", ["holder_id", "fund_id", "trade_date", "txn_no"])
    return read_headed(spark, f"{base}/evidence", EVIDENCE)


# ---------------------------------------------------------------------------------------------- causes


def _differs(a: str, b: str) -> Column:
    """Whether two values are apart by more than the tolerance; NULL differs from any number."""
    a, b = F.col(a), F.col(b)
    return F.coalesce(F.abs(a - b) > TOLERANCE, a.isNull() != b.isNull())


def alert_reasons(segmented: DataFrame, alerts: DataFrame, end=config.DETECTION_PERIOD.end, days: int = 366) -> DataFrame:
    """For each alert the values before its measures last changed, and which of the two changes moved the ratio more.

    ``alerts`` has ``first_as_of``. Only keys with alerts are followed from day to day, over the ``days`` up to ``end``.
    Their measures change on few days, so each alert is compared with those days alone; where none differs, the key had no
    trades before, and both earlier values are NULL.
    """
    keys = alerts.select(*DETECTION_KEYS).distinct()
    daily = window_comparison(segmented.join(keys, DETECTION_KEYS, "left_semi"), DETECTION_KEYS, end, days, config.NO_HISTORY_DETECTION,
                              idle=True)
    values = daily.select(*DETECTION_KEYS, "as_of", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"trigger_{m}").alias("trigger_before"), F.col(f"lookback_{m}").alias("lookback_before"))
        for m in METRICS])))
    own = ["metric", *DETECTION_KEYS]
    changes = _changes(values, own, "as_of", ["trigger_before", "lookback_before"])
    found = alerts.select(*own, "first_as_of", "trigger_value", "lookback_value", "increase")
    earlier = (found.join(changes, own).where(F.col("as_of") < F.col("first_as_of"))
               .where(_differs("trigger_value", "trigger_before") | _differs("lookback_value", "lookback_before"))
               .groupBy(*own, "first_as_of").agg(F.max_by(F.struct("trigger_before", "lookback_before"), "as_of").alias("_before")))

    def ratio(trigger: str, lookback: str) -> Column:
        return rounded(increase_ratio(trigger, lookback, config.NO_HISTORY_DETECTION))

    neither = ratio("trigger_before", "lookback_before")
    rows = found.join(earlier, [*own, "first_as_of"], "left").select("*", "_before.*").drop("_before")
    rows = (rows.withColumn("trigger_effect", rounded(F.abs(ratio("trigger_value", "lookback_before") - neither)))
            .withColumn("lookback_effect", rounded(F.abs(ratio("trigger_before", "lookback_value") - neither))))
    trigger, lookback = _differs("trigger_value", "trigger_before"), _differs("lookback_value", "lookback_before")
    moved_by = (F.when(F.col("trigger_effect") > F.col("lookback_effect"), "trigger")
                .when(F.col("trigger_effect") < F.col("lookback_effect"), "lookback")
                .when(trigger & lookback, "both").when(trigger, "trigger").otherwise("lookback"))
    return rows.select(*own, "first_as_of", "trigger_value", "lookback_value", "increase", "trigger_before", "lookback_before",
                       "trigger_effect", "lookback_effect", moved_by.alias("moved_by"))


def _changes(rows: DataFrame, keys: list[str], day: str, values: list[str]) -> DataFrame:
    """Rows whose values aren't those of the key's day before."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*keys).orderBy(day))
    return rows.withColumn("_previous", before).where(~F.struct(*values).eqNullSafe(F.col("_previous"))).drop("_previous")


def alert_reason_breakdown_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whether recent or earlier trading moved each alert's growth ratio most."""
    inputs, segmented, comparison = _detection_run(spark, folder, out or run_folder(spark, "reasons"))
    return alert_reasons(segmented, first_last_dates(comparison, inputs.matrix()))


# ---------------------------------------------------------------------------------------------- corrections


def amendment_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys with alerts in exactly one of two sets of raised alerts, and the greatest ratio among them."""
    both = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    old, new = (F.max(F.when(F.col("_after") == F.lit(flag), F.col("increase"))) for flag in (False, True))
    return (both.groupBy("metric", *DETECTION_KEYS).agg(old.alias("_old"), new.alias("_new"))
            .where(F.col("_old").isNull() | F.col("_new").isNull())
            .select("metric", *DETECTION_KEYS, F.when(F.col("_new").isNull(), "removed").otherwise("added").alias("outcome"),
                    F.coalesce("_old", "_new").alias("max_increase")))


def amendment_alert_impact_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Holders and funds whose alerts appear or disappear once amendments are applied.

    An alert depends only on its own holder's trades in its own fund, so only pairs with an amended transaction are valued
    and compared, once as delivered and once amended.
    """
    inputs = DetectionInputs(spark, folder, out or run_folder(spark, "amendment-impact")).write()
    reg, pair = inputs.reg, ["holder_id", "fund_id"]
    amended = reg.fund_txns.join(applicable_amendments(reg.txn_amendments), "txn_no", "left_semi")
    txns = reg.fund_txns.join(amended.select(*pair).distinct(), pair, "left_semi").checkpoint(eager=True)
    raised = [_all_raised(detection_comparison(usd_ledger(reg.replace(fund_txns=rows)), inputs.segments()), inputs.matrix())
              for rows in (txns, apply_amendments(txns, reg.txn_amendments).drop("amended"))]
    return amendment_impact(*raised)


# ---------------------------------------------------------------------------------------------- late records


def comparison_as_known(segmented: DataFrame, end=config.DETECTION_PERIOD.end, as_of_days: int = config.DETECTION_AS_OF_DAYS) -> DataFrame:
    """Growth ratios per key and as-of date, over all rows and over those loaded by that date, wherever rows were missing.

    ``segmented`` has ``load_date``. Result: the keys, ``as_of``, and ``increase_<metric>_complete`` and ``_on_day``, NULL where
    the key has no row in that trigger window. An as-of date is judged only for keys of which it missed a row, and a day's
    trades meet only those dates, at most ``as_of_days`` of them; they are combined per day and load date before.
    """
    last = config.as_date(end)
    dates = F.sequence(F.lit(last - dt.timedelta(days=as_of_days - 1)), F.lit(last))
    rows = segmented.where(F.col("trade_date") <= F.lit(last))
    for k in DETECTION_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    value = F.col("amount_usd").cast(config.AMOUNT_DECIMAL)
    partials = (rows.groupBy(*DETECTION_KEYS, "trade_date", "load_date")
                .agg(F.count("amount_usd").alias("_n"), F.sum(value).alias("_total"), F.max("amount_usd").alias("_peak"))
                .checkpoint(eager=True))

    def in_windows(d: Column) -> Column:
        return (F.col("trade_date") <= d) & (F.col("trade_date") > as_of_bounds(d)[1])

    missed = F.filter(dates, lambda d: in_windows(d) & ~F.coalesce(F.col("load_date") <= d, F.lit(False)))
    judged = (partials.select(*DETECTION_KEYS, F.explode(missed).alias("as_of")).groupBy(*DETECTION_KEYS)
              .agg(F.collect_set("as_of").alias("_dates")))
    dated = partials.join(judged, DETECTION_KEYS).withColumn("as_of", F.explode(F.filter("_dates", in_windows)))
    d = F.col("as_of")
    recent, today, known = F.col("trade_date") > as_of_bounds(d)[0], F.col("trade_date") == d, F.coalesce(F.col("load_date") <= d, F.lit(False))
    sums = []
    for name, seen in (("complete", F.lit(True)), ("on_day", known)):
        for window, own in (("trigger", recent & seen), ("lookback", ~recent & seen)):
            sums += [F.sum(F.when(own, F.col("_total"))).alias(f"_{window}_total_{name}"),
                     F.sum(F.when(own, F.col("_n"))).alias(f"_{window}_n_{name}")]
        sums += [F.max(F.when(today & seen, F.col("_peak"))).alias(f"_trigger_peak_{name}"),
                 F.max(F.when(~recent & seen, F.col("_peak"))).alias(f"_lookback_peak_{name}"),
                 F.max(recent & seen).alias(f"_present_{name}")]
    stats = dated.groupBy(*DETECTION_KEYS, "as_of").agg(*sums)

    def mean(window: str, name: str) -> Column:
        n = F.col(f"_{window}_n_{name}")
        return F.when(n > 0, F.col(f"_{window}_total_{name}").cast("double") / n)

    ratios = []
    for name in ("complete", "on_day"):
        pairs = {"avg": (mean("trigger", name), mean("lookback", name)),
                 "peak": (F.col(f"_trigger_peak_{name}"), F.col(f"_lookback_peak_{name}"))}
        for metric, (trigger, lookback) in pairs.items():
            ratio = rounded(increase_ratio(trigger, lookback, config.NO_HISTORY_DETECTION))
            ratios.append(F.when(F.col(f"_present_{name}"), ratio).alias(f"increase_{metric}_{name}"))
    return stats.select(*DETECTION_KEYS, "as_of", *ratios)


def late_record_impact(known: DataFrame, matrix: DataFrame) -> DataFrame:
    """Alerts of :func:`comparison_as_known` that only the complete data raise, or only the data of the day."""
    each = []
    for m in METRICS:
        limit = risk_threshold("risk_rating", *[f"{m}_p{int(round(q * 100))}" for q in config.PERCENTILES])
        each.append(F.struct(F.lit(m).alias("metric"), limit.alias("_limit"), F.col(f"increase_{m}_complete").alias("increase_complete"),
                             F.col(f"increase_{m}_on_day").alias("increase_on_day")))
    complete, on_day = (F.coalesce(F.col(c) > F.col("_limit"), F.lit(False)) for c in ("increase_complete", "increase_on_day"))
    # One row per segment pair.
    return (known.join(F.broadcast(matrix), SEGMENT_PAIR).select(*DETECTION_KEYS, "as_of", F.inline(F.array(*each)))
            .where(complete != on_day)
            .select("metric", *DETECTION_KEYS, "as_of", F.when(complete, "missed").otherwise("unfounded").alias("outcome"),
                    "increase_complete", "increase_on_day"))


def late_record_alert_impact_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Alerts missed or wrongly raised on the day because transactions reached the feed late."""
    inputs = DetectionInputs(spark, folder, out or run_folder(spark, "late-impact")).write()
    ledger = usd_ledger(inputs.reg, keep=[*LEDGER_COLUMNS, "load_date"])
    return late_record_impact(comparison_as_known(attach_segments(ledger, inputs.segments())), inputs.matrix())
