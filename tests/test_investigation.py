"""Investigation queries, corrections by rule and sorted exports against plain loops and full runs (invented rows, or sf0.001)."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from txmon import config, schemas
from txmon.functions.dates import add_months
from txmon.functions.rules import amount_usd
from txmon.operators.comparison import window_comparison
from txmon.plans import ingest, investigation, ledger, reports
from txmon.plans.detection import DETECTION_KEYS, DetectionInputs, detection_comparison, first_last_dates
from txmon.plans.segmentation import attach_segments
from txmon.sources.files import read_headed, write_headed
from txmon.sources.store import run_folder
from txmon.sources.tables import Registry

D = dt.date
DAYS = [D(2016, 12, 31) + dt.timedelta(days=i) for i in range(32)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def run(spark, sf0001):
    """Segments, thresholds and the valued detection ledger with load dates, each built once."""
    inputs = DetectionInputs(spark, sf0001, run_folder(spark, "test-inputs")).write()
    valued = ledger.usd_ledger(inputs.reg, keep=[*ledger.LEDGER_COLUMNS, "load_date"]).checkpoint()
    return inputs, valued, inputs.matrix().checkpoint()


def raised(run, rows, end="2017-01-31", days=32):
    inputs, _, matrix = run
    return investigation._all_raised(detection_comparison(rows, inputs.segments(), end, days), matrix)


@pytest.fixture
def whole_plans(spark):
    """Plans printed in full, and small partitions left apart."""
    changed = {"spark.sql.maxMetadataStringLength": "10000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_sorted_export_is_sorted_in_file_order(spark, tmp_path, whole_plans):
    df = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, (F.col("id") * 7919 % 97).cast("string")).alias("a"),
                                    (F.col("id") * 31 % 20_011).cast("int").alias("b")).repartition(4)
    write_headed(df, str(tmp_path / "f"), ["a", "b"])
    files = sorted(glob.glob(str(tmp_path / "f" / "*.csv")))
    got = [tuple(r) for f in files for r in read_headed(spark, f, df.schema).collect()]
    assert got == sorted(map(tuple, df.collect()), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert len(files) > 1


def test_evidence_is_what_alerts_rest_on(run):
    inputs, valued, _ = run
    segmented = attach_segments(valued, inputs.segments()).checkpoint()
    found = raised(run, valued).checkpoint()
    expected, windows = [], {}
    for a in found.collect():
        m = add_months(a.as_of, -1)
        windows.setdefault(tuple(a[k] for k in DETECTION_KEYS), []).append(
            (m + dt.timedelta(days=1) if a.metric == "avg" else a.as_of, a.as_of, add_months(m, -12), m))
    for r in segmented.select(*investigation.EVIDENCE.names[:9]).collect():
        own = windows.get(tuple(r[k] for k in DETECTION_KEYS), [])
        trigger, lookback = any(a <= r.trade_date <= b for a, b, _, _ in own), any(y < r.trade_date <= m for _, _, y, m in own)
        if trigger or lookback:
            expected.append((*r, trigger, lookback))
    got = rows(investigation.alert_evidence(segmented, found))
    assert got == sorted(expected, key=repr) and any(r[-1] for r in got)
    assert {tuple(r[k] for k in DETECTION_KEYS) for r in found.collect()} == {
        (r[0], r[1], r[2], r[3], r[4]) for r in got if r[-2]}


def test_late_records_equal_one_ledger_a_day(run):
    inputs, valued, matrix = run
    got = rows(investigation.late_record_impact(investigation.comparison_as_known(attach_segments(valued, inputs.segments())), matrix))
    expected = []
    for d in (DAYS[0], DAYS[20], DAYS[31]):
        both = [{(r.metric, *(r[k] for k in DETECTION_KEYS)) for r in raised(run, own, d, 1).collect()}
                for own in (valued, valued.where(F.col("load_date") <= F.lit(d)))]
        expected += [(*key, d, "missed") for key in both[0] - both[1]] + [(*key, d, "unfounded") for key in both[1] - both[0]]
    assert sorted(r[:8] for r in got if r[6] in (DAYS[0], DAYS[20], DAYS[31])) == sorted(expected) and expected
    on_time = valued.withColumn("load_date", F.col("trade_date"))
    assert investigation.comparison_as_known(attach_segments(on_time, inputs.segments())).count() == 0


def test_reasons_equal_a_day_by_day_search(spark):
    key = ("Individual", "Low Value Low Volume", "Watch List")
    trades = {"a": [(D(2016, 3, 1), 10.0), (D(2016, 12, 20), 40.0), (D(2017, 1, 12), 40.0), (D(2017, 1, 12), 20.0)],
              "b": [(D(2017, 1, 5), 7.0)], "c": [(D(2016, 6, 1), 5.0), (D(2016, 12, 10), 30.0)], "d": [(D(2016, 6, 1), 5.0), (D(2016, 6, 2), None)]}
    segmented = spark.createDataFrame([(*key, h, "f", day, v) for h, own in trades.items() for day, v in own],
                                      ", ".join(f"{k} string" for k in DETECTION_KEYS) + ", trade_date date, amount_usd double")
    matrix = spark.createDataFrame([(*key[:2], *[1.5] * 6)], "qualitative_segment string, quantitative_segment string, " + ", ".join(
        f"{m}_p{p} double" for m in ("avg", "peak") for p in (50, 75, 95)))
    found = first_last_dates(window_comparison(segmented, DETECTION_KEYS, "2017-01-31", 32, 1e6), matrix)
    got = investigation.alert_reasons(segmented, found).collect()

    def values(holder, metric, d):
        m = add_months(d, -1)
        recent = [v for day, v in trades[holder] if (m < day <= d if metric == "avg" else day == d) and v is not None]
        earlier = [v for day, v in trades[holder] if add_months(m, -12) < day <= m and v is not None]
        if metric == "avg":
            return tuple(round(sum(x) / len(x), 6) if x else None for x in (recent, earlier))
        return max(recent, default=None), max(earlier, default=None)

    def ratio(t, l):
        return 0.0 if not t else 1e6 if not l else t / l if t > l else 0.0

    assert len(got) == found.count() >= 6
    for r in got:
        now, d = (r.trigger_value, r.lookback_value), r.first_as_of - dt.timedelta(days=1)
        assert values(r.holder_id, r.metric, r.first_as_of) == now
        while values(r.holder_id, r.metric, d) == now:
            d -= dt.timedelta(days=1)
        t0, l0 = values(r.holder_id, r.metric, d)
        effects = [abs(ratio(now[0], l0) - ratio(t0, l0)), abs(ratio(t0, now[1]) - ratio(t0, l0))]
        assert (r.trigger_before, r.lookback_before) == (t0, l0)
        assert [r.trigger_effect, r.lookback_effect] == pytest.approx(effects, abs=2e-6)
        if effects[0] != effects[1]:
            assert r.moved_by == ("trigger" if effects[0] > effects[1] else "lookback")


def test_amendment_impact_equals_two_full_runs(spark, sf0001, run):
    inputs, valued, _ = run
    changed = inputs.reg.replace(fund_txns=ingest.apply_amendments(inputs.reg.fund_txns, inputs.reg.txn_amendments).drop("amended"))
    full = investigation.amendment_impact(raised(run, valued), raised(run, ledger.usd_ledger(changed)))
    assert rows(investigation.amendment_alert_impact_job(spark, sf0001)) == rows(full)


def test_rules_rewrite_only_the_months_they_touch(spark, sf0001, tmp_path):
    reg, store = Registry(spark, sf0001), str(tmp_path / "store")
    one = reg.fund_txns.where("month(date_alloted) = 3 and year(date_alloted) = 2016").select("txn_no").limit(1).first().txn_no
    schema = schemas.TXN_AMENDMENTS
    few = spark.createDataFrame([(1, one, 5.0, 6.0, None, dt.datetime(2017, 1, 1), None), (2, "none", 1.0, None, None, dt.datetime(2017, 1, 1), None)], schema)
    first = reg.fund_txns.dropDuplicates(["txn_no"]).withColumn("amended", F.lit(False))
    ingest.write_months(first, store, "date_alloted")
    before = set(glob.glob(f"{store}/data/*/trade_month=*/*.parquet"))
    ingest.update_transactions(spark, store, few)
    new = set(glob.glob(f"{store}/data/*/trade_month=*/*.parquet")) - before
    assert new and all("trade_month=2016-03-01" in f for f in new)
    got = ingest.read_months(spark, store, ingest._AMENDED)
    expected = [(*r[:6], 5.0, r[7], 6.0, *r[9:14], True) if r[0] == one else tuple(r) for r in first.collect()]
    assert repr(rows(got)) == repr(sorted(expected, key=repr))  # as text, since NaN isn't equal to itself
    for bad in (ingest.Rule("true", "no_such_column", "reason"), ingest.Rule("no_such_column > 0", "remarks", "reason")):
        with pytest.raises(Exception):
            ingest.txn_rule_update_job(spark, sf0001, store, [bad])


def test_rules_repeat_and_can_act_as_the_plain_merge(spark, sf0001, tmp_path):
    reg, store = Registry(spark, sf0001), str(tmp_path / "store")
    as_merge = [ingest.Rule(r.condition, "settlement_amount", "settlement_amount") for r in ingest.CORRECTIONS]
    ingest.write_months(reg.fund_txns.dropDuplicates(["txn_no"]).withColumn("amended", F.lit(False)), store, "date_alloted")
    once = rows(ingest.txn_rule_update_job(spark, sf0001, store, as_merge))
    assert repr(once) == repr(rows(ingest.apply_amendments(reg.fund_txns, reg.txn_amendments))) and any(r[-1] for r in once)
    assert repr(rows(ingest.txn_rule_update_job(spark, sf0001, store, as_merge))) == repr(once)


def test_minimums_in_force_on_the_trade_date(spark):
    trades = spark.createDataFrame(
        [("1", "h", "f", D(2016, 1, 5), "02", 50.0, "EUR", None, 4.0), ("2", "h", "f", D(2016, 2, 5), "02", 50.0, "EUR", 1.0, 4.0),
         ("3", "h", "f", D(2015, 2, 5), "02", 1.0, "EUR", 1.0, 4.0), ("4", "h", "f", D(2016, 2, 5), "03", 1.0, "EUR", 1.0, 4.0)],
        "txn_no string, holder_id string, fund_id string, trade_date date, txn_type string, settlement_amount double, "
        "txn_currency string, units_confirmed double, units_alloted double")
    limits = spark.createDataFrame([("f", "02", D(2016, 1, 1), 40.0, 5.0), ("f", "02", D(2016, 2, 1), 90.0, 1.0), ("f", "02", D(2016, 2, 1), 70.0, None),
                                    ("f", "02", None, 1e9, 1e9)], schemas.FUND_TXN_LIMITS)
    funds = spark.createDataFrame([("f", "Fund", "EUR", 1, 1, None)], schemas.FUND_PROFILES)
    fx = spark.createDataFrame([("EUR", D(2016, m, 5), 2.0) for m in (1, 2)], "currency string, day date, rate double")
    assert rows(reports.minimum_breaches(trades, funds, limits, fx)) == [
        ("1", "h", "f", D(2016, 1, 5), "02", 100.0, 80.0, 4.0, 5.0, False, True),
        ("2", "h", "f", D(2016, 2, 5), "02", 100.0, 140.0, 1.0, 1.0, True, False)]


def test_an_absurd_amount_counts_as_missing(spark):
    df = spark.createDataFrame([("02", 1e33, 1.0), ("02", -1e30, 1.0), ("02", 1e15, 1.0)], "t string, s double, r double")
    none = F.lit(None).cast("double")
    assert [r[0] for r in df.select(amount_usd("t", "s", "r", none, none, none)).collect()] == [None, None, 1e15]


def test_type_and_flag_rules_reach_the_scan(spark, sf0001, whole_plans):
    plan = ledger.eligible_transactions(Registry(spark, sf0001).fund_txns)._jdf.queryExecution().toString()
    pushed = plan[plan.index("PushedFilters"):].split("ReadSchema")[0]
    assert "alloted_flag" in pushed and "txn_type" in pushed and config.ALLOTTED_FLAG in pushed


def test_inputs_count_as_written_only_when_complete(spark, sf0001, tmp_path):
    inputs = DetectionInputs(spark, sf0001, str(tmp_path))
    write_headed(spark.createDataFrame([], schemas.SEGMENTS), inputs.segments_path)
    assert not inputs.written()


def test_evidence_and_comparison_read_the_stored_ledger_alone(spark, sf0001, tmp_path):
    _, segmented, comparison = investigation._detection_run(spark, sf0001, str(tmp_path))
    read = {*segmented.inputFiles(), *comparison.inputFiles()}
    assert read and all(f"{tmp_path}/ledger/" in f for f in read)
