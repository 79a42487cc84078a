"""Hand-worked segmentation and detection cases on small ledgers built here (holders and funds made up)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txmon.functions.dates import add_months
from txmon.operators.comparison import _with_as_of_dates, _with_running_values, window_comparison
from txmon.plans.detection import DETECTION_KEYS, alerts, raised_alerts
from txmon.plans.segmentation import holder_activity, holder_segmentation

D = dt.date
LEDGER = ("holder_id string, fund_id string, trade_date date, qualitative_segment string, "
          "quantitative_segment string, risk_rating string, amount_usd double")


def test_segmentation_quadrants(spark):
    rows = [("H1", D(2017, 3, 1), 100.0), ("H1", D(2017, 3, 1), 300.0), ("H2", D(2017, 3, 1), 400.0),
            ("H3", D(2017, 3, 2), 50.0), ("H3", D(2017, 3, 2), 50.0), ("H4", D(2017, 3, 1), 100.0),
            ("H4", D(2017, 3, 2), 100.0), ("H5", D(2017, 3, 2), None)]
    ledger = spark.createDataFrame([(h, "F", d, "Individual" if h != "H5" else "Corporate", None, "Watch List", a)
                                    for h, d, a in rows], LEDGER)
    activity = {r["holder_id"]: r for r in holder_activity(ledger).collect()}
    assert activity["H5"]["total_amount"] == 0.0 and activity["H5"]["trade_count"] == 1
    got = {r["holder_id"]: r["quantitative_segment"] for r in holder_segmentation(holder_activity(ledger)).collect()}
    assert got == {"H1": "High Value High Volume", "H2": "High Value Low Volume", "H3": "Low Value High Volume",
                   "H4": "Low Value Low Volume", "H5": "High Value High Volume"}


def _matrix(spark):
    return spark.createDataFrame(
        [("Individual", "Low Value Low Volume", 1.25, 1.5, 2.0, 1.25, 1.5, 2.0)],
        "qualitative_segment string, quantitative_segment string, avg_p50 double, avg_p75 double, avg_p95 double, "
        "peak_p50 double, peak_p75 double, peak_p95 double")


def _ledger(spark, rating, with_history=True):
    trades = [(D(2016, 6, 15), 100.0)] if with_history else []
    trades.append((D(2017, 1, 10), 200.0))
    return spark.createDataFrame(
        [("H1", "F1", d, "Individual", "Low Value Low Volume", rating, a) for d, a in trades], LEDGER)


def test_detection_window_counts(spark):
    cmp = window_comparison(_ledger(spark, "Watch List"), DETECTION_KEYS, "2017-01-31", 32, 1_000_000.0).collect()
    assert sum(1 for r in cmp if r["increase_avg"] == 2.0) == 22
    assert sum(1 for r in cmp if r["increase_peak"] == 2.0) == 1


@pytest.mark.parametrize("rating,history,expected", [
    ("Watch List", True, 1), ("Standard List", True, 1), ("White List", True, 0),
    ("Watch List", False, 1), ("White List", False, 1), ("watch list", True, 0), ("Other", False, 0),
])
def test_detection_alerts(spark, rating, history, expected):
    cmp = window_comparison(_ledger(spark, rating, history), DETECTION_KEYS, "2017-01-31", 32, 1_000_000.0)
    for metric in ("avg", "peak"):
        got = alerts(cmp, _matrix(spark), metric).collect()
        assert len(got) == expected
        if got and not history:
            assert got[0]["increase"] == 1_000_000.0


def test_no_threshold_row_never_alerts(spark):
    cmp = window_comparison(_ledger(spark, "Watch List", False), DETECTION_KEYS, "2017-01-31", 32, 1_000_000.0)
    other = _matrix(spark).withColumn("quantitative_segment", F.lit("x"))
    assert raised_alerts(cmp, other, "avg").count() == 0


def _window_values(trades, as_of):
    """The four statistics of one key by definition, or None without a trade in the trigger window."""
    m = add_months(as_of, -1)
    y = add_months(m, -12)
    if not any(m < d <= as_of for d, _ in trades):
        return None
    known = [(d, a) for d, a in trades if a is not None]
    trigger = [a for d, a in known if m < d <= as_of]
    today = [a for d, a in known if d == as_of]
    lookback = [a for d, a in known if y < d <= m]
    values = (sum(trigger) / len(trigger) if trigger else None, max(today, default=None),
              sum(lookback) / len(lookback) if lookback else None, max(lookback, default=None))
    return tuple(None if v is None else round(v, 6) for v in values)


@pytest.mark.parametrize("end,days", [("2016-03-31", 40), ("2017-03-31", 400)])
def test_window_statistics_by_definition(spark, end, days):
    """Month ends, leap days, empty lookbacks, repeated days and missing amounts; amounts are quarters, so exact."""
    rng = random.Random(5)
    edges = [D(2015, 2, 28), D(2015, 3, 1), D(2015, 12, 31), D(2016, 1, 1), D(2016, 2, 28), D(2016, 2, 29),
             D(2016, 3, 1), D(2016, 12, 31), D(2017, 1, 31), D(2017, 2, 28), D(2017, 3, 31)]
    rows = [(f"H{i % 9}", rng.choice(edges) + dt.timedelta(days=rng.choice([0, 0, 1, 30])),
             rng.choice([None, rng.randrange(-8, 400) / 4])) for i in range(130)]
    rows += [(None, D(2016, 3, 1), 1.0), ("H1", None, 1.0)]
    ledger = spark.createDataFrame(rows, "holder_id string, trade_date date, amount_usd double")
    got = {(r["holder_id"], r["as_of"]): (r["trigger_avg"], r["trigger_peak"], r["lookback_avg"], r["lookback_peak"])
           for r in window_comparison(ledger, ["holder_id"], end, days, 0.0).collect()}
    expected = {}
    for holder in {h for h, _, _ in rows if h}:
        trades = [(d, a) for h, d, a in rows if h == holder and d]
        for back in range(days):
            as_of = D.fromisoformat(end) - dt.timedelta(days=back)
            values = _window_values(trades, as_of)
            if values:
                expected[holder, as_of] = values
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=2e-6), key


def test_as_of_dates_with_equal_windows_are_sorted_as_one_row(spark):
    # Of the second pair's trades, the later one has another in its trigger windows.
    trades = [("F1", D(2016, 3, 1)), ("F1", D(2016, 9, 1)), ("F2", D(2016, 3, 1)), ("F2", D(2016, 3, 11))]
    days = spark.createDataFrame([(f, d, 1, Decimal(1), 1.0) for f, d in trades], "fund_id string, _day date, _n long, _total decimal(38,6), _peak double")
    end = F.lit(D(2016, 12, 31))
    dated = _with_as_of_dates(_with_running_values(days, ["fund_id"]), end)
    assert {(r["fund_id"], r["_day"]): r["count"] for r in dated.groupBy("fund_id", "_day").count().collect()} == {
        ("F1", D(2016, 3, 1)): 2, ("F1", D(2016, 9, 1)): 2, ("F2", D(2016, 3, 1)): 2, ("F2", D(2016, 3, 11)): 2}


def test_a_key_is_compared_up_to_a_month_after_its_latest_trade(spark):
    ledger = spark.createDataFrame([("old", D(2016, 11, 30), 8.0), ("last", D(2016, 12, 1), 4.0)], "holder_id string, trade_date date, amount_usd double")
    found = window_comparison(ledger, ["holder_id"], "2017-01-31", 32, 0.0)
    assert [(r["holder_id"], r["as_of"]) for r in found.collect()] == [("last", D(2016, 12, 31))]
    by_day = spark.createDataFrame([("old", D(2016, 11, 30), 1.0), ("old", D(2016, 3, 1), 1.0)], "holder_id string, _day date, _peak double")
    assert {r["_latest"] for r in _with_running_values(by_day, ["holder_id"]).collect()} == {D(2016, 11, 30)}


def test_distinct_points_need_few_rows(spark):
    ledger = spark.createDataFrame([("H1", D(2016, 3, 1), 8.0), ("H1", D(2016, 3, 11), 4.0), ("H1", D(2016, 4, 20), 6.0)],
                                   "holder_id string, trade_date date, amount_usd double")
    every, few = (window_comparison(ledger, ["holder_id"], "2016-12-31", 366, 0.0, every_date=every).drop("as_of").collect() for every in (True, False))
    assert set(few) == set(every) and len(few) < 10 < len(every)
