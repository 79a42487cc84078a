"""Hand-worked cases of the row rules, calendar, quantiles and daily series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txmon.functions.dates import add_months, lookback_start
from txmon.functions.rules import amount_usd, effective_units, holder_class, increase_ratio
from txmon.operators.quantiles import approx_lower_quantiles, lower_quantiles
from txmon.operators.series import daily_series, series_gaps
from txmon.operators.versioned import latest_rows

D = dt.date


def test_increase_ratio_truth_table(spark):
    cases = [(200.0, 100.0, 2.0), (100.0, 100.0, 0.0), (50.0, 100.0, 0.0), (100.0, None, "D"), (100.0, 0.0, "D"),
             (None, 100.0, 0.0), (0.0, None, 0.0), (-5.0, None, 0.0), (-5.0, 0.0, 0.0), (100.0, -50.0, -2.0),
             (-5.0, -10.0, 0.5)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n double, d double")
    for default in (0.0, 1_000_000.0):
        got = [r[0] for r in df.select(increase_ratio("n", "d", default)).collect()]
        want = [default if w == "D" else w for _, _, w in cases]
        assert got == want


@pytest.mark.parametrize("as_of,trigger_start,look_start,look_end", [
    (D(2016, 2, 29), D(2016, 1, 30), D(2015, 1, 30), D(2016, 1, 29)),
    (D(2016, 3, 31), D(2016, 3, 1), D(2015, 3, 1), D(2016, 2, 29)),
    (D(2016, 12, 31), D(2016, 12, 1), D(2015, 12, 1), D(2016, 11, 30)),
    (D(2017, 1, 31), D(2017, 1, 1), D(2016, 1, 1), D(2016, 12, 31)),
    (D(2017, 3, 31), D(2017, 3, 1), D(2016, 2, 29), D(2017, 2, 28)),
])
def test_calendar(as_of, trigger_start, look_start, look_end):
    m = add_months(as_of, -1)
    assert m + dt.timedelta(days=1) == trigger_start
    assert m == look_end
    assert lookback_start(as_of) == look_start


def test_holder_class_and_units(spark):
    df = spark.createDataFrame([("Individual",), (None,), ("individual",), ("Individual ",), ("Trust",)], "s string")
    assert [r[0] for r in df.select(holder_class("s")).collect()] == [
        "Individual", "Individual", "Corporate", "Corporate", "Corporate"]
    u = spark.createDataFrame([(5.0, 4.0), (0.0, 4.0), (None, 4.0), (0.0, 0.0), (float("nan"), None)],
                              "c double, a double")
    assert [r[0] for r in u.select(effective_units("c", "a")).collect()] == [5.0, 4.0, 4.0, 0.0, 0.0]


def test_valuation(spark):
    df = spark.createDataFrame(
        [("02", 100.0, 1.1, 0.0, None, None), ("05", None, None, 4.0, 10.0, 0.5), ("05", None, None, 0.0, 10.0, 0.5),
         ("05", None, None, 4.0, None, 0.5)],
        "t string, s double, tr double, u double, nav double, fr double")
    got = [r[0] for r in df.select(amount_usd("t", "s", "tr", "u", "nav", "fr")).collect()]
    assert got == [110.0, 20.0, 0.0, None]


def test_lower_quantiles(spark):
    rows = [("a", float(v)) for v in range(1, 11)] + [("b", 1.0), ("b", 2.0)] + [("c", 7.0)] * 5
    df = spark.createDataFrame(rows, "g string, v double")
    for fn in (lower_quantiles, approx_lower_quantiles):
        got = {(r["g"], r["percentile"]): r["threshold"] for r in fn(df, ["g"], "v").collect()}
        assert got == {("a", 0.5): 5.0, ("a", 0.75): 7.0, ("a", 0.95): 9.0, ("b", 0.5): 1.0, ("b", 0.75): 1.0,
                       ("b", 0.95): 1.0, ("c", 0.5): 7.0, ("c", 0.75): 7.0, ("c", 0.95): 7.0}


def test_lower_quantiles_large_group_exact(spark):
    n = 50_000
    df = spark.range(n).select(F.lit("g").alias("g"), ((F.col("id") * 7919) % n).cast("double").alias("v"))
    got = {r["percentile"]: r["threshold"] for r in lower_quantiles(df, ["g"], "v", accuracy=100).collect()}
    assert got == {q: float(int((n - 1) * q)) for q in (0.5, 0.75, 0.95)}


def test_quantiles_are_exact_where_all_values_are_ranked(spark):
    """A bracket as wide as the group leaves every value to be ranked, in several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(9000).select((F.col("id") % 2).alias("g"), F.floor((F.col("id") * 7919 % 9000) / 6).cast("double").alias("v"))
        got = {(r.g, r.percentile): r.threshold for r in lower_quantiles(df, ["g"], "v", accuracy=1).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    own = {g: sorted(float(i * 7919 % 9000 // 6) for i in range(g, 9000, 2)) for g in (0, 1)}
    assert got == {(g, q): own[g][int((len(own[g]) - 1) * q)] for g in own for q in (0.5, 0.75, 0.95)}


def test_daily_series_fill(spark):
    quotes = spark.createDataFrame([("X", D(2017, 1, 2), 1.0), ("X", D(2017, 1, 2), 1.2), ("X", D(2017, 1, 5), 1.3)],
                                   "k string, day date, v double")
    got = sorted((r["day"], round(r["v"], 9)) for r in daily_series(quotes, "k", "day", "v").collect())
    assert got == [(D(2017, 1, 2), 1.1), (D(2017, 1, 3), 1.1), (D(2017, 1, 4), 1.1), (D(2017, 1, 5), 1.3)]
    assert daily_series(quotes, "k", "day", "v", "2017-01-08").count() == 7
    gaps = series_gaps(quotes, "k", "day").first()
    assert (gaps["quote_days"], gaps["filled_days"], gaps["longest_gap"]) == (2, 2, 2)


def test_latest_rows_keeps_ties(spark):
    df = spark.createDataFrame(
        [("F", "02", D(2016, 1, 1), "Daily"), ("F", "02", D(2017, 1, 1), "Weekly"), ("F", "02", D(2017, 1, 1), "Daily"),
         ("F", "02", None, "Monthly"), (None, "02", D(2018, 1, 1), "Daily")],
        "fund_id string, txn_type string, d date, f string")
    assert sorted(r["f"] for r in latest_rows(df, ["fund_id", "txn_type"], "d").collect()) == ["Daily", "Weekly"]


def test_sketched_quantiles_of_small_groups_are_exact(spark):
    rows = [(n, float(v * 7 % n)) for n in range(1, 60) for v in range(n)]
    points = spark.createDataFrame(rows, "size int, v double")
    exact = {tuple(r) for r in lower_quantiles(points, ["size"], "v").collect()}
    assert {tuple(r) for r in approx_lower_quantiles(points, ["size"], "v").collect()} == exact
    assert len(exact) == 59 * 3
