"""Hand-worked cases of headed files, tuning figures, amendments and the replay of daily runs (all rows made up)."""

import datetime as dt

import pytest

from txmon import config, schemas
from txmon.plans import segmentation, tuning
from txmon.plans.detection import DETECTION_KEYS
from txmon.plans.ingest import apply_amendments
from txmon.plans.ledger import LEDGER_COLUMNS, usd_ledger
from txmon.sources.files import read_headed, write_headed

D = dt.date
PAIR = ("Individual", "Low Value Low Volume")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_headed_files_keep_any_text(spark, tmp_path):
    texts = ["", None, " padded ", "two\nlines", "a\r\nb", 'say "x", y', "\\", "\\n", "\\\n", "\\N", "\\\\r", 'end\\"', "\n"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, a string, b string")
    write_headed(df, str(tmp_path / "f"))
    assert rows(read_headed(spark, str(tmp_path / "f"), df.schema)) == rows(df)


def test_rating_column_profile(spark):
    holders = spark.createDataFrame([("a",), ("b",), ("c",)], "holder_id string")
    info = spark.createDataFrame([("a", "Watch List", "x"), ("a", "White List", "x"), ("b", None, "watch list"), ("z", "q", "q")],
                                 "holder_id string, info_29 string, info_01 string")
    assert rows(tuning.rating_column_profile(holders, info, ["info_29", "info_01"])) == [
        ("info_01", "Standard List", 1, True), ("info_01", "watch list", 1, False), ("info_01", "x", 1, False),
        ("info_29", "Standard List", 2, True), ("info_29", "Watch List", 1, True), ("info_29", "White List", 1, True)]


def test_named_range_aggregates(spark):
    ledger = spark.createDataFrame(
        [(*PAIR, r, "h", "f", day, a) for r, day, a in [
            ("Watch List", D(2016, 1, 1), 1.0), ("White List", D(2016, 1, 31), 4.0), (None, D(2016, 1, 9), None),
            ("Watch List", D(2016, 2, 1), 99.0)]] + [(*PAIR, "Watch List", "g", "f", D(2016, 1, 2), None)],
        "qualitative_segment string, quantitative_segment string, risk_rating string, holder_id string, fund_id string, "
        "trade_date date, amount_usd double")
    named = [("m", "mean"), ("hi", "max"), ("lo", "min"), ("s", "sum"), ("n", "count")]
    got = tuning.named_range_aggregates(ledger, "2016-01-01", "2016-01-31", "thresholds", named)
    assert rows(got) == [(*PAIR, "g", "f", None, None, None, 0.0, 0), (*PAIR, "h", "f", 2.5, 4.0, 1.0, 5.0, 2)]
    by_rating = tuning.named_range_aggregates(ledger, "2016-01-01", "2016-01-31", "detection", [("n", "count")])
    assert [r[-1] for r in rows(by_rating)] == [0, 1, 1]
    assert tuning.named_range_aggregates(ledger, "2016-01-01", "2016-01-31", "other").count() == 0


def test_year_over_year(spark):
    found = spark.createDataFrame([("avg", *PAIR, 0.5, 2015, 2.0), ("avg", *PAIR, 0.5, 2016, 3.0), ("peak", *PAIR, 0.5, 2016, 1.0)],
                                  "metric string, qualitative_segment string, quantitative_segment string, percentile double, "
                                  "year int, threshold double")
    assert rows(tuning.year_over_year(found, [2016, 2017])) == [
        ("avg", *PAIR, 0.5, 2016, 2.0, 3.0, 1.5), ("avg", *PAIR, 0.5, 2017, 3.0, None, None),
        ("peak", *PAIR, 0.5, 2016, None, 1.0, None), ("peak", *PAIR, 0.5, 2017, 1.0, None, None)]


def test_percentile_alert_volumes(spark):
    comparison = spark.createDataFrame(
        [(*PAIR, "Watch List", "h", "f", 1.5, 9.0), (*PAIR, "Watch List", "h", "f", 2.5, None), (*PAIR, "Watch List", "h", "g", 3.5, 1.0),
         (*PAIR, "watch list", "i", "g", 9.0, 9.0)], ", ".join(f"{k} string" for k in DETECTION_KEYS) + ", increase_avg double, increase_peak double")
    matrix = spark.createDataFrame([(*PAIR, 1.0, 2.5, 4.0, 1.0, 2.0, None)],
                                   "qualitative_segment string, quantitative_segment string, avg_p50 double, avg_p75 double, "
                                   "avg_p95 double, peak_p50 double, peak_p75 double, peak_p95 double")
    got = tuning.percentile_alert_volumes(comparison, matrix)
    assert got.count() == 18 and got.where("in_force").count() == 6
    watch = got.where("risk_rating = 'Watch List'").select("metric", "percentile", "cases", "holders", "in_force")
    assert rows(watch) == [("avg", 0.5, 2, 1, True), ("avg", 0.75, 1, 1, False), ("avg", 0.95, 0, 0, False),
                           ("peak", 0.5, 1, 1, True), ("peak", 0.75, 1, 1, False), ("peak", 0.95, 0, 0, False)]


def test_holder_sketch_counts_small_groups_exactly(spark):
    ids = spark.range(99).selectExpr("cast(id as string) as holder_id")
    ids = ids.union(ids).union(spark.createDataFrame([("",)], "holder_id string"))
    assert ids.agg(segmentation.approx_holders()).first()[0] == 100


def test_amendments_take_the_latest_usable_version(spark):
    names = ["txn_no", "settlement_amount"]
    txns = spark.createDataFrame([tuple(dict(zip(names, v)).get(f.name) for f in schemas.FUND_TXNS)
                                  for v in [("a", 1.0), ("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)]], schemas.FUND_TXNS)
    at = [dt.datetime(2017, 1, day) for day in (1, 2)]
    amendments = spark.createDataFrame(
        [(1, "a", 10.0, None, None, at[1], None), (2, "a", 20.0, None, None, at[1], None), (3, "a", 30.0, None, None, at[0], None),
         (4, "b", 0.0, None, 5.0, at[0], None), (5, "c", 0.0, None, None, at[0], None), (6, "z", 9.0, None, None, at[0], None)],
        schemas.TXN_AMENDMENTS)
    got = apply_amendments(txns, amendments).select("txn_no", "settlement_amount", "amended")
    assert rows(got) == [("a", 20.0, True), ("b", 0.0, True), ("c", 3.0, False), ("d", 4.0, False)]
