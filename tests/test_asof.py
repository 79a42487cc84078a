"""As-of lookups and quantiles without one member, against plain loops (all rows made up), and lookups against daily series."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from txmon import config
from txmon.operators.asof import as_of, quote_as_of
from txmon.operators.quantiles import quantiles_without
from txmon.operators.series import daily_series
from txmon.plans import ledger
from txmon.sources.tables import Registry


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_as_of_equals_a_loop(spark):
    draw = random.Random(11)
    asked = [(i, draw.choice(["hot", "hot", "hot", "b", "c", None]), draw.choice([None, *range(20)])) for i in range(600)]
    facts = [(k, at, v) for k in ("hot", "b", None) for at in (3, 9, 9, 14, None) for v in [draw.randint(0, 99)]]
    got = as_of(spark.createDataFrame(asked, "i int, k string, at int"), spark.createDataFrame(facts, "k string, at int, v int"),
                ["k"], "at")
    assert got.columns == ["i", "k", "at", "v"]

    def in_force(k, at):
        earlier = [(a, v) for key, a, v in facts if None not in (k, at, key, a) and key == k and a <= at]
        return max(earlier)[1] if earlier else None

    assert rows(got) == sorted(((i, k, at, in_force(k, at)) for i, k, at in asked), key=repr)


def test_as_of_spreads_rows_of_one_moment(spark):
    asked = spark.range(20_000).select("id", F.lit("k").alias("k"), F.lit(5).alias("at"))
    facts = spark.createDataFrame([("k", 1, 1.0), ("k", 5, 7.0), ("k", 6, 9.0)], "k string, at int, v double")
    got = as_of(asked, facts, ["k"], "at")
    assert got.groupBy("v").count().collect() == [(7.0, 20_000)]
    assert as_of(asked, facts.where("v < 0"), ["k"], "at").where("v is null").count() == 20_000
    assert as_of(asked.where("id < 0"), facts, ["k"], "at").count() == 0


@pytest.mark.parametrize("fill_to", [None, "2016-01-07"])
def test_quotes_equal_the_daily_series(spark, fill_to):
    day = lambda n: dt.date(2016, 1, n)
    quotes = spark.createDataFrame([("a", day(2), 1.0), ("a", day(2), 2.0), ("a", day(5), 4.0), ("b", day(9), 8.0)],
                                   "k string, day date, v double")
    asked = spark.createDataFrame([(k, day(n)) for k in ("a", "b", "x", None) for n in range(1, 13)], "k string, day date")
    expected = asked.join(daily_series(quotes, "k", "day", "v", fill_to), ["k", "day"], "left")
    assert rows(quote_as_of(asked, quotes, "k", "day", "v", fill_to)) == rows(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookups_equal_joins_to_the_daily_series(spark, folder):
    from conftest import data_root

    path = f"{data_root()}/{folder}"
    reg, period = Registry(spark, path), config.SEGMENTATION_PERIOD
    transfers = ledger.eligible_transactions(reg.fund_txns, config.CLSTR, period.start, period.end).where("txn_type = '05'")
    nav = ledger.daily_nav_series(reg.nav_prices, period.end).withColumnRenamed("day", "trade_date")
    assert rows(ledger.nav_lookup_job(spark, path)) == rows(
        transfers.join(nav, ["fund_id", "trade_date"], "left").select("txn_no", "fund_id", "trade_date", "nav"))
    fund_rate = ledger.daily_fx_series(reg.fx_rates, period.end).toDF("base_currency", "trade_date", "rate")
    assert rows(ledger.fund_fx_lookup_job(spark, path)) == rows(
        transfers.join(ledger.current_fund_currency(reg.fund_profiles), "fund_id", "left")
        .join(fund_rate, ["base_currency", "trade_date"], "left")
        .select("txn_no", "fund_id", "base_currency", "trade_date", "rate"))
    own_rate = ledger.daily_fx_series(reg.fx_rates).toDF("txn_currency", "trade_date", "rate")
    assert rows(ledger.txn_fx_lookup_job(spark, path)) == rows(
        ledger.eligible_transactions(reg.fund_txns).join(own_rate, ["txn_currency", "trade_date"], "left")
        .select("txn_no", "txn_currency", "trade_date", "rate"))


def test_quantiles_without_each_member(spark):
    draw = random.Random(5)
    points = [(g, draw.choice([h, "large", "large"]), float(draw.randint(1, 12)))
              for g in "ab" for h in "uvwxyz" for _ in range(draw.randint(1, 9))] + [("c", "only", 3.0)]

    def lower(values, q):
        return sorted(values)[math.floor((len(values) - 1) * q)] if values else None

    expected = []
    for g, h in {p[:2] for p in points}:
        group = [p for p in points if p[0] == g]
        own = [p for p in group if p[1] == h]
        for q in config.PERCENTILES:
            expected.append((g, h, q, len(own), lower([p[2] for p in group], q), lower([p[2] for p in group if p[1] != h], q)))
    assert rows(quantiles_without(spark.createDataFrame(points, "g string, h string, v double"), ["g"], "h", "v")) == sorted(
        expected, key=repr)
