"""Frequent holders are spread over tasks, and results don't depend on it (holders and funds made up)."""

import pytest
from pyspark.sql import functions as F

from txmon.operators.spread import spread_left_join
from txmon.plans.ledger import fund_terms, usd_ledger
from txmon.plans.segmentation import attach_segments, segments_for
from txmon.sources.tables import Registry


@pytest.fixture
def shuffled_joins(spark):
    """Joins by shuffle with all their partitions, as for large tables."""
    own = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _trades(spark):
    """One holder in 200 funds."""
    return spark.range(200).select(F.lit("H1").alias("holder_id"), F.concat(F.lit("F"), "id").alias("fund_id"), F.lit("02").alias("txn_type"))


def _tasks(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_a_frequent_holder_is_spread_when_segments_are_attached(spark, shuffled_joins):
    segments = spark.createDataFrame([("H1", "High Value High Volume")], "holder_id string, quantitative_segment string")
    segmented = attach_segments(_trades(spark), segments)
    assert segmented.where("quantitative_segment = 'High Value High Volume'").count() == 200
    assert _tasks(segmented) > 1
    grouped = segmented.groupBy("quantitative_segment", "holder_id", "fund_id").count()
    assert _tasks(grouped) > 1


def test_spread_join_keeps_rows_as_a_left_join_does(spark):
    rows = spark.createDataFrame([("A", "x", 1), ("A", None, 2), ("B", "x", 3), (None, "y", 4)], "k string, by string, n int")
    lookup = spark.createDataFrame([("A", "one"), ("A", "two"), (None, "none"), ("C", "three")], "k string, v string")
    got = spread_left_join(rows, lookup, "k", "by")
    expected = rows.join(lookup, "k", "left")
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_segments_value_their_ledger_once(spark, sf0001):
    # Both passes over the activity read what was stored, so no table is left to read.
    assert not segments_for(Registry(spark, sf0001)).inputFiles()


def test_joined_rows_stay_in_as_many_tasks_as_set(spark):
    rows = spark.range(1000).selectExpr("cast(id % 50 as string) as holder_id", "cast(id % 7 as string) as fund_id")
    lookup = spark.range(50).selectExpr("cast(id as string) as holder_id", "id as segment")
    joined = spread_left_join(rows, lookup, "holder_id", "fund_id")
    assert joined.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert joined.where("segment = cast(holder_id as long)").count() == 1000


def test_one_join_finds_currency_and_rules(spark):
    currencies = spark.createDataFrame([("F1", "EUR"), ("F1", "GBP"), ("F2", "USD")], "fund_id string, base_currency string")
    rules = spark.createDataFrame([("F1", "02", "daily"), ("F1", "02", "weekly"), ("F3", "05", "monthly")],
                                  "fund_id string, txn_type string, price_frequency string")
    trades = spark.createDataFrame([(f, t) for f in ("F1", "F2", "F3", "F4", None) for t in ("02", "03", "05")], "fund_id string, txn_type string")
    expected = trades.join(currencies, "fund_id", "left").join(rules, ["fund_id", "txn_type"], "left")
    got = trades.join(fund_terms(currencies, rules), ["fund_id", "txn_type"], "left").select(*expected.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_a_ledger_built_with_segments_equals_one_joined_to_them(spark, sf0001):
    reg = Registry(spark, sf0001)
    ids = [r["holder_id"] for r in usd_ledger(reg).select("holder_id").distinct().orderBy("holder_id").limit(20).collect()]
    # One holder has two segments, and most have none.
    segments = spark.createDataFrame([(h, "High Value") for h in ids] + [(ids[-1], "Low Value"), ("nobody", "Low Value")],
                                     "holder_id string, quantitative_segment string")
    got = usd_ledger(reg, segments=segments)
    expected = attach_segments(usd_ledger(reg), segments).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
