"""Stores and streams keep every record: late deliveries, days out of order, months and feeds without rows."""

import datetime as dt

import pytest

from txmon import schemas
from txmon.plans.segmentation import holder_segmentation
from txmon.sources.store import read_if_written
from txmon.sources.tables import Registry


def test_equal_rates_reach_their_mean(spark):
    rows = [("Individual", f"h{i}", 0.1, 1, 1, 0.1, 2 / 3) for i in range(3)]
    activity = spark.createDataFrame(rows, "qualitative_segment string, holder_id string, total_amount double, trade_count long, "
                                           "trade_days long, avg_daily_amount double, avg_daily_count double")
    labels = [v for r in holder_segmentation(activity).collect() for v in r.asDict().values()]
    assert labels.count("High Value High Volume") == 3


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none"), schemas.LEDGER).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made-up bytes that are no Parquet file")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken"), schemas.LEDGER).count()


def yearly_feed(spark, sf0001, folder):
    """Two files: transactions allotted before the detection period, then some within it."""
    txns = Registry(spark, sf0001).fund_txns
    for years in ("< 2016", "= 2016"):
        txns.where(f"year(date_alloted) {years}").coalesce(1).write.mode("append").parquet(folder)
    return folder
