"""Monthly runs, cases and the shareable release against separate runs and plain loops (sf0.001, or invented rows)."""

import datetime as dt
import hashlib
import hmac

import pytest

from txmon import config
from txmon.plans import investigation, release
from txmon.plans.ledger import eligible_transactions, usd_ledger
from txmon.sources.tables import Registry

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cases_are_unbroken_stretches(spark):
    days = {"a": [(1, "avg", 2.0), (2, "avg", 3.0), (2, "peak", 9.0), (4, "peak", 5.0)], "b": [(2, "peak", 1e6)]}
    raised = spark.createDataFrame([(h, "f", m, D(2017, 1, d), v) for h, own in days.items() for d, m, v in own],
                                   "holder_id string, fund_id string, metric string, as_of date, increase double")
    assert rows(investigation.alert_cases(raised)) == [
        ("a", "f", 1, D(2017, 1, 1), D(2017, 1, 2), 2, "both", 9.0), ("a", "f", 2, D(2017, 1, 4), D(2017, 1, 4), 1, "peak", 5.0),
        ("b", "f", 1, D(2017, 1, 2), D(2017, 1, 2), 1, "peak", 1e6)]


@pytest.mark.parametrize("secret", [b"made up for this test", b"made up, and longer than a block of the hash " * 3])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    df = spark.createDataFrame([("H1",), ("h1",), ("H1 ",), (None,)], "holder_id string")
    assert [r[0] for r in df.select(release.pseudonym("holder_id", secret)).collect()] == [
        hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() if v else None for v in ("H1", "h1", "H1 ", None)]


def test_a_release_admits_the_same_transactions(spark, sf0001, tmp_path):
    secret, reg = b"made up for this test", Registry(spark, sf0001)
    release.shareable_release_job(spark, sf0001, str(tmp_path), secret)
    shared = Registry(spark, str(tmp_path))
    expected = eligible_transactions(reg.fund_txns).select(release.pseudonym("txn_no", secret), release.pseudonym("holder_id", secret))
    assert rows(eligible_transactions(shared.fund_txns).select("txn_no", "holder_id")) == rows(expected)
    assert shared.unit_holders.where("holder_name is not null or residence_country is not null or opened_on is not null").count() == 0
    assert shared.fund_txns.count() == reg.fund_txns.count()
    assert shared.fund_txns.join(shared.unit_holders, "holder_id").count() == reg.fund_txns.join(reg.unit_holders, "holder_id").count()
    text = spark.createDataFrame([("a spx Migration",), ("none",), (None,)], "remarks string")
    assert [r[0] for r in text.select(release.known_words("remarks")).collect()] == ["MIGRAT SP", "", None]
