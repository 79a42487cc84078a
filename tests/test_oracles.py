"""Each query against its reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from txmon.plans import calibration, detection, ledger, reports, segmentation, tuning
from txmon.plans.oracles import oracle_queries

TABLES = ["fund_txns", "txn_amendments", "unit_holders", "holder_extra_info", "fund_profiles",
          "fund_dealing_rules", "fund_txn_limits", "nav_prices", "fx_rates"]

JOBS = {
    "eligible_transactions": ledger.eligible_transactions_job,
    "holder_profiles": ledger.holder_profiles_job,
    "current_fund_currency": ledger.current_fund_currency_job,
    "latest_dealing_rule": ledger.latest_dealing_rule_job,
    "latest_txn_limits": ledger.latest_txn_limits_job,
    "fund_rules": ledger.fund_rules_job,
    "fx_usd_quotes": ledger.fx_usd_quotes_job,
    "nav_positive_quotes": ledger.nav_positive_quotes_job,
    "daily_nav_series": ledger.daily_nav_series_job,
    "daily_fx_series": ledger.daily_fx_series_job,
    "usd_ledger_build": ledger.usd_ledger_build_job,
    "ledger_snapshot_cib": calibration.ledger_snapshot_cib_job,
    "ledger_snapshot_clstr": segmentation.ledger_snapshot_clstr_job,
    "holder_activity": segmentation.holder_activity_job,
    "peer_means": segmentation.peer_means_job,
    "holder_segmentation": segmentation.holder_segmentation_job,
    "segment_counts": segmentation.segment_counts_job,
    "behaviour_comparison": calibration.behaviour_comparison_job,
    "behaviour_comparison_detection": detection.behaviour_comparison_detection_job,
    "calibration_points_avg": calibration.calibration_points_avg_job,
    "calibration_points_peak": calibration.calibration_points_peak_job,
    "thresholds_avg": calibration.thresholds_avg_job,
    "thresholds_peak": calibration.thresholds_peak_job,
    "threshold_matrix": calibration.threshold_matrix_job,
    "threshold_influence": tuning.threshold_influence_job,
    "alerts_avg": detection.alerts_avg_job,
    "alerts_peak": detection.alerts_peak_job,
    "combined_alerts": detection.combined_alerts_job,
    "eligibility_audit": reports.eligibility_audit_job,
    "exclusion_summary": reports.exclusion_summary_job,
    "feed_quality_report": reports.feed_quality_report_job,
    "nav_lookup": ledger.nav_lookup_job,
    "txn_fx_lookup": ledger.txn_fx_lookup_job,
    "fund_fx_lookup": ledger.fund_fx_lookup_job,
    "dimension_enrich": ledger.dimension_enrich_job,
    "segmented_ledger": calibration.segmented_ledger_job,
    "segment_migration": segmentation.segment_migration_job,
    "range_aggregate": reports.range_aggregate_job,
    "threshold_support": calibration.threshold_support_job,
    "risk_tier_thresholds": calibration.risk_tier_thresholds_job,
    "unmonitored_holders": reports.unmonitored_holders_job,
    "ledger_fanout_report": reports.ledger_fanout_report_job,
    "unpriced_transactions": reports.unpriced_transactions_job,
    "late_arrival_impact": reports.late_arrival_impact_job,
    "new_activity_alerts": detection.new_activity_alerts_job,
    "alert_summary": detection.alert_summary_job,
    "alert_first_last_dates": detection.alert_first_last_dates_job,
}


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 3) if isinstance(v, float) else v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def assert_same_rows(name, expected, actual):
    """Row bags equal, floats within rounding distance of the sixth decimal."""
    assert len(expected) == len(actual), f"{name}: {len(expected)} expected rows, {len(actual)} actual"
    exp, act = sorted(expected, key=_sort_key), sorted(actual, key=_sort_key)
    bad = [(e, a) for e, a in zip(exp, act) if not all(_same(x, y) for x, y in zip(e, a))]
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {bad[:2]}"


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    cols, expected = duck(sf001, oracle_queries()[name])
    got = JOBS[name](spark, sf001)
    assert sorted(got.columns) == sorted(cols)
    actual = [tuple(r[c] for c in cols) for r in got.collect()]
    assert_same_rows(name, expected, actual)


ODD_ROW_QUERIES = ["eligible_transactions", "holder_profiles", "fund_rules", "daily_fx_series", "usd_ledger_build",
                   "holder_segmentation", "eligibility_audit", "feed_quality_report", "nav_lookup", "txn_fx_lookup", "fund_fx_lookup",
                   "dimension_enrich", "unmonitored_holders", "ledger_fanout_report", "late_arrival_impact"]


@pytest.mark.parametrize("name", ODD_ROW_QUERIES)
def test_odd_rows_match_reference_sql(spark, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    from conftest import data_root

    folder = f"{data_root()}/odd"
    cols, expected = duck(folder, oracle_queries()[name])
    got = JOBS[name](spark, folder)
    assert_same_rows(name, expected, [tuple(r[c] for c in cols) for r in got.collect()])
