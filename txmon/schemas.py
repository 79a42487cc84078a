"""Declared schemas of the registry tables and of the tables passed between stages."""

from pyspark.sql import types as T

S, D, DT, TS, I, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType(), T.IntegerType(), T.LongType()
B = T.BooleanType()


def struct_of(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FUND_TXNS = struct_of(
    ("txn_no", S), ("holder_id", S), ("fund_id", S), ("date_alloted", TS), ("txn_type", S), ("txn_subtype", S),
    ("settlement_amount", D), ("txn_currency", S), ("units_confirmed", D), ("units_alloted", D), ("remarks", S),
    ("alloted_flag", S), ("ref_type", S), ("load_ts", TS),
)
TXN_AMENDMENTS = struct_of(
    ("amendment_id", L), ("txn_no", S), ("settlement_amount", D), ("units_confirmed", D), ("units_alloted", D),
    ("amended_at", TS), ("reason", S),
)
UNIT_HOLDERS = struct_of(
    ("holder_id", S), ("holder_name", S), ("qualitative_segment", S), ("residence_country", S), ("opened_on", DT),
)
HOLDER_EXTRA_INFO = struct_of(("holder_id", S), ("info_29", S), ("info_01", S), ("info_12", S), ("updated_at", TS))
FUND_PROFILES = struct_of(
    ("fund_id", S), ("fund_name", S), ("base_currency", S), ("latest_rule", I), ("rule_version", I),
    ("updated_at", TS),
)
FUND_DEALING_RULES = struct_of(("fund_id", S), ("txn_type", S), ("rule_effective_date", DT), ("price_frequency", S))
FUND_TXN_LIMITS = struct_of(
    ("fund_id", S), ("txn_type", S), ("rule_effective_date", DT), ("min_txn_amount", D), ("min_txn_units", D),
)
NAV_PRICES = struct_of(("fund_id", S), ("effective_date", DT), ("declared_nav", D), ("price_source", S))
FX_RATES = struct_of(
    ("ref_currency", S), ("pair_currency", S), ("effective_date", DT), ("buy_rate", D), ("sell_rate", D),
    ("rate_source", S),
)

TABLES = {
    "fund_txns": FUND_TXNS,
    "txn_amendments": TXN_AMENDMENTS,
    "unit_holders": UNIT_HOLDERS,
    "holder_extra_info": HOLDER_EXTRA_INFO,
    "fund_profiles": FUND_PROFILES,
    "fund_dealing_rules": FUND_DEALING_RULES,
    "fund_txn_limits": FUND_TXN_LIMITS,
    "nav_prices": NAV_PRICES,
    "fx_rates": FX_RATES,
}

LEDGER = struct_of(
    ("txn_no", S), ("holder_id", S), ("fund_id", S), ("trade_date", DT), ("txn_type", S),
    ("qualitative_segment", S), ("risk_rating", S), ("price_frequency", S), ("min_amount", D), ("min_units", D),
    ("amount_usd", D),
)
#: A ledger built with its holders' segments.
SEGMENTED_LEDGER = T.StructType([*LEDGER.fields, T.StructField("quantitative_segment", S, True)])
SEGMENTS = struct_of(("holder_id", S), ("quantitative_segment", S))
THRESHOLDS = struct_of(("qualitative_segment", S), ("quantitative_segment", S), ("percentile", D), ("threshold", D))
ACTIVITY = struct_of(
    ("qualitative_segment", S), ("holder_id", S), ("total_amount", D), ("trade_count", L), ("trade_days", L),
    ("avg_daily_amount", D), ("avg_daily_count", D),
)
ALERT_COLUMNS = [
    "qualitative_segment", "quantitative_segment", "risk_rating", "holder_id", "fund_id", "trigger_value",
    "lookback_value", "increase", "avg_p50", "avg_p75", "avg_p95", "peak_p50", "peak_p75", "peak_p95",
]
ALERTS = struct_of(*[(c, D if c not in ALERT_COLUMNS[:5] else S) for c in ALERT_COLUMNS])
