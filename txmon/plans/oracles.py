"""Reference SQL (DuckDB dialect) stating what a query returns, over the registry tables as views.

The SQL takes a different route from the Spark plans where it can: latest rules by a correlated maximum,
daily series by a generated calendar and a fill window, and growth windows by a direct range join of ledger
rows against the as-of calendar. Amounts are rounded half-up from their decimal value, as Spark rounds.
"""

from __future__ import annotations


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _round6(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), 6) AS DOUBLE)"


def _eligible(scenario: str, start: str, end: str) -> str:
    transfer = "" if scenario == "CIB" else " OR (txn_type = '05' AND (txn_subtype IS NULL OR txn_subtype <> '9'))"
    return f"""
SELECT DISTINCT txn_no, holder_id, fund_id, CAST(date_alloted AS DATE) AS trade_date, txn_type,
  {_nan_null('settlement_amount')} AS settlement_amount, txn_currency,
  {_nan_null('units_confirmed')} AS units_confirmed, {_nan_null('units_alloted')} AS units_alloted
FROM fund_txns
WHERE CAST(date_alloted AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  AND ((txn_type = '02' AND (txn_subtype IS NULL OR txn_subtype NOT IN ('1','2','3')))
    OR (txn_type = '03' AND (txn_subtype IS NULL OR txn_subtype NOT IN ('4','5','6'))){transfer})
  AND (remarks IS NULL OR NOT (upper(remarks) LIKE '%DIVIDEND%' OR upper(remarks) LIKE '%MIGRAT%'
       OR upper(remarks) LIKE '%SIDEPOCKET%' OR upper(remarks) LIKE '%SP%'))
  AND alloted_flag = 'Y'
  AND (ref_type IS NULL OR ref_type NOT IN ('RE','41'))"""


_PROFILES = """
SELECT h.holder_id,
  CASE WHEN h.qualitative_segment IS NULL OR h.qualitative_segment = 'Individual' THEN 'Individual'
       ELSE 'Corporate' END AS qualitative_segment,
  COALESCE(i.info_29, 'Standard List') AS risk_rating
FROM unit_holders h LEFT JOIN holder_extra_info i ON h.holder_id = i.holder_id"""

_CURRENCY = "SELECT fund_id, base_currency FROM fund_profiles WHERE latest_rule = 1"


def _latest(table: str, cols: str) -> str:
    return f"""
SELECT fund_id, txn_type, {cols} FROM {table} r
WHERE fund_id IS NOT NULL AND txn_type IS NOT NULL AND rule_effective_date IS NOT NULL
  AND rule_effective_date = (SELECT max(rule_effective_date) FROM {table} r2
                             WHERE r2.fund_id = r.fund_id AND r2.txn_type = r.txn_type)"""


_DEALING = _latest("fund_dealing_rules", "price_frequency")
_LIMITS = _latest("fund_txn_limits", "min_txn_amount AS min_amount, min_txn_units AS min_units")
_RULES = f"""
SELECT COALESCE(d.fund_id, l.fund_id) AS fund_id, COALESCE(d.txn_type, l.txn_type) AS txn_type,
  d.price_frequency, l.min_amount, l.min_units
FROM ({_DEALING}) d FULL OUTER JOIN ({_LIMITS}) l ON d.fund_id = l.fund_id AND d.txn_type = l.txn_type"""


def _fx_quotes(end: str) -> str:
    return f"""
SELECT ref_currency AS currency, effective_date, buy_rate FROM fx_rates
WHERE upper(pair_currency) = 'USD' AND buy_rate > 0 AND NOT isnan(buy_rate) AND effective_date <= DATE '{end}'"""


def _nav_quotes(end: str) -> str:
    return f"""
SELECT fund_id, effective_date, declared_nav AS nav FROM nav_prices
WHERE declared_nav > 0 AND NOT isnan(declared_nav) AND effective_date <= DATE '{end}'"""


def _daily(quotes: str, key: str, value: str) -> str:
    return f"""
SELECT s.{key}, s.day, last_value(q.v IGNORE NULLS) OVER (PARTITION BY s.{key} ORDER BY s.day
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {value}
FROM (SELECT {key}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT {key}, min(effective_date) AS lo, max(effective_date) AS hi FROM ({quotes}) GROUP BY {key})) s
LEFT JOIN (SELECT {key}, effective_date AS day, avg(v) AS v FROM ({quotes}) GROUP BY {key}, effective_date) q
  ON s.{key} = q.{key} AND s.day = q.day"""


def _daily_nav(end: str) -> str:
    return _daily(f"SELECT fund_id, effective_date, nav AS v FROM ({_nav_quotes(end)})", "fund_id", "nav")


def _daily_fx(end: str) -> str:
    quotes = f"""SELECT currency, effective_date, buy_rate AS v FROM ({_fx_quotes(end)})
UNION ALL SELECT 'USD', CAST(DATE '{end}' - CAST(i AS INTEGER) AS DATE), 1.0 FROM range(731) t(i)"""
    return _daily(quotes, "currency", "rate")


def _ledger(scenario: str, start: str, end: str) -> str:
    units = ("CASE WHEN x.units_confirmed > 0 THEN x.units_confirmed WHEN x.units_alloted > 0 THEN x.units_alloted"
             " ELSE 0 END")
    amount = _round6(f"CASE WHEN x.txn_type = '05' THEN {units} * n.nav * ff.rate ELSE x.settlement_amount * ft.rate END")
    return f"""
SELECT x.txn_no, x.holder_id, x.fund_id, x.trade_date, x.txn_type, p.qualitative_segment, p.risk_rating,
  r.price_frequency, r.min_amount, r.min_units, {amount} AS amount_usd
FROM ({_eligible(scenario, start, end)}) x
LEFT JOIN ({_PROFILES}) p ON x.holder_id = p.holder_id
LEFT JOIN ({_CURRENCY}) c ON x.fund_id = c.fund_id
LEFT JOIN ({_RULES}) r ON x.fund_id = r.fund_id AND x.txn_type = r.txn_type
LEFT JOIN ({_daily_nav(end)}) n ON x.txn_type = '05' AND n.fund_id = x.fund_id AND n.day = x.trade_date
LEFT JOIN ({_daily_fx(end)}) ft ON ft.currency = x.txn_currency AND ft.day = x.trade_date
LEFT JOIN ({_daily_fx(end)}) ff ON ff.currency = c.base_currency AND ff.day = x.trade_date"""


def _activity(start: str, end: str) -> str:
    return f"""
SELECT qualitative_segment, holder_id, total_amount, trade_count, trade_days,
  total_amount / trade_days AS avg_daily_amount, CAST(trade_count AS DOUBLE) / trade_days AS avg_daily_count
FROM (SELECT qualitative_segment, holder_id,
        CAST(COALESCE(sum(CAST(amount_usd AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_amount,
        count(*) AS trade_count, count(DISTINCT trade_date) AS trade_days
      FROM ({_ledger('CLSTR', start, end)})
      WHERE qualitative_segment IS NOT NULL AND holder_id IS NOT NULL
      GROUP BY qualitative_segment, holder_id)"""


def _peer_means(activity: str) -> str:
    return f"""
SELECT qualitative_segment, avg(avg_daily_amount) AS mean_daily_amount, avg(avg_daily_count) AS mean_daily_count
FROM ({activity}) GROUP BY qualitative_segment"""


def _segments(activity: str) -> str:
    return f"""
SELECT a.holder_id,
  (CASE WHEN a.avg_daily_amount >= m.mean_daily_amount THEN 'High Value' ELSE 'Low Value' END) || ' ' ||
  (CASE WHEN a.avg_daily_count >= m.mean_daily_count THEN 'High Volume' ELSE 'Low Volume' END) AS quantitative_segment
FROM ({activity}) a JOIN ({_peer_means(activity)}) m ON a.qualitative_segment = m.qualitative_segment"""


_ACTIVITY = _activity("2017-01-01", "2017-12-31")
_PEER_MEANS = _peer_means(_ACTIVITY)
_SEGMENTS = _segments(_ACTIVITY)


def _ratio(n: str, d: str, default: float) -> str:
    return (f"CASE WHEN {n} > 0 AND ({d} IS NULL OR {d} = 0) THEN {default} WHEN {n} IS NULL OR {n} = 0 THEN 0.0 "
            f"WHEN {n} > {d} THEN {_round6(f'{n} / {d}')} ELSE 0.0 END")


def _comparison(rows: str, keys: list[str], end: str, days: int, default: float) -> str:
    """Direct range join of ledger rows against the as-of calendar, one group per as-of date and key."""
    k = ", ".join(f"l.{c}" for c in keys)
    not_null = " AND ".join(f"l.{c} IS NOT NULL" for c in keys)
    mean = ("CAST(sum(CAST(l.amount_usd AS DECIMAL(38,6))) FILTER (WHERE {w}) AS DOUBLE)"
            " / NULLIF(count(l.amount_usd) FILTER (WHERE {w}), 0)")
    trig = "l.trade_date > c.m AND l.trade_date <= c.as_of"
    look = "l.trade_date > c.y AND l.trade_date <= c.m"
    keys_out = ", ".join(keys)
    return f"""
WITH cal AS (
  SELECT as_of, CAST(as_of - INTERVAL 1 MONTH AS DATE) AS m,
         CAST(CAST(as_of - INTERVAL 1 MONTH AS DATE) - INTERVAL 12 MONTH AS DATE) AS y
  FROM (SELECT CAST(DATE '{end}' - CAST(i AS INTEGER) AS DATE) AS as_of FROM range({days}) t(i))),
raw AS (
  SELECT {k}, c.as_of,
    {mean.format(w=trig)} AS ta,
    max(l.amount_usd) FILTER (WHERE l.trade_date = c.as_of) AS tp,
    {mean.format(w=look)} AS la,
    max(l.amount_usd) FILTER (WHERE {look}) AS lp,
    count(*) FILTER (WHERE {trig}) AS trows
  FROM ({rows}) l JOIN cal c ON l.trade_date > c.y AND l.trade_date <= c.as_of
  WHERE {not_null}
  GROUP BY {k}, c.as_of)
SELECT {keys_out}, as_of,
  {_round6('ta')} AS trigger_avg, {_round6('tp')} AS trigger_peak, {_round6('la')} AS lookback_avg,
  {_round6('lp')} AS lookback_peak,
  {_ratio('ta', 'la', default)} AS increase_avg, {_ratio('tp', 'lp', default)} AS increase_peak
FROM raw WHERE trows > 0"""


_CAL_KEYS = ["qualitative_segment", "quantitative_segment", "holder_id", "fund_id"]
_DET_KEYS = ["qualitative_segment", "quantitative_segment", "risk_rating", "holder_id", "fund_id"]

_SEGMENTED_CIB = f"""
SELECT l.*, s.quantitative_segment FROM ({_ledger('CIB', '2016-01-01', '2016-12-31')}) l
LEFT JOIN ({_SEGMENTS}) s ON l.holder_id = s.holder_id"""

_SEGMENTED_DETECTION = f"""
SELECT l.*, s.quantitative_segment FROM ({_ledger('CIB', '2016-02-01', '2017-01-31')}) l
LEFT JOIN ({_SEGMENTS}) s ON l.holder_id = s.holder_id"""

_CAL_COMPARISON = _comparison(_SEGMENTED_CIB, _CAL_KEYS, "2016-12-31", 366, 0.0)
_DET_COMPARISON = _comparison(_SEGMENTED_DETECTION, _DET_KEYS, "2017-01-31", 32, 1000000.0)


def _points(metric: str) -> str:
    return f"""
SELECT DISTINCT qualitative_segment, quantitative_segment, holder_id, fund_id, trigger_{metric}, lookback_{metric},
  increase_{metric}
FROM ({_CAL_COMPARISON}) WHERE increase_{metric} > 0"""


def _thresholds(metric: str) -> str:
    return f"""
SELECT qualitative_segment, quantitative_segment, CAST(q.p AS DOUBLE) AS percentile, v AS threshold
FROM (SELECT qualitative_segment, quantitative_segment, increase_{metric} AS v,
        row_number() OVER (PARTITION BY qualitative_segment, quantitative_segment ORDER BY increase_{metric}) - 1 AS pos,
        count(*) OVER (PARTITION BY qualitative_segment, quantitative_segment) AS n
      FROM ({_points(metric)})) s
JOIN (VALUES (0.5), (0.75), (0.95)) q(p) ON s.pos = CAST(floor((s.n - 1) * q.p) AS BIGINT)"""


_MATRIX = f"""
SELECT COALESCE(a.qualitative_segment, p.qualitative_segment) AS qualitative_segment,
  COALESCE(a.quantitative_segment, p.quantitative_segment) AS quantitative_segment,
  a.p50 AS avg_p50, a.p75 AS avg_p75, a.p95 AS avg_p95, p.p50 AS peak_p50, p.p75 AS peak_p75, p.p95 AS peak_p95
FROM (SELECT qualitative_segment, quantitative_segment, avg(threshold) FILTER (WHERE percentile = 0.5) AS p50,
        avg(threshold) FILTER (WHERE percentile = 0.75) AS p75, avg(threshold) FILTER (WHERE percentile = 0.95) AS p95
      FROM ({_thresholds('avg')}) GROUP BY 1, 2) a
FULL OUTER JOIN
     (SELECT qualitative_segment, quantitative_segment, avg(threshold) FILTER (WHERE percentile = 0.5) AS p50,
        avg(threshold) FILTER (WHERE percentile = 0.75) AS p75, avg(threshold) FILTER (WHERE percentile = 0.95) AS p95
      FROM ({_thresholds('peak')}) GROUP BY 1, 2) p
  ON a.qualitative_segment = p.qualitative_segment AND a.quantitative_segment = p.quantitative_segment"""


def _alerts(metric: str) -> str:
    return f"""
SELECT DISTINCT c.qualitative_segment, c.quantitative_segment, c.risk_rating, c.holder_id, c.fund_id,
  c.trigger_{metric} AS trigger_value, c.lookback_{metric} AS lookback_value, c.increase_{metric} AS increase,
  t.avg_p50, t.avg_p75, t.avg_p95, t.peak_p50, t.peak_p75, t.peak_p95
FROM ({_DET_COMPARISON}) c
JOIN ({_MATRIX}) t ON c.qualitative_segment = t.qualitative_segment AND c.quantitative_segment = t.quantitative_segment
WHERE (c.risk_rating = 'White List' AND c.increase_{metric} > t.{metric}_p95)
   OR (c.risk_rating = 'Standard List' AND c.increase_{metric} > t.{metric}_p75)
   OR (c.risk_rating = 'Watch List' AND c.increase_{metric} > t.{metric}_p50)"""


_AUDIT = """
SELECT txn_no,
  CASE WHEN date_alloted IS NULL THEN 'no_date'
       WHEN NOT CAST(date_alloted AS DATE) BETWEEN DATE '2016-02-01' AND DATE '2017-01-31' THEN 'out_of_period'
       WHEN NOT COALESCE((txn_type = '02' AND (txn_subtype IS NULL OR txn_subtype NOT IN ('1','2','3')))
                      OR (txn_type = '03' AND (txn_subtype IS NULL OR txn_subtype NOT IN ('4','5','6'))), FALSE)
         THEN 'type'
       WHEN remarks IS NOT NULL AND (upper(remarks) LIKE '%DIVIDEND%' OR upper(remarks) LIKE '%MIGRAT%'
            OR upper(remarks) LIKE '%SIDEPOCKET%' OR upper(remarks) LIKE '%SP%') THEN 'remarks'
       WHEN alloted_flag IS NULL OR alloted_flag <> 'Y' THEN 'flag'
       WHEN ref_type IS NOT NULL AND ref_type IN ('RE','41') THEN 'ref_type'
       ELSE 'eligible' END AS outcome,
  CAST(date_trunc('month', CAST(date_alloted AS DATE)) AS DATE) AS trade_month
FROM (SELECT DISTINCT * FROM fund_txns)"""

ELIGIBLE_TRANSACTIONS_SQL = _eligible("CIB", "2016-02-01", "2017-01-31")
HOLDER_PROFILES_SQL = _PROFILES
CURRENT_FUND_CURRENCY_SQL = _CURRENCY
LATEST_DEALING_RULE_SQL = _DEALING
LATEST_TXN_LIMITS_SQL = _LIMITS
FUND_RULES_SQL = _RULES
FX_USD_QUOTES_SQL = _fx_quotes("2017-01-31")
NAV_POSITIVE_QUOTES_SQL = _nav_quotes("2017-01-31")
DAILY_NAV_SERIES_SQL = _daily_nav("2017-01-31")
DAILY_FX_SERIES_SQL = _daily_fx("2017-01-31")
USD_LEDGER_BUILD_SQL = _ledger("CIB", "2016-02-01", "2017-01-31")
LEDGER_SNAPSHOT_CIB_SQL = _ledger("CIB", "2016-01-01", "2016-12-31")
LEDGER_SNAPSHOT_CLSTR_SQL = _ledger("CLSTR", "2017-01-01", "2017-12-31")
HOLDER_ACTIVITY_SQL = _ACTIVITY
PEER_MEANS_SQL = _PEER_MEANS
HOLDER_SEGMENTATION_SQL = _SEGMENTS
SEGMENT_COUNTS_SQL = f"""
SELECT a.qualitative_segment, s.quantitative_segment, count(DISTINCT s.holder_id) AS holders
FROM ({_SEGMENTS}) s JOIN ({_ACTIVITY}) a ON s.holder_id = a.holder_id GROUP BY 1, 2"""
BEHAVIOUR_COMPARISON_SQL = _CAL_COMPARISON
BEHAVIOUR_COMPARISON_DETECTION_SQL = _DET_COMPARISON
CALIBRATION_POINTS_AVG_SQL = _points("avg")
CALIBRATION_POINTS_PEAK_SQL = _points("peak")
THRESHOLDS_AVG_SQL = _thresholds("avg")
THRESHOLDS_PEAK_SQL = _thresholds("peak")
THRESHOLD_MATRIX_SQL = _MATRIX
THRESHOLD_INFLUENCE_SQL = f"""
WITH points AS (
  SELECT 'avg' AS metric, qualitative_segment, quantitative_segment, holder_id, increase_avg AS ratio FROM ({_points('avg')})
  UNION ALL
  SELECT 'peak', qualitative_segment, quantitative_segment, holder_id, increase_peak FROM ({_points('peak')})),
pairs AS (SELECT metric, qualitative_segment, quantitative_segment, list_sort(list(ratio)) AS ratios FROM points GROUP BY ALL),
holders AS (SELECT metric, qualitative_segment, quantitative_segment, holder_id, count(*) AS own_points FROM points GROUP BY ALL),
others AS (
  SELECT h.metric, h.qualitative_segment, h.quantitative_segment, h.holder_id, list_sort(list(p.ratio)) AS ratios
  FROM holders h JOIN points p ON h.metric = p.metric AND h.qualitative_segment = p.qualitative_segment
    AND h.quantitative_segment = p.quantitative_segment AND h.holder_id <> p.holder_id
  GROUP BY ALL)
SELECT metric, qualitative_segment, quantitative_segment, percentile, holder_id, own_points, threshold, threshold_without,
  threshold_without / threshold AS shift
FROM (SELECT h.*, percentile, p.ratios[CAST(floor((len(p.ratios) - 1) * percentile) AS BIGINT) + 1] AS threshold,
        o.ratios[CAST(floor((len(o.ratios) - 1) * percentile) AS BIGINT) + 1] AS threshold_without
      FROM holders h JOIN pairs p USING (metric, qualitative_segment, quantitative_segment)
      LEFT JOIN others o USING (metric, qualitative_segment, quantitative_segment, holder_id)
      CROSS JOIN (SELECT unnest([0.5::DOUBLE, 0.75::DOUBLE, 0.95::DOUBLE]) AS percentile))"""
ALERTS_AVG_SQL = _alerts("avg")
ALERTS_PEAK_SQL = _alerts("peak")
COMBINED_ALERTS_SQL = f"""
SELECT 'avg' AS metric, * FROM ({_alerts('avg')}) UNION ALL SELECT 'peak' AS metric, * FROM ({_alerts('peak')})"""
ELIGIBILITY_AUDIT_SQL = f"SELECT txn_no, outcome FROM ({_AUDIT})"
EXCLUSION_SUMMARY_SQL = f"SELECT trade_month, outcome, count(DISTINCT txn_no) AS txns FROM ({_AUDIT}) GROUP BY 1, 2"
FEED_QUALITY_REPORT_SQL = """
SELECT CAST(load_ts AS DATE) AS load_day, count(*) AS rows, count(DISTINCT txn_no) AS distinct_txns,
  count(*) FILTER (WHERE CAST(load_ts AS DATE) - CAST(date_alloted AS DATE) > 7) AS late_rows,
  count(*) FILTER (WHERE date_alloted IS NULL) AS null_dates,
  count(*) FILTER (WHERE holder_id IS NOT NULL AND holder_id NOT IN (SELECT holder_id FROM unit_holders)) AS unknown_holders
FROM fund_txns GROUP BY 1"""


# ------------------------------------------------------------------------------------- lookups and reports

_DEFAULT_ELIGIBLE = _eligible("CIB", "2016-02-01", "2017-01-31")
_DEFAULT_LEDGER = _ledger("CIB", "2016-02-01", "2017-01-31")
_TRANSFERS = f"SELECT * FROM ({_eligible('CLSTR', '2017-01-01', '2017-12-31')}) WHERE txn_type = '05'"

NAV_LOOKUP_SQL = f"""
SELECT x.txn_no, x.fund_id, x.trade_date, n.nav
FROM ({_TRANSFERS}) x LEFT JOIN ({_daily_nav('2017-12-31')}) n ON n.fund_id = x.fund_id AND n.day = x.trade_date"""
TXN_FX_LOOKUP_SQL = f"""
SELECT x.txn_no, x.txn_currency, x.trade_date, r.rate
FROM ({_DEFAULT_ELIGIBLE}) x LEFT JOIN ({_daily_fx('2017-01-31')}) r ON r.currency = x.txn_currency AND r.day = x.trade_date"""
FUND_FX_LOOKUP_SQL = f"""
SELECT x.txn_no, x.fund_id, c.base_currency, x.trade_date, r.rate
FROM ({_TRANSFERS}) x LEFT JOIN ({_CURRENCY}) c ON c.fund_id = x.fund_id
LEFT JOIN ({_daily_fx('2017-12-31')}) r ON r.currency = c.base_currency AND r.day = x.trade_date"""
DIMENSION_ENRICH_SQL = f"""
SELECT x.txn_no, x.holder_id, x.fund_id, x.txn_type, p.qualitative_segment, p.risk_rating, c.base_currency,
  r.price_frequency, r.min_amount, r.min_units
FROM ({_DEFAULT_ELIGIBLE}) x LEFT JOIN ({_PROFILES}) p ON p.holder_id = x.holder_id
LEFT JOIN ({_CURRENCY}) c ON c.fund_id = x.fund_id
LEFT JOIN ({_RULES}) r ON r.fund_id = x.fund_id AND r.txn_type = x.txn_type"""
SEGMENTED_LEDGER_SQL = f"""
SELECT txn_no, holder_id, fund_id, trade_date, txn_type, qualitative_segment, risk_rating, amount_usd, quantitative_segment
FROM ({_SEGMENTED_CIB})"""
SEGMENT_MIGRATION_SQL = f"""
SELECT COALESCE(a.holder_id, b.holder_id) AS holder_id, a.quantitative_segment AS segment_2016, b.quantitative_segment AS segment_2017
FROM ({_segments(_activity('2016-01-01', '2016-12-31'))}) a FULL OUTER JOIN ({_SEGMENTS}) b ON a.holder_id = b.holder_id"""
RANGE_AGGREGATE_SQL = f"""
SELECT {', '.join(_DET_KEYS)}, avg(amount_usd) AS avg_amount, max(amount_usd) AS max_amount, count(*) AS rows
FROM ({_SEGMENTED_DETECTION}) WHERE trade_date BETWEEN DATE '2017-01-01' AND DATE '2017-01-31'
  AND {' AND '.join(f'{c} IS NOT NULL' for c in _DET_KEYS)}
GROUP BY {', '.join(_DET_KEYS)}"""
THRESHOLD_SUPPORT_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS metric, qualitative_segment, quantitative_segment, count(*) AS points, count(DISTINCT holder_id) AS holders,
  min(increase_{m}) AS min_ratio, max(increase_{m}) AS max_ratio
FROM ({_points(m)}) GROUP BY ALL""" for m in ("avg", "peak"))
RISK_TIER_THRESHOLDS_SQL = " UNION ALL ".join(f"""
SELECT qualitative_segment, quantitative_segment, '{rating}' AS risk_rating, avg_{p} AS avg_threshold, peak_{p} AS peak_threshold
FROM ({_MATRIX})""" for rating, p in (("Watch List", "p50"), ("Standard List", "p75"), ("White List", "p95")))
UNMONITORED_HOLDERS_SQL = f"""
SELECT DISTINCT holder_id, risk_rating, reason
FROM (SELECT l.holder_id, l.risk_rating,
        CASE WHEN l.qualitative_segment IS NULL THEN 'no_profile'
             WHEN s.holder_id IS NULL THEN 'no_segment'
             WHEN l.risk_rating IS NULL OR l.risk_rating NOT IN ('Watch List', 'Standard List', 'White List') THEN 'unlisted_rating'
             WHEN COALESCE(t.avg_threshold, t.peak_threshold) IS NULL THEN 'no_threshold' END AS reason
      FROM ({_DEFAULT_LEDGER}) l LEFT JOIN ({_SEGMENTS}) s ON s.holder_id = l.holder_id
      LEFT JOIN ({RISK_TIER_THRESHOLDS_SQL}) t ON t.qualitative_segment = l.qualitative_segment
        AND t.quantitative_segment = s.quantitative_segment AND t.risk_rating = l.risk_rating)
WHERE holder_id IS NOT NULL AND reason IS NOT NULL"""
LEDGER_FANOUT_REPORT_SQL = f"""
SELECT l.txn_no, l.ledger_rows, COALESCE(p.n, 1) AS profile_rows, COALESCE(c.n, 1) AS currency_rows, COALESCE(r.n, 1) AS rule_rows
FROM (SELECT txn_no, holder_id, fund_id, txn_type, count(*) AS ledger_rows FROM ({_DEFAULT_LEDGER}) GROUP BY ALL HAVING count(*) > 1) l
LEFT JOIN (SELECT holder_id, count(*) AS n FROM ({_PROFILES}) GROUP BY 1) p ON p.holder_id = l.holder_id
LEFT JOIN (SELECT fund_id, count(*) AS n FROM ({_CURRENCY}) GROUP BY 1) c ON c.fund_id = l.fund_id
LEFT JOIN (SELECT fund_id, txn_type, count(*) AS n FROM ({_RULES}) GROUP BY 1, 2) r ON r.fund_id = l.fund_id AND r.txn_type = l.txn_type"""
UNPRICED_TRANSACTIONS_SQL = f"""
SELECT l.txn_no, l.fund_id, l.trade_date, l.txn_type, CASE WHEN x.settlement_amount IS NULL THEN 'no_amount' ELSE 'no_rate' END AS reason
FROM ({_DEFAULT_LEDGER}) l JOIN ({_DEFAULT_ELIGIBLE}) x ON x.txn_no = l.txn_no WHERE l.amount_usd IS NULL"""
LATE_ARRIVAL_IMPACT_SQL = f"""
SELECT x.txn_no, c.as_of
FROM ({_DEFAULT_ELIGIBLE}) x
JOIN (SELECT txn_no, CAST(min(load_ts) AS DATE) AS loaded FROM fund_txns GROUP BY 1) f ON f.txn_no = x.txn_no
JOIN (SELECT CAST(DATE '2017-01-31' - CAST(i AS INTEGER) AS DATE) AS as_of FROM range(32) t(i)) c
  ON c.as_of < f.loaded AND x.trade_date <= c.as_of
    AND x.trade_date > CAST(CAST(c.as_of - INTERVAL 1 MONTH AS DATE) - INTERVAL 12 MONTH AS DATE)"""
NEW_ACTIVITY_ALERTS_SQL = f"SELECT * FROM ({COMBINED_ALERTS_SQL}) WHERE increase = 1000000"
ALERT_SUMMARY_SQL = f"""
SELECT metric, qualitative_segment, quantitative_segment, risk_rating, count(*) AS alerts, count(DISTINCT holder_id) AS holders,
  count(*) FILTER (WHERE increase <> 1000000) AS with_history
FROM ({COMBINED_ALERTS_SQL}) GROUP BY ALL"""
ALERT_FIRST_LAST_DATES_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS metric, a.*, min(c.as_of) AS first_as_of, max(c.as_of) AS last_as_of
FROM ({_alerts(m)}) a JOIN ({_DET_COMPARISON}) c
  ON {' AND '.join(f'c.{k} = a.{k}' for k in _DET_KEYS)} AND c.trigger_{m} = a.trigger_value
    AND c.lookback_{m} IS NOT DISTINCT FROM a.lookback_value AND c.increase_{m} = a.increase
GROUP BY ALL""" for m in ("avg", "peak"))


def oracle_queries() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "eligible_transactions": ELIGIBLE_TRANSACTIONS_SQL,
        "holder_profiles": HOLDER_PROFILES_SQL,
        "current_fund_currency": CURRENT_FUND_CURRENCY_SQL,
        "latest_dealing_rule": LATEST_DEALING_RULE_SQL,
        "latest_txn_limits": LATEST_TXN_LIMITS_SQL,
        "fund_rules": FUND_RULES_SQL,
        "fx_usd_quotes": FX_USD_QUOTES_SQL,
        "nav_positive_quotes": NAV_POSITIVE_QUOTES_SQL,
        "daily_nav_series": DAILY_NAV_SERIES_SQL,
        "daily_fx_series": DAILY_FX_SERIES_SQL,
        "usd_ledger_build": USD_LEDGER_BUILD_SQL,
        "ledger_snapshot_cib": LEDGER_SNAPSHOT_CIB_SQL,
        "ledger_snapshot_clstr": LEDGER_SNAPSHOT_CLSTR_SQL,
        "holder_activity": HOLDER_ACTIVITY_SQL,
        "peer_means": PEER_MEANS_SQL,
        "holder_segmentation": HOLDER_SEGMENTATION_SQL,
        "segment_counts": SEGMENT_COUNTS_SQL,
        "behaviour_comparison": BEHAVIOUR_COMPARISON_SQL,
        "behaviour_comparison_detection": BEHAVIOUR_COMPARISON_DETECTION_SQL,
        "calibration_points_avg": CALIBRATION_POINTS_AVG_SQL,
        "calibration_points_peak": CALIBRATION_POINTS_PEAK_SQL,
        "thresholds_avg": THRESHOLDS_AVG_SQL,
        "thresholds_peak": THRESHOLDS_PEAK_SQL,
        "threshold_matrix": THRESHOLD_MATRIX_SQL,
        "threshold_influence": THRESHOLD_INFLUENCE_SQL,
        "alerts_avg": ALERTS_AVG_SQL,
        "alerts_peak": ALERTS_PEAK_SQL,
        "combined_alerts": COMBINED_ALERTS_SQL,
        "eligibility_audit": ELIGIBILITY_AUDIT_SQL,
        "exclusion_summary": EXCLUSION_SUMMARY_SQL,
        "feed_quality_report": FEED_QUALITY_REPORT_SQL,
        "nav_lookup": NAV_LOOKUP_SQL,
        "txn_fx_lookup": TXN_FX_LOOKUP_SQL,
        "fund_fx_lookup": FUND_FX_LOOKUP_SQL,
        "dimension_enrich": DIMENSION_ENRICH_SQL,
        "segmented_ledger": SEGMENTED_LEDGER_SQL,
        "segment_migration": SEGMENT_MIGRATION_SQL,
        "range_aggregate": RANGE_AGGREGATE_SQL,
        "threshold_support": THRESHOLD_SUPPORT_SQL,
        "risk_tier_thresholds": RISK_TIER_THRESHOLDS_SQL,
        "unmonitored_holders": UNMONITORED_HOLDERS_SQL,
        "ledger_fanout_report": LEDGER_FANOUT_REPORT_SQL,
        "unpriced_transactions": UNPRICED_TRANSACTIONS_SQL,
        "late_arrival_impact": LATE_ARRIVAL_IMPACT_SQL,
        "new_activity_alerts": NEW_ACTIVITY_ALERTS_SQL,
        "alert_summary": ALERT_SUMMARY_SQL,
        "alert_first_last_dates": ALERT_FIRST_LAST_DATES_SQL,
    }
