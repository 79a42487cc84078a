"""Row rules expressed as built-in column expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmon import config


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: str | Column) -> Column:
    """NaN read as NULL. Spark orders NaN above every number, so an unconverted NaN would pass ``> 0``."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing_number(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def rounded(c: str | Column, scale: int = config.VALUE_SCALE) -> Column:
    return F.round(_col(c), scale)


def holder_class(segment: str | Column) -> Column:
    """Qualitative class: exactly 'Individual' or NULL is Individual, anything else Corporate."""
    s = _col(segment)
    return F.when(s.isNull() | (s == F.lit(config.INDIVIDUAL)), F.lit(config.INDIVIDUAL)).otherwise(
        F.lit(config.CORPORATE)
    )


def effective_units(confirmed: str | Column, allotted: str | Column) -> Column:
    """Confirmed units when positive, else allotted units when positive, else 0."""
    confirmed, allotted = no_nan(confirmed), no_nan(allotted)
    return F.when(confirmed > 0, confirmed).when(allotted > 0, allotted).otherwise(F.lit(0.0))


def amount_usd(
    txn_type: str | Column,
    settlement: str | Column,
    txn_rate: str | Column,
    units: str | Column,
    nav: str | Column,
    fund_rate: str | Column,
) -> Column:
    """USD value: transfers are units x price x fund-currency rate, others settlement x own-currency rate.

    A missing factor gives NULL, and so does a value of ``config.LARGEST_AMOUNT`` or more, which can only be an error and
    would not fit into exact sums. The value is rounded to the configured scale.
    """
    is_transfer = _col(txn_type) == F.lit(config.TRANSFER_TYPE)
    transfer_value = _col(units) * _col(nav) * _col(fund_rate)
    other_value = no_nan(settlement) * _col(txn_rate)
    value = F.when(is_transfer, transfer_value).otherwise(other_value)
    return rounded(F.when(F.abs(value) < F.lit(config.LARGEST_AMOUNT), value))


def increase_ratio(numerator: str | Column, denominator: str | Column, no_history: float) -> Column:
    """Growth ratio; the first matching rule wins.

    1. numerator > 0 and denominator NULL or 0: ``no_history``;
    2. numerator NULL or 0: 0;
    3. numerator > denominator: numerator / denominator;
    4. otherwise 0.
    """
    n, d = _col(numerator), _col(denominator)
    zero = F.lit(0.0)
    return (
        F.when((n > 0) & (d.isNull() | (d == 0)), F.lit(float(no_history)))
        .when(n.isNull() | (n == 0), zero)
        .when(n > d, n / d)
        .otherwise(zero)
    )


def value_volume_quadrant(
    daily_amount: str | Column, mean_amount: str | Column, daily_count: str | Column, mean_count: str | Column
) -> Column:
    """'High'/'Low' Value, then 'High'/'Low' Volume, each High when at or above the peer mean at six decimals."""
    def reaches(rate: str | Column, mean: str | Column) -> Column:
        return F.round(_col(rate), 6) >= F.round(_col(mean), 6)

    value = F.when(reaches(daily_amount, mean_amount), F.lit("High Value")).otherwise(F.lit("Low Value"))
    volume = F.when(reaches(daily_count, mean_count), F.lit("High Volume")).otherwise(F.lit("Low Volume"))
    return F.concat_ws(" ", value, volume)


def risk_threshold(rating: str | Column, p50: str | Column, p75: str | Column, p95: str | Column) -> Column:
    """The threshold in force for a risk list; NULL for a rating outside the three lists (compared exactly)."""
    by_percentile = {0.5: _col(p50), 0.75: _col(p75), 0.95: _col(p95)}
    expr = None
    for name, pct in config.RISK_TIER_PERCENTILES.items():
        cond = _col(rating) == F.lit(name)
        expr = F.when(cond, by_percentile[pct]) if expr is None else expr.when(cond, by_percentile[pct])
    return expr
