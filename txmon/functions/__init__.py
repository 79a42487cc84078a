"""Column expressions: the row rules of the ledger, segmentation and growth comparison."""

from txmon.functions.rules import (
    amount_usd,
    effective_units,
    holder_class,
    increase_ratio,
    is_missing_number,
    no_nan,
    risk_threshold,
    rounded,
    value_volume_quadrant,
)
from txmon.functions.dates import as_of_bounds, trade_month

__all__ = [
    "amount_usd", "effective_units", "holder_class", "increase_ratio", "is_missing_number", "no_nan",
    "risk_threshold", "rounded", "value_volume_quadrant", "as_of_bounds", "trade_month",
]
