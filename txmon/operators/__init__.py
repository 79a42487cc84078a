"""Generic DataFrame operators; they know nothing about funds or holders."""

from txmon.operators.asof import as_of, quote_as_of
from txmon.operators.comparison import window_comparison
from txmon.operators.quantiles import approx_lower_quantiles, lower_quantiles, quantiles_without
from txmon.operators.series import daily_series, series_gaps
from txmon.operators.spread import spread_left_join
from txmon.operators.versioned import latest_rows

__all__ = [
    "window_comparison", "approx_lower_quantiles", "lower_quantiles", "daily_series", "series_gaps",
    "latest_rows", "as_of", "quote_as_of", "quantiles_without", "spread_left_join",
]
