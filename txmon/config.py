"""Business settings: scenarios, exclusion lists, risk tiers and the default run periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Scenario names: CIB (change in behaviour) monitors subscriptions and redemptions; CLSTR (segmentation)
# also admits transfers.
CIB = "CIB"
CLSTR = "CLSTR"

# Transaction types admitted by every scenario, each with the sub-types it excludes.
CORE_TYPE_EXCLUSIONS = {"02": ("1", "2", "3"), "03": ("4", "5", "6")}
# The transfer type, valued from units; admitted by every scenario other than CIB unless its sub-type is excluded.
TRANSFER_TYPE = "05"
TRANSFER_EXCLUDED_SUBTYPES = ("9",)
# Words that drop a transaction when they occur anywhere in its remarks, ignoring case.
EXCLUDED_REMARK_WORDS = ("DIVIDEND", "MIGRAT", "SIDEPOCKET", "SP")
# Allotment flag that marks a transaction as allotted.
ALLOTTED_FLAG = "Y"
# Reference types that drop a transaction.
EXCLUDED_REF_TYPES = ("RE", "41")

# Holder classes.
INDIVIDUAL = "Individual"
CORPORATE = "Corporate"
# Column of the holders' extra information that holds the risk rating.
RATING_COLUMN = "info_29"
# Rating given to a known holder whose rating is missing.
DEFAULT_RISK_RATING = "Standard List"
# Risk lists and the percentile whose threshold each must exceed to alert.
RISK_TIER_PERCENTILES = {"Watch List": 0.5, "Standard List": 0.75, "White List": 0.95}
PERCENTILES = (0.5, 0.75, 0.95)

# Growth ratio given to activity with no history: it never shapes thresholds but always trips them.
NO_HISTORY_CALIBRATION = 0.0
NO_HISTORY_DETECTION = 1_000_000.0

# Reporting currency and the span of its identity rate.
REPORTING_CURRENCY = "USD"
IDENTITY_RATE_DAYS = 731

# Decimal type used to sum amounts exactly, so that means do not depend on summation order.
AMOUNT_DECIMAL = "decimal(38,6)"
# USD values from here on count as missing.
LARGEST_AMOUNT = 1e20
# Number of decimals that amounts and ratios are rounded to, and compared at.
VALUE_SCALE = 6


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: dt.date
    end: dt.date


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def year_ending(end: str | dt.date) -> Period:
    """The year ending on ``end``: one year back, plus one day."""
    end = as_date(end)
    try:
        start = end.replace(year=end.year - 1)
    except ValueError:  # 29 February
        start = end.replace(year=end.year - 1, day=28)
    return Period(start + dt.timedelta(days=1), end)


# Default run parameters of the three stages.
SEGMENTATION_PERIOD = Period(dt.date(2017, 1, 1), dt.date(2017, 12, 31))
CALIBRATION_PERIOD = Period(dt.date(2016, 1, 1), dt.date(2016, 12, 31))
CALIBRATION_AS_OF_DAYS = 366
DETECTION_PERIOD = Period(dt.date(2016, 2, 1), dt.date(2017, 1, 31))
DETECTION_AS_OF_DAYS = 32
