"""Calendar arithmetic of the growth windows."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_bounds(as_of: Column) -> tuple[Column, Column]:
    """Exclusive lower bounds of the trigger and lookback windows of an as-of date ``d``.

    The trigger window is ``(m, d]`` with ``m = d - 1 month``; the lookback window is ``(y, m]`` with
    ``y = m - 12 months``. Each step clamps to the end of the month; a single 13-month step would not.
    """
    m = F.add_months(as_of, -1)
    y = F.add_months(m, -12)
    return m, y


def first_as_of_after(day: Column) -> tuple[Column, Column]:
    """First as-of dates whose trigger and lookback windows begin on a later day than ``day``, by :func:`as_of_bounds`."""
    def first_reaching(d: Column, months: int) -> Column:
        moved = F.add_months(d, months)
        return F.when(F.add_months(moved, -months) >= d, moved).otherwise(F.date_add(moved, 1))

    return first_reaching(day, 1), first_reaching(first_reaching(day, 12), 1)


def trade_month(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def add_months(d: dt.date, months: int) -> dt.date:
    """``d`` moved by whole months, clamped to the end of the month, as Spark's ``add_months``."""
    total = d.year * 12 + d.month - 1 + months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def lookback_start(as_of: dt.date) -> dt.date:
    """First day of the lookback window of an as-of date."""
    return add_months(add_months(as_of, -1), -12) + dt.timedelta(days=1)
