"""Calendar arithmetic for periods, fiscal quarters and timestamps."""

from __future__ import annotations

from datetime import date, datetime
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    datediff,
    dayofyear,
    lit,
    month,
    trunc,
    year,
)

# The fiscal year starts in July: July 2020 is the first month of fiscal 2021.
FISCAL_OFFSET_MONTHS = 6


class Frequency(IntEnum):
    """Periods per year. A period is represented by its first day; weeks start on Monday."""

    QUARTERLY = 4
    MONTHLY = 12
    WEEKLY = 52

    def floor(self, day: Column | str) -> Column:
        """Truncate ``day`` to the start of its period."""
        return trunc(day, {4: "quarter", 12: "month", 52: "week"}[self])

    def shift(self, period: Column | str, steps: Column | int) -> Column:
        """Shift ``period`` forward by ``steps`` periods."""
        if self is Frequency.WEEKLY:
            return date_add(period, steps * 7)
        return add_months(period, steps * (12 // self))

    def between(self, start: Column | str, end: Column | str) -> Column:
        """Return the number of periods from ``start`` to ``end``."""
        if self is Frequency.WEEKLY:
            return (datediff(end, start) / 7).cast("int")
        months = (year(end) - year(start)) * 12 + month(end) - month(start)
        return months if self is Frequency.MONTHLY else (months / 3).cast("int")

    def label(self, period: Column | str) -> Column:
        """Format a period as ``2020-Q3``, ``2020-07`` or ``2020-07-06``."""
        return date_format(
            period, {4: "yyyy-'Q'Q", 12: "yyyy-MM", 52: "yyyy-MM-dd"}[self]
        )

    def year_fraction(self, period: Column | str) -> Column:
        """Return the period's start as a decimal year: July 2020 is 2020.5."""
        if self is Frequency.WEEKLY:
            return year(period) + (dayofyear(period) - 1) / 366
        return year(period) + (month(period) - 1) / 12


def fiscal_year(day: Column | str, offset: int = FISCAL_OFFSET_MONTHS) -> Column:
    return year(add_months(day, offset))


def fiscal_quarter(
    day: Column | str, offset: int = FISCAL_OFFSET_MONTHS, separator: str = "-"
) -> Column:
    """Return a label such as ``FY21-Q1``. The year has two digits, so compare dates, not labels."""
    return date_format(add_months(day, offset), f"'FY'yy'{separator}Q'Q")


def fiscal_quarter_start(
    day: Column | str, offset: int = FISCAL_OFFSET_MONTHS
) -> Column:
    return add_months(trunc(add_months(day, offset), "quarter"), -offset)


def is_before_current_quarter(
    period: Column, as_of: date, offset: int = FISCAL_OFFSET_MONTHS
) -> Column:
    """Return whether a period precedes the fiscal quarter containing ``as_of``."""
    return period < fiscal_quarter_start(lit(as_of), offset)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
