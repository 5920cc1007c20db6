"""Age tiers for grouping old partitions.

Recent days stay on their own; days at least ``months`` calendar months old
group by month; days at least ``years`` calendar years old group by year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxmart.functions.timefn import as_date


def _gaps(day: Column, as_of: dt.date) -> tuple[Column, Column]:
    year_gap = F.lit(as_of.year) - F.year(day)
    month_gap = F.lit(12 * as_of.year + as_of.month) - (F.year(day) * 12 + F.month(day))
    return year_gap, month_gap


def storage_tier(day: Column | str, as_of: str | dt.date, months: int = 3, years: int = 2) -> Column:
    """First day of the tier a date belongs to."""
    day = F.col(day) if isinstance(day, str) else day
    year_gap, month_gap = _gaps(day, as_date(as_of))
    return (
        F.when(year_gap >= years, F.trunc(day, "year"))
        .when(month_gap >= months, F.trunc(day, "month"))
        .otherwise(day)
    )


def tier_grain(day: Column | str, as_of: str | dt.date, months: int = 3, years: int = 2) -> Column:
    """'year', 'month' or 'day': how coarse the tier of a date is."""
    day = F.col(day) if isinstance(day, str) else day
    year_gap, month_gap = _gaps(day, as_date(as_of))
    return (
        F.when(year_gap >= years, F.lit("year"))
        .when(month_gap >= months, F.lit("month"))
        .when(day.isNotNull(), F.lit("day"))
    )
