"""Date helpers: report periods as pushable date ranges, month truncation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    lo = dt.date(year, month, 1)
    hi = dt.date(year + (month == 12), month % 12 + 1, 1)
    return lo, hi


def in_month(c: Column | str, year: int, month: int) -> Column:
    """year(c) = year AND month(c) = month, written as a range so Parquet can skip row groups."""
    c = F.col(c) if isinstance(c, str) else c
    lo, hi = month_bounds(year, month)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def in_year(c: Column | str, year: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


# The saved date range of the dashboard.
SAVED_RANGE = (dt.date(2018, 1, 1), dt.date(2023, 8, 31))
