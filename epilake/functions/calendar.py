"""Calendar parts of dates, with the numbering the warehouse uses.

``week`` is the ISO-8601 week (Monday first, week 1 holds the first
Thursday), while ``year`` is the calendar year, so 2021-01-03 is week 53 of
year 2021.  Group by :func:`week_start` rather than by (year, week).
``weekday`` counts from Sunday = 0, unlike Spark's ``weekday`` (Monday = 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_month(c: Column | str) -> Column:
    return F.dayofmonth(_col(c))


def month_of(c: Column | str) -> Column:
    return F.month(_col(c))


def year_of(c: Column | str) -> Column:
    return F.year(_col(c))


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(c))


def weekday_sunday0(c: Column | str) -> Column:
    """Day of week, 0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def week_start(c: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c: Column | str) -> Column:
    """The first day of the month of a date."""
    return F.trunc(_col(c), "month")


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """day, week, month, year and weekday of a date, as int columns."""
    return {
        "day": day_of_month(c),
        "week": iso_week(c),
        "month": month_of(c),
        "year": year_of(c),
        "weekday": weekday_sunday0(c),
    }


__all__ = [
    "calendar_parts",
    "day_of_month",
    "iso_week",
    "month_of",
    "month_start",
    "week_start",
    "weekday_sunday0",
    "year_of",
]
