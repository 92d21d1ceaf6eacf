"""Strict, non-throwing date and time parsers for the feeds' text formats.

Spark's ANSI mode makes ``to_date`` raise on an impossible date, and its
pattern letters are lenient about digit counts in some places and strict in
others.  Each parser here first checks the whole text against the exact shape
the feed uses with one regular expression, then lets ``try_cast`` or a
``try_to_date``/``try_to_timestamp`` pattern reject impossible calendar
values, so bad input becomes NULL and the job goes on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a two- or
# four-digit year, as the polls feed writes its dates.
_US_DATE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text (four, two and two digits) as a date, else NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def parse_compact_date(c: Column | str) -> Column:
    """An integer or text ``yyyyMMdd`` as a date; NULL unless a real date."""
    text = _col(c).cast("string")
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def parse_us_date(c: Column | str) -> Column:
    """``M/d/yy`` or ``M/d/yyyy`` text as a date; a two-digit year is 20yy.

    The whole text must match; trailing text, other separators and
    impossible dates give NULL.  One regular-expression test checks the
    shape; Spark's ``M/d/yy`` pattern then takes two-digit years and
    ``M/d/yyyy`` four-digit ones (each rejects the other's width).
    """
    text = _col(c).cast("string")
    parsed = F.coalesce(F.try_to_date(text, "M/d/yy"), F.try_to_date(text, "M/d/yyyy"))
    return F.when(text.rlike(rf"^{_US_DATE}\z"), parsed)


def parse_us_timestamp(c: Column | str) -> Column:
    """``M/d/yy H:mm`` text as a timestamp, the wall-clock time read in UTC.

    The date part follows :func:`parse_us_date`; the hour is 0 to 23 with or
    without a leading zero and the minutes have two digits.  Seconds are
    zero.  An explicit UTC offset is parsed with the text, so the result
    does not depend on the session time zone.
    """
    text = _col(c).cast("string")
    shape = rf"^{_US_DATE} [0-9]{{1,2}}:[0-9]{{2}}\z"
    zoned = F.concat(text, F.lit("Z"))
    parsed = F.coalesce(
        F.try_to_timestamp(zoned, F.lit("M/d/yy H:mmX")),
        F.try_to_timestamp(zoned, F.lit("M/d/yyyy H:mmX")),
    )
    return F.when(text.rlike(shape), parsed)


__all__ = ["parse_compact_date", "parse_iso_date", "parse_us_date", "parse_us_timestamp"]
