"""Column expressions used by every dataset: area codes, dates, calendar parts.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never raise on bad input: a value that does
not parse becomes NULL.
"""

from epilake.functions.codes import cast_id_string, fips_string
from epilake.functions.dates import (
    parse_compact_date,
    parse_iso_date,
    parse_us_date,
    parse_us_timestamp,
)
from epilake.functions.calendar import (
    calendar_parts,
    day_of_month,
    iso_week,
    month_of,
    month_start,
    week_start,
    weekday_sunday0,
    year_of,
)

__all__ = [
    "cast_id_string",
    "fips_string",
    "parse_compact_date",
    "parse_iso_date",
    "parse_us_date",
    "parse_us_timestamp",
    "calendar_parts",
    "day_of_month",
    "iso_week",
    "month_of",
    "month_start",
    "week_start",
    "weekday_sunday0",
    "year_of",
]
