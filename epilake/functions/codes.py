"""Identifier and area-code normalisation.

County codes reach us as text with or without the leading zero (``1004``),
as decimals (``1004.0``), or as numbers whose leading zero was lost.  Every
table keys on the same zero-padded text, so one expression normalises all of
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_id_string(c: Column | str) -> Column:
    """A numeric identifier as its plain decimal text; NULL stays NULL."""
    return _col(c).cast("bigint").cast("string")


def fips_string(c: Column | str, width: int = 5) -> Column:
    """Normalise an area code to exactly ``width`` zero-padded digits.

    Numbers are first written as decimal text.  Surrounding white space is
    ignored.  A valid value is 1 to ``width`` ASCII digits, optionally
    followed by a decimal point and only zeros, with no sign; it is
    left-padded with zeros.  Anything else (NULL, ``NaN``, ``abc``,
    ``1001.5``, ``-1``, too many digits) gives NULL, so the result is always
    NULL or exactly ``width`` digits.
    """
    if width < 1:
        raise ValueError("width must be positive")
    text = F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")
    valid = text.rlike(rf"^[0-9]{{1,{width}}}(\.0*)?$")
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(valid, F.lpad(digits, width, "0"))


__all__ = ["cast_id_string", "fips_string"]
