"""Quality gates of the warehouse: a report first, then a separate failure.

Each gate returns a small report DataFrame computed by Spark (one aggregate
per table); :func:`raise_if_failed` turns a failed report into an error.  The
report stays inspectable even when the run then fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.relational import count_rows

MIN_ROWS = 2
YEAR_LOW = 2019
YEAR_HIGH = 2022


class QualityCheckFailed(ValueError):
    """A quality gate did not pass."""


def check_row_count(tables: Mapping[str, DataFrame], min_rows: int = MIN_ROWS) -> DataFrame:
    """One row per table: ``table_name``, ``rows`` and ``passed`` (rows >= min_rows)."""
    counts = count_rows(tables)
    return counts.withColumn("passed", F.col("rows") >= F.lit(min_rows))


def raise_on_row_count(report: DataFrame, order: list[str], min_rows: int = MIN_ROWS) -> None:
    """Raise naming the first failing table in ``order`` and its real count."""
    failed = {r["table_name"]: r["rows"] for r in report.where(~F.col("passed")).collect()}
    for name in order:
        if name in failed:
            raise QualityCheckFailed(
                f"table {name} has {failed[name]} rows; at least {min_rows} are required"
            )


def check_year_range(time: DataFrame, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> DataFrame:
    """One row: ``year_min``, ``year_max`` and ``passed``.

    Passing needs at least one row, ``year_max <= high`` and
    ``year_min >= low``; an empty table gives NULL years and fails.
    """
    return time.agg(
        F.min("year").cast("int").alias("year_min"),
        F.max("year").cast("int").alias("year_max"),
    ).withColumn(
        "passed",
        F.coalesce(
            (F.col("year_max") <= F.lit(high)) & (F.col("year_min") >= F.lit(low)), F.lit(False)
        ),
    )


def raise_on_year_range(report: DataFrame, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> None:
    """Raise if the year gate failed; the maximum is tested and named first."""
    row = report.first()
    if row["year_max"] is None:
        raise QualityCheckFailed("the time table is empty")
    if row["year_max"] > high:
        raise QualityCheckFailed(f"the latest year {row['year_max']} is after {high}")
    if row["year_min"] < low:
        raise QualityCheckFailed(f"the earliest year {row['year_min']} is before {low}")


__all__ = [
    "MIN_ROWS",
    "QualityCheckFailed",
    "YEAR_HIGH",
    "YEAR_LOW",
    "check_row_count",
    "check_year_range",
    "raise_on_row_count",
    "raise_on_year_range",
]
