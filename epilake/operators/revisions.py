"""Revision handling and validation of the raw feeds.

The cases feed is an append-only log of deliveries: exact repeats,
restatements of a county-day with a later ``ingested_at``, and late rows.
These operators collapse it to the current value of each county-day, split
it into valid rows and a quarantine, and audit the tests feed's own
day-over-day columns against its totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import fips_string, parse_compact_date, parse_iso_date
from epilake.operators.relational import bounded_broadcast, resolve_column

# Output columns of the current-revision cases table.
REVISION_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths", "ingested_at"]
REVISION_KEYS = ["date", "state", "county"]


def _c(df: DataFrame, name: str):
    return F.col(f"`{resolve_column(df, name)}`")


def typed_cases(raw: DataFrame) -> DataFrame:
    """The raw cases feed with ``date`` parsed and ``fips`` normalised.

    No lookup join: every state, territories included, stays.
    """
    return raw.select(
        parse_iso_date(_c(raw, "date")).alias("date"),
        _c(raw, "county").alias("county"),
        _c(raw, "state").alias("state"),
        fips_string(_c(raw, "fips"), 5).alias("fips"),
        _c(raw, "cases").cast("bigint").alias("cases"),
        _c(raw, "deaths").cast("bigint").alias("deaths"),
        _c(raw, "ingested_at").alias("ingested_at"),
    )


def latest_revision(raw: DataFrame, only_dates: DataFrame | None = None, with_fips: bool = True) -> DataFrame:
    """One current row per (date, state, county) of the cases feed.

    The kept row has the latest ``ingested_at``; ties go to the greatest
    ``cases``, then the greatest ``deaths`` (NULL lowest).  Rows whose date
    is NULL or not a real date are dropped.  This is a plain grouped
    ``max`` over a struct ordered by those fields, so Spark combines rows
    map-side before the shuffle and a county-day with many deliveries never
    has to be gathered in one place.

    ``only_dates`` (a one-column frame of ``date``) restricts the result to
    those days.  Because the date is part of the grouping key, the
    restriction is applied to the raw rows, before any shuffle.

    ``with_fips=False`` leaves the county code out, so it is never read.
    Rows tied on (ingested_at, cases, deaths) carry the same counts, so the
    counts kept do not depend on it.
    """
    typed = typed_cases(raw).where(F.col("date").isNotNull())
    if only_dates is not None:
        days = only_dates.select(F.col(only_dates.columns[0]).alias("date")).where(F.col("date").isNotNull()).distinct()
        typed = typed.join(bounded_broadcast(days), "date", "left_semi")
    carried = ["ingested_at", "cases", "deaths"] + (["fips"] if with_fips else [])
    best = F.max(F.struct(*carried)).alias("best")
    out = [c for c in REVISION_COLUMNS if c in REVISION_KEYS or c in carried]
    return typed.groupBy(*REVISION_KEYS).agg(best).select(
        *[F.col(c) if c in REVISION_KEYS else F.col(f"best.{c}").alias(c) for c in out]
    )


def revision_history(deliveries: DataFrame) -> DataFrame:
    """Every published version of each county-day with the span it was current.

    ``deliveries`` has the raw feed's columns.  Of rows that reached the lake
    at the same moment the one with the greatest ``cases``, then ``deaths``
    (NULL lowest) counts, as in :func:`latest_revision`.  A row that repeats
    the counts before it starts no new version.  ``version`` counts from 1;
    a version holds from ``valid_from`` until just before ``valid_to``, which
    is the next one's start, or NULL for the current one.  So the spans of a
    county-day neither overlap nor leave a gap.

    Rows delivered together are combined before the shuffle; both windows
    then use one partitioning by county-day.
    """
    typed = typed_cases(deliveries).where(F.col("date").isNotNull())
    published = typed.groupBy(*REVISION_KEYS, "ingested_at").agg(F.max(F.struct("cases", "deaths")).alias("counts"))
    in_order = Window.partitionBy(*REVISION_KEYS).orderBy("ingested_at")
    changed = published.withColumn("before", F.lag("counts").over(in_order)).where(
        F.col("before").isNull() | ~F.col("counts").eqNullSafe(F.col("before"))
    )
    return changed.select(
        *REVISION_KEYS,
        F.row_number().over(in_order).cast("int").alias("version"),
        "counts.cases",
        "counts.deaths",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
    )


def known_at(history: DataFrame, instant: Column) -> DataFrame:
    """The versions of a :func:`revision_history` that were current at ``instant``."""
    return history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))


# Quarantine reasons, in the order the checks are applied.
CASE_CHECKS = ["bad_date", "unknown_state", "bad_fips", "negative_count"]


def validate_cases(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Every raw cases row with ``reason``: the first failing check, or NULL.

    Checks in order: ``bad_date`` (date NULL or not a real ``yyyy-MM-dd``),
    ``unknown_state`` (not exactly a State of the lookup), ``bad_fips``
    (present but not a valid area code) and ``negative_count`` (cases or
    deaths below zero).  NULL fips and NULL deaths are valid.  Repeats are
    kept; the lookup is unique on State so no row is repeated by the join.
    """
    lookup = states.select(_c(states, "State").alias("__known_state")).distinct()
    flagged = raw.join(
        bounded_broadcast(lookup), _c(raw, "state") == F.col("__known_state"), "left"
    )
    date_ok = parse_iso_date(_c(raw, "date")).isNotNull()
    fips_raw = _c(raw, "fips")
    cases, deaths = _c(raw, "cases"), _c(raw, "deaths")
    reason = (
        F.when(~date_ok, F.lit("bad_date"))
        .when(F.col("__known_state").isNull(), F.lit("unknown_state"))
        .when(fips_raw.isNotNull() & fips_string(fips_raw, 5).isNull(), F.lit("bad_fips"))
        .when((F.coalesce(cases, F.lit(0)) < 0) | (F.coalesce(deaths, F.lit(0)) < 0), F.lit("negative_count"))
    )
    return flagged.select(*[F.col(f"`{c}`") for c in raw.columns], reason.alias("reason"))


# Pairs of (cumulative total, the feed's own day-over-day column) in the tests feed.
TEST_INCREASE_PAIRS = [
    ("positive", "positiveIncrease"),
    ("negative", "negativeIncrease"),
    ("death", "deathIncrease"),
    ("hospitalizedCumulative", "hospitalizedIncrease"),
    ("totalTestResults", "totalTestResultsIncrease"),
]


def increase_over(total, window) -> "F.Column":
    """A running total's change from its last earlier non-NULL value.

    The first value's change is the value itself; a NULL total gives NULL;
    gaps are measured from the last known total and decreases stay negative.
    """
    previous = F.last(total, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.when(total.isNotNull(), total - F.coalesce(previous, F.lit(0)))


def tests_increase_audit(tests: DataFrame) -> DataFrame:
    """State-days where the tests feed's increase columns disagree with its totals.

    Exact repeated rows count once.  Per state in date order the computed
    increase of each total is compared with the published one; a row is
    reported when both are non-NULL and differ.  The window is partitioned
    by state, whose series is bounded by the number of days.
    """
    cols = ["date", "state"] + [c for pair in TEST_INCREASE_PAIRS for c in pair]
    base = tests.select(*[_c(tests, c).alias(c) for c in cols]).distinct()
    base = base.withColumn("date", parse_compact_date("date")).where(F.col("date").isNotNull())
    w = Window.partitionBy("state").orderBy("date")
    computed = base.select(
        "state",
        "date",
        *[increase_over(F.col(total), w).alias(f"{total}__computed") for total, _ in TEST_INCREASE_PAIRS],
        *[F.col(reported).alias(f"{total}__reported") for total, reported in TEST_INCREASE_PAIRS],
    )
    stacked = ", ".join(
        f"'{total}', `{total}__reported`, `{total}__computed`" for total, _ in TEST_INCREASE_PAIRS
    )
    long = computed.selectExpr(
        "state", "date", f"stack({len(TEST_INCREASE_PAIRS)}, {stacked}) AS (measure, reported, computed)"
    )
    return long.where(
        F.col("reported").isNotNull()
        & F.col("computed").isNotNull()
        & (F.col("reported") != F.col("computed"))
    ).select(
        "state",
        "date",
        "measure",
        F.col("reported").cast("bigint").alias("reported"),
        F.col("computed").cast("bigint").alias("computed"),
    )


__all__ = [
    "CASE_CHECKS",
    "REVISION_COLUMNS",
    "REVISION_KEYS",
    "TEST_INCREASE_PAIRS",
    "increase_over",
    "known_at",
    "latest_revision",
    "revision_history",
    "tests_increase_audit",
    "typed_cases",
    "validate_cases",
]
