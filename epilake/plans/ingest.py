"""Jobs that keep the lake's cases table current and clean.

They write tables under a fresh folder in the session's checkpoint location
(shared storage on a cluster) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.operators import datasets as D
from epilake.operators import revisions as R
from epilake.session import read_feed, work_dir
from epilake.sinks.lake import merge_upsert, recover, replace_table, staging_path, swap_in
from epilake.sources import hadoop
from epilake.plans.analyses import CASES_LATEST_REVISION_SQL
from epilake.plans.datasets import ISO_DATE_SQL, fips_sql
from epilake.sources.lake import table_exists
from epilake.streaming.cases import INGEST_COLUMNS, INGEST_KEYS, merge_newest


# Folder name Spark gives the partition of rows whose partition value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def split_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows to one table and the others, with reason, to another.

    One pass: the rows are written once, partitioned by ``reason``, into a
    staging folder.  The partition of valid rows (NULL reason) holds exactly
    the original columns and becomes the clean table; the remaining
    partitions form the quarantine, partitioned by reason.  Both are then
    swapped in by renames.
    """
    spark = validated.sparkSession
    for path in (clean_path, quarantine_path):
        recover(spark, path)
    staging = staging_path(quarantine_path)
    validated.write.mode("errorifexists").partitionBy("reason").parquet(staging)
    valid_part = f"{staging}/reason={NULL_PARTITION}"
    if hadoop.exists(spark, valid_part):
        clean_stage = staging_path(clean_path)
        hadoop.rename(spark, valid_part, clean_stage)
        swap_in(spark, clean_stage, clean_path)
    else:
        replace_table(validated.where(F.lit(False)).drop("reason"), clean_path)
    if any(n.startswith("reason=") for n in hadoop.children(spark, staging)):
        swap_in(spark, staging, quarantine_path)
    else:
        hadoop.delete_tree(spark, staging)
        replace_table(validated.where(F.lit(False)), quarantine_path)


def validate_cases_feed(spark: SparkSession, cases: DataFrame, states: DataFrame, root: str) -> DataFrame:
    """Validate the raw cases feed into ``root/clean`` and ``root/quarantine``.

    Returns every input row once, with its reason (NULL when valid), read
    back from the two tables.
    """
    validated = R.validate_cases(cases, states)
    split_validated(validated, f"{root}/clean", f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/clean").withColumn("reason", F.lit(None).cast("string"))
    quarantine = spark.read.parquet(f"{root}/quarantine")
    return clean.unionByName(quarantine.select(*clean.columns))


def cases_feed_validation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Split the raw cases feed into a clean table and a quarantine with reasons."""
    return validate_cases_feed(
        spark,
        read_feed(spark, feed_dir, "county_cases"),
        read_feed(spark, feed_dir, "state_codes"),
        work_dir(spark, "cases-validation"),
    )


def upsert_corrections(spark: SparkSession, table_path: str, corrections: DataFrame) -> DataFrame:
    """Merge a corrections delivery into the current cases table at ``table_path``.

    Corrections are typed like the feed (date parsed, fips normalised) and
    matched exactly on (date, state, county).  Returns the merged table.
    """
    merge_upsert(spark, table_path, R.typed_cases(corrections), R.REVISION_KEYS)
    return spark.read.parquet(table_path)


def cases_upsert_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the current cases table, then merge the corrections delivery into it."""
    path = f"{work_dir(spark, 'cases-upsert')}/cases"
    replace_table(R.latest_revision(read_feed(spark, feed_dir, "county_cases")), path)
    return upsert_corrections(spark, path, read_feed(spark, feed_dir, "case_corrections"))


#: The partition column of the ingested cases table: the first day of the month.
MONTH_COLUMN = "month_start"


def ingest_delivery(spark: SparkSession, table_path: str, delivery: str, states: DataFrame) -> list:
    """Fold one delivery folder of the cases feed into the cases table.

    ``delivery`` holds Parquet files with the feed's columns.  Rows are typed
    and coded as :func:`~epilake.operators.datasets.load_cases` does; those
    with a NULL or invalid date or an unlisted state are dropped.  The table
    keeps one row per (date, state, county): the latest ``ingested_at``,
    then the greatest cases, deaths and fips.  So deliveries may be split,
    repeated or arrive in any order, and a run that stopped is simply run
    again.  Only the months with delivered rows are read and rewritten.

    Returns the first days of those months.
    """
    typed = D.load_cases(spark.read.parquet(delivery), states).where(F.col("date").isNotNull()).persist()
    try:
        return merge_newest(spark, typed, table_path, INGEST_KEYS, INGEST_COLUMNS, MONTH_COLUMN)
    finally:
        typed.unpersist()


def ingested_cases(spark: SparkSession, table_path: str) -> DataFrame:
    """The cases table that :func:`ingest_delivery` keeps; no rows if none was ingested yet."""
    recover(spark, table_path)
    if not table_exists(spark, table_path):
        types = "date date, county string, state_full string, fips string, cases bigint, deaths bigint, code string, ingested_at timestamp_ntz"
        return spark.createDataFrame([], f"{types}, {MONTH_COLUMN} date")
    return spark.read.parquet(table_path).select(*INGEST_COLUMNS, MONTH_COLUMN)


def county_cases_partitioned_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest the cases feed, then its corrections, into one table partitioned by month."""
    table = f"{work_dir(spark, 'cases-ingest')}/cases"
    for delivery in ("county_cases", "case_corrections"):
        ingest_delivery(spark, table, f"{feed_dir.rstrip('/')}/{delivery}.parquet", read_feed(spark, feed_dir, "state_codes"))
    return ingested_cases(spark, table)


_DELIVERED = "date, county, state, fips, cases, deaths, ingested_at"

# SQL (DuckDB dialect) stating the cases table after the feed and its corrections were ingested.
COUNTY_CASES_PARTITIONED_INGEST_SQL = f"""
WITH delivered AS (
  SELECT {ISO_DATE_SQL.format(x='c.date')} AS date, c.county, s.State AS state_full, {fips_sql('c.fips', 5)} AS fips,
         c.cases, c.deaths, s.Code AS code, c.ingested_at
  FROM (SELECT {_DELIVERED} FROM county_cases UNION ALL SELECT {_DELIVERED} FROM case_corrections) c
  JOIN state_codes s ON c.state = s.State),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, state_full, county
    ORDER BY ingested_at DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST, fips DESC NULLS LAST) AS place
  FROM delivered WHERE date IS NOT NULL)
SELECT date, county, state_full, fips, cases, deaths, code, ingested_at, CAST(date_trunc('month', date) AS DATE) AS month_start
FROM ranked WHERE place = 1
"""


# SQL (DuckDB dialect) stating the rows of: each raw cases row with the first failing check, or NULL.
CASES_FEED_VALIDATION_SQL = f"""
SELECT c.*, CASE
  WHEN TRY_CAST(CASE WHEN regexp_matches(c.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN c.date END AS DATE) IS NULL THEN 'bad_date'
  WHEN NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.State = c.state) THEN 'unknown_state'
  WHEN c.fips IS NOT NULL AND {fips_sql('c.fips', 5)} IS NULL THEN 'bad_fips'
  WHEN coalesce(c.cases, 0) < 0 OR coalesce(c.deaths, 0) < 0 THEN 'negative_count'
END AS reason
FROM county_cases c
"""

# SQL (DuckDB dialect) stating the rows of: the current cases table after merging the corrections.
CASES_UPSERT_CORRECTIONS_SQL = f"""
WITH target AS ({CASES_LATEST_REVISION_SQL}),
source AS (
  SELECT TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN date END AS DATE) AS date,
         county, state, {fips_sql('fips', 5)} AS fips, cases, deaths, ingested_at
  FROM case_corrections)
SELECT s.* FROM source s
UNION ALL
SELECT t.* FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.date = t.date AND s.state = t.state AND s.county = t.county)
"""
