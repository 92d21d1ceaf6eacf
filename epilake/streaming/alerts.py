"""Alerts for new outbreaks, raised while the cases feed arrives.

A county is judged at every moment at which rows of it reached the lake, by
what was known then.  So the alerts follow from the delivered rows alone: rows
that arrive late, twice or in other batches lead to the same alerts, and an
alert that turns out to be wrong is taken back.

Delivered rows are appended to a table and read back without repeats; a
batch that is processed again adds nothing new.  Both tables are partitioned
by a hash of the county, and only the partitions a batch touches are read and
their alerts replaced.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epilake.operators import revisions as R
from epilake.operators.analytics import PER_100K
from epilake.operators.counties import GAP_DAYS, HIGH_RATE, population_by_code
from epilake.sinks.lake import recover, replace_partitions
from epilake.sources.lake import table_exists
from epilake.streaming.cases import start_stream

#: Partitions of the counties in the tables of deliveries and alerts.
BUCKETS = 32
ALERTS = "state string, county string, alerted_at timestamp_ntz, date date, week_cases bigint, rate double"


def high_moments(rows: Iterable[tuple], high_rate: float = HIGH_RATE) -> Iterator[tuple]:
    """The moments at which one county's weekly cases per resident were high.

    ``rows`` are (moment, day number, cases, code, population of the code),
    sorted by moment and then cases and deaths, so that the last row of a day
    is its current one.  Gives moment, latest day, its cases less those of
    the latest day at least a week before, and their rate.
    """
    counts: dict[int, int] = {}
    days: list[int] = []
    code, people = "", 0.0
    rows = list(rows)
    for k, (moment, day, cases, own_code, population) in enumerate(rows):
        if day not in counts:
            insort(days, day)
        counts[day] = cases
        if own_code and own_code > code:
            code, people = own_code, population
        if k + 1 < len(rows) and rows[k + 1][0] == moment:
            continue
        earlier = bisect_right(days, days[-1] - 7)
        week = counts[days[-1]] - (counts[days[earlier - 1]] if earlier else 0)
        if people > 0 and week * PER_100K / people >= high_rate:
            yield moment, days[-1], week, week * PER_100K / people


def county_alerts(deliveries: DataFrame, populations: DataFrame, high_rate: float = HIGH_RATE, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per alert of each county.

    ``deliveries`` are typed rows of the cases feed with valid dates.  A high
    moment raises an alert unless the high moment before it stood at a date at
    most ``gap_days`` earlier.  A county's rows are one group, bounded by its
    days and their revisions.
    """
    people = population_by_code(populations)
    rows = deliveries.select("state", "county", F.unix_date("date").alias("day"), "ingested_at", "cases", "deaths", "fips").distinct()

    def found(county: pd.DataFrame) -> pd.DataFrame:
        ordered = county.sort_values(["ingested_at", "cases", "deaths"], na_position="first")
        columns = [ordered[name].tolist() for name in ("ingested_at", "day", "cases", "fips", "population")]
        alerts, last = [], None
        for moment, day, week, rate in high_moments(zip(*columns, strict=True), high_rate):
            if last is None or day - last > gap_days:
                alerts.append((moment, day, week, rate))
            last = day
        out = pd.DataFrame(alerts, columns=["alerted_at", "day", "week_cases", "rate"])
        out.insert(0, "county", county["county"].iloc[0])
        out.insert(0, "state", county["state"].iloc[0])
        return out

    schema = "state string, county string, alerted_at timestamp_ntz, day int, week_cases bigint, rate double"
    alerts = rows.join(people, "fips", "left").groupBy("state", "county").applyInPandas(found, schema)
    return alerts.select("state", "county", "alerted_at", F.date_from_unix_date("day").alias("date"), "week_cases", "rate")


def watch_outbreaks(
    spark: SparkSession,
    source_glob: str,
    schema: StructType,
    populations: DataFrame,
    deliveries_path: str,
    alerts_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the alerts current for every available file of the cases feed.

    Rows with a NULL or invalid date are ignored.  Progress is recorded in
    ``checkpoint`` after a batch is done.  Returns the alerts table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("state", "county"), F.lit(BUCKETS)).cast("int")
        typed = R.typed_cases(batch).where(F.col("date").isNotNull()).withColumn("bucket", bucket).persist()
        try:
            touched = [row["bucket"] for row in typed.select("bucket").distinct().collect()]
            if not touched:
                return
            typed.write.mode("append").partitionBy("bucket").parquet(deliveries_path)
        finally:
            typed.unpersist()
        known = spark.read.parquet(deliveries_path).where(F.col("bucket").isin(touched))
        alerts = county_alerts(known, populations).withColumn("bucket", bucket)
        # A row without a county stands for each bucket, so that one whose alerts are all gone is replaced too.
        marks = spark.createDataFrame([(k,) for k in touched], "bucket int")
        replace_partitions(alerts.unionByName(marks, allowMissingColumns=True), alerts_path, "bucket")

    start_stream(spark, source_glob, schema, checkpoint, handle, files_per_batch).awaitTermination()
    recover(spark, alerts_path)
    if not table_exists(spark, alerts_path):
        return spark.createDataFrame([], ALERTS)
    return spark.read.parquet(alerts_path).where(F.col("state").isNotNull()).drop("bucket")


__all__ = ["county_alerts", "high_moments", "watch_outbreaks"]
