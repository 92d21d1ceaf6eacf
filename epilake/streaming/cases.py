"""Streaming upkeep of the lake cases table and of per-state daily totals.

New files of the cases feed are read as a stream.  Each micro-batch is
merged into a lake table under a keep-the-newest rule (latest
``ingested_at``, then greatest ``cases``, then greatest ``deaths``).  Tables
are partitioned by the month of ``date`` and only the months a batch touches
are rewritten, so late rows revise old days without rewriting the table,
and each rewrite is staged and swapped in.  The rule is
idempotent, and progress is recorded in the query's checkpoint after each
batch commits, so a stop at any point followed by a restart, or a replay of
rows already processed, gives the same table with nothing lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epilake.operators import datasets as D
from epilake.operators import revisions as R
from epilake.sinks.lake import recover, replace_partitions
from epilake.sources.lake import table_exists

# Lake cases table: key, then the columns kept from the newest delivery.
INGEST_KEYS = ["date", "state_full", "county"]
INGEST_COLUMNS = ["date", "county", "state_full", "fips", "cases", "deaths", "code", "ingested_at"]


def newest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the newest delivery by (ingested_at, cases, deaths).

    A grouped ``max`` over a struct, combined map-side before the shuffle.
    """
    rest = [c for c in columns if c not in keys and c not in ("ingested_at", "cases", "deaths")]
    best = F.max(F.struct("ingested_at", "cases", "deaths", *rest)).alias("best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in columns])


PARTITION_COLUMN = "month"


def write_months(df: DataFrame, table_path: str, partition: str = PARTITION_COLUMN) -> None:
    """Replace the month partitions ``df`` covers.

    The write rebalances rows by month: small batches produce few files,
    and adaptive execution splits a busy month over several tasks.
    """
    by_month = df.withColumn(partition, F.trunc("date", "month"))
    replace_partitions(by_month, table_path, partition)


def merge_newest(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    keys: Sequence[str],
    columns: Sequence[str],
    partition: str = PARTITION_COLUMN,
) -> list:
    """Fold a batch into the month-partitioned table, rewriting touched months only.

    Returns the first days of the months the batch touched (gathered on the
    Spark driver; a batch spans few months).  The batch is used twice, so
    callers persist it; a lost cached block is simply recomputed from the
    batch's files.
    """
    batch = newest_per_key(batch, keys, columns)
    months = [r[0] for r in batch.select(F.trunc("date", "month")).distinct().collect()]
    if not months:
        return []
    # A month that a stopped run left aside has to be back before it is read.
    recover(spark, table_path)
    if table_exists(spark, table_path):
        stored = read_table(spark, table_path, columns, months, partition)
        batch = newest_per_key(stored.unionByName(batch), keys, columns)
    write_months(batch, table_path, partition)
    return months


def read_table(
    spark: SparkSession,
    table_path: str,
    columns: Sequence[str],
    months: list | None = None,
    partition: str = PARTITION_COLUMN,
) -> DataFrame:
    """A month-partitioned lake table in its column order, optionally only some months.

    Selecting months prunes partitions, so only their files are read.
    """
    df = spark.read.parquet(table_path)
    if months is not None:
        df = df.where(F.col(partition).isin(months))
    return df.select(*columns)


def start_stream(
    spark: SparkSession,
    source_glob: str,
    schema: StructType,
    checkpoint: str,
    handle,
    files_per_batch: int | None,
):
    """Start a stream over the files that are there, handled batch by batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source_glob).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_cases_stream(
    spark: SparkSession,
    source_glob: str,
    schema: StructType,
    states: DataFrame,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest every available file of the cases feed into the lake cases table.

    Rows are typed and coded as the cases load does (unlisted states and
    NULL or invalid dates dropped), then merged on (date, state_full,
    county).  Runs until the available files are processed and returns the
    table read back.  All available files are one batch, because each batch
    rewrites the months it touches; ``files_per_batch`` sets a limit.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = D.load_cases(batch, states).where(F.col("date").isNotNull()).persist()
        try:
            merge_newest(spark, typed, table_path, INGEST_KEYS, INGEST_COLUMNS)
        finally:
            typed.unpersist()

    query = start_stream(spark, source_glob, schema, checkpoint, handle, files_per_batch)
    query.awaitTermination()
    return read_table(spark, table_path, INGEST_COLUMNS)


REVISION_KEYS = ["date", "state", "county"]
REVISION_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths", "ingested_at"]
TOTALS_COLUMNS = ["state", "date", "cases", "deaths", "counties"]


def state_totals(revisions: DataFrame) -> DataFrame:
    """Per-state sums of the counties' current rows for each date."""
    return revisions.groupBy("state", "date").agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.count(F.lit(1)).alias("counties"),
    )


def stream_state_totals(
    spark: SparkSession,
    source_glob: str,
    schema: StructType,
    revisions_path: str,
    totals_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-state daily totals from the cases stream.

    Each batch revises the current-revision table (territories included,
    NULL or invalid dates ignored) for the months it touches, then recomputes
    the totals of exactly those months, so late and restated rows revise
    earlier days.  Returns the totals table read back.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = R.typed_cases(batch).where(F.col("date").isNotNull()).persist()
        try:
            months = merge_newest(spark, typed, revisions_path, REVISION_KEYS, REVISION_COLUMNS)
        finally:
            typed.unpersist()
        if months:
            current = read_table(spark, revisions_path, REVISION_COLUMNS, months)
            write_months(state_totals(current).select(*TOTALS_COLUMNS), totals_path)

    query = start_stream(spark, source_glob, schema, checkpoint, handle, files_per_batch)
    query.awaitTermination()
    return read_table(spark, totals_path, TOTALS_COLUMNS)


__all__ = [
    "INGEST_COLUMNS",
    "INGEST_KEYS",
    "ingest_cases_stream",
    "merge_newest",
    "newest_per_key",
    "read_table",
    "start_stream",
    "state_totals",
    "stream_state_totals",
]
