"""The warehouse: four catalog tables of a star schema, stored as Parquet.

Facts ``covid_cases`` and ``covid_tests``, dimensions ``populations`` and
``time``.  Tables live in a database of the session catalog whose location
the caller chooses.  ``insertInto`` binds columns by position, so every load
first selects the incoming columns by name in the table's order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column definitions of the four warehouse tables, in table order.
WAREHOUSE_TABLES = {
    "covid_cases": (
        "date DATE, county STRING, state_full STRING, fips STRING, "
        "cases BIGINT, deaths BIGINT, code STRING"
    ),
    "covid_tests": (
        "date DATE, state_full STRING, positive BIGINT, negative BIGINT, death BIGINT, "
        "total BIGINT, hash STRING, dateChecked STRING, totalTestResults BIGINT, fips STRING, "
        "deathIncrease BIGINT, hospitalizedIncrease BIGINT, negativeIncrease BIGINT, "
        "positiveIncrease BIGINT, totalTestResultsIncrease BIGINT, hospitalized BIGINT, pending BIGINT"
    ),
    "populations": "Id STRING, Id2 BIGINT, County STRING, state STRING, pop_estimate_2018 BIGINT, fips STRING",
    "time": "date STRING, date_ts DATE, day INT, week INT, month INT, year INT, weekday INT",
}

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def table_columns(table: str) -> list[str]:
    """Column names of a warehouse table, in table order."""
    return [part.strip().split(" ")[0] for part in WAREHOUSE_TABLES[table].split(",")]


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the warehouse database at ``location`` if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)} LOCATION '{location}'")


def drop_tables(spark: SparkSession, database: str, tables: Sequence[str] = tuple(WAREHOUSE_TABLES)) -> None:
    """Drop every warehouse table that exists (all four, so reruns start clean)."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(database)}.{_ident(table)}")


def create_tables(spark: SparkSession, database: str, tables: Sequence[str] = tuple(WAREHOUSE_TABLES)) -> None:
    """Create the empty, typed warehouse tables that are absent."""
    for table in tables:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_ident(database)}.{_ident(table)} "
            f"({WAREHOUSE_TABLES[table]}) USING parquet"
        )


def _qualified(database: str, table: str) -> str:
    return f"{_ident(database)}.{_ident(table)}"


def insert_select(df: DataFrame, database: str, table: str, columns: Sequence[str] | None = None) -> None:
    """Append a query result to a table, matching columns by name.

    ``columns`` names the target columns the rows fill (default: all of
    the table's); the rows' columns are matched to them by name without
    case, whatever their order, and target columns not named are NULL.
    """
    spark = df.sparkSession
    target = spark.table(_qualified(database, table))
    named = [c.lower() for c in (columns or target.columns)]
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in named if c not in by_lower]
    if missing:
        raise ValueError(f"the rows lack target columns {missing}")
    ordered = []
    for field in target.schema.fields:
        if field.name.lower() in named:
            ordered.append(F.col(f"`{by_lower[field.name.lower()]}`").cast(field.dataType).alias(field.name))
        else:
            ordered.append(F.lit(None).cast(field.dataType).alias(field.name))
    df.select(*ordered).write.insertInto(_qualified(database, table))


def copy_parquet(spark: SparkSession, prefix: str, database: str, table: str) -> None:
    """Append every Parquet file under ``prefix`` to a table.

    The files' columns are selected by name in the table's order before the
    positional insert, so the binding is right whatever order they were
    written in.  Each call appends again.
    """
    rows = spark.read.option("recursiveFileLookup", "true").parquet(prefix)
    insert_select(rows, database, table)


__all__ = [
    "WAREHOUSE_TABLES",
    "copy_parquet",
    "create_database",
    "create_tables",
    "drop_tables",
    "insert_select",
    "table_columns",
]
