"""Reading lake tables by path, and probing whether a path holds one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.sources import hadoop


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows and schema of the lake table at ``path``."""
    return spark.read.parquet(path)


def _is_hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable lake table.

    A missing path and a folder without data files (only hidden or
    bookkeeping entries, or nothing at all) are not tables.  Any other
    failure, such as a folder of CSV files or a corrupt file, is raised,
    never reported as absent.  Partitioned tables count.
    """
    if not hadoop.exists(spark, path):
        return False
    if not [n for n in hadoop.children(spark, path) if not _is_hidden(n)]:
        return False
    schema = spark.read.parquet(path).schema
    return len(schema.fields) > 0


__all__ = ["scan_table", "table_exists"]
