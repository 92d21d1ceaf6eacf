"""Profiling every column of a table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType, TimestampType

PROFILE_KEYS = "key string, table_name string, column_name string"


def _profile_values(stacked: DataFrame, kind: DataType | None) -> DataFrame:
    """Profile of each ``key`` in stacked columns of one type (None: any other, as text).

    Equal values are counted in each task before they are shuffled, so a
    dominant value is no burden and what is shuffled are the distinct values.
    Only the count is kept beside a value: text there would make Spark sort all
    rows instead of hashing them.
    """
    values = stacked.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    ends = {"min_number": number, "max_number": number, "min_text": text, "max_text": text}
    for end, extreme in (("min", F.min("value")), ("max", F.max("value"))):
        if isinstance(kind, NumericType):
            ends[f"{end}_number"] = extreme.cast("double")
        elif isinstance(kind, StringType):
            ends[f"{end}_text"] = extreme
        elif isinstance(kind, TimestampType | TimestampNTZType):
            ends[f"{end}_text"] = F.date_format(extreme, "yyyy-MM-dd HH:mm:ss")
    return values.groupBy("key").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.col("n"))).alias("top_rows"),
        *[column.alias(name) for name, column in ends.items()],
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: missing, distinct, dominant and extreme values.

    Tables without rows have their columns listed too.  Columns of one type are
    stacked over all tables and counted together, as the values they are.
    """
    keys, stacks = [], {}
    for table_name, table in tables.items():
        columns = {}
        for field in table.schema.fields:
            key, column, kind = str(len(keys)), F.col(f"`{field.name}`"), field.dataType
            keys.append((key, table_name, field.name))
            if not isinstance(kind, NumericType | StringType | TimestampType | TimestampNTZType):
                column, kind = column.cast("string"), None
            columns.setdefault(kind, {})[key] = column.alias(key)
        for kind, named in columns.items():
            stacks.setdefault(kind, []).append(table.select(*named.values()).unpivot([], list(named), "key", "value"))
    found = [_profile_values(reduce(DataFrame.union, parts), kind) for kind, parts in stacks.items()]
    spark = next(iter(tables.values())).sparkSession
    joined = spark.createDataFrame(keys, PROFILE_KEYS).join(reduce(DataFrame.unionByName, found), "key", "left")
    return joined.fillna(0, ["rows", "nulls", "distinct_values", "top_rows"]).select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", "top_rows", "min_number", "max_number", "min_text", "max_text"
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Missing, distinct, dominant and extreme values of each column of one table."""
    return profile_tables({"": table}).drop("table_name")


__all__ = ["profile_columns", "profile_tables"]
