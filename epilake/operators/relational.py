"""Projection, renaming, filtering, lookup and summary helpers.

Spark resolves column names without regard to case by default; these helpers
make that explicit, so they behave the same whatever the session's
``spark.sql.caseSensitive`` setting is.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast to every task; larger
# ones are left to the planner, which picks a shuffle join.
LOOKUP_BROADCAST_MAX_ROWS = 100_000


def resolve_column(df: DataFrame, name: str) -> str:
    """The actual name of ``df``'s column that equals ``name`` ignoring case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"no column matches {name!r}; columns are {df.columns}")
    if len(matches) > 1 and name in matches:
        return name
    if len(matches) > 1:
        raise ValueError(f"column {name!r} is ambiguous among {matches}")
    return matches[0]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick columns in the requested order, matching names without case.

    Each output column carries the requested name; a name that matches no
    column is an error.
    """
    return df.select(*[F.col(f"`{resolve_column(df, n)}`").alias(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; names that are absent are ignored."""
    present = {}
    for old, new in mapping.items():
        matches = [c for c in df.columns if c.lower() == old.lower()]
        if matches:
            present[matches[0]] = new
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name without regard to case; absent names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns in place and append new ones, in one step.

    Later entries may use earlier ones: each is resolved against the frame
    that already holds the earlier results, and Spark collapses the chain
    into a single projection.
    """
    out = df
    for name, expr in columns.items():
        out = out.withColumn(name, expr)
    return out


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not NULL (empty text is not NULL)."""
    return df.where(F.col(f"`{resolve_column(df, column)}`").isNotNull())


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """A repeatable handful of rows: the first ``n`` in a total order.

    The order is ``order_by`` ascending with NULLs first; Spark runs this as a
    top-n per partition and a final merge, never as a full sort.
    """
    keys = [F.col(f"`{resolve_column(df, c)}`").asc_nulls_first() for c in order_by]
    return df.orderBy(*keys).limit(n)


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup for broadcast only after checking its size.

    The row count is measured (a cheap job on a lookup); a lookup above
    ``max_rows`` is returned unmarked so the planner falls back to a
    shuffle join instead of shipping it to every task.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    take: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add lookup columns to each fact row by an exact equi-join.

    ``take`` maps lookup column names to the names they get in the output.
    Keys compare exactly (case, spaces and accents matter) and NULL matches
    nothing.  With ``how='inner'`` unmatched fact rows are dropped; with
    ``'left'`` they stay with NULLs.  The lookup must be unique on its key,
    so no fact row is repeated.  The lookup side is broadcast when small.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    key_name = "__lookup_key"
    right = lookup.select(
        F.col(f"`{resolve_column(lookup, lookup_key)}`").alias(key_name),
        *[F.col(f"`{resolve_column(lookup, src)}`").alias(dst) for src, dst in take.items()],
    )
    joined = fact.join(
        bounded_broadcast(right), F.col(f"`{resolve_column(fact, fact_key)}`") == right[key_name], how
    )
    return joined.drop(right[key_name])


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``columns``; NULL counts as one value."""
    return df.select(*[F.col(f"`{resolve_column(df, c)}`") for c in columns]).distinct()


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` (every row counted).

    Each count is a partial-then-final aggregate over the table's own scan;
    the small per-table results are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<col>_min`` and ``<col>_max`` for each column; NULLs ignored."""
    aggs = []
    for c in columns:
        col = F.col(f"`{resolve_column(df, c)}`")
        aggs += [F.min(col).alias(f"{c}_min"), F.max(col).alias(f"{c}_max")]
    return df.agg(*aggs)


__all__ = [
    "LOOKUP_BROADCAST_MAX_ROWS",
    "bounded_broadcast",
    "count_rows",
    "derive_columns",
    "distinct_values",
    "drop_columns",
    "filter_not_null",
    "lookup_join",
    "min_max",
    "preview",
    "rename_columns",
    "resolve_column",
    "select_columns",
]
