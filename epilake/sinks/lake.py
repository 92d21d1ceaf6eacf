"""Lake tables: Parquet folders addressed by path.

Parquet enforces no schema and has no transaction log, so replacing a table
is done in two moves.  New rows are first written in full to a hidden staging
folder beside the table; only then is the old folder renamed aside, the
staging folder renamed in, and the old folder removed.  A failed write
therefore leaves the old table untouched and readable, and a plan may
overwrite the very table it reads.  The old folder is set aside under one fixed
name; :func:`recover` renames it back if a run stopped between the renames, and
has to come before any read that feeds a write.  Where only some partitions
are replaced, their new versions first wait together beside the table, so that
a stopped run can be finished.  This assumes one writer per table and is not
atomic for concurrent readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epilake.sources import hadoop
from epilake.sources.lake import table_exists


class SchemaMismatch(ValueError):
    """Incoming rows do not fit the table's schema under the chosen mode."""


class AmbiguousMerge(ValueError):
    """Several source rows match the same target row."""


def _split(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return parent, name


def _sibling(path: str, tag: str) -> str:
    parent, name = _split(path)
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


PREVIOUS = ".previous"
REPLACING = ".replacing"


def _aside(path: str) -> str:
    """Where the version of ``path`` that is being replaced waits."""
    parent, name = _split(path)
    return f"{parent}/.{name}{PREVIOUS}"


def _replacing(path: str) -> str:
    """Where complete new partitions wait to be moved into the table ``path``."""
    parent, name = _split(path)
    return f"{parent}/.{name}{REPLACING}"


def recover(spark: SparkSession, path: str) -> None:
    """Make a table whole again after a replacement that stopped half-way.

    New partitions that were complete are all moved in, so the table is as if
    that run had ended.  Where a folder is missing but its previous version
    was set aside, that version is renamed back.  Either way the table is
    wholly old or wholly new.
    """
    if hadoop.exists(spark, _replacing(path)):
        _move_partitions_in(spark, path)
        hadoop.rename(spark, _replacing(path), _sibling(path, "outdated"))
    if not hadoop.exists(spark, path):
        if hadoop.exists(spark, _aside(path)):
            hadoop.rename(spark, _aside(path), path)
        return
    names = set(hadoop.children(spark, path))
    for name in names:
        original = name[1:].removesuffix(PREVIOUS)
        if name == f".{original}{PREVIOUS}" and original not in names:
            hadoop.rename(spark, f"{path}/{name}", f"{path}/{original}")


def swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Make the fully written folder ``staged`` the table at ``path``.

    The old folder, if any, is renamed aside, the staged one renamed in,
    and only then is the old one removed; a failure between the renames
    puts the old folder back.  A version still set aside although the table
    exists is out of date; it makes room under another name.
    """
    aside = None
    if hadoop.exists(spark, path):
        aside = _aside(path)
        if hadoop.exists(spark, aside):
            hadoop.rename(spark, aside, _sibling(path, "outdated"))
        hadoop.rename(spark, path, aside)
    try:
        hadoop.rename(spark, staged, path)
    except Exception:
        if aside is not None:
            hadoop.rename(spark, aside, path)
        raise
    if aside is not None:
        hadoop.delete_tree(spark, aside)


def staging_path(path: str) -> str:
    """A fresh hidden sibling of ``path`` to stage a new version in."""
    return _sibling(path, "staging")


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as the new contents of the table at ``path``.

    The rows are staged first, then swapped in by renames (see the module
    notes).  ``partition_by`` writes a partitioned table; ``options`` are
    passed to the Parquet writer.
    """
    spark = df.sparkSession
    recover(spark, path)
    staging = staging_path(path)
    if partition_by:
        # Rows of a partition go to few tasks, so few files per partition;
        # adaptive execution splits a partition that is too large.
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    else:
        writer = df.write.mode("errorifexists")
    writer.options(**dict(options or {})).parquet(staging)
    if partition_by:
        _refuse_changed_partitions(df, staging, partition_by)
    swap_in(spark, staging, path)


def _refuse_changed_partitions(df: DataFrame, staging: str, columns: Sequence[str]) -> None:
    """Raise if a partition column would be read back as another type.

    Partition values live in folder names, so text such as ``01001`` would
    come back as a number.  The table itself is still untouched.
    """
    stored = df.sparkSession.read.parquet(staging).schema
    for column in columns:
        field = _find(stored, column)
        if field is not None and field.dataType != _find(df.schema, column).dataType:
            hadoop.delete_tree(df.sparkSession, staging)
            raise SchemaMismatch(f"partitions by {column!r} would turn its values into {field.dataType.simpleString()}")


def replace_partitions(df: DataFrame, path: str, column: str) -> list[str]:
    """Replace only the partitions of ``path`` (partitioned by ``column``)
    for which ``df`` holds rows; ``df`` must hold their complete new
    contents.  Other partitions are untouched.

    The rows are staged in full first.  One rename then gives the staged
    folder its fixed name, and from that moment the replacement counts as
    done: the partitions are swapped in one by one, and if the run stops
    between two of them, :func:`recover` moves in the rest.  Before that
    moment the table is untouched.  Returns the partition folder names
    replaced.
    """
    spark = df.sparkSession
    recover(spark, path)
    staging = staging_path(path)
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(staging)
    hadoop.rename(spark, staging, _replacing(path))
    names = _move_partitions_in(spark, path)
    hadoop.delete_tree(spark, _replacing(path))
    return names


def _move_partitions_in(spark: SparkSession, path: str) -> list[str]:
    """Swap every partition that waits for the table ``path`` into it."""
    names = sorted(n for n in hadoop.children(spark, _replacing(path)) if "=" in n)
    if names and not hadoop.exists(spark, path):
        hadoop.mkdirs(spark, path)
    for name in names:
        swap_in(spark, f"{_replacing(path)}/{name}", f"{path}/{name}")
    return names


def _find(schema: StructType, name: str):
    for field in schema.fields:
        if field.name.lower() == name.lower():
            return field
    return None


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Incoming rows shaped as ``schema`` (names compare without case).

    An incoming column the schema lacks, or one whose type differs, is an
    error; a schema column missing from the rows is filled with NULL.
    """
    extra = [c for c in df.schema.fields if _find(schema, c.name) is None]
    if extra:
        raise SchemaMismatch(f"columns not in the table: {[c.name for c in extra]}")
    out = []
    for field in schema.fields:
        incoming = _find(df.schema, field.name)
        if incoming is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if incoming.dataType != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {field.dataType.simpleString()} in the table "
                f"but {incoming.dataType.simpleString()} in the rows"
            )
        out.append(F.col(f"`{incoming.name}`").alias(field.name))
    return df.select(*out)


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace all rows, keeping and enforcing the existing table's schema.

    A new column or a changed type is an error that leaves the table
    unchanged; a missing column is written as NULL.  Without an existing
    table the rows' own schema is used.
    """
    spark = df.sparkSession
    recover(spark, path)
    parts = None
    if table_exists(spark, path):
        df = align_to_schema(df, spark.read.parquet(path).schema)
        parts = partition_columns(spark, path)
    replace_table(df, path, partition_by=parts)


def write_overwrite_schema(df: DataFrame, path: str) -> None:
    """Replace both the rows and the schema of the table."""
    replace_table(df, path)


def merged_schema(old: StructType, new: StructType) -> StructType:
    """Old columns in their order, then new columns the table lacked.

    Names compare without case; a column whose type differs is an error.
    """
    fields = list(old.fields)
    for field in new.fields:
        existing = _find(old, field.name)
        if existing is None:
            fields.append(field)
        elif existing.dataType != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {existing.dataType.simpleString()} in the table "
                f"but {field.dataType.simpleString()} in the rows"
            )
    return StructType(fields)


def write_merge_schema(df: DataFrame, path: str) -> None:
    """Replace the rows while extending the schema with incoming columns."""
    spark = df.sparkSession
    recover(spark, path)
    parts = None
    if table_exists(spark, path):
        df = align_to_schema(df, merged_schema(spark.read.parquet(path).schema, df.schema))
        parts = partition_columns(spark, path)
    replace_table(df, path, partition_by=parts)


def write_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> bool:
    """Create the table only if ``path`` holds none yet; True if written.

    A missing path or an empty folder counts as absent.
    """
    spark = df.sparkSession
    recover(spark, path)
    if table_exists(spark, path):
        return False
    replace_table(df, path, partition_by=partition_by)
    return True


def _align_source(source: DataFrame, schema: StructType) -> DataFrame:
    """Source rows in the target's column order and types (names without case)."""
    extra = [c.name for c in source.schema.fields if _find(schema, c.name) is None]
    if extra:
        raise SchemaMismatch(f"source columns not in the table: {extra}")
    cols = []
    for field in schema.fields:
        incoming = _find(source.schema, field.name)
        if incoming is None:
            raise SchemaMismatch(f"source lacks column {field.name!r}")
        col = F.col(f"`{incoming.name}`")
        if incoming.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return source.select(*cols)


def repeated_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys without a NULL that more than one row shares."""
    non_null = reduce(and_, [F.col(f"`{k}`").isNotNull() for k in keys])
    return source.where(non_null).groupBy(*keys).count().where(F.col("count") > 1).drop("count")


def ambiguous_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that more than one source row shares and some target row holds."""
    repeated = repeated_keys(source, keys)
    # The target is the streamed side, so a small set of repeated keys is
    # broadcast instead of shuffling the whole target.
    return target.select(*keys).join(repeated, list(keys), "left_semi")


def merged_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The upsert of ``source`` into ``target`` on ``keys``.

    A matched target row takes all source values (NULLs included, chosen by
    a presence marker, not by coalescing); unmatched source rows are
    inserted and unmatched target rows kept.  NULL keys never match,
    duplicate target rows are each updated, and duplicate unmatched source
    rows are each inserted.  The source must hold at most one row per key
    that the target holds (see :func:`ambiguous_keys`).

    The plan is a left outer join of target to source, which adaptive
    execution can split when a key is hot or turn into a broadcast of a
    small source; target rows with a NULL key skip the join entirely, so
    they never pile up in one task.  Source rows to insert are found by
    anti-joining the source against only those target keys the source
    touches (a semi join with the target streamed), so a small delivery
    never forces a shuffle of the whole target.
    """
    any_null = reduce(or_, [F.col(f"`{k}`").isNull() for k in keys])
    t = target.where(~any_null)
    s = source.where(~any_null)
    renamed = s.select(*[F.col(f"`{c}`").alias(f"s__{c}") for c in source.columns], F.lit(True).alias("s__present"))
    cond = reduce(and_, [F.col(f"`{k}`") == F.col(f"`s__{k}`") for k in keys])
    from_source = F.col("s__present").isNotNull()
    updated = t.join(renamed, cond, "left").select(
        *[F.when(from_source, F.col(f"`s__{c}`")).otherwise(F.col(f"`{c}`")).alias(c) for c in target.columns]
    )
    touched = t.select(*keys).join(s.select(*keys), list(keys), "left_semi")
    inserted = source.join(touched, list(keys), "left_anti")
    kept_null_keys = target.where(any_null)
    return updated.unionByName(kept_null_keys).unionByName(inserted.select(*target.columns))


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns a table folder is partitioned by, outermost first."""
    columns = []
    while True:
        folders = [n for n in hadoop.children(spark, path) if "=" in n and not n.startswith((".", "_"))]
        if not folders:
            return columns
        columns.append(folders[0].split("=", 1)[0])
        path = f"{path}/{folders[0]}"


def merge_upsert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str] | None = None,
) -> None:
    """Upsert ``source`` into the table at ``path`` on ``keys``.

    ``keys`` defaults to all columns.  Several source rows matching one
    target row is an error raised before anything is written, leaving the
    table unchanged.  The merged table replaces the old one by a staged
    swap, with the same partitions.  When the table is partitioned by one
    column and that is a key, only the partitions the source touches are
    read, merged and replaced.
    """
    recover(spark, path)
    target = spark.read.parquet(path)
    key_names = [(_find(target.schema, k) or _missing_key(k)).name for k in (keys or target.columns)]
    # The source feeds the ambiguity check and three joins; keep it rather
    # than recompute it each time (a lost block is recomputed from lineage).
    src = _align_source(source, target.schema).persist()
    try:
        parts = partition_columns(spark, path)
        scoped = len(parts) == 1 and parts[0] in key_names
        if scoped:
            part = parts[0]
            touched = [r[0] for r in src.select(part).where(F.col(part).isNotNull()).distinct().collect()]
            # The NULL partition is always rewritten whole, so NULL-keyed
            # source rows are added to, not substituted for, its rows.
            target = target.where(F.col(part).isin(touched) | F.col(part).isNull())
        # The target is searched only if the source repeats a key at all.
        repeats = repeated_keys(src, key_names).limit(1).collect()
        clash = repeats and ambiguous_keys(target, src, key_names).limit(1).collect()
        if clash:
            raise AmbiguousMerge(f"several source rows match the target row with key {clash[0].asDict()}")
        merged = merged_rows(target, src, key_names)
        if scoped:
            replace_partitions(merged, path, part)
        else:
            replace_table(merged, path, partition_by=parts)
    finally:
        src.unpersist()


def _missing_key(name: str):
    raise SchemaMismatch(f"key column {name!r} is not in the table")


# Writer options of an export: no job-success marker file, so a bulk loader
# reading every object under the export prefix sees only Parquet data files.
EXPORT_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def export_parquet(
    spark: SparkSession,
    table_path: str,
    export_path: str,
    columns: Sequence[str] | Mapping[str, str],
) -> None:
    """Leave a table as plain Parquet in warehouse column order at its own path.

    ``columns`` lists the table's columns in the order wanted, or maps each
    table column to its warehouse name.  The files need no table log or
    metadata to be read; the table itself is only read.
    """
    if export_path.rstrip("/") == table_path.rstrip("/"):
        raise ValueError("the export must go to a path separate from the table")
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    df = spark.read.parquet(table_path)
    replace_table(
        df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]),
        export_path,
        options=EXPORT_WRITE_OPTIONS,
    )


__all__ = [
    "AmbiguousMerge",
    "SchemaMismatch",
    "align_to_schema",
    "ambiguous_keys",
    "export_parquet",
    "merge_upsert",
    "merged_rows",
    "merged_schema",
    "partition_columns",
    "recover",
    "repeated_keys",
    "replace_partitions",
    "staging_path",
    "swap_in",
    "replace_table",
    "write_if_absent",
    "write_merge_schema",
    "write_overwrite",
    "write_overwrite_schema",
]
