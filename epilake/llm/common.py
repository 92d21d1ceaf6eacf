"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.session import work_dir

#: Bits of the membership filter: 4 MiB, whatever the number of keys.
FILTER_BITS = 1 << 25
T = TypeVar("T")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    This cuts the lineage: later steps, and tasks repeated after a lost
    executor, see exactly the rows that were written.
    """
    spark = frame.sparkSession
    path = work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_bytes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes; a null text is empty."""
    return documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


_kept: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], T]) -> T:
    """What an operator keeps in this Python process from task to task.

    What another operator kept is dropped first, so a process that serves
    several in a row holds the memory of one at most.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def keep_nothing() -> None:
    """Drop what earlier tasks have kept, for an operator that needs its memory elsewhere."""
    _kept.clear()


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * _ODD
        values = (values ^ (values >> np.uint64(29))) * _ODD
        return values ^ (values >> np.uint64(32))


def running_start(frame: DataFrame, block: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one.

    Rows are ordered by ``block``, then ``order``.  Each block sums its own
    rows; the totals, one row per block, are summed in one small task.
    """
    earlier = (Window.unboundedPreceding, -1)
    totals = frame.groupBy(block).agg(F.sum(value).alias("_total"))
    blocks_before = F.sum("_total").over(Window.orderBy(block).rowsBetween(*earlier))
    bases = totals.select(block, F.coalesce(blocks_before, F.lit(0)).alias("_base"))
    rows_before = F.sum(value).over(Window.partitionBy(block).orderBy(order).rowsBetween(*earlier))
    inside = F.coalesce(rows_before, F.lit(0))
    return frame.withColumn("_inside", inside).join(bases, block).withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside")


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size that holds every hash of a long column.

    It answers "certainly absent" or "maybe present", so rows can be left out
    before a shuffle; an exact join has to follow.  Executors build it in
    pieces of 4 KiB, and the driver receives `FILTER_BITS` bits at most.
    """
    position = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
    pieces = (
        keys.select(position.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pieces:
        start = (row["piece"] - 1) * 4096
        bitmap[start : start + 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bitmap


def filter_hit(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which of these hashes may be in a `key_filter`."""
    bit = np.mod(hashes, np.int64(FILTER_BITS))
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & np.uint8(1) != 0


def keep_maybe(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``frame`` whose ``column`` is certainly not in ``keys``.

    A few rows too many may stay.  Used before a join that would otherwise
    shuffle whole texts that have no partner.
    """
    hashed = F.xxhash64(F.col(column).cast("long")).alias("_hash")
    bitmap = frame.sparkSession.sparkContext.broadcast(key_filter(keys.select(hashed), "_hash"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = filter_hit(batch.column(0).to_numpy(zero_copy_only=False), bitmap.value)
            yield batch.filter(pa.array(hit)).select(range(1, batch.num_columns))

    return frame.select(hashed, *[F.col(f"`{name}`") for name in frame.columns]).mapInArrow(kept, frame.schema)
