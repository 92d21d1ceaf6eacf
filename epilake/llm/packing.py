"""Packing token sequences of documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import text_bytes, written
from epilake.llm.tokens import tokenizer_path, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = "size int, items array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>"
#: Texts that are encoded at once, and items that one packing step holds in memory.
TEXTS_AT_ONCE, ITEMS_AT_ONCE = 256, 50_000


def token_pieces(documents: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut it at ``capacity``.

    Result per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of the
    document before the piece), ``length`` and ``ids_crc32`` over the ids as
    little-endian unsigned 32-bit integers.  A null or empty text is one piece
    that holds the end id alone.
    """
    path, end, width = tokenizer_path(tokenizer), end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        own = ids[start : start + width]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds, strict=True)], names)

    return text_bytes(documents).mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: the indexes of the items in each bin.

    An item goes into the fullest bin that still has room for it.  The bins
    are kept by their free space, and one integer has a bit for each free
    space that occurs, so finding the bin takes the same time for any number.
    """
    bins: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurs = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = occurs >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            into = by_free[free].pop()
            if not by_free[free]:
                occurs ^= 1 << free
            bins[into].append(item)
        else:
            free, into = capacity, len(bins)
            bins.append([item])
        free -= size
        by_free[free].append(into)
        occurs |= 1 << free
    return bins


def merge_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack the bins of each partition, as items, into fuller bins."""

    def merged(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for members in best_fit([row["size"] for row in rows], capacity):
            items, offset = [], 0
            for k in members:
                items += [item | {"offset": item["offset"] + offset} for item in rows[k]["items"]]
                offset += rows[k]["size"]
            out.append({"size": offset, "items": items})
        return pa.RecordBatch.from_pylist(out, schema)

    item = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
    schema = pa.schema([("size", pa.int32()), ("items", pa.list_(item))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            rows += batch.to_pylist()
            if len(rows) >= ITEMS_AT_ONCE:
                yield merged(rows)
                rows = []
        if rows:
            yield merged(rows)

    return bins.mapInArrow(pack, BINS)


def pack_sequences(pieces: DataFrame, capacity: int = 2048, slack: int = 16) -> DataFrame:
    """Pack pieces into as few sequences of ``capacity`` ids as best fit finds.

    Each partition packs its own pieces.  Bins with at most ``slack`` free
    places are done; the others are dealt to fewer partitions and packed again
    as items, until one partition held them all or a round closes hardly any.
    A partition never holds more than `ITEMS_AT_ONCE` of them at a time.

    Adds ``sequence_id`` and ``offset``, the place in the sequence; the offsets
    of a sequence have no gaps.  An empty table gives an empty result.
    """
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    bins = written(merge_bins(pieces.select(F.col("length").cast("int").alias("size"), F.array(item).alias("items")), capacity), "bins")
    full = F.col("size") >= capacity - slack
    done, left = bins.where(full), bins.where(~full)
    count = left.count()
    while count > 1:
        parts = -(-count // ITEMS_AT_ONCE)
        bins = written(merge_bins(left.repartition(parts), capacity), "bins")
        before, count = count, bins.where(~full).count()
        done, left = done.union(bins.where(full)), bins.where(~full)
        if parts == 1 or count > 0.95 * before:
            break
    numbered = written(done.union(left).withColumn("sequence_id", F.monotonically_increasing_id()), "sequences")
    return numbered.select("sequence_id", F.inline("items")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
