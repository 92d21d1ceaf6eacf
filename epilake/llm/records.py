"""Token ids in length-delimited binary record files with a separate index.

A record is::

    length    8 bytes, little-endian: bytes of the payload
    checksum  4 bytes: masked CRC-32 of the length's bytes
    payload   document id (8 bytes, signed), bytes per token id (1 byte), the ids
    checksum  4 bytes: masked CRC-32 of the payload
    end mark  one line feed

Ids take two bytes each where the vocabulary allows it, which halves the files.
A checksum is masked (rotated right by 15 bits, plus a constant) so that a
checksum over data that holds checksums stays useful.  Spark's own text writer
puts the records into files, so files appear only when their task has
committed, on any file system that Spark can write to.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.common import running_start, text_bytes
from epilake.llm.tokens import tokenizer_path, word_encoder

INDEX = "file string, part int, offset long, length long, doc_id long, n_tokens long, ids_crc32 long"
#: Bytes of text that go into one file, about; a file is read as a whole.
FILE_BYTES = 64 << 20
TEXTS_AT_ONCE = 256
MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame_record(doc_id: int, ids: bytes, width: int = 4) -> bytes:
    """One record without its end mark; ``ids`` has 4 bytes per token id, the record ``width``."""
    payload = struct.pack("<qB", doc_id, width) + np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def parse_records(data: bytes, start: int = 0, end: int | None = None) -> Iterator[tuple[int, int, int, bytes]]:
    """Offset, length, document id and ids (4 bytes each) of each record in ``data``.

    Raises ValueError where a record is cut short or a checksum is wrong.
    """
    end = len(data) if end is None else end
    while start < end:
        head = data[start : start + 8]
        if len(head) < 8 or data[start + 8 : start + 12] != struct.pack("<I", masked_crc(head)):
            raise ValueError(f"damaged record length at byte {start}")
        size = struct.unpack("<Q", head)[0]
        payload = data[start + 12 : start + 12 + size]
        if len(payload) < size or data[start + 12 + size : start + 17 + size] != struct.pack("<I", masked_crc(payload)) + b"\n":
            raise ValueError(f"damaged record at byte {start}")
        doc_id, width = struct.unpack("<qB", payload[:9])
        yield start, size + 17, doc_id, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4").tobytes()
        start += size + 17


def write_records(documents: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Encode every whole text and write the records in ascending ``doc_id`` order.

    A null or empty text holds the end id alone.  Rows without a ``doc_id``
    cannot be found again and are left out.  Each file holds a range of ids.
    """
    texts = text_bytes(documents.where("doc_id is not null"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    source, end = tokenizer_path(tokenizer), end_id.to_bytes(4, "little")

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(source)
        width = 2 if max(encoder.n_ids - 1, end_id) < 1 << 16 else 4
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = encoder.encode(part.column(1).to_pylist())
                records = [frame_record(doc_id, own + end, width) for doc_id, own in zip(part.column(0).to_pylist(), ids, strict=True)]
                yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    ordered = texts.repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(framed, "record binary").select(F.col("record").cast("string")).write.text(path)


def _record_files(spark: SparkSession, path: str) -> DataFrame:
    part = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", part.alias("part"), "content")


def write_index(spark: SparkSession, path: str, index: str) -> DataFrame:
    """Read all records once, check them, and write where each one lies.

    The index has ``file``, ``part`` (files in order), ``offset`` and
    ``length`` in bytes, ``doc_id``, ``n_tokens`` and ``ids_crc32``.
    """

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                file, part, content = (column[k].as_py() for column in batch.columns)
                rows = [(file, part, at, size, doc_id, len(ids) // 4, zlib.crc32(ids)) for at, size, doc_id, ids in parse_records(content)]
                if rows:
                    kinds = [pa.string(), pa.int32(), *[pa.int64()] * 5]
                    names = ["file", "part", "offset", "length", "doc_id", "n_tokens", "ids_crc32"]
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds, strict=True)], names)

    _record_files(spark, path).mapInArrow(located, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of the records that ``wanted`` lists.

    ``wanted`` has index rows, for instance a shuffled sample; the files are
    opened once each, and only the listed places are parsed.
    """

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                content, places = (column[k].as_py() for column in batch.columns)
                found = [next(parse_records(content, at, at + 1))[2:] for at in places]
                ids = [memoryview(own).cast("I").tolist() for _, own in found]
                yield pa.record_batch([pa.array([x[0] for x in found], pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    places = wanted.groupBy(F.col("file").alias("path")).agg(F.collect_list("offset").alias("places"))
    return _record_files(spark, path).join(places, "path").select("content", "places").mapInArrow(picked, "doc_id long, ids array<int>")


def token_starts(index: DataFrame) -> DataFrame:
    """Per record its document and the number of ids in all records before it."""
    return running_start(index, "part", "offset", "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
