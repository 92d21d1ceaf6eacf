"""Fetching a large text file by URL in byte ranges, one per task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of a file that one task fetches.
RANGE_BYTES = 64 << 20
#: Lines of text that are handed to Spark at once.
LINES = 10_000


def open_at(url: str, start: int = 0) -> BinaryIO:
    """The bytes of ``url`` from ``start`` on, as a stream.

    A server that ignores the range would send other bytes, so that is an error.
    """
    if url.startswith("file:"):
        stream = urlopen(url)
        stream.seek(start)
        return stream
    stream = urlopen(Request(url, headers={"Range": f"bytes={start}-"} if start else {}))
    if start and stream.status != 206:
        raise OSError(f"{url} does not send byte ranges any more")
    return stream


def range_size(url: str) -> int | None:
    """The file's size if parts of it can be fetched, else None.

    An address that cannot be reached is an error.
    """
    if url.startswith("file:"):
        with urlopen(url) as stream:
            return stream.seek(0, 2)
    with urlopen(Request(url, headers={"Range": "bytes=0-0"})) as answer:
        size = re.fullmatch(r"bytes 0-0/(\d+)", answer.headers.get("Content-Range", ""))
        return int(size[1]) if answer.status == 206 and size else None


def lines_from(url: str, start: int, end: int | None, size: int | None) -> Iterator[bytes]:
    """The lines that start from ``start`` to just before ``end``, whole, without their line feed.

    The line at ``start`` counts only if the byte before it ends a line, so
    neighbouring ranges share out all lines.  A stream that ends before
    ``size`` bytes is an error, and the task is tried again.
    """
    at = max(0, start - 1)
    with open_at(url, at) as stream:
        if start:
            at += len(stream.readline())
        while end is None or at < end:
            line = stream.readline()
            if not line:
                if size is not None and at != size:
                    raise OSError(f"{url} ended after {at} of {size} bytes")
                return
            at += len(line)
            yield line.removesuffix(b"\n")


def fetch_lines(spark: SparkSession, url: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The lines of a headered text file, fetched by the executors; column ``value``.

    Every partition starts with the header, so that each can be written as a
    file of its own.  Tasks fetch ``range_bytes`` each, or one task streams
    the whole file if the server does not send ranges.  Bytes that are not
    UTF-8 are replaced.  A ``file:`` address has to be visible to all
    executors.
    """
    size = range_size(url)
    tasks = max(1, -(-size // range_bytes)) if size is not None else 1
    with open_at(url) as stream:
        header = stream.readline()
    text = header.removesuffix(b"\n").decode("utf-8", "replace")

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                start = max(part * range_bytes, len(header))
                end = (part + 1) * range_bytes if part + 1 < tasks else None
                held = [text]
                for line in lines_from(url, start, end, size):
                    held.append(line.decode("utf-8", "replace"))
                    if len(held) == LINES:
                        yield pa.record_batch([pa.array(held)], ["value"])
                        held = []
                yield pa.record_batch([pa.array(held, pa.string())], ["value"])

    return spark.range(0, tasks, 1, tasks).mapInArrow(fetched, "value string")
