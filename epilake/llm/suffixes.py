"""Cutting out every long byte string that occurs more than once in a corpus.

Sorting all suffixes of a corpus would move every byte many times.  Instead,
each window of the given length names an anchor: its smallest hash of a third
of that length.  Equal windows have equal anchors, so only texts around
anchors that occur twice need suffix arrays, and equal anchors share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import keep_maybe, mix, text_bytes, written

#: Bytes of text that are sorted at once.
SHARD_BYTES = 1 << 20
#: Not part of any UTF-8 text, so no match crosses it.
DIVIDER = b"\xff"
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        with np.errstate(over="ignore"):
            out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def window_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor of a text, and the first and last window that names it."""
    inner = length // 3
    count = len(text) - length + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(text, np.uint8)
    powers, inverse = _powers(1 << len(data).bit_length())
    with np.errstate(over="ignore"):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[: len(data)])))
        hashes = mix((total[inner:] - total[:-inner]) * inverse[: len(data) - inner + 1])
    # The place breaks ties and is found again after taking minima.
    bits = np.uint64(len(data).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - inner + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[wanted - width : wanted - width + count])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return hashes[place[new]].view(np.int64), new, np.concatenate((new[1:], [count])) - 1


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` bytes start elsewhere in ``text`` too.

    Suffixes are sorted by eight bytes, then by twice as many in each round;
    a round sorts only groups that are still equal, by the rank of what
    follows.  The ranks of all rounds give the common prefixes of neighbours.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order[1:]] != key[order[:-1]]))
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[n] = -1
    levels, depth = [(8, rank.copy())], 8
    while depth < length:
        tied = np.flatnonzero(~new | ~np.concatenate((new[1:], [True])))
        group, suffix = rank[order[tied]], order[tied]
        after = rank[np.minimum(suffix + depth, n)]
        inside = np.lexsort((after, group))
        order[tied], after, group = suffix[inside], after[inside], group[inside]
        differs = np.concatenate(([True], (after[1:] != after[:-1]) | (group[1:] != group[:-1])))[: len(tied)]
        new[tied] = differs
        rank[order[tied]] = tied[differs][np.cumsum(differs) - 1]
        depth *= 2
        levels.append((depth, rank.copy()))
    left, right = order[:-1], order[1:]
    common = np.zeros(max(0, n - 1), np.int64)
    for depth, ranks in reversed(levels):
        equal = (common < length) & (ranks[np.minimum(left + common, n)] == ranks[np.minimum(right + common, n)])
        common[equal] += depth
    # Less than eight bytes may be left to compare.
    close = np.flatnonzero((common < length) & (common + 8 > length))
    for _ in range(7):
        at = [np.minimum(side[close] + common[close], n - 1) for side in (left, right)]
        close = close[(text[at[0]] == text[at[1]]) & (common[close] < length)]
        common[close] += 1
    found = np.zeros(n, bool)
    found[left[common >= length]] = True
    found[right[common >= length]] = True
    # Windows that reach over a divider do not count.
    dividers = np.concatenate((np.flatnonzero(text == DIVIDER[0]), [n]))
    return found & (dividers[np.searchsorted(dividers, np.arange(n))] - np.arange(n) >= length)


SPANS = "key long, span long, doc_id long, first long, last long, twice boolean"
NAMES = ["key", "span", "doc_id", "first", "last", "twice"]


def _spans(texts: DataFrame, length: int) -> DataFrame:
    """Anchors with the hash of the text that their windows cover (``span``).

    If a task meets one span twice, the later ones are settled; they come
    without a ``span``, and only the first is compared with other tasks.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, met, twice = [], {}, []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                anchors, first, last = window_anchors(text, length)
                for row in zip(anchors.tolist(), first.tolist(), last.tolist(), strict=True):
                    span = xxhash.xxh3_64_intdigest(text[row[1] : row[2] + length]) - (1 << 63)
                    earlier = met.setdefault((row[0], span), len(parts))
                    twice.append(earlier < len(parts))
                    if twice[-1]:
                        twice[earlier] = True
                        parts.append((row[0] ^ hash((doc_id, row[1])), None, doc_id, *row[1:]))
                    else:
                        parts.append((row[0], span, doc_id, *row[1:]))
            if parts:
                yield pa.record_batch([*(pa.array(x, pa.int64()) for x in zip(*parts)), pa.array(twice)], NAMES)

    return texts.mapInArrow(named, SPANS)


def _judged(spans: DataFrame) -> DataFrame:
    """Spans that repeat as a whole (``anchor`` null), and those to compare in part.

    Rows are judged by their neighbours in order of anchor and span.  Spans
    that share an anchor and differ come with it, settled or not.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None

        def rows(table: pa.Table, done: bool) -> tuple[pa.RecordBatch, pa.Table]:
            nonlocal before
            n = table.num_rows - (not done)
            key = table["key"].to_numpy()
            settled = table["span"].is_null().to_numpy()
            span = table["span"].fill_null(0).to_numpy()
            key_before, span_before = np.roll(key, 1), np.roll(span, 1)
            key_before[0], span_before[0] = before or (~key[0], 0)
            near = (key == key_before) & ~settled & ~np.concatenate(([False], settled[:-1]))
            same, other = near & (span == span_before), near & (span != span_before)
            same[:-1] |= same[1:]
            other[:-1] |= other[1:]
            whole = settled | same | table["twice"].to_numpy()
            if n:
                before = None if settled[n - 1] else (key[n - 1], span[n - 1])
            # A span that is settled may still be what another one repeats in part.
            whole, other = np.flatnonzero(whole[:n]), np.flatnonzero(other[:n])
            taken = table.take(pa.array(np.concatenate((whole, other))))
            anchor = pa.chunked_array([pa.nulls(len(whole), pa.int64()), pa.array(key[other])]).combine_chunks()
            columns = [taken[name].combine_chunks() for name in ("doc_id", "first", "last")]
            return pa.record_batch([anchor, *columns], ["anchor", "doc_id", "first", "last"]), table.slice(n)

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                out, held = rows(pa.concat_tables([held, table]) if held else table, False)
                yield out
        if held:
            yield rows(held, True)[0]

    # Settled rows come last among equal keys, so they never part two others.
    ordered = spans.repartition("key").sortWithinPartitions(F.col("key"), F.col("span").asc_nulls_last())
    return ordered.mapInArrow(judge, "anchor long, doc_id long, first long, last long")


def _partly_repeated(texts: DataFrame, doubtful: DataFrame, length: int) -> DataFrame:
    """Windows of doubtful spans that start elsewhere too, by suffix arrays.

    Anchors share a shard as long as it holds them.  One with more text is
    dealt to several blocks, and each pair of its blocks is sorted together.
    """
    size = doubtful.groupBy("anchor").agg(F.sum(F.col("last") - F.col("first") + length + 1).alias("size"))
    blocks = F.ceil(F.col("size") * 2 / SHARD_BYTES).cast("int")
    placed = doubtful.join(size, "anchor").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id", "first"), "blocks").cast("int"))
    others = F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), other -> other <> block))")
    placed = placed.select("doc_id", "anchor", "first", "last", "block", F.explode(others).alias("other"))
    wanted = placed.select("doc_id", F.struct("anchor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("task"), "first", "last")
    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("task", "first", "last")).alias("spans"))
    cut = keep_maybe(texts, "doc_id", listed).join(listed, "doc_id").select("doc_id", "text", F.inline("spans"))
    cut = cut.select("task", "doc_id", "first", F.substring("text", F.col("first").cast("int") + 1, (F.col("last") - F.col("first") + length).cast("int")).alias("text"))

    def found(rows: list[tuple]) -> pa.RecordBatch:
        joined = DIVIDER.join(text for _, _, text in rows) + DIVIDER
        repeated = repeated_windows(np.frombuffer(joined, np.uint8), length)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False]))))
        starts = np.cumsum([0, *(len(text) + 1 for _, _, text in rows)])
        own = np.searchsorted(starts, edges[::2], "right") - 1
        ids, first = (np.array([row[k] for row in rows], np.int64)[own] for k in (0, 1))
        shift = first - starts[own]
        return pa.record_batch([pa.nulls(len(own), pa.int64()), pa.array(ids), pa.array(edges[::2] + shift), pa.array(edges[1::2] - 1 + shift)], ["anchor", "doc_id", "first", "last"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, total = [], None, 0
        for batch in batches:
            for task, doc_id, first, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if task != last:
                    # Tasks of one anchor hold the same texts, which must not meet themselves.
                    if held and (total >= SHARD_BYTES or task["anchor"] == last["anchor"]):
                        yield found(held)
                        held, total = [], 0
                    last = task
                held.append((doc_id, first, text))
                total += len(text)
        if held:
            yield found(held)

    return cut.repartition("task").sortWithinPartitions("task").mapInArrow(sort, "anchor long, doc_id long, first long, last long")


def cut_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same document
    or another; all its occurrences go, the first included.  Texts are taken
    as UTF-8 bytes, and strings are judged on the input.

    Result per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs), ``kept_sha256`` of the remaining bytes, and
    ``text``, those bytes as text, without characters that were cut apart.  Null
    texts count as empty.  Repeated rows repeat each other's strings, and rows
    without a ``doc_id`` stay.
    """
    # Rows are told apart by a number of their own, since an id may be missing or repeated.
    held = text_bytes(documents).withColumn("row", F.monotonically_increasing_id())
    held = written(held, "numbered-texts")
    texts = held.select(F.col("row").alias("doc_id"), "text")
    judged = written(_judged(_spans(texts, length)), "spans")
    partly = written(_partly_repeated(texts, judged.where("anchor is not null"), length), "partly")
    runs = judged.where("anchor is null").union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                text = text.as_py()
                steps = np.zeros(len(text) + 1, np.int64)
                first, last = (ends.to_numpy() for ends in runs.values.flatten())
                np.add.at(steps, first, 1)
                np.add.at(steps, last + length, -1)
                gone = np.cumsum(steps)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc_id, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], ["row", "n_removed", "n_spans", "kept_sha256", "kept"])

    runs = written(runs, "runs")
    cut = keep_maybe(texts, "doc_id", runs).join(runs, "doc_id").select("doc_id", "text", "runs")
    cut = cut.mapInArrow(removed, "row long, n_removed long, n_spans long, kept_sha256 string, kept string")
    none = F.lit(0).cast("long")
    return held.join(cut, "row", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", F.sha2("text", 256)).alias("kept_sha256"),
        F.coalesce("kept", F.col("text").cast("string")).alias("text"),
    )
