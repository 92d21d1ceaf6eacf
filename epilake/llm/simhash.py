"""Near copies by SimHash: texts whose fingerprints differ in a few bits.

Fingerprints are dealt out by the bits they share.  The 64 bits are divided
into one part more than may differ, so two close fingerprints agree in at
least one part and meet in its group.  Each group is searched with a BK-tree,
whose edges carry whole Hamming distances: by the triangle inequality a
search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import text_bytes, written
from epilake.llm.components import connected_components

BITS = 64
#: A group with more fingerprints than this is divided by further shared bits.
TREE_SIZE = 4096


def fingerprint(text: bytes, size: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned number.

    Words are divided by ASCII white space, with A-Z in lower case.  A bit is
    set if more than half of the shingles' XXH64 hashes (seed 42) have it.  A
    text of fewer than ``size`` words is one shingle; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[at : at + (1 << 14)], "<u8")
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long that holds the 64 bits, for every row."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), size) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return text_bytes(documents).mapInArrow(printed, "doc_id long, fingerprint long")


class BKTree:
    """A set of whole numbers, searchable by Hamming distance.

    A node is its number and its children by their distance to it.
    """

    def __init__(self, first: int):
        self._root: tuple[int, dict] = (first, {})

    def add(self, number: int) -> None:
        """Put a number in; one that is there already changes nothing."""
        node = self._root
        while distance := (node[0] ^ number).bit_count():
            if distance not in node[1]:
                node[1][distance] = (number, {})
                return
            node = node[1][distance]

    def within(self, number: int, radius: int) -> list[int]:
        """All numbers that differ from ``number`` in at most ``radius`` bits."""
        found, left = [], [self._root]
        while left:
            value, children = left.pop()
            distance = (value ^ number).bit_count()
            if distance <= radius:
                found.append(value)
            left += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found


def close_links(numbers: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that hold together the same numbers as all pairs within ``radius`` do."""
    tree, parent = BKTree(numbers[0]), {n: n for n in numbers}

    def top(n: int) -> int:
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    links = []
    for number in numbers[1:]:
        for other in tree.within(number, radius):
            a, b = top(number), top(other)
            if a != b:
                parent[b] = a
                links.append((number, other))
        tree.add(number)
    return links


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def narrower(shared: int, radius: int) -> list[int]:
    """Bit masks that add to ``shared`` one part each of the bits it leaves free."""
    free = [bit for bit in range(BITS) if not shared >> bit & 1]
    return [shared | sum(1 << bit for bit in free[k :: radius + 1]) for k in range(radius + 1)]


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints under every group they belong to: ``shared``, ``key``.

    A group of more than `TREE_SIZE` is divided again, by parts of its free
    bits, so close fingerprints still meet.  Fingerprints are distinct, so a
    group with few free bits is small and the division ends.
    """
    masks = [0]
    large = prints.select("fingerprint").distinct().select(F.lit(0).cast("long").alias("shared"), "fingerprint")
    small = None
    while True:
        parts = {mask: narrower(mask, radius) for mask in masks}
        masks = sorted({part for found in parts.values() for part in found})
        pairs = [F.lit(x) for mask, found in parts.items() for x in (_signed(mask), [_signed(part) for part in found])]
        shared = F.explode(F.element_at(F.create_map(*pairs), F.col("shared"))).alias("shared")
        dealt = written(large.select(shared, "fingerprint"), "fingerprint-groups")
        dealt = dealt.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("shared")))
        sizes = dealt.groupBy("shared", "key").count().where(F.col("count") > TREE_SIZE)
        hot = written(sizes.select("shared", "key"), "large-groups")
        if hot.isEmpty():
            return dealt if small is None else small.unionByName(dealt)
        rest = dealt.join(hot, ["shared", "key"], "left_anti")
        small = rest if small is None else small.unionByName(rest)
        large = dealt.join(hot, ["shared", "key"], "left_semi").select("shared", "fingerprint").distinct()


def linked_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the same fingerprints as all pairs within ``radius`` bits."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate((held, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            # The last group may go on in the next batch, so it waits for that.
            end = [held.shape[1]] if batch is None else []
            cuts = np.concatenate(([0], new, end)).astype(np.int64)
            many = np.flatnonzero(np.diff(cuts) > 1)
            links = [link for k in many for link in close_links(held[2, cuts[k] : cuts[k + 1]].view(np.uint64).tolist(), radius)]
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
            held = held[:, cuts[-1] :]

    groups = _groups(prints, radius).select("shared", "key", "fingerprint")
    return groups.repartition("shared", "key").sortWithinPartitions("shared", "key").mapInArrow(searched, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_copies(documents: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Result per row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links reach, its own
    included.  Texts that are null, empty or blank have fingerprint 0 and are
    linked like any other.  Repeated rows stay; a row without a ``doc_id``
    takes part, and its ``component_id`` is null if no linked row has one.

    Equal fingerprints are one node, however many documents have them.
    """
    prints = written(fingerprints(documents, words), "fingerprints")
    joined = connected_components(written(linked_fingerprints(prints, radius), "close-fingerprints"))
    joined = joined.select(F.col("node").alias("fingerprint"), "component")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = firsts.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labels.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(labels, "fingerprint").select("doc_id", digits, "component_id")
