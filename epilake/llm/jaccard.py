"""Joining documents whose sets of word shingles are alike (Jaccard).

Candidates come from PartEnum signatures.  Two sets of sizes in one band that
are alike enough differ in at most ``k`` elements.  The domain of elements is
divided into first-level parts so that at least one part has few of those
differences, and each part into second-level parts of which all but a few are
equal.  Every choice of second-level parts is hashed to a signature, so two
such sets share a signature for certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.common import keep_maybe, keep_nothing, mix, slices, text_bytes, written
from epilake.llm.components import connected_components

#: Elements that a signature covers on average, where small sets allow it.
LEAST_COVERED = 8
#: With so many first-level parts, signatures over fewer than two elements tell
#: nothing and are left out; alike sets agree on other parts too.  That is
#: certain where a part holds `LEAST_COVERED` elements or more on average, as
#: for similarities of 88 percent and above: a few spare parts are added, and a
#: set with more poor parts than spare ones keeps all its signatures.  Below, it
#: rests on chance: none of 20,000 random pairs at the very limit was missed.
MANY_PARTS = 16
#: A block of documents that is compared at once has at most so many documents
#: and about so many shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 500_000
#: Documents whose signatures a task holds at a time.
SIGNED_DOCUMENTS = 2000
_WORD_SEEDS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    Words are divided by ASCII white space, with A-Z in lower case.  A text of
    fewer than ``size`` words has its whole sequence of words as one shingle;
    a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n, size = max(1, len(words) - size + 1), min(size, len(words))
    with np.errstate(over="ignore"):
        hashes = np.full(n, size, np.uint64)
        for k in range(size):
            hashes = (hashes + codes[k : k + n]) * _WORD_SEEDS[0]
            hashes ^= hashes >> np.uint64(31)
    return np.unique(hashes)


@cache
def _bands(percent: int) -> tuple[list[int], list[int]]:
    """First size of each band, and the most differences of alike sets in it."""
    first = [1]
    while first[-1] < 1 << 40:
        # Up to a certain size, alike sets are equal; that is one band.
        first.append(max(-(-percent // (100 - percent)), first[-1] * 3 // 2) if len(first) > 1 else -(-percent // (100 - percent)) + 1)
    return first, [(end - 1) * (100 - percent) // percent for end in first[1:]]


@cache
def _levels(differences: int, covered: int) -> tuple[int, int | None, np.ndarray]:
    """Number of first-level parts, and of spare ones among them; choices of second-level parts (rows of 0, 1).

    The number of spare parts is none where parts are too small to spare any.
    """
    for allowed, parts in ((1, 3), (2, 4), (2, 5), (2, 6)):
        allowed = min(allowed, differences)
        first = -(-(differences + 1) // (allowed + 1))
        if first >= MANY_PARTS or covered * (parts - allowed) >= LEAST_COVERED * first * parts:
            break
    spare = -(-first // MANY_PARTS) if first >= MANY_PARTS and covered >= LEAST_COVERED * first else None
    chosen = np.ones((0, parts), np.uint64)
    for left_out in combinations(range(parts), allowed):
        row = np.ones((1, parts), np.uint64)
        row[0, list(left_out)] = 0
        chosen = np.concatenate((chosen, row))
    return first + (spare or 0), spare, chosen


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set for Jaccard similarities of ``percent`` or more."""
    first_sizes, most = _bands(percent)
    size = len(hashes)
    band = int(np.searchsorted(first_sizes, size, "right")) - 1
    spread = mix(hashes)
    out = []
    for own in (band, band + 1):
        if own > band and size * 100 < first_sizes[own] * percent:
            break  # too small to be like any set of the next band
        first, spare, chosen = _levels(most[own], first_sizes[own])
        parts = chosen.shape[1]
        place = (spread >> np.uint64(40)) % np.uint64(first) * np.uint64(parts) + (spread & np.uint64(0xFFFF)) % np.uint64(parts)
        place = place.astype(np.int64)
        sums, counts = np.zeros(first * parts, np.uint64), np.bincount(place, minlength=first * parts)
        np.add.at(sums, place, spread)
        with np.errstate(over="ignore"):
            keys = sums.reshape(first, parts) @ chosen.T
            where = np.arange(keys.size, dtype=np.uint64) + np.uint64(own << 40)
            keys = mix(keys.ravel() + mix(where))
        if first >= MANY_PARTS:
            telling = counts.reshape(first, parts) @ chosen.T.astype(np.int64) >= 2
            if spare is None or first - telling.all(axis=1).sum() <= spare:
                keys = keys[telling.ravel()]
        out.append(keys)
    return np.concatenate(out)


def _signature_rows(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows of three kinds, dealt out by ``key``.

    For a document: ``node`` (its set's hash, null for an empty set), ``other``
    (its number of shingles) and ``doc_id``.  For a signature: the set that
    has it.  For a link, with ``other``: two sets of this task that share one.
    Each task sends a signature once, so frequent ones stay light.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        for batch in slices(batches, SIGNED_DOCUMENTS):
            ids, nodes, sizes, keys = batch.column(0), [], [], {}
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), size)
                with np.errstate(over="ignore"):
                    node = int(mix(mix(hashes + _WORD_SEEDS[1]).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])
                nodes.append(node if len(hashes) else None)
                sizes.append(len(hashes))
                if len(hashes) and node not in keys:
                    keys[node] = signatures(hashes, percent).view(np.int64)
            yield pa.record_batch([ids, pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), ids], NAMES)
            if keys:
                key = np.concatenate(list(keys.values()))
                node = np.repeat(np.fromiter(keys, np.int64, len(keys)), [len(x) for x in keys.values()])
                first, links = _stars(key, node)
                yield pa.record_batch([pa.array(key[first]), pa.array(node[first]), *[pa.nulls(len(first), pa.int64())] * 2], NAMES)
                yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 0]), pa.array(links[:, 1]), pa.nulls(len(links), pa.int64())], NAMES)

    return texts.mapInArrow(signed, ROWS)


NAMES = ["key", "node", "other", "doc_id"]
ROWS = "key long, node long, other long, doc_id long"


def _stars(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each key, and distinct links of the other nodes to the first's."""
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order[1:]] != key[order[:-1]])) if len(key) else np.zeros(0, bool)
    first = order[new]
    centre = node[first][np.cumsum(new) - 1] if len(key) else node
    links = np.stack((node[order], centre), axis=1)
    return first, np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def _linked_sets(rows: DataFrame) -> DataFrame:
    """Document rows as they are, and links between sets that share a signature."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            plain = pa.compute.and_(pa.compute.is_null(batch.column(2)), pa.compute.is_null(batch.column(3)))
            yield batch.filter(pa.compute.invert(plain)).select([1, 2, 3])
            signed = batch.filter(plain)
            key = np.concatenate((last_key, signed.column(0).to_numpy()))
            node = np.concatenate((last_node, signed.column(1).to_numpy()))
            if len(key):
                first, links = _stars(key, node)
                last_key, last_node = key[first[-1:]], node[first[-1:]]
                yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1]), pa.nulls(len(links), pa.int64())], NAMES[1:])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "node long, other long, doc_id long")


def alike(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets on the left are alike to which on the right."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    both = np.concatenate((*left, *right))
    owner = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    _, element, count = np.unique(both, return_inverse=True, return_counts=True)
    shared = count[element] > 1
    element, owner = np.unique(element[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        own = slice(*np.searchsorted(element, (start, start + width)))
        has = np.zeros((len(left) + len(right), width), np.float32)
        has[owner[own], element[own] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    union = sizes[0][:, None] + sizes[1][None, :] - common
    return common * 100 >= union * percent


def _spanning(links: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links (pairs of places) as keep the same nodes together."""
    root = np.arange(len(nodes))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    kept = []
    for a, b in links:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((int(nodes[a]), int(nodes[b])))
    return kept


def _verified(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links among the sets of each pair of blocks.

    ``texts`` has ``task`` (component and two block numbers), ``block``,
    ``node`` and ``text``.  Tasks arrive sorted, one is in memory at a time.
    """

    def compared(rows: list[dict]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row["block"])
        sets = [shingle_hashes(row["text"], size) for row in rows]
        nodes = np.array([row["node"] for row in rows])
        split = sum(row["block"] == rows[0]["block"] for row in rows)
        if rows[0]["task"]["i"] == rows[0]["task"]["j"]:
            links = np.argwhere(np.triu(alike(sets, sets, percent), 1))
        else:
            links = np.argwhere(alike(sets[:split], sets[split:], percent)) + (0, split)
        kept = _spanning(links, nodes)
        return pa.record_batch([pa.array([x[k] for x in kept], pa.int64()) for k in (0, 1)], ["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["task"] != held[0]["task"]:
                    yield compared(held)
                    held = []
                held.append(row)
        if held:
            yield compared(held)

    return texts.repartition("task").sortWithinPartitions("task").mapInArrow(verify, "a long, b long")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by shingle sets of ``percent`` similarity.

    1. Equal sets are one node, however many documents have them.
    2. Sets that share a signature are linked, as stars, not as all pairs; the
       connected groups hold every pair that can be alike.
    3. The sets of a group are compared exactly.  Large groups are cut into
       blocks by size, and only blocks with sizes that can match are compared.
    4. The exact links give the components.

    Result per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links reach, its own included.  Null and empty
    texts have no shingles and are linked with nothing.  Rows without a
    ``doc_id`` are left out.
    """
    texts = text_bytes(documents.where("doc_id is not null"))
    rows = written(_linked_sets(_signature_rows(texts, words, percent)), "shingle-sets")
    sets = rows.where("doc_id is not null").select("doc_id", "node", F.col("other").alias("n_shingles"))
    firsts = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    groups = connected_components(rows.where("doc_id is null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    members = groups.join(firsts, "node")

    by_size = Window.partitionBy("component").orderBy("n", "node").rowsBetween(Window.unboundedPreceding, -1)
    filled = [F.coalesce(f.over(by_size), F.lit(0)) for f in (F.count("*"), F.sum("n"))]
    block = F.greatest(F.floor(filled[0] / BLOCK_DOCUMENTS), F.floor(filled[1] / BLOCK_SHINGLES)).alias("block")
    members = written(members.select("component", "node", "doc_id", "n", block), "candidates")
    blocks = members.groupBy("component", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    smaller = blocks.select("component", F.col("block").alias("i"), F.col("most").alias("most_i"))
    larger = blocks.select("component", F.col("block").alias("j"), F.col("least").alias("least_j"))
    tasks = smaller.join(larger, "component").where(f"i = j or i < j and most_i * 100 >= least_j * {percent}")
    task = F.struct("component", "i", "j").alias("task")
    tasks = tasks.select("component", task, F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    wanted = keep_maybe(texts, "doc_id", members).join(members.select("doc_id", "component", "block", "node"), "doc_id")
    links = _verified(wanted.join(tasks, ["component", "block"]).select("task", "block", "node", "text"), words, percent)

    joined = connected_components(written(links, "alike"))
    labels = firsts.select("node", "doc_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(smallest, "component").select("node", "component_id")
    return sets.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
