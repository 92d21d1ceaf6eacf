"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text, taken as a space and its UTF-8 bytes, into tokens.
The byte offsets where both end a token cut it into groups, and two tokens of
different tokenizers are linked where their byte ranges overlap.

A very long text is encoded in parts, in different tasks.  What a part knows
is a fragment: an open run of tokens up to its first common offset, closed
groups, and an open run after its last one.  Fragments of neighbouring parts
compose to the fragment of both, whichever neighbours come first, so a tree of
small steps puts a document together.
"""

from __future__ import annotations

import os
import pickle
import re
import unicodedata
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import kept, slices, written

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it joins bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are encoded at once.
PART_CHARACTERS = 1 << 16
#: Neighbouring fragments that one step composes.
FAN = 16
#: So many words and links of words are remembered; beyond that, memory is emptied.
KNOWN_WORDS, KNOWN_LINKS = 400_000, 4_000_000

#: More than either tokenizer has ids.
MOST_IDS = 1 << 16

_NO_IDS = np.zeros(0, np.int64)


@dataclass
class Run:
    """Neighbouring tokens of both tokenizers: ids, and the offsets where they start and end."""

    a: np.ndarray
    a_bounds: np.ndarray
    b: np.ndarray
    b_bounds: np.ndarray

    def between(self, start: int | None, end: int | None) -> Run:
        """The tokens from one common offset to another; None leaves that side open."""
        cut = []
        for ids, bounds in ((self.a, self.a_bounds), (self.b, self.b_bounds)):
            i = 0 if start is None else int(np.searchsorted(bounds, start))
            j = len(ids) if end is None else int(np.searchsorted(bounds, end))
            cut += [ids[i:j], bounds[i : j + 1]]
        return Run(*cut)

    def then(self, other: Run) -> Run:
        """This run and the one that follows it."""
        return Run(
            np.concatenate((self.a, other.a)),
            np.concatenate((self.a_bounds, other.a_bounds[1:])),
            np.concatenate((self.b, other.b)),
            np.concatenate((self.b_bounds, other.b_bounds[1:])),
        )


def empty_run(at: int) -> Run:
    """No tokens, at an offset that is common to both tokenizers."""
    return Run(_NO_IDS, np.array([at]), _NO_IDS, np.array([at]))


@dataclass
class Closed:
    """Whole groups: their texts, number and links, with how often each id pair is linked."""

    texts: list[bytes] = field(default_factory=list)
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: _NO_IDS)
    times: np.ndarray = field(default_factory=lambda: _NO_IDS)

    def then(self, other: Closed) -> Closed:
        pairs, times = np.concatenate((self.pairs, other.pairs)), np.concatenate((self.times, other.times))
        return Closed(self.texts + other.texts, self.n_groups + other.n_groups, *added(pairs, times))


def added(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with its times summed."""
    pairs, place = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(place, times, len(pairs)).astype(np.int64)


@lru_cache(maxsize=1)
def _names() -> list[bytes]:
    """Every id as text, for either tokenizer inside and at the end of its part of a group."""
    return [f"{i}{end}".encode() for end in (",", "|", ",", ";") for i in range(MOST_IDS)]


def group_rows(run: Run) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Groups and links of a run that starts and ends at common offsets.

    Returns the end of each group; for each token, in the order of the
    groups' texts ``a1,a2|b1;``, its piece of them; the end of each link's
    byte range; and its id pair as one number.
    """
    a_ends, b_ends = run.a_bounds[1:], run.b_bounds[1:]
    if not len(a_ends):
        return _NO_IDS, [], _NO_IDS, _NO_IDS
    at = np.searchsorted(b_ends, a_ends)
    shared = b_ends[at] == a_ends
    ends = a_ends[shared]
    own = [np.searchsorted(ends, bounds) for bounds in (a_ends, b_ends)]
    last = [np.append(groups[1:] != groups[:-1], True) for groups in own]
    order = np.argsort(np.concatenate((own[0] * 2, own[1] * 2 + 1)), kind="stable")
    places = np.concatenate((run.a + last[0] * MOST_IDS, run.b + (2 + last[1]) * MOST_IDS))[order]
    names = list(map(_names().__getitem__, places.tolist()))
    # Between two neighbouring offsets exactly one token of each covers the bytes.
    apart = np.ones(len(b_ends), bool)
    apart[at[shared]] = False
    between = np.flatnonzero(apart)
    pieces = np.concatenate((a_ends, b_ends[between]))
    order = np.argsort(pieces, kind="stable")
    a = np.concatenate((run.a, run.a[np.searchsorted(a_ends, b_ends[between])]))
    b = np.concatenate((run.b[at], run.b[between]))
    return ends, names, pieces[order], (a << 32 | b)[order]


@dataclass
class Fragment:
    """What is known of a stretch of a text: an open head, closed groups, an open tail.

    A stretch without any common offset is all head, and its tail is None.
    """

    head: Run
    closed: Closed
    tail: Run | None
    n_a: int
    n_b: int
    faithful: bool = True

    def then(self, other: Fragment) -> Fragment:
        """The fragment of this stretch and the one that follows it; associative."""
        if not (self.faithful and other.faithful):
            return UNFAITHFUL
        middle = fragment((self.head if self.tail is None else self.tail).then(other.head))
        return Fragment(
            middle.head if self.tail is None else self.head,
            self.closed.then(middle.closed).then(other.closed),
            middle.tail if other.tail is None else other.tail,
            self.n_a + other.n_a,
            self.n_b + other.n_b,
        )


#: Stands for a stretch of which a tokenizer does not keep the bytes.
UNFAITHFUL = Fragment(empty_run(0), Closed(), empty_run(0), 0, 0, False)


def fragment(run: Run) -> Fragment:
    """The fragment of the stretch that a run of tokens covers."""
    common = np.intersect1d(run.a_bounds, run.b_bounds)
    if not len(common):
        return Fragment(run, Closed(), None, len(run.a), len(run.b))
    ends, names, _, pairs = group_rows(run.between(common[0], common[-1]))
    closed = Closed([b"".join(names)[:-1]] if names else [], len(ends), *added(pairs, np.ones(len(pairs))))
    return Fragment(run.between(None, common[0]), closed, run.between(common[-1], None), len(run.a), len(run.b))


class PairEncoder:
    """Encodes texts with both tokenizers and aligns them, remembering words.

    Neither tokenizer joins a character other than white space to a space
    after it, so a text falls into words with the space before them, and
    the alignment of a text is that of its words in a row.
    """

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(os.path.join(folder, BYTE_TOKENIZER), "rb") as lines:
            ids = {b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        self._a = Encoding(BYTE_TOKENIZER, pat_str=BYTE_PATTERN, mergeable_ranks=ids, special_tokens={})
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._a_bytes = sorted(ids, key=ids.get)
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self._sizes = [np.array(list(map(len, tokens))) for tokens in (self._a_bytes, self._b_bytes)]
        self._joined = {pair for piece in pieces for pair in pairwise(piece.replace("▁", " "))}
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._texts: list[bytes] = []
        self._counts = np.zeros((0, 4), np.int64)  # tokens of both, groups, and 1 if the bytes are kept
        self._starts = np.zeros(1, np.int64)
        self._pairs = _NO_IDS

    def a_parts(self, x: str, y: str) -> bool:
        """Whether the byte-level tokenizer always ends a token between two characters."""
        if y == " ":
            return not x.isspace()
        # Elsewhere it does between letters, digits and symbols; apostrophes may join letters.
        kinds = ["LN".find(unicodedata.category(c)[0]) for c in (x, y)]
        return kinds[0] != kinds[1] and not any(c.isspace() or c == "'" for c in (x, y))

    def b_parts(self, x: str, y: str) -> bool:
        """Whether the piece tokenizer always ends a token there: no piece holds both."""
        return (x, y) not in self._joined

    def run(self, a_text: str, a_start: int, b_text: str, b_start: int) -> tuple[Run, bool]:
        """Tokens of a stretch for each tokenizer, and whether their bytes are the text's.

        Both texts start where the tokenizer starts a token.  A line break
        before the second one keeps the tokenizer from adding a space; it is
        never joined with anything.
        """
        ids = self._a.encode_ordinary(a_text), self._b.encode("\n" + b_text, num_threads=1)[2:]
        texts = [b"".join(map(own.__getitem__, i)) for own, i in zip((self._a_bytes, self._b_bytes), ids, strict=True)]
        a, b = (np.array(i, np.int64) for i in ids)
        bounds = [np.cumsum(np.append(start, own[i])) for start, own, i in zip((a_start, b_start), self._sizes, (a, b), strict=True)]
        return Run(a, bounds[0], b, bounds[1]), texts == [a_text.encode(), b_text.encode()]

    def _learn(self, words: list[str]) -> None:
        """Remember words, many at a time if they keep their bytes.

        White space at the end of a word, the last of a text, would be taken
        together with the space before a next one.
        """
        alone = [word for word in words if not word or word[-1].isspace()]
        words = [word for word in words if word and not word[-1].isspace()]
        for at in range(0, len(words), 2000):
            group = words[at : at + 2000]
            text = f" {' '.join(group)}"
            run, same = self.run(text, 0, text, 0)
            if same:
                self._remember(group, run, True)
            else:
                alone += group
        for word in alone:
            run, same = self.run(f" {word}", 0, f" {word}", 0)
            self._remember([word], run if same else empty_run(0), same)

    def _remember(self, words: list[str], run: Run, same: bool) -> None:
        ends = np.cumsum([len(word.encode()) + 1 for word in words]) if same else np.zeros(1, np.int64)
        group_ends, names, link_ends, pairs = group_rows(run)
        cuts = [np.searchsorted(own, ends, "right") for own in (run.a_bounds[1:], run.b_bounds[1:], group_ends, link_ends)]
        counts = np.stack([np.diff(cut, prepend=0) for cut in cuts[:3]] + [np.full(len(words), int(same))], axis=1)
        self._place.update(zip(words, range(len(self._texts), len(self._texts) + len(words)), strict=True))
        self._texts += [b"".join(names[i:j])[:-1] for i, j in pairwise([0, *(cuts[0] + cuts[1]).tolist()])]
        self._new.append((counts, cuts[3], pairs))

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that all these words are remembered."""
        if len(self._place) > KNOWN_WORDS or len(self._pairs) > KNOWN_LINKS:
            self._forget()
        self._new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._learn([word for word in set(chain.from_iterable(texts)) if word not in self._place])
        if self._new:
            counts, cuts, pairs = zip(*self._new, strict=True)
            self._counts = np.concatenate((self._counts, *counts))
            bases = np.cumsum([len(self._pairs), *map(len, pairs[:-1])])
            self._starts = np.concatenate((self._starts, *[base + cut for base, cut in zip(bases, cuts, strict=True)]))
            self._pairs = np.concatenate((self._pairs, *pairs))

    def known(self, words: list[str], start: int = 0, end: int = 0) -> Fragment:
        """The fragment of remembered words in a row, from one offset to another."""
        places = list(map(self._place.__getitem__, words))
        once, times = np.unique(np.array(places, np.int64), return_counts=True)
        n_a, n_b, n_groups, faithful = (times @ self._counts[once]).tolist()
        if faithful < len(words):
            return UNFAITHFUL
        starts, sizes = self._starts[once], self._starts[once + 1] - self._starts[once]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs, times = added(self._pairs[np.repeat(starts, sizes) + inside], np.repeat(times, sizes))
        closed = Closed(list(map(self._texts.__getitem__, places)), n_groups, pairs, times)
        return Fragment(empty_run(start), closed, empty_run(end), n_a, n_b)


_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD = re.compile(r" .*?(?:(?<=\S)(?= )|\Z)", re.DOTALL)


def words_of(text: str) -> list[str]:
    """The words of a text that starts with a space, without the space before each."""
    if _SPACE_AFTER_SPACE.search(text):
        return [word[1:] for word in _WORD.findall(text)]
    return text[1:].split(" ")


def pair_encoder(folder: str) -> PairEncoder:
    """The encoder of this process; it keeps its memory from task to task."""
    return kept(("pair encoder", folder), lambda: PairEncoder(folder))


def cuts(text: str, size: int, parts: Callable[[str, str], bool]) -> list[int]:
    """Where to cut a text about every ``size`` characters: the next place that ``parts`` allows."""
    places = [0]
    for target in range(size, len(text), size):
        at = max(target, places[-1])
        while at < len(text) and not parts(text[at - 1], text[at]):
            at += 1
        places.append(at)
    return [*places, len(text)]


NAMES = ["row", "doc_id", "part", "a_text", "a_start", "b_text", "b_start"]
PARTS = "row binary, doc_id long, part long, a_text string, a_start long, b_text string, b_start long"
FRAGMENTS = "row binary, doc_id long, part long, fragment binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups binary, links array<struct<pair: bigint, times: bigint>>"


def _aligned_rows(ids: list[int | None], found: list[Fragment]) -> pa.RecordBatch:
    """Rows of `ALIGNED` for fragments of whole texts."""
    closed = [one.closed for one in found]
    links = [pa.array(np.concatenate([_NO_IDS, *(getattr(c, name) for c in closed)])) for name in ("pairs", "times")]
    offsets = pa.array(np.cumsum([0, *(len(c.pairs) for c in closed)]).astype(np.int32))
    counts = [(i, one.n_a, one.n_b, one.closed.n_groups, int(one.closed.times.sum())) for i, one in zip(ids, found, strict=True)]
    columns = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
    columns.append(pa.array([b";".join(c.texts) for c in closed], pa.binary()))
    columns.append(pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(links, ["pair", "times"])))
    return pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _fragment_row(row: bytes, doc_id: int | None, part: int, found: Fragment) -> pa.RecordBatch:
    found.closed.texts = [b";".join(found.closed.texts)] if found.closed.texts else []
    columns = [pa.array([row]), pa.array([doc_id], pa.int64()), pa.array([part]), pa.array([pickle.dumps(found)])]
    return pa.record_batch(columns, ["row", "doc_id", "part", "fragment"])


def _short_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Alignments of texts that are encoded at once."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(folder)
        for batch in slices(batches, 500):
            words = [words_of(f" {text}") if text else [] for text in batch.column(1).to_pylist()]
            encoder.learn(words)
            yield _aligned_rows(batch.column(0).to_pylist(), [encoder.known(own) for own in words])

    return texts.mapInArrow(aligned, ALIGNED)


def _long_texts(texts: DataFrame, folder: str, size: int) -> DataFrame:
    """Alignments of texts that are cut, encoded in parts by different tasks and composed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(folder)
        for batch in slices(batches, 1):
            doc_id, text = batch.column(0), f" {batch.column(1)[0].as_py()}"
            row, starts = os.urandom(16), (0, 0)
            stretches = zip(*(pairwise(cuts(text, size, parts)) for parts in (encoder.a_parts, encoder.b_parts)), strict=True)
            for part, ((i, j), (k, l)) in enumerate(stretches):
                a, b = text[i:j], text[k:l]
                values = [row, part, a, starts[0], b, starts[1]]
                columns = [pa.array([value]) for value in values]
                yield pa.record_batch([columns[0], doc_id, *columns[1:]], NAMES)
                starts = (starts[0] + len(a.encode()), starts[1] + len(b.encode()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(folder)
        for batch in slices(batches, 1):
            row, doc_id, part, a, a_start, b, b_start = batch.to_pylist()[0].values()
            if (a, a_start) == (b, b_start) and a.startswith(" "):
                words = words_of(a)
                encoder.learn([words])
                found = encoder.known(words, a_start, a_start + len(a.encode()))
            else:
                run, same = encoder.run(a, a_start, b, b_start)
                found = fragment(run) if same else UNFAITHFUL
            yield _fragment_row(row, doc_id, part, found)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield _aligned_rows(batch.column(1).to_pylist(), [pickle.loads(batch.column(3)[0].as_py())])

    parts = written(texts.mapInArrow(cut, PARTS), "text-parts")
    most = parts.agg(F.max("part")).first()[0]
    found = parts.repartition("row", "part").mapInArrow(encoded, FRAGMENTS)
    while most:
        found, most = _composed(found), most // FAN
    return found.mapInArrow(finished, ALIGNED)


def _composed(fragments: DataFrame) -> DataFrame:
    """One fragment for every `FAN` neighbours of a text."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, None
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            own, found = (row["row"], row["doc_id"], row["part"]), pickle.loads(row["fragment"])
            if own == key:
                held = held.then(found)
                continue
            if key:
                yield _fragment_row(*key, held)
            key, held = own, found
        if key:
            yield _fragment_row(*key, held)

    step = F.floor(F.col("part") / FAN).alias("part")
    groups = fragments.select("row", "doc_id", step, F.col("part").alias("place"), "fragment")
    return groups.repartition("row", "part").sortWithinPartitions("row", "part", "place").mapInArrow(compose, FRAGMENTS)


def align_tokens(documents: DataFrame, folder: str | None = None, size: int = PART_CHARACTERS) -> DataFrame:
    """Align the tokens of the byte-level and the piece tokenizer for every text.

    ``folder`` holds both tokenizers' files (default: ``TOKENIZER_DIR``).
    Result per row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    of groups and of links, ``groups`` as ``a1,a2|b1;a3|b2`` (ids in order, as
    UTF-8), and ``links``: each linked id pair, as ``a * 2**32 + b``, and how
    often it is linked.

    A null or empty text has no tokens, and neither has one of which a
    tokenizer does not keep the bytes.  Texts longer than ``size`` characters
    are encoded in parts.  Repeated rows and rows without a ``doc_id`` stay.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts, long = documents.select("doc_id", "text"), F.coalesce(F.length("text") > size, F.lit(False))
    return _short_texts(texts.where(~long), folder).unionByName(_long_texts(texts.where(long), folder, size))


def count_links(alignments: DataFrame) -> DataFrame:
    """Say how common the links of each text are in all texts.

    The count of an id pair is the number of rows that hold it linked.  In
    place of ``links``, each row gets ``n_best``, its links whose count is
    the highest of their first id, ties included, and ``count_sum``, the sum
    of its links' counts.

    Rows of one text hold a pair once, so no pair is more frequent than there
    are texts; counts are added up before they are shuffled.
    """
    aligned = written(alignments.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = aligned.select("row", F.inline("links"))
    first = F.shiftright("pair", 32).alias("a")
    counts = written(links.groupBy("pair").agg(F.count("*").alias("count")).select("pair", first, "count"), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    sums = [F.sum(F.col("times") * F.col(value)).alias(name) for value, name in (("best", "n_best"), ("count", "count_sum"))]
    found = links.join(known, "pair").groupBy("row").agg(*sums)
    return aligned.drop("links").join(found, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
