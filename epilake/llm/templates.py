"""Finding benchmark questions in a corpus, re-parameterised ones included.

Texts are reduced to templates: numbers, units after a number and names become
typed placeholders, and the values they stood for are kept as slots.  Windows
of template words are joined by hash, and the slots tell whether one question
was turned into the other by swapping values consistently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import filter_hit, kept, key_filter, mix

#: Units of measure and money that are placeholders when they follow a number.
UNITS = frozenset(
    "% percent degrees mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds lb lbs ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years cent cents dollar dollars euro euros km/h mph".split()
)
NUMBER = re.compile(r"[$€£]?[+-]?\d+(?:[.,:/]\d+)*%?")
WINDOWS = "window long, id long, form int, position int, slots array<long>"
#: A window needs so many words that are not placeholders to count as evidence.
LEAST_LITERAL = 3
#: Forms from here on are word for word; what they exceed it by is the length of their windows.
VERBATIM = 2

# A word is kept as one integer: 60 bits of hash, two of kind, one that says
# whether a sentence ends here.
_KIND, _ENDS, _HASH = np.uint64(3), np.uint64(4), np.uint64(0xFFFFFFFFFFFFFFF0)
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_PLAIN, _NUMBER, _UNIT, _CAPITAL = range(4)


class WordCodes(dict):
    """Codes of words met so far; words without a letter or digit have code 0."""

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        bare = text.strip(".,;:!?\"'`()[]{}<>*#_-–—…«»“”‘’|&%$^~=/\\+")
        if len(self) > 500_000:
            self.clear()
        code = 0
        if bare:
            small = bare.casefold()
            kind = _PLAIN
            if NUMBER.fullmatch(bare):
                kind = _NUMBER
            elif small in UNITS:
                kind = _UNIT
            elif bare[0].isupper() and bare[1:].islower():
                kind = _CAPITAL
            code = xxhash.xxh3_64_intdigest(small) & int(_HASH) | 8 | kind
        code |= int(_ENDS) * text.rstrip("\"')]}”’»").endswith((".", "!", "?", ":"))
        self[word] = code
        return code


def word_codes() -> WordCodes:
    """The codes of this process; they are kept from task to task."""
    return kept("word codes", WordCodes)


def _window_hashes(template: np.ndarray, size: int, form: int) -> np.ndarray:
    """Hash of each window of words; those of different forms are never equal."""
    n = max(0, len(template) - size + 1)
    hashes = np.full(n, form, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            hashes += template[k : k + n] * _PLACES[k % len(_PLACES)]
            if k % len(_PLACES) == len(_PLACES) - 1:
                hashes = mix(hashes)
    return mix(hashes).view(np.int64)


def template_windows(text: bytes, codes: WordCodes, size: int, verbatim: list[int] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Form, hash of each window, whether it counts as evidence, slot flags, slot values.

    A capital at the start of a sentence may or may not be that of a name, so
    there are two forms: such words are plain in form 0, and names in form 1.
    Windows of the lengths in ``verbatim`` follow, without slots.  If none are
    given, a text without a window that counts has those of its own length.
    """
    words = text.split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    ends = code & _ENDS != 0
    # A mark that stands alone still ends the sentence before it.
    starts = np.concatenate(([True], ends[:-1])) if len(ends) else ends
    held = code & np.uint64(8) != 0
    starts, code = starts[held], code[held]
    kind, value = code & _KIND, code & _HASH
    after_number = np.concatenate(([False], kind[:-1] == _NUMBER)) if len(kind) else kind != 0
    measure, capital = (kind == _NUMBER) | ((kind == _UNIT) & after_number), kind == _CAPITAL
    telling = False
    for form, names in enumerate((capital & ~starts, capital)):
        slot = measure | names
        hashes = _window_hashes(np.where(slot, kind, value), size, form)
        literal = np.zeros(len(hashes), np.int64)
        for k in range(size):
            literal += ~slot[k : k + len(hashes)]
        counts = literal >= min(LEAST_LITERAL, size)
        telling |= bool(counts.any())
        yield form, hashes, counts, slot, value.view(np.int64)
    if verbatim is None:
        verbatim = [] if telling or not len(value) else [min(size, len(value))]
    for length in verbatim:
        hashes = _window_hashes(value, length, VERBATIM + length)
        # One or two words are no evidence, unless the text has no others.
        counts = np.full(len(hashes), length >= min(LEAST_LITERAL, size) or length == len(value))
        yield VERBATIM + length, hashes, counts, np.zeros(len(value), bool), value.view(np.int64)


def _texts(frame: DataFrame, key: str) -> DataFrame:
    held = frame.where(F.col(key).isNotNull() & F.col("text").isNotNull())
    return held.select(F.col(key).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))


def _windows(texts: DataFrame, size: int, known: np.ndarray | None = None, verbatim: list[int] | None = None) -> DataFrame:
    """Window rows of texts (``id``, ``text`` as bytes), if given only those in a filter."""
    bitmap = texts.sparkSession.sparkContext.broadcast(known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch in batches:
            rows: list[tuple] = []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for form, hashes, counts, slot, value in template_windows(text.as_py(), codes, size, verbatim):
                    if bitmap.value is not None:
                        counts &= filter_hit(hashes, bitmap.value)
                    for at in np.flatnonzero(counts):
                        window = slice(at, at + size)
                        rows.append((hashes[at], own, form, at, value[window][slot[window]]))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds, strict=True)], ["window", "id", "form", "position", "slots"])

    return texts.mapInArrow(cut, WINDOWS)


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values.

    A leak is a document in which at least ``share`` of the item's template
    windows occur.  Windows that line up between the two texts belong
    together, and count only if their slots map one to one: each name, number
    or unit of the item always becomes the same value in the document.  Words
    that start a sentence are first taken as they are, then as names; one of
    the two has to reach the share.

    Items without a telling window, because they have fewer than ``window``
    words or hardly any but values, are looked for word for word.  Of these,
    items of one or two words match only documents that hold nothing else.

    Result per document and item: ``doc_id``, ``item_id``, ``n_windows``,
    ``n_matched`` and ``same_values`` (false if values were swapped).  Null and
    empty texts match nothing.
    Equal items are each reported; rows without an id are left out.
    """
    items = _windows(_texts(benchmark, "item_id"), window).select(
        "window", "form", F.col("id").alias("item_id"), F.col("position").alias("item_position"), F.col("slots").alias("item_slots")
    )
    # There are no more lengths than a window has words.
    verbatim = [row["form"] - VERBATIM for row in items.where(F.col("form") > VERBATIM).select("form").distinct().collect()]
    found = _windows(_texts(documents, "doc_id"), window, key_filter(items, "window"), verbatim).drop("form")
    paired = found.join(items, "window").withColumn("pairs", F.arrays_zip("item_slots", "slots"))
    lined_up = paired.groupBy(F.col("id").alias("doc_id"), "item_id", "form", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.collect_set("item_position").alias("positions"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")
    )
    distinct = [F.size(F.array_distinct(F.col(f"pairs.{side}"))) for side in ("item_slots", "slots")]
    one_to_one = (distinct[0] == F.size("pairs")) & (distinct[1] == F.size("pairs"))
    same = F.forall("pairs", lambda pair: pair["item_slots"] == pair["slots"])
    matched = (
        lined_up.where(one_to_one)
        .select("doc_id", "item_id", "form", same.alias("same"), F.explode("positions").alias("position"))
        .groupBy("doc_id", "item_id", "form")
        .agg(F.count_distinct("position").alias("n_matched"), F.every("same").alias("same_values"))
    )
    lengths = items.groupBy("item_id", "form").agg(F.count_distinct("item_position").alias("n_windows"))
    leaks = matched.join(lengths, ["item_id", "form"]).where(F.col("n_matched") >= share * F.col("n_windows"))
    first = F.min(F.struct("form", "n_windows", "n_matched", "same_values")).alias("first")
    return leaks.groupBy("doc_id", "item_id").agg(first).select("doc_id", "item_id", "first.n_windows", "first.n_matched", "first.same_values")
