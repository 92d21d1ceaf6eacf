"""Finding repeated lines in a corpus, with a few edits allowed.

Everything here is a DataFrame expression.  Lines within ``edits`` character
edits of each other are found by segments: if a line is cut into one segment
more than there may be edits, one segment at least is untouched.  Segments are
indexed by their hash, their number and the length of their line; another line
looks up only the substrings that can line up with a segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_lines(documents: DataFrame) -> DataFrame:
    """Lines that hold more than white space: ``doc_id``, ``line_no`` from 0, ``line`` trimmed."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", F.btrim("line", F.lit(" \t\r\f\x0b")).alias("line")).where("line <> ''")


def _segment(length: Column, edits: int, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment; the last ones take up the remainder."""
    count = edits + 1
    base, longer = F.floor(length / count).cast("int"), length % count
    return 1 + number * base + F.greatest(F.lit(0), number - count + longer), base + (longer >= count - number).cast("int")


def _segment_keys(edits: int) -> Column:
    """Keys under which a line's own segments are indexed."""
    size = F.col("size")
    cut = [_segment(size, edits, i) for i in range(edits + 1)]
    return F.array(*[F.xxhash64(F.substring("line", start, length), size, F.lit(i)) for i, (start, length) in enumerate(cut)])


def _probe_keys(edits: int) -> Column:
    """Keys of the substrings that can equal a segment of a line as long or shorter.

    If segment ``i`` is the first untouched one, the text before it took at
    most ``i`` edits, and the text after it the rest; both bound the shift.
    """
    keys = []
    for shorter in range(edits + 1):
        size = F.col("size") - shorter
        for i in range(edits + 1):
            start, length = _segment(size, edits, i)
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(F.substring("line", start + shift, length), size, F.lit(i)))
    return F.array(*keys)


def _shared(keys: DataFrame, others: DataFrame) -> DataFrame:
    """The keys of lines that another line has too; few do, so only these need their text."""
    met = (F.col("own.key") == F.col("other.key")) & (F.col("own.line_id") != F.col("other.line_id"))
    return keys.alias("own").join(others.alias("other"), met, "left_semi")


def _near_earlier(lines: DataFrame, others: DataFrame, edits: int) -> DataFrame:
    """``line_id`` of the lines within ``edits`` of an earlier line under one of their keys.

    One such line is enough, so a group of lines that are all alike gives a
    row for each line, not for each pair.
    """
    earlier = F.col("other.first") < F.col("own.first")
    near = F.levenshtein("own.first.line", "other.first.line", edits) >= 0
    return lines.alias("own").join(others.alias("other"), (F.col("own.key") == F.col("other.key")) & earlier & near, "left_semi").select(F.xxhash64("first.line").alias("line_id"))


def repeated_lines(documents: DataFrame, edits: int = 2, least: int = 24) -> DataFrame:
    """Lines that repeat an earlier line of the corpus.

    A line is a repeat if an equal line, or one within ``edits`` character
    edits, stands before it: in a document with a smaller ``doc_id``, or
    higher up.  The first line of its kind is never one.  Lines shorter than
    ``least`` characters are repeats only of equal lines, because a few edits
    make another line of them.  White space around a line does not count.

    Result per document with a repeat: ``doc_id`` and ``repeats``, the sorted
    line numbers from 0.  Null texts have no lines; rows without a ``doc_id``
    are left out.  Rows repeated with one ``doc_id`` are one document, whose
    lines do not repeat those of its copy.
    """
    lines = text_lines(documents.where("doc_id is not null")).withColumn("line_id", F.xxhash64("line"))
    # The text is part of the one aggregate, so that all uses below share one shuffle of it.
    kinds = lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no", "line")).alias("first"))
    long = kinds.select("line_id", "first.line", F.length("first.line").alias("size")).where(F.col("size") >= least)
    # Columns stand in one order in all uses, so that each shuffle is written once.
    index = long.select("line_id", F.explode(_segment_keys(edits)).alias("key"))
    probes = long.select("line_id", F.explode(_probe_keys(edits)).alias("key"))
    segments, substrings = (keys.join(kinds, "line_id").select("key", "first") for keys in (_shared(index, probes), _shared(probes, index)))
    later = _near_earlier(segments, substrings, edits).union(_near_earlier(substrings, segments, edits)).distinct().withColumn("near", F.lit(True))
    marked = kinds.select("line_id", F.struct("first.doc_id", "first.line_no").alias("first")).join(later, "line_id", "left")
    found = lines.select("doc_id", "line_no", "line_id").join(marked, "line_id")
    found = found.where(F.col("near").isNotNull() | (F.struct("doc_id", "line_no") != F.col("first")))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("repeats"))


def without_lines(text: Column, repeats: Column) -> Column:
    """``text`` without the lines of the given numbers; unchanged if there are none."""
    kept = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(repeats, number))
    return F.when(repeats.isNull(), text).otherwise(F.array_join(kept, "\n"))
