"""Quality rules: base limits, then robust outliers among a text's statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.common import keep_nothing, written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct"]
SYMBOLS, MARKS, SPACES = "#*$%&|<>", "!?|=_~^", " \t\n\v\f\r"
UPPER = bytes(range(65, 91))
#: Dimensions of the statistic vector, in the order of `statistic_vector`.
STATISTICS = ["word_length", "symbols", "repeats", "capitals", "marks", "variety"]
#: Smallest spread that a statistic is taken to have, so that one which is the
#: same in nearly all texts does not turn every other value into an outlier.
LEAST_SPREAD = 0.04


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in `COUNTS` for one whole text."""
    data = text.encode()
    words = data.split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    codes = np.fromiter(map(hash, words), np.int64, n)
    repeated = np.zeros(n, bool)
    if n > 3:
        with np.errstate(over="ignore"):
            windows = (codes[:-2] * 0x2545F4914F6CDD1D + codes[1:-1]) * 0x1B873593CC9E2D51 + codes[2:]
        order = np.argsort(windows)
        ranked = windows[order]
        equal = ranked[1:] == ranked[:-1]
        twice = order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]
        for k in range(3):
            repeated[twice + k] = True
    upper = len(data) - len(data.translate(None, UPPER))
    marks = sum(map(text.count, MARKS))
    return n, word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum()), upper, marks, len(np.unique(codes))


def count_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        for batch in batches:
            rows = [text_counts(text.as_py()) for text in batch.column(3)]
            counts = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.record_batch([*batch.columns[:3], *counts], ["doc_id", "lang", "source", *COUNTS])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(counted, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def statistic_vector() -> Column:
    """Counts as shares, with roots or logs that make their spread even.

    Each share is drawn towards its usual value as if by 50 more words, so the
    chance ups and downs of a short text do not look like a rare text.
    """
    words, chars = F.col("n_words") + 50, F.col("word_chars") + 250
    return F.array(
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.col("n_repeat_words") / words,
        F.sqrt((F.col("n_upper") + 5) / chars),
        F.sqrt(F.col("n_marks") / chars),
        F.col("n_distinct") / F.pow(words, 0.85),
    )


def chi_square(z: float, dimensions: int) -> float:
    """Chi-square quantile at ``z`` standard deviations (Wilson and Hilferty)."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + z * part**0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean`` under ``inverse``."""
    size = len(STATISTICS)
    gap = [F.col("x")[k] - F.col("mean")[k] for k in range(size)]
    return sum((gap[i] * gap[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance of ``x`` per pool."""
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    moments = rows.groupBy("pool").agg(
        F.array(*[F.avg(F.col("x")[k]) for k in range(size)]).alias("mean"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in pairs]).alias("covariance"),
    )

    def inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for upper in batch.column(2).to_pylist():
                matrix = np.zeros((size, size))
                for (i, j), value in zip(pairs, upper, strict=True):
                    matrix[i, j] = matrix[j, i] = value
                out.append(np.linalg.inv(matrix + np.eye(size) * LEAST_SPREAD**2).ravel())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.float64()))], ["pool", "mean", "inverse"])

    return moments.mapInArrow(inverted, "pool string, mean array<double>, inverse array<double>")


def with_pools(rows: DataFrame, least: int) -> DataFrame:
    """Add ``pool``: language and source, or wider where there are few texts.

    Sources with fewer than ``least`` texts in a language are pooled per
    language, and languages whose pool is still smaller are pooled together.
    """
    small = F.col("n") < least
    by_source = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    in_lang = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang"))
    wider = F.when(in_lang >= least, F.to_json(F.array("lang"))).otherwise("[]")
    pool = F.when(small, wider).otherwise(F.to_json(F.array("lang", "source")))
    pools = by_source.select(F.col("lang").alias("p_lang"), F.col("source").alias("p_source"), pool.alias("pool"))
    return rows.join(pools, F.col("lang").eqNullSafe(F.col("p_lang")) & F.col("source").eqNullSafe(F.col("p_source"))).drop("p_lang", "p_source")


def quality_verdicts(documents: DataFrame, core: float = 0.75, steps: int = 4, z: float = 6.0, least_pool: int = 200) -> DataFrame:
    """Judge every document by base limits and by how far its statistics lie out.

    Base limits: at least 50 words, and at most half of the words in three-word
    windows that the text repeats.  The texts within them are compared per
    language and source: the minimum-covariance-determinant estimate looks for
    the share ``core`` of texts that lie closest together, in ``steps`` rounds
    that each keep the nearest texts and estimate anew.  Texts beyond the
    chi-square value at ``z`` standard deviations are rejected.

    Result per document: ``doc_id``, `COUNTS`, ``base_failed``, ``distance``
    (null if not within the limits) and ``kept``.  Null texts count as empty,
    null languages and sources as one of their own.  Repeated rows and rows
    without a ``doc_id`` are each judged.
    """
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    # Rows are told apart by a number of their own, since an id may be missing or repeated.
    numbered = count_texts(documents).withColumn("row", F.monotonically_increasing_id())
    counted = written(numbered.withColumn("base_failed", failed).withColumn("x", statistic_vector()), "text-counts")
    within = written(with_pools(counted.where("not base_failed").select("row", "lang", "source", "x"), least_pool).select("row", "pool", "x"), "pools")
    size = len(STATISTICS)
    middle = [F.percentile_approx(F.col("x")[k], 0.5).alias(f"m{k}") for k in range(size)]
    medians = within.groupBy("pool").agg(*middle).select("pool", F.array(*[f"m{k}" for k in range(size)]).alias("mean"))
    spread = [F.pow(1.4826 * F.percentile_approx(F.abs(F.col("x")[k] - F.col("mean")[k]), 0.5), 2) + LEAST_SPREAD**2 for k in range(size)]
    spreads = within.join(medians, "pool").groupBy("pool").agg(F.array(*spread).alias("spread"))
    inverse = F.array(*[1 / F.col("spread")[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)])
    estimates = written(medians.join(spreads, "pool").select("pool", "mean", inverse.alias("inverse")), "estimates")
    for _ in range(steps):
        far = within.join(estimates, "pool").select("pool", "x", _distance().alias("far"))
        edge = far.groupBy("pool").agg(F.percentile_approx("far", core).alias("edge"))
        estimates = written(_estimates(far.join(edge, "pool").where("far <= edge")), "estimates")
    far = within.join(estimates, "pool").select("row", "pool", _distance().alias("far"))
    # The nearest texts understate the spread: scale so that the median distance is the expected one.
    scale = far.groupBy("pool").agg((F.percentile_approx("far", 0.5) / chi_square(0, size)).alias("scale"))
    judged = far.join(scale, "pool").select("row", (F.col("far") / F.greatest("scale", F.lit(1.0))).alias("distance"))
    return (
        counted.select("row", "doc_id", *COUNTS, "base_failed")
        .join(judged, "row", "left")
        .drop("row")
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square(z, size)))
    )
