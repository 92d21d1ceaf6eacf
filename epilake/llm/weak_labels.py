"""A quality classifier that learns from rules of thumb instead of labels.

Several labellers each vote good or bad on a text, or abstain.  Expectation
maximisation estimates how often each one is right from how they agree, and
gives every text a chance of being good.  These chances then train a linear
scorer over hashed byte trigrams, which also judges what no labeller covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import text_bytes, written
from epilake.llm.outliers import count_texts

#: Places of the scorer's hashed weights.
PLACES = 1 << 16
GOOD, ABSTAIN, BAD = 0, 1, 2


def labellers() -> dict[str, Column]:
    """Each labeller's vote from the counts of a text; most speak up only against it."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, capitals, marks = F.col("n_symbols") / chars, F.col("n_upper") / chars, F.col("n_marks") / chars
    repeats, variety = F.col("n_repeat_words") / words, F.col("n_distinct") / F.pow(words, 0.85)
    length = F.abs(F.log(chars / words) - 1.6)

    def against(sign: Column) -> Column:
        return F.when(sign, BAD).otherwise(ABSTAIN)

    clean = (symbols < 0.01) & (capitals < 0.12) & (marks < 0.01) & (repeats < 0.3)
    return {
        "symbols": against(symbols > 0.04),
        "capitals": against((capitals > 0.3) & (words >= 10)),
        "marks": against(marks > 0.03),
        "repeats": against((repeats > 0.5) & (words >= 20)),
        "variety": against((variety < 0.6) & (words >= 30)),
        "clean": F.when(clean, GOOD).otherwise(ABSTAIN),
        "word_length": against(length > 0.9),
    }


def estimate_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over distinct vote patterns and their counts.

    Labellers are taken to err independently, and one that abstains says
    nothing.  Returns how often each labeller is right, and each pattern's
    chance of being good.  It starts from labellers that are right four times
    in five, and counts as much again as ten votes for that belief.
    """
    side = (votes == GOOD).astype(float) - (votes == BAD)
    right = np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-side @ np.log(right / (1 - right))))
        agree = np.where(side > 0, good[:, None], 1 - good[:, None]) * (side != 0)
        right = (counts @ agree + 8) / (counts @ (side != 0) + 10)
        right = np.clip(right, 0.55, 0.99)
    return right, good


def trigram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the hashed byte trigrams.

    The squares sum to nearly one, and to less in a short text, which says less.
    """
    data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    joined = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    counts = np.bincount((joined * np.uint32(2654435769)) >> np.uint32(16), minlength=PLACES)
    places = np.flatnonzero(counts)
    return places.astype(np.int32), np.sqrt(counts[places] / (len(joined) + 200)).astype(np.float32)


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 300, rate: float = 20.0, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on chances, by gradient descent with momentum."""
    places, values = (np.concatenate([row[k] for row in rows]) for k in (0, 1))
    owner = np.repeat(np.arange(len(rows)), [len(row[0]) for row in rows])
    weights, bias, moved, moved_bias = np.zeros(PLACES), 0.0, np.zeros(PLACES), 0.0
    for _ in range(steps):
        score = np.bincount(owner, values * weights[places], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good) / len(rows)
        moved = 0.9 * moved - rate * (np.bincount(places, values * error[owner], PLACES) + decay * weights)
        moved_bias = 0.9 * moved_bias - error.sum()
        weights, bias = weights + moved, bias + moved_bias
    return weights.astype(np.float32), float(bias)


def score_quality(documents: DataFrame, sample: int = 4000) -> DataFrame:
    """Score every document with a classifier trained on the labellers' votes.

    The labellers' accuracies come from the votes on all documents.  The
    scorer is trained on at most ``sample`` documents, those with the smallest
    hashes of their id, and then applied to every whole text.

    Result per document: ``doc_id``, ``weak_label`` (chance of being good by
    the votes, the mean over rows with one id), ``score`` (by the scorer) and
    ``kept`` (score of 0.5 or more).
    Null texts count as empty; if nothing can be learnt all are kept.  Rows
    without a ``doc_id`` are left out.
    """
    documents = documents.where("doc_id is not null")
    names = list(labellers())
    voted = written(count_texts(documents).select("doc_id", *[vote.alias(name) for name, vote in labellers().items()]), "votes")
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).collect()  # at most 3 to the power of the labellers
    if not patterns:
        return voted.select("doc_id", F.lit(1.0).alias("weak_label"), F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    votes = np.array([row[: len(names)] for row in patterns])
    good = estimate_labellers(votes, np.array([row["n"] for row in patterns], float))[1]
    chances = documents.sparkSession.createDataFrame([(*map(int, v), float(g)) for v, g in zip(votes, good, strict=True)], ", ".join(f"{n} int" for n in names) + ", weak_label double")
    labelled = voted.join(F.broadcast(chances), names).groupBy("doc_id").agg(F.avg("weak_label").alias("weak_label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [trigram_features(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x for x, _ in rows], pa.list_(pa.int32())), pa.array([x for _, x in rows], pa.list_(pa.float32()))], ["weak_label", "places", "shares"])

    texts = text_bytes(documents)
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    drawn = texts.join(F.broadcast(chosen), "doc_id").select("weak_label", "text").mapInArrow(features, "weak_label double, places array<int>, shares array<float>").toArrow()
    rows = [(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(drawn["places"], drawn["shares"], strict=True)]
    weights, bias = fit_scorer(rows, drawn["weak_label"].to_numpy())
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (trigram_features(text.as_py()) for text in batch.column(1))
            scores = [1 / (1 + np.exp(-np.clip(float(shares @ model.value[places]) + bias, -50, 50))) for places, shares in rows]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scores = texts.mapInArrow(scored, "doc_id long, score double")
    return scores.join(labelled, "doc_id").select("doc_id", "weak_label", "score", (F.col("score") >= 0.5).alias("kept"))
