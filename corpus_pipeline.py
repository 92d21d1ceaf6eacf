"""From raw documents to packed training sequences.

The stages run one after another; each sees all that the one before has kept,
written as Parquet in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.common import written
from epilake.llm.jaccard import similar_documents
from epilake.llm.lines import repeated_lines, without_lines
from epilake.llm.outliers import quality_verdicts
from epilake.llm.packing import pack_sequences, token_pieces
from epilake.llm.templates import find_benchmark_leaks
from epilake.operators.relational import bounded_broadcast
from epilake.session import read_feed


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, one row for each id.

    Later stages name documents by their id, so rows without one go, and of
    rows that share one the first by text, then by the other columns, stays.
    """
    known = docs.where("doc_id is not null")
    repeated = bounded_broadcast(known.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    first = F.min(F.struct("text", *others)).alias("first")
    single = known.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("doc_id", "first.*")
    once = known.join(repeated, "doc_id", "left_anti").unionByName(single)
    rejected = quality_verdicts(once).where("not kept").select("doc_id")
    return once.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, whatever their share of a text.

    A document that has lost all its lines is dropped.
    """
    repeats = repeated_lines(docs).withColumnRenamed("repeats", "_repeats")
    found = docs.join(repeats, "doc_id", "left").withColumn("text", without_lines(F.col("text"), F.col("_repeats")))
    left = found.where(F.col("_repeats").isNull() | (F.btrim("text", F.lit(" \t\n\r\f\x0b")) != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    firsts = similar_documents(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = find_benchmark_leaks(docs, read_feed(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 2048."""
    return pack_sequences(written(token_pieces(docs), "pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder."""
    docs = read_feed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
