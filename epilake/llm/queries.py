"""Each text operator applied to the whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.alignment import align_tokens, count_links
from epilake.llm.common import written
from epilake.llm.jaccard import similar_documents
from epilake.llm.lines import repeated_lines
from epilake.llm.outliers import quality_verdicts
from epilake.llm.packing import pack_sequences, token_pieces
from epilake.llm.pages import extract_pages
from epilake.llm.records import token_starts, write_index, write_records
from epilake.llm.shards import byte_balanced_shards
from epilake.llm.simhash import near_copies
from epilake.llm.suffixes import cut_repeats
from epilake.llm.templates import find_benchmark_leaks
from epilake.llm.weak_labels import score_quality
from epilake.llm.whitening import whiten
from epilake.session import read_feed, work_dir


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 token ids."""
    return pack_sequences(written(token_pieces(read_feed(spark, sf_dir, "documents")), "pieces"))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as token record files, then read back and checked."""
    path = work_dir(spark, "records")
    write_records(read_feed(spark, sf_dir, "documents"), path)
    return token_starts(write_index(spark, path, work_dir(spark, "record-index")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal byte size."""
    shards = byte_balanced_shards(read_feed(spark, sf_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item."""
    return find_benchmark_leaks(read_feed(spark, sf_dir, "documents"), read_feed(spark, sf_dir, "benchmark"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    return quality_verdicts(read_feed(spark, sf_dir, "documents"))


def alike_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the group of documents that are nearly the same."""
    return similar_documents(read_feed(spark, sf_dir, "documents"), words=3, percent=90)


def line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat earlier ones."""
    documents = read_feed(spark, sf_dir, "documents")
    found = documents.select("doc_id").join(repeated_lines(documents), "doc_id", "left")
    repeats = F.coalesce("repeats", F.array().cast("array<int>"))
    return found.select("doc_id", F.size(repeats).alias("n_repeats"), repeats.alias("repeats"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(read_feed(spark, sf_dir, "pages"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored by the weakly supervised classifier."""
    return score_quality(read_feed(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes that occur twice."""
    return cut_repeats(read_feed(spark, sf_dir, "documents"))


def fingerprint_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their fingerprint and the group of documents close to it."""
    return near_copies(read_feed(spark, sf_dir, "documents"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with how two tokenizers' tokens match, and how common those matches are."""
    aligned = align_tokens(read_feed(spark, sf_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their four leading components, with unit variance."""
    return whiten(read_feed(spark, sf_dir, "embeddings"))
