"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.common import running_start, written


def byte_balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Cut a corpus, in order of ``doc_id``, into shards of nearly equal size.

    The sizes are summed within each range of ids, the totals of the ranges
    are summed over the whole corpus, and the running sum is cut at equal
    targets.  A document goes where its middle byte falls, so a shard misses
    its target by half a document at each end at most.

    Result per document: ``doc_id``, ``size`` (UTF-8 bytes of the text, none
    for a null text, plus one), ``text_crc32``, ``shard`` from 0, and ``slot``,
    its place in the shard from 0.  An empty table gives an empty result.
    Rows that share a ``doc_id``, or have none, stay side by side.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    ranged = written(sized.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "shard-ranges")
    order = F.struct("doc_id", "size", "text_crc32")
    placed = running_start(ranged.withColumn("order", order), "range", "order", "size", "start")
    total = ranged.agg(F.sum("size").alias("total"))
    cut = placed.crossJoin(F.broadcast(total)).withColumn("shard", F.expr(f"int(least({shards - 1}, (start * 2 + size) * {shards} div (total * 2)))"))
    # A shard spans many ranges: count within each range of a shard, then add up the ranges before it.
    pieces = cut.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("shard", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "range").orderBy("order")) - 1
    return (
        cut.withColumn("inside", inside)
        .join(pieces, ["shard", "range"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("inside")).alias("slot"))
    )
