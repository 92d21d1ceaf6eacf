"""Connected components of a graph whose edges never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``edges`` has two long columns, ``a`` and ``b``; loops, repeated edges and
    either direction are fine, and rows with a null are ignored.  The result
    has ``node`` and ``component`` for each node of an edge.

    Each round links all neighbours of a node to the smallest one, first the
    larger neighbours, then the smaller ones, until every tree is a star.
    Rounds grow with the logarithm of the longest path.  Minima are combined
    before the shuffle, so a node with very many edges is no burden.
    """
    links = edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = written(links.distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.union(links.where("node = root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        links = written(
            small.select("node", F.col("least").alias("root"))
            .union(small.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root")))
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if now == before:
            break
        before = now
    labelled = links.select("node", F.col("root").alias("component"))
    return labelled.union(labelled.select(F.col("component").alias("node"), "component")).distinct()
