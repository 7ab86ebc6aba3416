"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """Label every node that occurs in ``links(a, b)`` with its component's smallest node.

    Each round points the neighbours of a node at the smallest one, with
    aggregations and equi-joins only, so a node with any number of links is
    spread over tasks; rounds grow with the logarithm of the longest path. Every
    round's edges are stored in the shared checkpoint folder. Links of a node
    to itself and null ends are ignored. Returns ``node, component``.
    """
    edges = reliable_checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = reliable_checkpoint(large.distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = reliable_checkpoint(small.unionAll(low.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
