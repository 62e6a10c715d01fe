"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the longest chain. Only grouped minimums
    and joins are used, so a node with very many links is no single task's work.
    """
    edges = durable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("u", "v")).toDF("v", "u")
        least = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), "m").distinct()
        least = large.groupBy("v").agg(F.min("m").alias("least"))
        small = large.join(least, "v").select(
            F.explode(F.array(F.struct(F.col("m").alias("v"), F.col("least").alias("u")),
                              F.struct(F.col("v"), F.col("least").alias("u")))).alias("e"))
        edges = durable_checkpoint(small.select("e.*").where("v <> u").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("node")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
