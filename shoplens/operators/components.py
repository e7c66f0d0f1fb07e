"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.sinks import store


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected ``links`` (columns ``a`` and ``b``): ``node, component``, the smallest node reachable.

    Nodes are numbers or text. Two steps alternate until nothing changes: every
    node hands its smallest neighbour to its larger neighbours, then to its
    smaller ones. Stars around each component's smallest node remain, after a
    number of rounds that grows with the logarithm of the longest chain. Minima
    are combined before each shuffle, so a node with very many links is no hot
    spot, and each round is stored, so a lost executor repeats one round at most.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node != low")
    pairs = store(pairs.distinct(), "links")
    seen = None
    while True:
        both = pairs.union(pairs.select("low", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
        large = both.join(smallest, "node").filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.distinct()
        smallest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(smallest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        pairs = store(small.filter("node != low").distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.withColumnRenamed("low", "component").union(roots)
