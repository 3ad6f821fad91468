"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (longs); linked nodes share a root.

    Every node joins its smallest neighbour, then the graph shrinks to the nodes that were joined.
    That repeats until no link is left. By turns, "smallest" means by value, which folds a star at
    once, and by hash, which halves a chain.
    """
    links = stored(links.where("a != b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = F.lit(0) if turn % 2 == 0 else F.xxhash64("node", F.lit(turn))
        ranked = both.select("a", F.col("b").alias("node")).union(both.select("a", F.col("a").alias("node")))
        joined = stored(ranked.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "node")).alias("least"))
                        .select(F.col("a").alias("node"), F.col("least.node").alias("root")), "joined")
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = stored(links.join(left, "a").join(right, "b").where("ra != rb")
                       .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
        if labels is None:
            labels = joined
        else:
            onward = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(labels, "components")
