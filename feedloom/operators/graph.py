"""Graph operators over weighted edge lists ``src, dst, w``.

Each step is a join and an aggregation of the edge table, so graphs of any size
are spread over the cluster; every few steps a checkpoint cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import shared_folder

STEPS_PER_CHECKPOINT = 5


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """``node, rank``: the PageRank fixed point of a weighted directed graph
    whose nodes are every ``src`` and ``dst``; nodes without out-edges spread
    their rank evenly; ranks sum to 1.

    Both that and the random jump add the same amount to every node, so the
    ranks are found up to a factor with an amount of 1, and scaled at the end."""
    shared_folder(edges.sparkSession)
    edges = edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w"))
    share = edges.join(edges.groupBy("src").agg(F.sum("w").alias("out")), "src").select("src", "dst", (damping * F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = share.select(F.col("src").alias("node")).union(share.select("dst")).distinct().checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1 / (1 - damping)))  # their mean where every node has out-edges
    for _ in range(0, max_iter, STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            before = ranks.withColumnRenamed("rank", "old")
            flow = share.join(ranks, share["src"] == ranks["node"]).groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("flow"))
            ranks = nodes.join(flow, "node", "left").select("node", (1 + F.coalesce("flow", F.lit(0.0))).alias("rank"))
        ranks = ranks.join(before, "node").checkpoint()
        n, total, old, moved = ranks.agg(F.count("rank"), F.sum("rank"), F.sum("old"), F.sum(F.abs(F.col("rank") - F.col("old")))).first()
        # The sum of all ranks settles slowly; what the last step changed it by tells where it will end.
        scale = n / (n + old - total) if n else 1.0
        ranks = ranks.select("node", (1 + scale * (F.col("rank") - 1)).alias("rank"))
        if not n or moved < tol * total:
            break
    return ranks.withColumn("rank", F.col("rank") / F.lit(total))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: undirected components of the edge list, each
    named by its smallest node."""
    edges = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    shared_folder(edges.sparkSession)
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("component")).checkpoint()
    while True:
        spread = both.join(labels, both["src"] == labels["node"]).groupBy("dst").agg(F.min("component").alias("_c"))
        nxt = labels.join(spread, labels["node"] == spread["dst"], "left").select(
            "node", F.least("component", F.coalesce("_c", F.col("component"))).alias("component")
        ).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("component", "_old"), "node").where(F.col("component") != F.col("_old")).count()
        labels = nxt
        if changed == 0:
            return labels
