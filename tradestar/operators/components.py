"""Connected components of an undirected graph, as joins and aggregates over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a`` and ``b``, same type) can reach.

    Returns (node, root). Repeated steps hang the larger neighbours of every
    node, then its smaller ones, on the smallest node around, until the graph
    is a set of stars; long chains shrink by a factor in each step. Every
    step is checkpointed, so a lost executor costs one step at most. Edges
    from a node to itself and repeated edges do no harm; null nodes are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Always from the larger node to the smaller one.
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
        large = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
        links = small.where("a <> b").distinct().checkpoint()
        # Steps only ever lower the ends of links; unchanged sums mean that nothing moved.
        state = links.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
