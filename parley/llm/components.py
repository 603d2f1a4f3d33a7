"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import pin


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links[a, b]``; component is its smallest node.

    Alternates two steps until nothing changes: neighbours above a node move to
    the smallest node it knows, then so do those below it. Both are joins with a
    pre-aggregated minimum, so a hub's links are spread over tasks, and the
    number of rounds grows with the logarithm of the longest chain. Links to
    oneself or with a null end are ignored.
    """
    edges = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        above = both.where("b > a").join(low, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = pin(below.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
