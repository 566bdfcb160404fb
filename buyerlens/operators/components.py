"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.sources.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach: rows (node, component).

    Alternates two steps until no link changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Chains shorten
    exponentially, so the number of rounds grows with the logarithm of the
    longest chain. Each round's links go to shared storage, and so do the smallest
    neighbours, so that Spark can split a node with very many links; nodes never reach
    Spark's driver. Self-links and links with a null end are left out, and so are
    nodes without any other link. Any orderable node type will do.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = stored(links.distinct(), "links")
    seen = None
    while True:
        # Larger neighbours go to the smallest node of the neighbourhood.
        both = links.select("a", "b").union(links.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest-neighbours")
        large = both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "links")
        # Smaller neighbours, and the node itself, go to the smallest of them.
        low = stored(large.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = stored(small.union(low).distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
