"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's neighbours to the smallest id among the node and its neighbours."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    return links.join(smallest, "node").select("node", "other", "least")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For each linked node its component, named by the smallest node in it.

    Alternates two steps until nothing changes: larger neighbours are tied to the
    smallest id around a node, then smaller ones are.  Each step aggregates per node
    before it joins, so a hub with very many links is no single group in memory, and
    the number of rounds grows with the logarithm of the longest chain.  Returns node
    and component; no links give no rows; loops and repeated links change nothing.
    """
    edges = stored(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
                   .where("node <> other").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outward = _to_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        inward = _to_smallest(outward)
        tied = stored(inward.select(F.col("other").alias("node"), F.col("least").alias("other"))
                      .unionByName(inward.select("node", F.col("least").alias("other")))
                      .where("node <> other").distinct(), "links")
        before, after = (df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
                         .first() for df in (edges, tied))
        edges = tied
        if before == after:
            return edges.select("node", F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
