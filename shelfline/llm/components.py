"""Connected components of a large graph by star contraction, in joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a and b, long).

    Returns node and component for every node that has an edge to another one. Each round first
    links a node's larger neighbours to its smallest one, then its smaller neighbours likewise, until
    the links are stars around the smallest node of each component. A grouping finds the smallest
    neighbour, so a node with very many links never comes to one task as a whole.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := tuple(links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = saved(large, "links")
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("node")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(least.select("node", "m")).distinct(), "links")
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(links.select("b", "b").distinct())
