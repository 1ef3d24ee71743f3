"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long chains shrink geometrically, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``source``, ``target``) edges with the smallest node in its ``component``.

    The smallest node of each component is omitted from the result.
    """
    high = F.greatest("source", "target").alias("high")
    low = F.least("source", "target").alias("low")
    links = materialize(
        edges.filter(F.col("source") != F.col("target")).select(high, low)
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            parents = links.groupBy("high").agg(F.min("low").alias("parent"))
            prev_links = links
            links = materialize(step(links, parents).distinct())
            release(prev_links)
    return links.toDF("node", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _large_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(links, parents.withColumnRenamed("high", "low"), ["low"])
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    high = (
        F.when(F.col("low") != F.col("parent"), F.col("low"))
        .otherwise(F.col("high"))
        .alias("high")
    )
    return skew_aware_join(links, parents, ["high"]).select(
        high, F.col("parent").alias("low")
    )
