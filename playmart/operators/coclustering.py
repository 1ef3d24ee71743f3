"""Community detection in a member-item graph by maximizing bipartite modularity.

Follows Barber, "Modularity and community detection in bipartite networks" (2007): members and items
are alternately assigned to the community where their edge count most exceeds its expected value, and
whole communities are merged between steps. Each iteration is linear in the number of edges, since
item pairs are never generated from shared members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import first_per_group
from playmart.scratch import materialize, release

_NUM_RANDOM_KEYS = 2**32


def cocluster(
    edges: DataFrame, tolerance: float = 0.003
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``community`` to every member and every item, given distinct (``member``, ``item``) edges.

    Each item starts in its own community, so the number of communities is learned and unbounded. Iteration
    stops once no merge would help and modularity has improved by less than ``tolerance``. Both results
    include the node's degree as ``edges``; the item result also has ``ties``, its intra-community edge count.

    Communities use integer IDs, as do items during iteration, since each iteration broadcasts or shuffles both.
    """
    num_edges, num_members = edges.agg(F.count("*"), F.count_distinct("member")).first()
    edges, item_names = _index_edges(edges)
    # Seed members from a shared random item order, penalizing popular items that would group dissimilar members.
    priority = F.col("lot") / _NUM_RANDOM_KEYS + F.col("item_edges") / max(
        num_members, 1
    )
    members = first_per_group(edges, ["member"], [priority, "item"])
    members = materialize(
        members.selectExpr("member", "item AS community", "member_edges AS edges")
    )

    modularity = -1.0
    while True:
        items = _assign_communities(edges, members, "member", "item", num_edges)
        prev_modularity = modularity
        modularity = (items.agg(F.sum("surplus")).first()[0] or 0) / max(num_edges, 1)
        merges = _find_community_merges(edges, members, items, num_edges)
        if modularity - prev_modularity < tolerance and merges.isEmpty():
            release(edges, merges)
            named_items = (
                items.join(item_names, "item")
                .withColumn("item", F.col("name"))
                .drop("name", "surplus")
            )
            return members.select("member", "community", "edges"), named_items
        merged = skew_aware_join(items, merges, ["community"]).withColumn(
            "community", F.coalesce("partner", "community")
        )
        merged = materialize(merged.select("item", "community", "edges"))
        prev_members = members
        members = _assign_communities(edges, merged, "item", "member", num_edges)
        release(prev_members, items, merges, merged)


def _index_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add both node degrees and a per-item random key ``lot`` to the edges, and replace items with ordered dense IDs.

    Also returns the mapping from each item ID to its original value, ``name``.
    """
    member_degrees = materialize(
        edges.groupBy("member").agg(F.count("*").alias("member_edges"))
    )
    items = with_dense_ids(
        edges.groupBy("item").agg(F.count("*").alias("item_edges")).orderBy("item"),
        "number",
    )
    indexed_edges = skew_aware_join(
        skew_aware_join(edges, member_degrees, ["member"]), items, ["item"], like=edges
    )
    columns = {
        "lot": F.pmod(F.xxhash64("item"), F.lit(_NUM_RANDOM_KEYS)),
        "item": F.col("number"),
    }
    indexed_edges = materialize(indexed_edges.withColumns(columns).drop("number"))
    release(member_degrees)
    return indexed_edges, items.selectExpr("number AS item", "item AS name")


def _assign_communities(
    edges: DataFrame,
    assignments: DataFrame,
    source_col: str,
    target_col: str,
    num_edges: int,
) -> DataFrame:
    """Assign each ``target_col`` node to the community where its edge count most exceeds the expected count.

    ``assignments`` holds the current communities of the ``source_col`` nodes. The expected count is the
    node's degree times the community's share of all edges.
    """
    edge_shares = assignments.groupBy("community").agg(
        (F.sum("edges") / max(num_edges, 1)).alias("share")
    )
    labelled_edges = skew_aware_join(
        edges, assignments.select(source_col, "community"), [source_col], "inner"
    )
    edge_counts = labelled_edges.groupBy(
        target_col, "community", F.col(f"{target_col}_edges").alias("edges")
    ).agg(_count_edges())
    surplus = F.col("ties") - F.col("edges") * F.col("share")
    candidates = (
        skew_aware_join(edge_counts, edge_shares, ["community"], like=assignments)
        .withColumn("surplus", surplus)
        .drop("share")
    )
    return materialize(
        first_per_group(candidates, [target_col], [F.desc("surplus"), "community"])
    )


def _find_community_merges(
    edges: DataFrame, members: DataFrame, items: DataFrame, num_edges: int
) -> DataFrame:
    """Pair each ``community`` with the ``partner`` giving the highest positive modularity gain, if that one is larger."""
    labelled_edges = skew_aware_join(
        edges, members.selectExpr("member", "community AS partner"), ["member"], "inner"
    )
    labelled_edges = skew_aware_join(
        labelled_edges, items.select("item", "community"), ["item"], "inner", like=edges
    )
    cross_counts = (
        labelled_edges.filter("community != partner")
        .groupBy("community", "partner")
        .agg(_count_edges())
    )
    symmetric_counts = cross_counts.selectExpr(
        "stack(2, community, partner, partner, community) AS (community, partner)",
        "ties",
    )
    pairs = symmetric_counts.groupBy("community", "partner").agg(
        F.sum("ties").alias("ties")
    )

    degrees = members.selectExpr("community", "edges AS sent", "0D AS taken").union(
        items.selectExpr("community", "0D", "edges")
    )
    volumes = degrees.groupBy("community").agg(
        F.sum("sent").alias("sent"), F.sum("taken").alias("taken")
    )
    pairs = skew_aware_join(pairs, volumes, ["community"], like=items)
    partner_volumes = volumes.toDF("partner", "partner_sent", "partner_taken")
    pairs = skew_aware_join(
        pairs,
        partner_volumes,
        ["partner"],
        like=items.withColumnRenamed("community", "partner"),
    )
    gains = pairs.withColumn(
        "gain",
        F.expr(
            f"ties - (sent * partner_taken + taken * partner_sent) / {max(num_edges, 1)}"
        ),
    )
    best_merges = first_per_group(
        gains.filter("gain > 0"), ["community"], [F.desc("gain"), "partner"]
    )
    partner_is_larger = F.struct(F.expr("sent + taken"), "community") < F.struct(
        F.expr("partner_sent + partner_taken"), "partner"
    )
    return materialize(
        best_merges.filter(partner_is_larger).select("community", "partner")
    )


def _count_edges() -> Column:
    return F.count("*").alias("ties")
