"""Top-k similar items, by exact Jaccard similarity of the groups they occur in.

Counting shared groups takes a self-join within each group, which is cheap for small groups but
prohibitive for large ones. Large groups, however many, are therefore never expanded into pairs. Each
item instead keeps an array of its large groups (``long_groups``), and their contribution to an
overlap is an array intersection.

That leaves the pairs that co-occur only in large groups. An item skips this search if its large groups
alone can't beat its current top k. The remaining items are compared with their candidates by tiled
matrix multiplication, and only each item's top k per tile are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import top_per_group
from playmart.operators.sizing import estimate_explode_tasks
from playmart.scratch import materialize
from playmart.session import get_shuffle_partitions

BLOCK_ITEMS = 512
TILE_ITEMS = 2048
# Approximate number of matrix cells that cost as much to compute as one pair row in the self-join.
CELLS_PER_ROW = 50
_THIS = ("item", "groups", "long_groups")
_OTHER = ("other", "other_groups", "other_long_groups")


def top_k_similar_items(
    memberships: DataFrame,
    group_keys: Sequence[str],
    k: int,
    min_shared: int,
    block_items: int = BLOCK_ITEMS,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return the ``k`` most similar items for each ``item``, among those sharing at least ``min_shared`` groups.

    ``memberships`` must hold non-null ``group_keys`` and ``item`` columns. Returns ``item``, ``rank``,
    ``other``, ``shared`` and ``similarity``; ties are broken by ascending ``other``. ``block_items`` (the
    size above which a group may be treated as large) and ``tile_items`` do not affect the result.
    """
    memberships = materialize(memberships.select(*group_keys, "item").distinct())
    oversized = materialize(
        memberships.groupBy(*group_keys)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > block_items)
    )
    large_threshold = _choose_large_group_threshold(memberships, oversized)
    if large_threshold is None:
        oversized = oversized.withColumn("number", F.lit(None).cast("bigint"))
    else:
        large_group_id = F.when(F.col("size") >= large_threshold, F.col("number"))
        oversized = materialize(
            with_dense_ids(oversized, "number").withColumn("number", large_group_id)
        )

    enriched = skew_aware_join(memberships, oversized, group_keys)
    items = (
        enriched.groupBy("item")
        .agg(F.count("*"), F.sort_array(F.collect_list("number")))
        .toDF(*_THIS)
    )
    items = materialize(items.where(F.col("groups") >= min_shared))
    in_small_groups = skew_aware_join(
        enriched.where(F.isnull("number")),
        items.select("item"),
        ["item"],
        "semi",
        like=memberships,
    )
    pairs = _count_pairs(
        in_small_groups,
        group_keys,
        block_items,
        estimate_explode_tasks(memberships),
        1 if large_threshold else min_shared,
    )
    pairs = skew_aware_join(pairs, items, ["item"], "inner", like=memberships)
    pairs = skew_aware_join(
        pairs,
        items.toDF(*_OTHER),
        ["other"],
        "inner",
        like=memberships.withColumnRenamed("item", "other"),
    )
    shared = F.col("count") + F.size(
        F.array_intersect("long_groups", "other_long_groups")
    )
    top_k = _top_k_per_item(
        _score_pairs(pairs, shared).where(F.col("shared") >= min_shared), k
    )
    if large_threshold is None:
        return top_k

    top_k = materialize(top_k)
    combined = top_k.drop("rank").unionByName(
        _through_long_groups(items, top_k, k, min_shared, tile_items)
    )
    # If both passes find a pair, take the max: only the first pass counts its full overlap.
    return _top_k_per_item(
        combined.groupBy("item", "other")
        .agg(F.max("shared"), F.max("similarity"))
        .toDF(*combined.columns),
        k,
    )


def _score_pairs(pairs: DataFrame, shared: Column) -> DataFrame:
    similarity = F.expr("shared / (groups + other_groups - shared)").alias("similarity")
    return pairs.withColumn("shared", shared).select(
        "item", "other", "shared", similarity
    )


def _top_k_per_item(scored: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(scored, ["item"], [F.desc("similarity"), "other"], k)
    return top_k.select("item", "rank", "other", "shared", "similarity")


def _choose_large_group_threshold(
    memberships: DataFrame, oversized: DataFrame
) -> int | None:
    """Return the size from which treating groups as large is cheapest, if any. Collects one row per power of two."""
    size = F.col("size")
    histogram = (
        oversized.groupBy(F.floor(F.log2(size)))
        .agg(F.min(size), F.sum(size), F.sum(F.pow(size, 2)))
        .collect()
    )
    num_items = (
        memberships.agg(F.approx_count_distinct("item")).first()[0] if histogram else 0
    )
    savings = {None: 0.0}
    total_entries = 0
    total_pairs = 0.0
    for _, min_size, bin_entries, bin_pairs in sorted(histogram, reverse=True):
        total_entries = total_entries + bin_entries
        total_pairs = total_pairs + bin_pairs
        savings[min_size] = (
            total_pairs - min(num_items, total_entries) ** 2 / CELLS_PER_ROW
        )
    return max(savings, key=savings.get)


def _count_pairs(
    memberships: DataFrame,
    group_keys: Sequence[str],
    block_items: int,
    num_tasks: int,
    min_count: int,
) -> DataFrame:
    """Count the groups shared by each ``item`` and ``other``, emitting each pair in both directions.

    Groups with a non-null ``size`` are split into blocks, so each pair of blocks can be joined in a separate task.
    """
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_items), F.lit(1))
    tiled = memberships.select(
        *group_keys,
        F.pmod(F.xxhash64("item"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("visited"),
        "item",
    )
    tile_keys = {"low": F.least("own", "visited"), "high": F.greatest("own", "visited")}
    tiled = tiled.withColumns(tile_keys).repartition(num_tasks, *group_keys, *tile_keys)
    right = tiled.toDF(*group_keys, "other_own", "other_visited", "other", *tile_keys)
    blocks_match = (F.col("own") == F.col("other_visited")) & (
        F.col("visited") == F.col("other_own")
    )
    joined = tiled.join(right.hint("merge"), [*group_keys, *tile_keys])
    # As plain equalities, the block conditions would become join keys and cause another shuffle.
    counts = (
        joined.where(F.when(blocks_match, F.col("item")) < F.col("other"))
        .groupBy("item", "other")
        .count()
    )
    both_directions = "stack(2, item, other, other, item) AS (item, other)"
    return counts.where(F.col("count") >= min_count).selectExpr(
        both_directions, "count"
    )


def _through_long_groups(
    items: DataFrame, top_k: DataFrame, k: int, min_shared: int, tile_items: int
) -> DataFrame:
    """Return the pairs that could reach an item's top ``k`` through large groups alone, scored on those groups."""
    eligible = items.where(F.size("long_groups") >= min_shared)
    thresholds = top_k.where(F.col("rank") == k).select(
        "item", F.col("similarity").alias("bar")
    )
    can_reach_top_k = F.size("long_groups") / F.col("groups") >= F.zeroifnull("bar")
    queries = materialize(
        eligible.join(thresholds, "item", "left").where(can_reach_top_k).select(*_THIS)
    )
    # Among items with the same large groups, the least frequent score highest. Keep k + 1, as one may be the query item.
    candidates = materialize(
        top_per_group(eligible, ["long_groups"], ["groups", "item"], k + 1).select(
            *_THIS
        )
    )
    row_blocks, column_blocks = (
        max(1, -(-side.count() // tile_items)) for side in (queries, candidates)
    )

    def assign_tiles(
        side: DataFrame,
        block_column: str,
        num_blocks: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        block = F.pmod(F.hash("item"), F.lit(num_blocks)).alias(block_column)
        return side.select(
            "*",
            block,
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
                replica_column
            ),
        )

    def compute_tile_top_k(tile: pd.DataFrame) -> pd.DataFrame:
        left = tile[tile["searches"]]
        right = tile[~tile["searches"]].sort_values("item")
        group_ids_by_side = [
            side["long_groups"].reset_index(drop=True).explode().astype("int64")
            for side in (left, right)
        ]
        common_groups = np.intersect1d(*group_ids_by_side)
        shared = np.zeros((len(left), len(right)))
        for start in range(0, len(common_groups), tile_items):
            batch = pd.Index(common_groups[start : start + tile_items])
            matrices = []
            for group_ids, num_items in zip(group_ids_by_side, shared.shape):
                matrix = np.zeros((num_items, len(batch) + 1), np.float32)
                matrix[group_ids.index, batch.get_indexer(group_ids)] = 1
                matrices.append(matrix[:, :-1])
            shared += matrices[0] @ matrices[1].T
        self_indices = pd.Index(right["item"]).get_indexer(left["item"])
        shared[self_indices >= 0, self_indices[self_indices >= 0]] = 0
        shared[shared < min_shared] = 0
        similarity = shared / (
            left["groups"].to_numpy()[:, None] + right["groups"].to_numpy() - shared
        )
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        row_indices, ranks = np.nonzero(np.take_along_axis(shared, top_indices, axis=1))
        cells = row_indices, top_indices[row_indices, ranks]
        values = (
            left["item"].to_numpy()[row_indices],
            right["item"].to_numpy()[cells[1]],
            shared[cells],
            similarity[cells],
        )
        return pd.DataFrame(
            dict(zip(("item", "other", "shared", "similarity"), values))
        ).astype({"shared": "int64"})

    tiled_queries = assign_tiles(
        queries, "row", row_blocks, "column", column_blocks
    ).withColumn("searches", F.lit(True))
    tiled_candidates = assign_tiles(
        candidates, "column", column_blocks, "row", row_blocks
    ).withColumn("searches", F.lit(False))
    num_tasks = min(
        row_blocks * column_blocks, get_shuffle_partitions(items.sparkSession)
    )
    tiles = (
        tiled_queries.unionByName(tiled_candidates)
        .repartition(num_tasks, "row", "column")
        .groupBy("row", "column")
    )
    return tiles.applyInPandas(
        compute_tile_top_k, top_k.drop("rank").schema.toNullable()
    )
