"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, similar groups make it enumerate exponentially
many itemsets. This module extends itemsets one item at a time instead, as in Zaki's Eclat (2000).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.joins import skew_aware_join
from playmart.operators.sizing import estimate_explode_tasks
from playmart.scratch import materialize
from playmart.session import get_shuffle_partitions

PAIRS_PER_PART = 50_000


def find_frequent_itemsets(
    memberships: DataFrame,
    group_keys: Sequence[str],
    min_support: int,
    max_size: int,
    pairs_per_part: int = PAIRS_PER_PART,
) -> DataFrame:
    """Find the itemsets of up to ``max_size`` items that occur in at least ``min_support`` groups.

    Returns ``items`` (a sorted array) and ``groups`` (its support count). ``memberships`` must hold
    distinct, non-null rows of ``group_keys`` and ``item``. Within a group, two frequent itemsets are
    combined only if they differ in just their last item, so the cost depends on the number of frequent
    itemsets rather than the group's size. Above ``pairs_per_part`` combinations, the work is split across tasks.
    """
    num_tasks = estimate_explode_tasks(memberships)
    occurrences = memberships.select(
        *group_keys, F.slice(F.array("item"), 1, 0).alias("prefix"), "item"
    )
    itemsets = []
    for size in range(1, max_size + 1):
        counts = occurrences.groupBy("prefix", "item").agg(F.count("*").alias("groups"))
        frequent = materialize(counts.filter(F.col("groups") >= min_support))
        itemsets.append(
            frequent.select(
                F.array_append("prefix", F.col("item")).alias("items"), "groups"
            )
        )
        if size < max_size:
            pruned = skew_aware_join(
                occurrences, frequent.drop("groups"), ["prefix", "item"], "semi"
            )
            by_prefix = pruned.repartition(num_tasks, *group_keys, "prefix").groupBy(
                *group_keys, "prefix"
            )
            suffixes = by_prefix.agg(
                F.sort_array(F.collect_list("item")).alias("endings")
            )
            combinable = materialize(suffixes.filter(F.size("endings") > 1))
            occurrences = _extend_prefixes(
                _replicate_across_parts(combinable, group_keys, pairs_per_part),
                group_keys,
            )
    return union_all(itemsets)


def _replicate_across_parts(
    suffixes: DataFrame, group_keys: Sequence[str], pairs_per_part: int
) -> DataFrame:
    """Replicate each row ``parts`` times, indexed by ``part``. Only rows with multiple parts are shuffled."""
    count = F.size("endings").cast("bigint")
    with_parts = suffixes.withColumn(
        "parts", F.least(count, F.ceil(count * (count - 1) / (2 * pairs_per_part)))
    )
    replicated = with_parts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    shuffled = replicated.filter("parts > 1").repartition(
        get_shuffle_partitions(suffixes.sparkSession), *group_keys, "prefix", "part"
    )
    return replicated.filter("parts = 1").union(shuffled)


def _extend_prefixes(suffixes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Generate candidates by appending each suffix item in a row's part to the prefix and pairing it with each later item."""
    exploded = suffixes.select(
        "*", F.posexplode("endings").alias("position", "first")
    ).filter("position % parts = part")
    later_items = F.slice("endings", F.col("position") + 2, F.size("endings"))
    extended = exploded.select(
        *group_keys,
        F.array_append("prefix", F.col("first")).alias("prefix"),
        later_items.alias("later"),
    )
    return extended.select(*group_keys, "prefix", F.explode("later").alias("item"))
