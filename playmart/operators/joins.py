"""Joins between a large, skewed table and a table that may or may not be small enough to broadcast."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.sieve import split_by_possible_match
from playmart.operators.sizing import fits_broadcast
from playmart.scratch import materialize
from playmart.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_TASK = 4
# Any key beyond this limit has under 0.1% of the rows, which adaptive query execution can split on its own.
MAX_HOT_KEYS = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows not in ``existing``, comparing all incoming columns with null-safe equality.

    If ``incoming`` is too large to broadcast, only the possible matches on each side are shuffled.
    """
    columns = incoming.columns
    existing = existing.select(*incoming.columns)
    if fits_broadcast(incoming):
        # An anti join can't broadcast its left side, so semi join first to avoid shuffling the existing rows.
        return join_null_safe(
            incoming,
            join_null_safe(existing, F.broadcast(incoming), columns, "semi"),
            columns,
            "anti",
        )
    candidates = materialize(split_by_possible_match(existing, incoming, columns)[0])
    possible_duplicates, new_rows = split_by_possible_match(
        incoming, candidates, columns
    )
    return new_rows.unionByName(
        join_null_safe(possible_duplicates, candidates, columns, "anti").hint(
            "rebalance"
        )
    )


def selective_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join to a materialized ``right`` that few rows match, shuffling almost none of the unmatched rows."""
    right = right.select(*keys)
    return skew_aware_join(
        (
            left
            if fits_broadcast(right)
            else split_by_possible_match(left, right, keys)[0]
        ),
        right,
        keys,
        "semi",
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys`` without sending all rows of a hot key in ``left`` to one task.

    ``right`` is broadcast if it is small enough. Otherwise both sides are shuffled: each hot key's rows
    in ``left`` are salted across several buckets, and its rows in ``right`` are replicated to every bucket.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        like: A DataFrame with the same hot keys as ``left`` that is cheaper to compute.
        spread_by: A column that varies within a hot key. Salting on it alone lets downstream filters and
            projections be pushed through the join to the scan. Ignored if it doesn't vary enough.
    """
    keys = list(keys)
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup is left, inner, semi or anti, not {how!r}")
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys, how)
    hot_keys = detect_hot_keys(left if like is None else like, keys, spread_by)
    if not hot_keys.hashes_by_slices:
        return left.join(right, keys, how)

    # The partition id separates exact duplicate rows and is stable across task retries.
    salt_columns = (
        [spread_by] if hot_keys.spreads else [*left.columns, F.spark_partition_id()]
    )
    salted = left.withColumn(
        "_slice", F.pmod(F.xxhash64(*salt_columns), hot_keys.slices())
    )
    replicated = right.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), hot_keys.slices() - 1))
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys that would overload a single task, identified by hash."""

    key_types: list[tuple[str, str]]
    hashes_by_slices: dict[int, list[int]]
    spreads: bool

    def slices(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        key_sql = ", ".join(
            f"try_cast(`{name}` AS {data_type})" for name, data_type in self.key_types
        )
        cases = " ".join(
            f"WHEN xxhash64({key_sql}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}) THEN {num_buckets}L"
            for num_buckets, hashes in self.hashes_by_slices.items()
        )
        return F.expr(f"CASE {cases} ELSE 1L END" if cases else "1L")


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    fraction: float = SAMPLE_FRACTION,
) -> HotKeys:
    """Find the hot keys of ``df`` and check whether salting on ``spread_by`` would distribute each one evenly.

    The total number of salt buckets is at most a few per shuffle task. Sampling a ``fraction`` of the
    rows is enough, since salting only affects partitioning and never the join result.
    """
    bucket_budget = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salt = F.xxhash64(spread_by) if spread_by else F.lit(0)
    sample = df.select(F.xxhash64(*keys).alias("key"), salt.alias("salt")).sample(
        fraction, seed=0
    )
    if spread_by:
        counts = (
            sample.groupBy("key", "salt")
            .count()
            .groupBy("key")
            .agg(F.sum("count"), F.max("count"))
        )
    else:
        counts = sample.groupBy("key").agg(F.count("key"), F.count("salt"))
    top_keys = (
        counts.toDF("key", "rows", "alike")
        .orderBy(F.desc("rows"), "key")
        .take(min(bucket_budget, MAX_HOT_KEYS))
    )
    total_rows = sum(stats.rows for stats in top_keys)
    hashes_by_bucket_count = defaultdict(list)
    for stats in top_keys:
        if (num_buckets := stats.rows * bucket_budget // total_rows) > 1:
            hashes_by_bucket_count[1 << (num_buckets - 1).bit_length()].append(
                stats.key
            )
    spreads_evenly = bool(spread_by) and all(
        (stats.alike - 1) * bucket_budget <= SALT_BUCKETS_PER_TASK * total_rows
        for stats in top_keys
    )
    return HotKeys(
        df.select(*keys).dtypes, dict(hashes_by_bucket_count), spreads_evenly
    )
