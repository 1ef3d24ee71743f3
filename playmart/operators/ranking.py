"""Top-k overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import all_not_null


def top_k_frequent_values(
    df: DataFrame, column: str, count_column: str, k: int
) -> DataFrame:
    """Return a column's ``k`` most frequent non-null values, ordered by descending count, then ascending value."""
    counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias(count_column))
    )
    return counts.orderBy(F.desc(count_column), column).limit(k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies this pattern as a window group limit before the shuffle, so even a huge group
    shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")
