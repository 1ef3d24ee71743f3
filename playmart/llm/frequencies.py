"""Corpus-wide counts of hashed tokens, and a bounded top-k of those counts to send to every task."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import materialize

PARTIAL_COUNTS_SCHEMA = "token bigint, count bigint"


def sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum ``count`` by ``token`` and materialize the result in the shared scratch directory."""
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def collect_top_counts(counts: DataFrame, limit: int) -> pd.Series:
    """Collect the top ``limit`` counts, indexed by token, in descending order.

    A plain top-k would send ``limit`` rows from every partition to a single task. A threshold from a
    log2 histogram of the counts filters out the long tail first.
    """
    histogram = dict(
        counts.where("count > 0").groupBy(F.floor(F.log2("count"))).count().collect()
    )
    cutoff_buckets = [
        cutoff
        for cutoff in histogram
        if sum(n for bucket, n in histogram.items() if bucket >= cutoff) >= limit
    ]
    candidates = counts.where(F.col("count") >= 2 ** max(cutoff_buckets, default=0))
    top_counts = (
        candidates.orderBy(F.desc("count"), F.desc("token")).limit(limit).toArrow()
    )
    return pd.Series(top_counts["count"].to_numpy(), top_counts["token"].to_numpy())
