"""Mix sources to target weights using capped water-filling. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import WORD_PATTERN, select_texts, pack_rows_by_id
from playmart.operators.joins import join_null_safe
from playmart.operators.numbering import with_dense_ids
from playmart.scratch import materialize
from playmart.session import get_shuffle_partitions


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources in code point order and nulls last."""
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    weights_array = F.array(*[F.lit(float(weight)) for weight in weights])
    weight = F.get(weights_array, (F.col("position") % len(weights)).cast("int"))
    return with_dense_ids(sources, "position").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    total_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count, so that the word counts per source follow ``weights``.

    A budget of ``total_share`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_epochs`` epochs, and the excess is redistributed by weight until no source
    exceeds its cap. Every document is included once per full epoch of its source. The rest of the target
    is sampled without replacement in an order determined by ``seed``, and is met to within half a
    document. The result is independent of partitioning and row order.

    A null source is treated like any other. A source with no positive weight, or with no words, has
    target 0 and contributes nothing. Rows that share a ``doc_id`` are counted and sampled individually.

    Args:
        weights: One row per ``source``, with its ``weight``.

    Returns:
        One row per input row, with ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
        source's ``target``, and ``repeats``.
    """
    if max_epochs < 1 or total_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a share that isn't negative"
        )
    word_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = materialize(
        select_texts(docs, F.col("source").cast("string")).select(
            "doc_id", "source", word_count
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = join_null_safe(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    weight_and_cap = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * float(max_epochs),
    }
    sources = materialize(weighted_sources.withColumns(weight_and_cap))
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, total_share)
    ).alias("target")
    return _sample_repeats(
        doc_sizes, sources.select("source", "source_size", target), seed
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its repeat count from ``plan_mix``, preserving the input columns."""
    repeat_counts = (
        plan.groupBy("doc_id")
        .agg(F.sum("repeats").alias("repeats"))
        .filter("repeats > 0")
    )
    replicated = (
        pack_rows_by_id(docs)
        .join(repeat_counts, "doc_id")
        .select("row", F.explode(F.sequence(F.lit(1), "repeats")))
    )
    return replicated.select("row.*")


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Solve for the words per unit of weight of uncapped sources. Iterates until no more sources are clamped."""
    words_per_weight, prev_clamped_count = 0.0, -1
    while True:
        is_clamped = F.col("cap") < F.col("weight") * words_per_weight
        totals = sources.agg(
            F.count_if(is_clamped).alias("clamped"),
            (
                F.sum("source_size") * total_share
                - F.sum(F.when(is_clamped, F.col("cap")).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_clamped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.clamped <= prev_clamped_count or not totals.weight:
            return words_per_weight
        words_per_weight = totals.words / totals.weight
        prev_clamped_count = totals.clamped


def _sample_repeats(doc_sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``repeats``, based on each source's cumulative word count in sampling order.

    Rows are bucketed by the leading bits of their hash. The cumulative sum is computed within buckets
    and then across them, so that a large source is distributed over all tasks.
    """
    bucket_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length() + 2
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucketed_docs = doc_sizes.withColumns(
        {"draw": sample_hash, "bucket": F.shiftright(sample_hash, 64 - bucket_bits)}
    )

    cumulative_frame = Window.unboundedPreceding, Window.currentRow
    source_window = (
        Window.partitionBy("source").orderBy("bucket").rowsBetween(*cumulative_frame)
    )
    buckets = bucketed_docs.groupBy("source", "bucket").agg(
        F.sum("size").alias("words")
    )
    buckets = buckets.select(
        "source",
        "bucket",
        (F.sum("words").over(source_window) - F.col("words")).alias("before"),
    )
    buckets = join_null_safe(buckets, targets, ["source"], "inner")

    bucket_window = (
        Window.partitionBy("source", "bucket")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(*cumulative_frame)
    )
    midpoint = F.col("before") + F.sum("size").over(bucket_window) - F.col("size") / 2
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    in_partial_epoch = midpoint < F.col("target") - full_epochs * F.col("source_size")
    return join_null_safe(bucketed_docs, buckets, ["source", "bucket"], "inner").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (full_epochs + in_partial_epoch.cast("bigint")).alias("repeats"),
    )
