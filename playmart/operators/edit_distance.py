"""Exact Levenshtein distance join that avoids an all-pairs comparison within large blocks.

Uses the filter from Li et al., "Pass-Join" (2011): if a string is split into k + 1 segments, any
string within k edits contains one of them unchanged, at nearly the same position. With that segment
removed, the two remainders are still within k edits, so oversized buckets can be split recursively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize

PAIRS_PER_BUCKET = 100_000


def edit_distance_join(
    probes: DataFrame,
    catalog: DataFrame,
    max_distance: int,
    pairs_per_bucket: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Join probe and catalog rows that have the same ``block`` and a ``text`` within ``max_distance`` edits.

    Returns the remaining columns of both sides plus ``distance``; the result may contain duplicate pairs.
    ``pairs_per_bucket`` only controls when a bucket is split and does not affect which pairs are found.
    """
    initial_columns = {"_bucket": F.xxhash64("block"), "_rest": F.col("text")}
    probes, catalog = probes.withColumns(initial_columns), catalog.withColumns(
        initial_columns
    )
    matches = []
    while not (
        oversized := _find_oversized_buckets(
            probes, catalog, max_distance, pairs_per_bucket
        )
    ).isEmpty():
        within_limit = [
            skew_aware_join(side, oversized, ["_bucket"], "anti")
            for side in (probes, catalog)
        ]
        matches.append(_filter_by_distance(*within_limit, max_distance))
        probes = materialize(
            _split_buckets(
                skew_aware_join(probes, oversized, ["_bucket"], "semi"),
                max_distance,
                max_distance,
            )
        )
        catalog = materialize(
            _split_buckets(
                skew_aware_join(catalog, oversized, ["_bucket"], "semi"),
                max_distance,
                0,
            )
        )
    return union_all([*matches, _filter_by_distance(probes, catalog, max_distance)])


def _find_oversized_buckets(
    probes: DataFrame, catalog: DataFrame, max_distance: int, pairs_per_bucket: int
) -> DataFrame:
    """Return buckets with too many candidate pairs, ignoring catalog text too short for a split to filter."""
    probe_counts = probes.groupBy("_bucket").agg(F.count("*").alias("probes"))
    catalog_counts = (
        catalog.filter(F.length("_rest") > max_distance)
        .groupBy("_bucket")
        .agg(F.count("*").alias("texts"))
    )
    is_oversized = F.col("probes").cast("double") * F.col("texts") > pairs_per_bucket
    return materialize(
        probe_counts.join(catalog_counts, "_bucket")
        .filter(is_oversized)
        .select("_bucket")
    )


def _filter_by_distance(
    probes: DataFrame, catalog: DataFrame, max_distance: int
) -> DataFrame:
    candidates = catalog.drop("_rest").withColumnRenamed("text", "_other")
    pairs = skew_aware_join(
        probes.drop("_rest"), candidates, ["_bucket", "block"], "inner"
    )
    with_distance = pairs.withColumn(
        "distance", F.levenshtein("text", "_other", max_distance)
    )
    return with_distance.filter(F.col("distance") >= 0).drop(
        "_bucket", "block", "text", "_other"
    )


def _split_buckets(df: DataFrame, max_distance: int, max_shift: int) -> DataFrame:
    """Explode each row into one sub-bucket per segment, removing that segment from ``_rest``.

    Catalog rows use ``max_shift=0``, which yields their own segments. Probes use a positive ``max_shift``
    to cover the segments of every catalog string that could match, allowing for length and position shifts.
    """
    segment_specs = [
        f"struct({length_diff} AS _extra, {segment_index} AS _part, {shift} AS _shift)"
        for length_diff in range(-max_shift, max_shift + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-max_shift, max_shift + 1)
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    ]
    remainder = F.col("_rest")
    segment_index = F.col("_part")
    catalog_length = F.length(remainder) - F.col("_extra")

    def segment_offset(index: Column) -> Column:
        return F.floor(index * catalog_length / (max_distance + 1)).cast("int") + F.col(
            "_shift"
        )

    start = segment_offset(segment_index)
    end = segment_offset(segment_index + 1)
    exploded = df.select("*", F.expr(f"inline(array({', '.join(segment_specs)}))"))
    rebucketed = exploded.filter(
        (catalog_length >= 0) & (start >= 0) & (end <= F.length(remainder))
    ).withColumns(
        {
            "_bucket": F.xxhash64(
                "_bucket",
                catalog_length,
                segment_index,
                F.substring(remainder, start + 1, end - start),
            ),
            "_rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
        }
    )
    return rebucketed.select(*df.columns).distinct()
