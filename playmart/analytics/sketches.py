"""Approximate analytics using bounded-size sketches, for metrics whose exact computation needs a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.listeners import extract_play_dates
from playmart.analytics.sessions import SESSION
from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.plans import star
from playmart.plans.star import TRACK_KEYS
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import Table

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8% and takes at most 16 KB.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000
SKETCHES_PER_MERGE = 512

DAILY_AUDIENCES = Table(
    "daily_audiences", {"play_date": "date", "sketch": "binary"}, key="play_date"
)


def estimate_listeners_per_artist(plays: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist. Duplicates have no effect, so matched plays or facts both work."""
    listener_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K)
    )
    return (
        plays.filter(all_not_null("artist_id", "user_id"))
        .groupBy("artist_id")
        .agg(listener_estimate.alias("approx_listeners"))
    )


def merge_daily_audiences(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge the events' listeners into the stored daily sketches. Replaying the same events is idempotent."""
    warehouse.create(DAILY_AUDIENCES)
    new_sketches = (
        extract_play_dates(events)
        .groupBy("play_date")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    sketches_by_date = (
        warehouse.read(DAILY_AUDIENCES).unionByName(new_sketches).groupBy("play_date")
    )
    warehouse.replace(
        DAILY_AUDIENCES, sketches_by_date.agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_listeners_by_period(daily_audiences: DataFrame) -> DataFrame:
    """Estimate distinct listeners per day, week and month using only the daily sketches."""
    date = F.col("play_date")
    periods = F.create_map(
        F.lit("day"),
        date,
        F.lit("week"),
        time.week_start(date),
        F.lit("month"),
        F.trunc(date, "month"),
    )
    period_sketches = daily_audiences.select(
        "sketch", F.explode(periods).alias("grain", "period_start")
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.count("*").cast("int").alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listeners"),
    )


def estimate_session_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session play count and duration in seconds, with a rank error of at most 0.01%."""
    sessions = (
        facts.filter(all_not_null(*SESSION, "start_time"))
        .groupBy(*SESSION)
        .agg(
            F.count("*").alias("plays"),
            (F.max("start_time") - F.min("start_time")).cast("bigint").alias("seconds"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        sessions.unpivot([], ["plays", "seconds"], "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("*").alias("sessions"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("values"),
        )
    )
    percentile_values = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("percentile", "value")
    return summaries.select("metric", "sessions", percentile_values).select(
        "metric", "percentile", "sessions", "value"
    )


def find_heavy_hitter_tracks(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every track with at least ``min_share`` of all plays, and none with less than half that share.

    Each task builds one frequent-items sketch whose size depends only on ``min_share``, and the
    sketches are merged in two stages. Individual plays are never shuffled.
    """
    threshold = 0.75 * min_share
    # A sketch tracking n items has an error of at most 3.5 / n of all rows, which here is min_share / 4.
    max_items_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    tracks = (
        star.filter_plays(events)
        .filter(all_not_null(*TRACK_KEYS))
        .select(
            F.to_json(F.struct(*TRACK_KEYS)).alias("track"),
            F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("merge"),
        )
    )
    partial_sketches = tracks.groupBy("merge").agg(
        F.expr(f"approx_top_k_accumulate(track, {max_items_tracked})").alias("summary"),
        F.count("*").alias("plays"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate fails when there are no sketches to combine.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
        F.sum("plays").alias("plays"),
    )
    estimates = merged_sketch.select(
        "plays", F.inline(F.expr(f"approx_top_k_estimate(summary, {top_k})"))
    )
    heavy_hitters = estimates.filter(F.col("count") >= threshold * F.col("plays"))
    return heavy_hitters.select(
        F.json_tuple("item", *TRACK_KEYS).alias(*TRACK_KEYS),
        F.col("count").alias("approx_events"),
    )
