"""Streaming play counts: per hour and subscription level, and per track over a 24-hour sliding window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.operators.joins import find_new_rows
from playmart.operators.ranking import top_per_group
from playmart.plans import star
from playmart.plans.star import TRACK_KEYS
from playmart.scratch import materialize
from playmart.streaming.batches import (
    DAY_COLUMN,
    daily_table,
    shift_day_partitions,
    start,
)
from playmart.warehouse.database import Batch, Warehouse, get_partition_values

HOURLY_INPUT_COLUMNS = ("page", "ts", "user_id", "session_id", *TRACK_KEYS, "level")
TRENDING_INPUT_COLUMNS = ("page", "ts", *TRACK_KEYS)
SLIDE_MS = 6 * time.HOUR_MS
SLOTS_PER_WINDOW = time.DAY_MS // SLIDE_MS

COUNTED_PLAYS = daily_table(
    "counted_plays",
    {
        "user_id": "bigint",
        "session_id": "bigint",
        "second": "bigint",
        "artist": "string",
        "song": "string",
        "level": "string",
    },
    f"second div {time.DAY_MS // time.SECOND_MS}",
)
HOURLY_PLAYS = daily_table(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "anonymous_plays": "bigint",
    },
    "unix_date(date(hour_start))",
)
TRACK_COUNTS = daily_table(
    "track_counts",
    {"slot": "bigint", "artist": "string", "song": "string", "play_events": "bigint"},
    f"slot div {SLOTS_PER_WINDOW}",
)
TRENDING_SONGS = daily_table(
    "trending_songs",
    {
        "window_start": "timestamp_ntz",
        "rank": "int",
        "artist": "string",
        "song": "string",
        "play_events": "bigint",
    },
    "unix_date(date(window_start))",
)


def follow_hourly_plays(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``hourly_plays``, deduplicating plays within and across batches."""
    process_batch = partial(count_hours, warehouse)
    return start(
        warehouse,
        events.select(*HOURLY_INPUT_COLUMNS),
        HOURLY_PLAYS,
        process_batch,
        interval,
        [COUNTED_PLAYS],
    )


def count_hours(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Add the batch's new plays to the hourly counts.

    The deduplication state is written last, so a retried batch finds the same new plays.
    """
    warehouse.create(HOURLY_PLAYS, COUNTED_PLAYS)
    plays = (
        star.filter_plays(events)
        .filter(all_not_null("start_time"))
        .withColumn("second", time.to_epoch_seconds(F.col("ts")))
    )
    distinct_plays = materialize(plays.select(*COUNTED_PLAYS.columns).distinct())
    days, time_filter = _get_days_and_time_filter(distinct_plays)
    new_plays = materialize(
        find_new_rows(
            distinct_plays, warehouse.read(COUNTED_PLAYS, days).filter(time_filter)
        )
    )

    hour = time.to_period_index(F.col("second"), time.HOUR_SECONDS)
    batch_counts = new_plays.groupBy(
        time.from_epoch_seconds(hour * time.HOUR_SECONDS).alias("hour_start"), "level"
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(F.isnull("user_id")).alias("anonymous_plays"),
    )
    combined_counts = warehouse.read(
        HOURLY_PLAYS, get_partition_values(HOURLY_PLAYS, batch_counts)
    ).unionByName(batch_counts)
    sums = [F.sum(name).alias(name) for name in ("plays", "anonymous_plays")]
    warehouse.replace_partitions(
        HOURLY_PLAYS, combined_counts.groupBy("hour_start", "level").agg(*sums), batch
    )
    warehouse.append(COUNTED_PLAYS, new_plays, batch)


def _get_days_and_time_filter(plays: DataFrame) -> tuple[list[int], Column]:
    """Return the plays' day partitions and a filter on each day's time range, suitable for predicate pushdown."""
    day_ranges = (
        plays.groupBy(F.expr(COUNTED_PLAYS.hidden[DAY_COLUMN]))
        .agg(F.min("second"), F.max("second"))
        .collect()
    )
    predicate = " OR ".join(
        f"second >= {first} AND second <= {last}" for _, first, last in day_ranges
    )
    return [day for day, _, _ in day_ranges], F.expr(predicate or "false")


def follow_trending_songs(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None, k: int = 10
) -> StreamingQuery:
    """Start a stream that updates ``trending_songs`` with the top ``k`` tracks per 24-hour sliding window.

    Windows start at 00:00, 06:00, 12:00 and 18:00 UTC.
    """
    process_batch = partial(rank_windows, warehouse, k=k)
    return start(
        warehouse,
        events.select(*TRENDING_INPUT_COLUMNS),
        TRENDING_SONGS,
        process_batch,
        interval,
        [TRACK_COUNTS],
    )


def rank_windows(
    warehouse: Warehouse, events: DataFrame, batch: Batch, k: int = 10
) -> None:
    """Append the batch's play counts per track and six-hour slot, then re-rank the affected windows.

    Counts never decrease, so the only candidates for a window are its previous top ``k`` and its tracks in this batch.
    """
    warehouse.create(TRENDING_SONGS)
    plays = star.filter_plays(events).filter(all_not_null("start_time", *TRACK_KEYS))
    plays_by_slot = plays.groupBy(
        time.to_period_index(F.col("ts"), SLIDE_MS).alias("slot"), *TRACK_KEYS
    )
    batch_counts = materialize(plays_by_slot.agg(F.count("*").alias("play_events")))
    warehouse.append(TRACK_COUNTS, batch_counts, batch)

    window_track_keys = ["window_start", *TRACK_KEYS]
    stored_counts = warehouse.read(
        TRACK_COUNTS,
        shift_day_partitions(
            get_partition_values(TRACK_COUNTS, batch_counts), (-1, 0, 1)
        ),
    )
    affected_counts = _explode_sliding_windows(
        stored_counts.join(batch_counts, list(TRACK_KEYS), "semi")
    ).join(_explode_sliding_windows(batch_counts), window_track_keys, "semi")
    updated_totals = affected_counts.groupBy(*window_track_keys).agg(
        F.sum("play_events").alias("play_events")
    )
    previous_top_k = warehouse.read(
        TRENDING_SONGS,
        get_partition_values(TRENDING_SONGS, _explode_sliding_windows(batch_counts)),
    ).drop("rank")
    candidates = (
        previous_top_k.unionByName(updated_totals)
        .groupBy(*window_track_keys)
        .agg(F.max("play_events").alias("play_events"))
    )
    top_k = top_per_group(
        candidates, ["window_start"], [F.desc("play_events"), *TRACK_KEYS], k
    )
    warehouse.replace_partitions(TRENDING_SONGS, top_k, batch)


def _explode_sliding_windows(slot_counts: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window containing its ``slot``, and add ``window_start``."""
    exploded = slot_counts.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - (SLOTS_PER_WINDOW - 1), "slot"))
    )
    return exploded.withColumn(
        "window_start", time.start_time(F.col("slot") * SLIDE_MS)
    )
