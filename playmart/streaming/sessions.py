"""Sessionization of plays by inactivity gap, ignoring the feed's session IDs.

A late-arriving play can extend a stored session or merge two. Sessions are partitioned by end date,
except that the few longer than a day share one partition. A play can therefore only affect sessions
in that shared partition and in the partitions for the days around its own.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.plans import star
from playmart.scratch import materialize
from playmart.streaming.batches import FIRST_DAY, daily_table, start
from playmart.warehouse.database import Batch, Warehouse, get_partition_values

INPUT_COLUMNS = ("page", "ts", "user_id")
SESSION_GAP_MS = 30 * time.MINUTE_MS

LISTENING_SESSIONS = daily_table(
    "listening_sessions",
    {
        "user_id": "bigint",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "play_events": "bigint",
    },
    f"if(last_ts - first_ts > {time.DAY_MS}, {FIRST_DAY}, last_ts div {time.DAY_MS})",
)


def follow_listening_sessions(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Start a stream that updates ``listening_sessions``. A gap longer than ``gap_ms`` starts a new session."""
    process_batch = partial(update_sessions, warehouse, gap_ms=gap_ms)
    return start(
        warehouse,
        events.select(*INPUT_COLUMNS),
        LISTENING_SESSIONS,
        process_batch,
        interval,
    )


def update_sessions(
    warehouse: Warehouse, events: DataFrame, batch: Batch, gap_ms: int = SESSION_GAP_MS
) -> None:
    """Merge a batch's plays into the stored sessions, rewriting only partitions with a superseded session."""
    warehouse.create(LISTENING_SESSIONS)
    fragments = materialize(_build_session_fragments(events, gap_ms))
    stored_sessions = warehouse.read(
        LISTENING_SESSIONS, _get_candidate_partitions(fragments, gap_ms)
    ).join(fragments, "user_id", "semi")
    changes = materialize(_compute_session_changes(stored_sessions, fragments, gap_ms))
    superseded_sessions = changes.filter("superseded")
    merged_sessions = changes.filter("NOT superseded").drop("superseded")
    affected_days = get_partition_values(LISTENING_SESSIONS, superseded_sessions)
    unchanged_sessions = warehouse.read(LISTENING_SESSIONS, affected_days).join(
        superseded_sessions, ["user_id", "first_ts"], "anti"
    )
    warehouse.exchange(
        LISTENING_SESSIONS,
        affected_days,
        unchanged_sessions.unionByName(merged_sessions),
        batch,
    )


def _get_candidate_partitions(
    fragments: DataFrame, gap_ms: int
) -> set[int | str | None]:
    """Return the partitions that may contain a session within ``gap_ms`` of any fragment."""
    lower_bound = F.coalesce(F.try_subtract("first_ts", F.lit(gap_ms)), "first_ts")
    upper_bound = F.coalesce(
        F.try_add("last_ts", F.lit(gap_ms + time.DAY_MS)), "last_ts"
    )
    days = F.sequence(
        *[
            F.call_function("div", bound, F.lit(time.DAY_MS))
            for bound in (lower_bound, upper_bound)
        ]
    )
    day_starts = fragments.select(F.explode(days).alias("day")).withColumn(
        "last_ts", F.col("day") * time.DAY_MS
    )
    return {
        FIRST_DAY,
        *get_partition_values(
            LISTENING_SESSIONS, day_starts.withColumn("first_ts", F.col("last_ts"))
        ),
    }


def _build_session_fragments(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate plays by user and ``gap_ms`` time bucket. Plays in one bucket always share a session.

    This limits skew: a user's row count is bounded by the time range covered, not by their number of plays.
    """
    plays = star.filter_plays(events).filter(all_not_null("user_id", "ts"))
    plays_by_slot = plays.groupBy(
        "user_id", time.to_period_index(F.col("ts"), gap_ms).alias("slot")
    )
    fragments = plays_by_slot.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("play_events"),
    )
    return fragments.drop("slot")


def _compute_session_changes(
    stored_sessions: DataFrame, fragments: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the merged sessions that contain a new fragment, and the stored sessions they supersede."""
    intervals = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        fragments.withColumn("is_new", F.lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "is_new")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "opens", F.col("first_ts") > F.try_add(previous_max_ts, F.lit(gap_ms))
    )
    intervals = intervals.withColumn("session", F.count_if("opens").over(user_window))
    intervals = intervals.withColumn(
        "touched", F.bool_or("is_new").over(Window.partitionBy("user_id", "session"))
    )
    affected_intervals = intervals.filter("touched")

    merged_sessions = affected_intervals.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("play_events").alias("play_events"),
        F.lit(False).alias("superseded"),
    )
    superseded_sessions = affected_intervals.filter(~F.col("is_new")).select(
        *stored_sessions.columns, F.lit(True).alias("superseded")
    )
    return merged_sessions.drop("session").unionByName(superseded_sessions)
