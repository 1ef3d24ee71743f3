"""Streaming ingestion into the warehouse: staged events, facts and the latest record for each user."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.plans import staging, star
from playmart.plans.incremental import append_new_facts
from playmart.sources import feeds
from playmart.streaming.batches import start
from playmart.warehouse.database import Batch, Warehouse
from playmart.warehouse.tables import SONGPLAYS, USERS, Table

FACT_INPUT = (
    "page",
    "ts",
    "artist",
    "song",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)
USER_INPUT = ("page", "ts", *USERS.columns)
MIN_CHANGES_TO_MERGE = 16
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_COST_BYTES = 1 << 20

STREAMED_FILES = Table(
    "streamed_files",
    {
        "file_path": "string",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "min_ts": "bigint",
        "max_ts": "bigint",
    },
)
LATEST_USERS = Table(
    "latest_users",
    {**USERS.columns, "last_ts": "bigint"},
    key=USERS.key,
    required=USERS.required,
    latest_by=f"last_ts DESC NULLS LAST, {', '.join(star.USER_TIE_BREAKERS)}",
)


def stage_event_logs(
    warehouse: Warehouse,
    records: DataFrame,
    feed: feeds.Feed,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream raw log records into the staging and quarantine tables, and record per-file load statistics."""
    return start(
        warehouse,
        records,
        feed.table,
        partial(stage_batch, warehouse, feed),
        interval,
        [STREAMED_FILES],
    )


def stage_batch(
    warehouse: Warehouse, feed: feeds.Feed, records: DataFrame, batch: Batch
) -> None:
    """Parse and stage one micro-batch, then append its per-file statistics to ``streamed_files``."""
    parsed = feeds.materialize_parsed(feeds.parse(records, feed))
    loaded_ts = F.when(F.col("is_good"), F.col("ts"))
    staging.load_parsed(warehouse, parsed, feed, batch=batch)
    file_stats = parsed.groupBy("file_path").agg(
        F.count_if("is_good").alias("rows_loaded"),
        F.count("reason").alias("rows_rejected"),
        F.min(loaded_ts).alias("min_ts"),
        F.max(loaded_ts).alias("max_ts"),
    )
    warehouse.append(STREAMED_FILES, file_stats, batch)


def stream_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    staged_songs: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends new facts to the fact table, deduplicating against the table itself."""

    def process_batch(batch_df: DataFrame, _batch: Batch) -> None:
        append_new_facts(warehouse, batch_df, staged_songs)

    return start(
        warehouse, events.select(*FACT_INPUT), SONGPLAYS, process_batch, interval
    )


def follow_current_users(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts ``latest_users`` from each user's latest play by event time, not arrival order."""
    return start(
        warehouse,
        events.select(*USER_INPUT),
        LATEST_USERS,
        partial(upsert_users, warehouse),
        interval,
    )


def upsert_users(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Upsert the batch's users using merge-on-read: rows are appended, and reads return the latest per user.

    The table is compacted once there are enough deltas and their read cost reaches the size of the base,
    which keeps the cost of compaction proportional to that of the deltas.
    """
    warehouse.append(LATEST_USERS, star.build_current_users(events), batch)
    base, *deltas = warehouse.usage(LATEST_USERS)[""]
    delta_cost_bytes = sum(
        delta.bytes + delta.files * FILE_COST_BYTES for delta in deltas
    )
    if len(deltas) >= MIN_CHANGES_TO_MERGE and delta_cost_bytes >= base.bytes:
        warehouse.replace(LATEST_USERS, warehouse.read(LATEST_USERS))
