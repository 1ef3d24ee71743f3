"""Incremental load between full rebuilds: ingest one delivery of both feeds into a live warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from playmart.operators.joins import find_new_rows
from playmart.plans import etl, incremental, staging, star
from playmart.scratch import materialize
from playmart.session import run_concurrently
from playmart.sources import feeds
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    EVENTS_STAGE,
    SONGS,
    SONGS_STAGE,
    STAGING_TABLES,
    TIME,
    USERS,
    Table,
)


def update_star_schema(
    warehouse: Warehouse, new_events: DataFrame, new_songs: DataFrame
) -> None:
    """Update the star schema to match a full rebuild from the staging tables plus the new rows.

    Existing facts keep their ids unless a new song changes them. The update is idempotent.
    """
    events = warehouse.read(EVENTS_STAGE)
    songs = warehouse.read(SONGS_STAGE)

    def update_facts() -> None:
        incremental.backfill_song_ids(
            warehouse, events.unionByName(new_events), songs, new_songs
        )
        incremental.append_new_facts(
            warehouse, new_events, songs.unionByName(new_songs)
        )

    def insert_new_rows(table: Table, incoming: DataFrame) -> None:
        existing = warehouse.read(table)
        new_rows = find_new_rows(materialize(incoming), existing)
        if table.sorted_by:
            warehouse.replace(table, existing.unionByName(new_rows))
        else:
            warehouse.append(table, new_rows)

    dimension_updates = {
        USERS: star.users(new_events),
        SONGS: star.songs(new_songs),
        ARTISTS: star.build_artist_dim(new_songs),
        TIME: star.build_time_dim(star.filter_plays(new_events)),
    }
    run_concurrently(
        warehouse.spark,
        update_facts,
        *[partial(insert_new_rows, *update) for update in dimension_updates.items()],
    )


def take_delivery(warehouse: Warehouse, source: etl.FeedFiles) -> None:
    """Load newly delivered files into staging and update the star schema.

    Safe to rerun after a failure: staging may then hold duplicate rows, but they don't affect the star schema.
    """
    valid_dfs = []
    for table in STAGING_TABLES:
        feed = source.feed_of(table)
        parsed = feeds.materialize_parsed(
            feeds.parse(source.records_of(warehouse.spark, table), feed)
        )
        staging.load_parsed(warehouse, parsed, feed, source.strict)
        valid_dfs.append(feeds.select_valid_rows(parsed, feed))
    update_star_schema(warehouse, *valid_dfs)
