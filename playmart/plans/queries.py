"""Entry points that run each warehouse job against a data folder.

A job that writes tables creates a new warehouse in the session's shared folder and returns the
result read back from it.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import start_of_day_ms
from playmart.operators.frames import create_literal_df
from playmart.operators.joins import skew_aware_join
from playmart.plans import (
    delivery,
    erasure,
    export,
    incremental,
    staging,
    star,
    upserts,
)
from playmart.session import run_concurrently
from playmart.sources.folder import DataFolder
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    EVENTS_STAGE,
    SONGPLAYS,
    SONGS,
    SONGS_STAGE,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)

DORMANT_SINCE = dt.date(2024, 12, 9)


def _create_warehouse_with_table(table: Table, rows: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(rows.sparkSession)
    warehouse.append(table, rows)
    return warehouse


def _write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    return _create_warehouse_with_table(table, rows).read(table)


def _create_staged_warehouse(data: DataFolder) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    run_concurrently(
        data.spark,
        lambda: warehouse.append(EVENTS_STAGE, data.events()),
        lambda: warehouse.append(SONGS_STAGE, data.songs()),
    )
    return warehouse


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse loaded with a copy of the staged history, and describe the resulting empty tables."""
    warehouse = _create_staged_warehouse(DataFolder(spark, data_dir))
    warehouse.reset()
    return warehouse.describe()


def stage_logs_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the delivered log files with no invalid lines, and return the load status of every file."""
    data = DataFolder(spark, data_dir)
    return staging.load_clean_files(
        Warehouse.scratch(spark), data.log_records(), data.event_feed()
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension."""
    return _write_and_read_back(USERS, star.users(DataFolder(spark, data_dir).events()))


def dim_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, taken from their most recent play."""
    return star.build_current_users(DataFolder(spark, data_dir).events()).drop(
        "last_ts"
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension."""
    return _write_and_read_back(SONGS, star.songs(DataFolder(spark, data_dir).songs()))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension."""
    return _write_and_read_back(
        ARTISTS, star.build_artist_dim(DataFolder(spark, data_dir).songs())
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension. Plays have the same timestamps as their facts, so no join is needed."""
    return _write_and_read_back(
        TIME,
        star.build_time_dim(star.filter_plays(DataFolder(spark, data_dir).events())),
    )


def songs_sorted_title_lookup(
    spark: SparkSession, data_dir: str, first: str = "M", before: str = "P"
) -> DataFrame:
    """Return the stored songs with ``first <= title < before``. The table's sort order enables data skipping."""
    return dim_songs(spark, data_dir).filter(
        (F.col("title") >= first) & (F.col("title") < before)
    )


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts and their dimension attributes as one denormalized table, and return it."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events, songs = data.events(), data.songs()
    dimensions = (
        star.songs(songs),
        star.build_artist_dim(songs),
        star.build_current_users(events),
    )
    export.write_wide_plays(
        warehouse, export.build_wide_plays(star.facts(events, songs), *dimensions)
    )
    return warehouse.read(export.WIDE_PLAYS)


def upsert_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered events into the current users table, and return it with each row's ``outcome``."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_history = partial(upserts.merge_current_users, warehouse, data.events())
    _, new_events = run_concurrently(spark, load_history, data.delivered_events)
    upserts.merge_current_users(warehouse, new_events)
    return warehouse.read(upserts.CURRENT_USERS)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered song files into the song dimension, and return it with each row's ``outcome``."""
    data = DataFolder(spark, data_dir)
    load_history = partial(
        _create_warehouse_with_table, SONGS, star.songs(data.songs())
    )
    warehouse, new_songs = run_concurrently(spark, load_history, data.delivered_songs)
    outcomes = upserts.merge_songs(warehouse, new_songs)
    return skew_aware_join(warehouse.read(SONGS), outcomes, [SONGS.key]).fillna(
        {"outcome": "kept"}
    )


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily totals with the delivered events, and return them with a ``refreshed`` flag."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_history = partial(
        incremental.store_daily_totals, warehouse, data.events(), data.songs()
    )
    _, new_events = run_concurrently(spark, load_history, data.delivered_events)
    dates = incremental.refresh_daily_totals(
        warehouse, data.events(), new_events, data.songs()
    )
    refresh_flags = dates.withColumn("refreshed", F.lit(True))
    return (
        warehouse.read(incremental.DAILY_TOTALS)
        .join(refresh_flags, "play_date", "left")
        .fillna({"refreshed": False})
    )
