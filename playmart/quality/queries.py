"""Entry points that run the data quality audits and matching queries on a data folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import union_all
from playmart.plans import star
from playmart.plans.staging import REJECTED_RECORDS
from playmart.quality import artists, audits, feeds, matching
from playmart.session import run_concurrently
from playmart.sources.feeds import Feed, song_feed
from playmart.sources.folder import DataFolder
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    EVENTS_STAGE,
    SONGPLAYS,
    SONGS,
    SONGS_STAGE,
    TIME,
    USERS,
    Table,
)


def _read_raw_feeds(data: DataFolder) -> dict[Feed, DataFrame]:
    return {data.event_feed(): data.log_records(), song_feed(): data.song_records()}


def _build_dimensions(data: DataFolder) -> dict[Table, DataFrame]:
    return {
        USERS: star.users(data.events()),
        SONGS: star.songs(data.songs()),
        ARTISTS: star.build_artist_dim(data.songs()),
        TIME: star.build_time_dim(star.filter_plays(data.events())),
    }


def rejected_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw records that fail validation, and return their source locations and rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    feeds.record_rejections(warehouse, _read_raw_feeds(DataFolder(spark, data_dir)))
    return warehouse.read(REJECTED_RECORDS).drop("text")


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of both raw feeds to detect schema drift."""
    records_by_feed = _read_raw_feeds(DataFolder(spark, data_dir))
    return union_all(
        feeds.profile_json_keys(records, feed)
        for feed, records in records_by_feed.items()
    )


def enforce_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the unfiltered user, song and artist rows, write the valid ones, and count violations per rule."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    unfiltered_dims = {
        USERS: star.distinct_user_rows(data.events()),
        SONGS: star.distinct_song_rows(data.songs()),
        ARTISTS: star.distinct_artist_rows(data.songs()),
    }
    write_jobs = [
        partial(audits.write_conforming, warehouse, table, df)
        for table, df in unfiltered_dims.items()
    ]
    return union_all(run_concurrently(spark, *write_jobs))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values of the declared keys in the five star schema tables."""
    data = DataFolder(spark, data_dir)
    tables = {
        SONGPLAYS: star.build_songplays(data.events(), data.songs()),
        **_build_dimensions(data),
    }
    return union_all(
        audits.find_duplicate_keys(table, df) for table, df in tables.items()
    )


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the fact table and each of the four dimensions."""
    return audits.count_orphan_keys(
        star.build_facts_from_folder(spark, data_dir),
        _build_dimensions(DataFolder(spark, data_dir)),
    )


def reconcile_plays_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play event counts with fact row counts, breaking down the difference by cause."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile_plays(
        data.events(), data.songs(), star.build_facts_from_folder(spark, data_dir)
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables."""
    data = DataFolder(spark, data_dir)
    staging_tables = {EVENTS_STAGE: data.events(), SONGS_STAGE: data.songs()}
    return union_all(
        audits.profile_columns(table, df) for table, df in staging_tables.items()
    )


def ambiguous_song_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist and title pairs that match multiple song records."""
    data = DataFolder(spark, data_dir)
    return matching.find_ambiguous_lookups(data.events(), data.songs())


def match_songs_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each played track to the song with the same artist and title and the closest duration."""
    data = DataFolder(spark, data_dir)
    return matching.match_by_duration(data.events(), data.songs())


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played tracks that are missing from the song metadata."""
    data = DataFolder(spark, data_dir)
    return matching.find_unmatched_songs(data.events(), data.songs())


def suggest_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each track that fails the exact lookup because of spelling differences."""
    data = DataFolder(spark, data_dir)
    return matching.suggest_matches(data.events(), data.songs())


def merge_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, resolving conflicts with the most frequent value."""
    return artists.merge_artist_records(DataFolder(spark, data_dir).songs())


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs into connected components linked by shared names."""
    return artists.build_identity_groups(DataFolder(spark, data_dir).songs())


def audit_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events lost or corrupted before staging by finding gaps in each session's sequence numbers."""
    return audits.find_event_gaps(DataFolder(spark, data_dir).events())
