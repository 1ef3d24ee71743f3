"""Transformations that derive the star schema from the staging tables.

All string comparisons are exact. Only full-row duplicates are removed, so a dimension can contain
several rows for one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import first_per_group
from playmart.sources.folder import DataFolder
from playmart.warehouse.tables import ARTISTS, SONGPLAYS, SONGS, USERS

PLAY_PAGE = "NextSong"
TRACK_KEYS = ("artist", "song")
FACT_COLUMNS = tuple(name for name in SONGPLAYS.columns if name != SONGPLAYS.key)
EVENT_FACT_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in ("song_id", "artist_id")
)
USER_TIE_BREAKERS = ("level", "first_name", "last_name", "gender")
PLAYS_PER_FILE = 250_000
_SAMPLES_PER_FILE = 100


def filter_plays(events: DataFrame) -> DataFrame:
    """Filter events to song plays and add ``start_time``."""
    return events.filter(F.col("page") == PLAY_PAGE).withColumn(
        "start_time", time.start_time(F.col("ts"))
    )


def build_song_lookup(staged_songs: DataFrame) -> DataFrame:
    """Return song records with non-null join keys, with artist name and title renamed to match the event log."""
    return staged_songs.withColumnsRenamed(
        {"artist_name": "artist", "title": "song"}
    ).filter(all_not_null(*TRACK_KEYS))


def matched_plays(
    events: DataFrame, staged_songs: DataFrame, spread_by: str = "start_time"
) -> DataFrame:
    """Left join plays to song and artist ids on artist and title. Duplicates are kept; unmatched plays get null ids.

    For a large catalog, hot keys are salted by ``spread_by``, ideally a column that is already being read.
    """
    song_ids = (
        build_song_lookup(staged_songs)
        .select(*TRACK_KEYS, "song_id", "artist_id")
        .distinct()
    )
    plays = filter_plays(events).select(*TRACK_KEYS, *EVENT_FACT_COLUMNS)
    return skew_aware_join(plays, song_ids, TRACK_KEYS, spread_by=spread_by).select(
        *FACT_COLUMNS
    )


def facts(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Build the fact table without its surrogate key. Identical plays in the same second are deduplicated."""
    return matched_plays(events, staged_songs).distinct()


def build_facts_by_date(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Build ``facts`` partitioned for writing, using one shuffle to both deduplicate and cluster by date.

    A large date is split into buckets of about ``PLAYS_PER_FILE`` rows. Bucket counts are estimated
    from a sample and affect only the physical layout.
    """
    date = F.expr("unix_date(date(start_time))")
    event_hash = F.xxhash64(*EVENT_FACT_COLUMNS)
    sample_fraction = min(1.0, _SAMPLES_PER_FILE / PLAYS_PER_FILE)
    sample_counts = (
        filter_plays(events)
        .sample(sample_fraction, seed=0)
        .groupBy(date.alias("date"), event_hash)
        .count()
    )
    estimated_files = F.col("count") / (sample_fraction * PLAYS_PER_FILE)
    date_stats = sample_counts.groupBy("date").agg(
        F.ceil(F.sum(estimated_files)).alias("slices"),
        (F.max(estimated_files) > 1).alias("flooded"),
    )
    large_dates = (
        date_stats.filter("slices > 1")
        .select(F.xxhash64("date").alias("key"), "slices", "flooded")
        .collect()
    )
    map_entries = ", ".join(f"{row.key}L, {row.slices}L" for row in large_dates)
    num_buckets = (
        F.coalesce(
            F.try_element_at(F.expr(f"map({map_entries})"), F.xxhash64(date)), F.lit(1)
        )
        if large_dates
        else F.lit(1)
    )
    # Duplicates of a play always hash to the same bucket, so if one play is heavily duplicated,
    # deduplicate first and let map-side aggregation remove the skew.
    df = (facts if any(row.flooded for row in large_dates) else matched_plays)(
        events, staged_songs
    )
    return (
        df.withColumn("_file", F.hash(date, F.pmod(event_hash, num_buckets)))
        .repartition("_file")
        .distinct()
        .drop("_file")
    )


def build_facts_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts from the staged history in a data folder."""
    data = DataFolder(spark, data_dir)
    return facts(data.events(), data.songs())


def numbered(new_facts: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive ``songplay_id`` values starting at ``first_id``."""
    return with_dense_ids(new_facts, SONGPLAYS.key, first_id)


def build_songplays(
    events: DataFrame, staged_songs: DataFrame, first_id: int = 0
) -> DataFrame:
    """Build the fact table with surrogate keys, clustered by date."""
    return numbered(build_facts_by_date(events, staged_songs), first_id)


def distinct_user_rows(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of user attributes and tier across plays, including incomplete rows."""
    return filter_plays(events).select(*USERS.columns).distinct()


def distinct_song_rows(staged_songs: DataFrame) -> DataFrame:
    """Return the distinct song rows, including incomplete ones."""
    return staged_songs.select(*SONGS.columns).distinct()


def distinct_artist_rows(staged_songs: DataFrame) -> DataFrame:
    """Return the distinct artist rows, including incomplete ones."""
    attributes = [
        F.col(f"artist_{name}").alias(name)
        for name in ARTISTS.columns
        if name != ARTISTS.key
    ]
    return staged_songs.select(ARTISTS.key, *attributes).distinct()


def users(events: DataFrame) -> DataFrame:
    """Build the user dimension. A user with plays on both tiers has a row for each."""
    return distinct_user_rows(events).filter(all_not_null(*USERS.required))


def songs(staged_songs: DataFrame) -> DataFrame:
    """Build the song dimension."""
    return distinct_song_rows(staged_songs).filter(all_not_null(*SONGS.required))


def build_artist_dim(staged_songs: DataFrame) -> DataFrame:
    """Build the artist dimension."""
    return distinct_artist_rows(staged_songs).filter(all_not_null(*ARTISTS.required))


def build_time_dim(df: DataFrame) -> DataFrame:
    """Build the time dimension from facts or plays, with calendar fields for each distinct ``start_time``."""
    timestamps = df.select("start_time").filter(all_not_null("start_time")).distinct()
    return timestamps.select("start_time", *time.calendar_fields(F.col("start_time")))


def build_user_versions(events: DataFrame) -> DataFrame:
    """Return the user dimension rows, each with its latest play timestamp as ``last_ts``."""
    valid_plays = filter_plays(events).filter(all_not_null(*USERS.required))
    return valid_plays.groupBy(*USERS.columns).agg(F.max("ts").alias("last_ts"))


def get_latest_user_version(user_versions: DataFrame) -> DataFrame:
    """Return each user's latest version. A null ``last_ts`` counts as oldest; ties go to the smallest attributes."""
    return first_per_group(
        user_versions, ["user_id"], [F.desc_nulls_last("last_ts"), *USER_TIE_BREAKERS]
    )


def build_current_users(events: DataFrame) -> DataFrame:
    """Return one row per user, with the attributes, tier and ``last_ts`` of their most recent play."""
    return get_latest_user_version(build_user_versions(events))
