"""Find ambiguous and unmatched song lookups, and suggest matches by duration or edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frames import all_not_null, union_all
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import first_per_group
from playmart.operators.sequences import with_nearest_markers
from playmart.plans import star
from playmart.plans.star import TRACK_KEYS
from playmart.scratch import materialize
from playmart.session import run_concurrently


def find_ambiguous_lookups(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Return artist and title pairs that match multiple IDs, causing one play to fan out into several fact rows."""
    candidates = (
        star.build_song_lookup(staged_songs)
        .select(*TRACK_KEYS, "song_id", "artist_id")
        .distinct()
    )
    ambiguous = (
        candidates.groupBy(*TRACK_KEYS)
        .agg(F.count("*").alias("candidates"))
        .filter(F.col("candidates") > 1)
    )
    play_counts = (
        star.filter_plays(events)
        .groupBy(*TRACK_KEYS)
        .agg(F.count("*").alias("play_events"))
    )
    joined = ambiguous.join(play_counts, list(TRACK_KEYS), "left").fillna(
        {"play_events": 0}
    )
    return joined.withColumnsRenamed({"artist": "artist_name", "song": "title"})


def match_by_duration(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Match each played track and length to the song with the same artist and title and the closest duration.

    The smallest IDs break ties and are the fallback when lengths can't be compared. Lengths and durations
    are sorted together, which avoids a many-to-many join for tracks that have many of both.
    """
    plays = star.filter_plays(events).filter(all_not_null(*TRACK_KEYS))
    tracks = plays.groupBy(*TRACK_KEYS, "length").agg(F.count("*").alias("play_events"))
    lookup = star.build_song_lookup(staged_songs).filter(
        all_not_null("song_id", "artist_id")
    )
    min_ids = F.min(F.struct("song_id", "artist_id")).alias("ids")
    durations = (
        lookup.filter(_is_finite("duration"))
        .groupBy(*TRACK_KEYS, F.col("duration").alias("seconds"))
        .agg(min_ids)
    )

    # Null and non-finite lengths sort as 0, and the neighbors found for them are ignored.
    probes = tracks.withColumn(
        "seconds", F.when(_is_finite("length"), F.col("length")).otherwise(0.0)
    )
    markers = durations.select(
        *TRACK_KEYS, "seconds", F.struct("seconds", "ids").alias("mark")
    )
    with_neighbors = with_nearest_markers(
        union_all([probes, markers]), TRACK_KEYS, "seconds", F.rint("seconds")
    )

    def score_neighbor(side: str) -> Column:
        gap = F.abs(F.col(f"{side}.seconds") - F.col("length"))
        return F.when(
            _is_finite(gap),
            F.struct(gap.alias("gap"), F.col(f"{side}.ids").alias("ids")),
        )

    nearest = F.least(score_neighbor("below"), score_neighbor("above"))["ids"].alias(
        "nearest"
    )
    matches = with_neighbors.filter(F.isnull("mark")).select(*tracks.columns, nearest)
    with_fallback = skew_aware_join(
        matches, lookup.groupBy(*TRACK_KEYS).agg(min_ids), TRACK_KEYS, like=plays
    )
    resolved = with_fallback.withColumn("ids", F.coalesce("nearest", "ids"))
    return resolved.select(
        *TRACK_KEYS, "length", "ids.song_id", "ids.artist_id", "play_events"
    )


def _is_finite(value: Column | str) -> Column:
    return F.abs(value) < float("inf")


def find_unmatched_songs(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Return played tracks missing from the song metadata, with play statistics and whether the artist is known."""
    catalog = star.build_song_lookup(staged_songs).select(*TRACK_KEYS).distinct()
    plays = (
        star.filter_plays(events)
        .filter(all_not_null(*TRACK_KEYS))
        .select(*TRACK_KEYS, "user_id", "ts")
    )
    unmatched = (
        skew_aware_join(plays, catalog, TRACK_KEYS, "anti")
        .groupBy(*TRACK_KEYS)
        .agg(
            F.count("*").alias("play_events"),
            F.count_distinct("user_id").alias("listeners"),
            F.max("ts").alias("last_ts"),
        )
    )
    known_artists = staged_songs.select(F.col("artist_name").alias("artist")).distinct()
    flagged = skew_aware_join(
        unmatched,
        known_artists.withColumn("artist_known", F.lit(True)),
        ["artist"],
        like=plays,
    )
    return flagged.fillna({"artist_known": False})


def suggest_matches(
    events: DataFrame, staged_songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each track that has no exact match to the same artist's song with the closest title.

    Case, spacing and Unicode form are normalized, and titles may differ by up to ``max_distance`` edits.
    """
    lookup = star.build_song_lookup(staged_songs)
    tracks = (
        star.filter_plays(events)
        .filter(all_not_null(*TRACK_KEYS))
        .select(*TRACK_KEYS)
        .distinct()
    )
    normalized_cols = {
        "block": normalize_text(F.col("artist")),
        "text": normalize_text(F.col("song")),
    }
    grouped_titles = (
        lookup.filter(all_not_null("song_id"))
        .withColumns(normalized_cols)
        .groupBy(*normalized_cols)
    )
    unmatched, catalog = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            tracks.subtract(lookup.select(*TRACK_KEYS).distinct()).withColumns(
                normalized_cols
            )
        ),
        lambda: materialize(grouped_titles.agg(F.min("song_id").alias("song_id"))),
    )
    return first_per_group(
        edit_distance_join(unmatched, catalog, max_distance),
        TRACK_KEYS,
        ["distance", "song_id"],
    ).select(*TRACK_KEYS, "song_id", "distance")
