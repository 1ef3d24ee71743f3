"""Song and artist affinity, based on co-occurrence within sessions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import SESSION, count_song_transitions
from playmart.operators.frames import all_not_null
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.overlap import top_k_similar_items
from playmart.operators.pagerank import pagerank
from playmart.scratch import materialize


def _get_session_items(facts: DataFrame, column: str) -> DataFrame:
    return (
        facts.filter(all_not_null(*SESSION, column))
        .select(*SESSION, F.col(column).alias("item"))
        .distinct()
    )


def compute_song_similarity(
    facts: DataFrame, k: int = 10, min_shared_sessions: int = 2
) -> DataFrame:
    """Return the top ``k`` similar songs for each song, by Jaccard similarity of their sessions."""
    similar_songs = top_k_similar_items(
        _get_session_items(facts, "song_id"), SESSION, k, min_shared_sessions
    )
    return similar_songs.withColumnsRenamed(
        {"item": "song_id", "other": "other_song_id"}
    )


def compute_song_pagerank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each song's PageRank in the weighted graph of song-to-song transitions."""
    return pagerank(
        count_song_transitions(facts).toDF("source", "target", "weight"), damping
    ).toDF("song_id", "score")


def find_frequent_artist_sets(
    facts: DataFrame,
    max_size: int = 4,
    min_sessions: int = 5,
    inverse_min_support: int = 1000,
) -> DataFrame:
    """Find sets of two or more artists that are frequently played in the same session.

    A set must occur in at least ``min_sessions`` sessions and have a support of at least ``1 / inverse_min_support``.
    """
    session_artists = materialize(_get_session_items(facts, "artist_id"))
    num_sessions = session_artists.select(*SESSION).distinct().count()
    itemsets = find_frequent_itemsets(
        session_artists,
        SESSION,
        max(min_sessions, math.ceil(num_sessions / inverse_min_support)),
        max_size,
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join("items", ",").alias("artist_ids"),
        F.size("items").alias("set_size"),
        F.col("groups").alias("sessions"),
        (F.col("groups") / max(num_sessions, 1)).alias("support"),
    )
