"""Session analytics. A session is the set of events with the same user ID and session ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import split_skewed_chunks, with_lead, with_lag
from playmart.plans import star
from playmart.plans.star import TRACK_KEYS
from playmart.scratch import materialize

SESSION = ("user_id", "session_id")


def summarize_sessions(facts: DataFrame) -> DataFrame:
    """Return each session's time range, play counts and ``seconds_away`` since the user's previous session ended."""
    totals = (
        facts.filter(all_not_null(*SESSION, "start_time"))
        .groupBy(*SESSION)
        .agg(
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
            F.count_distinct("song_id").alias("songs"),
        )
    )
    sessions = materialize(totals)
    order_by = ["first_play", "session_id"]
    chunk = split_skewed_chunks(
        sessions, ["user_id"], order_by, time.to_epoch_hour(F.col("first_play"))
    )
    with_previous = with_lag(sessions, ["user_id"], order_by, chunk, "last_play")
    gap_seconds = (F.col("first_play") - F.col("previous_last_play")).cast("bigint")
    return with_previous.select(*sessions.columns, gap_seconds.alias("seconds_away"))


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null ``next_page`` marks the end of a session."""
    order_by = ["ts", "item_in_session", "page"]
    page_views = events.filter(all_not_null(*SESSION, "ts", "page")).select(
        *SESSION, *order_by
    )
    chunk = split_skewed_chunks(
        page_views, SESSION, order_by, time.to_period_index(F.col("ts"), time.HOUR_MS)
    )
    transitions = with_lead(page_views.distinct(), SESSION, order_by, chunk, "page")
    counts = transitions.groupBy("page", "next_page").agg(
        F.count("*").alias("transitions")
    )
    outgoing_totals = counts.groupBy("page").agg(F.sum("transitions").alias("leaving"))
    share = (F.col("transitions") / F.col("leaving")).alias("share")
    return counts.join(outgoing_totals, "page").select(
        "page", "next_page", "transitions", share
    )


def compute_song_skip_rates(events: DataFrame) -> DataFrame:
    """Compute the skip rate of each track.

    A play counts as skipped if the session's next play starts before half the track's length has elapsed.
    The last play of each session and plays without a positive, finite length are excluded.
    """
    order_by = ["start", *TRACK_KEYS, "length"]
    start, length = F.col("start"), F.col("length")
    play_events = (
        star.filter_plays(events)
        .filter(all_not_null(*SESSION, "ts"))
        .withColumn("start", time.to_epoch_seconds(F.col("ts")))
    )
    plays = play_events.select(*SESSION, *order_by)
    chunk = split_skewed_chunks(
        plays, SESSION, order_by, time.to_period_index(start, time.HOUR_SECONDS)
    )
    with_next = with_lead(plays.distinct(), SESSION, order_by, chunk, "start")
    eligible_plays = with_next.filter(
        all_not_null("next_start", *TRACK_KEYS) & (length > 0) & (length < float("inf"))
    )
    counts = eligible_plays.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("judged"),
        F.count_if(F.col("next_start") - start < length / 2).alias("skipped"),
    )
    return counts.withColumn("skip_rate", F.col("skipped") / F.col("judged"))


def build_song_sequences(facts: DataFrame) -> DataFrame:
    """Return one matched song per session and ``start_time``, breaking same-second ties by smallest ``song_id``."""
    valid_plays = facts.filter(all_not_null(*SESSION, "start_time", "song_id"))
    return valid_plays.groupBy(*SESSION, "start_time").agg(
        F.min("song_id").alias("song_id")
    )


def count_song_transitions(facts: DataFrame) -> DataFrame:
    """Count direct transitions (``moves``) from ``song_id`` to ``next_song_id``, excluding self-transitions."""
    hour = time.to_epoch_hour(F.col("start_time"))
    with_next = with_lead(
        build_song_sequences(facts), SESSION, ["start_time"], hour, "song_id"
    )
    transitions = with_next.filter(F.col("song_id") != F.col("next_song_id"))
    return transitions.groupBy("song_id", "next_song_id").agg(
        F.count("*").alias("moves")
    )


def top_next_songs(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent next songs for each song, with their ``share`` of its outgoing transitions."""
    transitions = count_song_transitions(facts)
    outgoing_totals = transitions.groupBy("song_id").agg(
        F.sum("moves").alias("leaving")
    )
    top_transitions = top_per_group(
        transitions, ["song_id"], [F.desc("moves"), "next_song_id"], k
    )
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return top_transitions.join(outgoing_totals, "song_id").select(
        "song_id", "rank", "next_song_id", "moves", share
    )
