"""Listener analytics: audiences, activity, retention and profiles.

Plays are reduced to one row per user and day or week before applying a window partitioned by user,
so partition size is bounded by the date range even for the most active accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.operators.ranking import first_per_group
from playmart.plans import star


def plays_by_user_dimension(facts: DataFrame, current_users: DataFrame) -> DataFrame:
    """Count plays and listeners by gender, current tier and tier at play time."""
    user_counts = facts.groupBy("user_id", F.col("level").alias("play_level")).count()
    user_attributes = current_users.select(
        "user_id", "gender", F.col("level").alias("current_level")
    )
    grouped = user_counts.join(user_attributes, "user_id", "left").groupBy(
        "gender", "current_level", "play_level"
    )
    return grouped.agg(
        F.sum("count").alias("plays"), F.count("user_id").alias("listeners")
    )


def listeners_per_user_agent(facts: DataFrame) -> DataFrame:
    """Count plays and listeners per user agent. ``main_listeners`` counts those for whom it is the most used one."""
    usage = (
        facts.filter(all_not_null("user_agent"))
        .groupBy("user_agent", "user_id")
        .count()
    )
    totals = usage.groupBy("user_agent").agg(
        F.sum("count").alias("plays"), F.count("user_id").alias("listeners")
    )
    primary_agents = first_per_group(
        usage, ["user_id"], [F.desc("count"), "user_agent"]
    )
    main_listener_counts = primary_agents.groupBy("user_agent").agg(
        F.count("user_id").alias("main_listeners")
    )
    return totals.join(main_listener_counts, "user_agent", "left").fillna(
        {"main_listeners": 0}
    )


def extract_play_dates(events: DataFrame) -> DataFrame:
    """Return the ``user_id`` and UTC ``play_date`` of each play, dropping rows where either is null."""
    play_dates = star.filter_plays(events).select(
        "user_id", time.to_utc_date(F.col("ts")).alias("play_date")
    )
    return play_dates.filter(all_not_null("user_id", "play_date"))


def rolling_active_listeners(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active listeners per trailing window, and new listeners, for each date with a play.

    On any date, a user is counted only through their most recent active day. This turns the distinct
    counts into sums over users grouped by active day and the gap to their next active day.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("play_date")
    gap_days = F.datediff(F.lead("play_date").over(user_window), "play_date")
    active_days = (
        extract_play_dates(events)
        .distinct()
        .select(
            "play_date",
            F.least(gap_days, F.lit(max_window_days)).alias("stands_for"),
            F.lag("play_date").over(user_window).isNull().alias("is_first"),
        )
    )
    user_counts = active_days.groupBy("play_date", "stands_for", "is_first").agg(
        F.count("*").alias("users")
    )
    exploded = user_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
    )

    age, users = F.col("age"), F.col("users")
    totals = exploded.groupBy(F.date_add("play_date", age).alias("play_date")).agg(
        *[
            F.sum(F.when(age < days, users)).alias(f"active_{days}d")
            for days in window_days
        ],
        F.sum(F.when((age == 0) & F.col("is_first"), users).otherwise(0)).alias(
            "new_listeners"
        ),
        F.min(age).alias("freshest"),
    )
    return totals.filter(F.col("freshest") == 0).drop("freshest")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retained users and retention rate, with cohorts defined by the week of first play."""
    active_weeks = (
        extract_play_dates(events)
        .select("user_id", time.week_start(F.col("play_date")).alias("week"))
        .distinct()
    )
    cohort_activity = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    counts = cohort_activity.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("retained")
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_week"))
    retention = (F.col("retained") / cohort_size).alias("retention")
    return counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "retained",
        retention,
    )


def build_listener_profiles(facts: DataFrame) -> DataFrame:
    """Return each user's plays, active days, longest daily streak, top artist and share of paid plays."""
    user_plays = facts.filter(all_not_null("user_id"))
    daily_counts = user_plays.groupBy(
        "user_id", F.unix_date(F.col("start_time").cast("date")).alias("day")
    ).agg(
        F.count("*").alias("plays"), F.count_if(F.col("level") == "paid").alias("paid")
    )
    # Gaps and islands: day minus row number is constant within a run of consecutive days.
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        daily_counts.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid").alias("paid"),
            F.count("day").alias("days"),
        )
    )
    user_stats = streaks.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").cast("int").alias("longest_streak"),
        (F.sum("paid") / F.sum("plays")).alias("paid_share"),
    )
    # Unmatched plays rank last rather than being filtered out, so both branches share one shuffle.
    order_by = [F.isnull("artist_id"), F.desc("count"), "artist_id"]
    top_artists = first_per_group(
        user_plays.groupBy("user_id", "artist_id").count(), ["user_id"], order_by
    )
    return user_stats.join(
        top_artists.withColumnRenamed("artist_id", "top_artist_id"), "user_id"
    ).select(
        "user_id",
        "plays",
        "active_days",
        "longest_streak",
        "top_artist_id",
        "paid_share",
    )


def sample_listeners(
    facts: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all facts for a deterministic sample of users, selected by hashing the user ID and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11) / 2.0**53
    )
    return facts.filter(all_not_null("user_id") & (normalized_hash < fraction))
