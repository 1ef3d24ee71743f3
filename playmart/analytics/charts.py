"""Artist and song charts, and catalog coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import top_per_group
from playmart.plans import star
from playmart.scratch import materialize


def top_artists(facts: DataFrame, staged_songs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most played artists with their distinct listener and song counts.

    If an artist has several names, the lexicographically smallest is used.
    """
    totals = (
        facts.filter(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.count_distinct("song_id").alias("songs"),
        )
    )
    order_by = [F.desc("plays"), "artist_id"]
    artist_names = staged_songs.groupBy("artist_id").agg(
        F.min("artist_name").alias("name")
    )
    top_with_names = (
        totals.orderBy(*order_by).limit(k).join(artist_names, "artist_id", "left")
    )
    return (
        top_with_names.select("artist_id", "name", "plays", "listeners", "songs")
        .orderBy(*order_by)
        .limit(k)
    )


def weekly_song_chart(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` songs with their ``previous_rank``, even if it was outside the top ``k``.

    Avoids ranking every song in a week. A charted song's previous rank is the number of songs that
    sorted at or before it in the previous week, which can be computed with a parallel aggregation.
    """
    week = time.week_start(F.col("start_time").cast("date")).alias("week_start")
    valid_plays = facts.filter(all_not_null("start_time", "song_id"))
    counts = materialize(
        valid_plays.groupBy(week, "song_id").agg(F.count("*").alias("plays"))
    )
    chart = top_per_group(counts, ["week_start"], [F.desc("plays"), "song_id"], k)

    sort_key = F.struct(-F.col("plays"), "song_id")
    previous_counts = counts.withColumn("week_start", F.date_add("week_start", 7))
    previous_song_keys = previous_counts.select(
        "week_start", "song_id", sort_key.alias("own")
    )
    chart = materialize(
        chart.join(previous_song_keys, ["week_start", "song_id"], "left")
    )
    comparison_keys = previous_counts.select("week_start", sort_key.alias("rival"))
    pairs = skew_aware_join(
        comparison_keys,
        chart.select("week_start", "rank", "own"),
        ["week_start"],
        "inner",
    )
    ranked_at_or_above = pairs.filter(F.col("rival") <= F.col("own")).groupBy(
        "week_start", "rank"
    )
    previous_ranks = ranked_at_or_above.agg(
        F.count("*").cast("int").alias("previous_rank")
    )
    return chart.drop("own").join(previous_ranks, ["week_start", "rank"], "left")


def top_songs_per_location(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each location's top ``k`` songs. ``lift`` is a song's local share of plays divided by its global share."""
    valid_plays = facts.filter(all_not_null("location", "song_id"))
    counts = materialize(
        valid_plays.groupBy("location", "song_id").agg(F.count("*").alias("plays"))
    )
    location_totals = counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    song_totals = counts.groupBy("song_id").agg(F.sum("plays").alias("song_plays"))
    local_share = F.col("plays") / F.col("location_plays")
    global_share = F.col("song_plays") / counts.agg(F.sum("plays")).scalar()
    return (
        top_per_group(counts, ["location"], [F.desc("plays"), "song_id"], k)
        .join(location_totals, "location")
        .join(song_totals, "song_id")
        .select(
            "location",
            "rank",
            "song_id",
            "plays",
            (local_share / global_share).alias("lift"),
        )
    )


def catalog_reach_by_decade(facts: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Count catalog songs, songs played at least once, and total plays per release decade.

    Each song is assigned to its latest known year. Year 0 means unknown and yields a null decade.
    """
    year = F.max(F.when(F.col("year") > 0, F.col("year")))
    catalog = (
        star.songs(staged_songs)
        .groupBy("song_id")
        .agg((year - year % 10).alias("decade"))
    )
    play_counts = facts.groupBy("song_id").count()
    return (
        catalog.join(play_counts, "song_id", "left")
        .groupBy("decade")
        .agg(
            F.count("*").alias("songs"),
            F.count("count").alias("songs_played"),
            F.zeroifnull(F.sum("count")).alias("plays"),
        )
    )
