"""Analytics entry points. Each takes a data folder and derives the facts it needs from the staged history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    affinity,
    charts,
    listeners,
    sessions,
    sharing,
    sketches,
    standard,
    subscriptions,
    traffic,
)
from playmart.plans import star
from playmart.plans.star import build_facts_from_folder
from playmart.sources.folder import DataFolder
from playmart.warehouse.database import Warehouse

# Dimension keys are not unique, so deduplicate the dimensions and pre-aggregate the facts before joining.
# The join key is salted by listener (``slice``) so that a popular song isn't joined in a single task.
# Both consumers of the ``weekend`` CTE reference ``plays``, which lets them share one scan.
WEEKEND_PLAYS = """
WITH weekend AS (
    SELECT song_id, artist_id, user_id, pmod(xxhash64(user_id), 256) AS slice, count(*) AS plays
    FROM songplays LEFT SEMI JOIN time ON songplays.start_time = time.start_time AND time.weekday IN (0, 6)
    GROUP BY song_id, artist_id, user_id
), named AS (
    SELECT song_id, artist_id, slice, name, title
    FROM (SELECT DISTINCT song_id, artist_id, slice FROM weekend WHERE plays > 0)
    JOIN (SELECT DISTINCT song_id, title FROM songs) USING (song_id)
    JOIN (SELECT DISTINCT artist_id, name FROM artists) USING (artist_id)
)
SELECT name AS artist_name, title, sum(plays) AS weekend_plays, count(DISTINCT user_id) AS listeners
FROM weekend JOIN named USING (song_id, artist_id, slice)
GROUP BY name, title
"""


def preview_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary fact rows. ID assignment is unspecified, so only these rows are assigned IDs."""
    return star.numbered(
        standard.preview(build_facts_from_folder(spark, data_dir)), first_id=0
    )


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs."""
    return standard.top_songs(build_facts_from_folder(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the most plays."""
    return standard.top_locations(build_facts_from_folder(spark, data_dir))


def top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten user agents with the most plays."""
    return standard.top_user_agents(build_facts_from_folder(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most plays."""
    return standard.top_users(build_facts_from_folder(spark, data_dir))


def avg_plays_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of plays per session ID."""
    return standard.average_plays_per_session(build_facts_from_folder(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per pricing tier."""
    return standard.plays_by_level(build_facts_from_folder(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists with their names and listener counts."""
    return charts.top_artists(
        build_facts_from_folder(spark, data_dir), DataFolder(spark, data_dir).songs()
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten songs with their rank in the previous week."""
    return charts.weekly_song_chart(build_facts_from_folder(spark, data_dir))


def top_songs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top ten songs with their lift over the global share of plays."""
    return charts.top_songs_per_location(build_facts_from_folder(spark, data_dir))


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and plays per release decade."""
    return charts.catalog_reach_by_decade(
        build_facts_from_folder(spark, data_dir), DataFolder(spark, data_dir).songs()
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and tier."""
    return traffic.plays_by_weekday_hour(build_facts_from_folder(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays and listeners by day, month, year and grand total."""
    return traffic.plays_calendar_rollup(build_facts_from_folder(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays in each hour."""
    return traffic.peak_concurrent_plays(DataFolder(spark, data_dir).events())


def plays_by_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by gender, current tier and tier at play time."""
    current_users = star.build_current_users(DataFolder(spark, data_dir).events())
    return listeners.plays_by_user_dimension(
        build_facts_from_folder(spark, data_dir), current_users
    )


def listeners_per_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct listeners per user agent."""
    return listeners.listeners_per_user_agent(build_facts_from_folder(spark, data_dir))


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-day, 7-day and 28-day active listeners, and new listeners, for each date with a play."""
    return listeners.rolling_active_listeners(DataFolder(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of first play."""
    return listeners.cohort_retention(DataFolder(spark, data_dir).events())


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one listening profile per user."""
    return listeners.build_listener_profiles(build_facts_from_folder(spark, data_dir))


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts for a deterministic 10% sample of listeners."""
    return listeners.sample_listeners(build_facts_from_folder(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's pricing tier history as validity intervals (SCD Type 2)."""
    return subscriptions.build_user_level_history(DataFolder(spark, data_dir).events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free-to-paid conversion funnel."""
    return subscriptions.compute_upgrade_funnel(DataFolder(spark, data_dir).events())


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per user session."""
    return sessions.summarize_sessions(build_facts_from_folder(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session exits."""
    return sessions.count_page_transitions(DataFolder(spark, data_dir).events())


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate of each track."""
    return sessions.compute_song_skip_rates(DataFolder(spark, data_dir).events())


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten songs most often played after each song."""
    return sessions.top_next_songs(build_facts_from_folder(spark, data_dir))


def similar_songs_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar songs for each song, by Jaccard similarity of their sessions."""
    return affinity.compute_song_similarity(build_facts_from_folder(spark, data_dir))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the graph of song-to-song transitions."""
    return affinity.compute_song_pagerank(build_facts_from_folder(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that are frequently played in the same session."""
    return affinity.find_frequent_artist_sets(build_facts_from_folder(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist, avoiding the shuffle needed to deduplicate plays."""
    folder = DataFolder(spark, data_dir)
    return sketches.estimate_listeners_per_artist(
        star.matched_plays(folder.events(), folder.songs(), spread_by="user_id")
    )


def approx_listeners_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one HyperLogLog sketch per day, and estimate daily, weekly and monthly listeners from them."""
    warehouse = Warehouse.scratch(spark)
    sketches.merge_daily_audiences(warehouse, DataFolder(spark, data_dir).events())
    return sketches.estimate_listeners_by_period(
        warehouse.read(sketches.DAILY_AUDIENCES)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of session play count and duration."""
    return sketches.estimate_session_quantiles(build_facts_from_folder(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: tracks that account for at least 0.2% of plays."""
    return sketches.find_heavy_hitter_tracks(DataFolder(spark, data_dir).events())


def account_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each account plays from multiple locations concurrently."""
    return sharing.detect_account_sharing(DataFolder(spark, data_dir).events())
