"""Standard analytics queries that depend only on the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.ranking import top_k_frequent_values, top_per_group


def preview(songplays: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from the fact table."""
    return songplays.limit(num_rows)


def top_songs(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most played songs."""
    return top_k_frequent_values(facts, "song_id", "num_plays", k)


def top_locations(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` locations with the most plays."""
    return top_k_frequent_values(facts, "location", "number_of_plays", k)


def top_user_agents(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` user agents with the most plays. Despite its name, ``num_users`` counts plays."""
    return top_k_frequent_values(facts, "user_agent", "num_users", k)


def top_users(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the most plays."""
    return top_k_frequent_values(facts, "user_id", "num_songs_played", k)


def average_plays_per_session(facts: DataFrame, truncate: bool = False) -> DataFrame:
    """Return the average plays per ``session_id``, truncated to an integer if ``truncate`` is set.

    Rows with a null ``session_id`` count as one session.
    """
    avg_plays = (
        F.expr("sum(count) div nullif(count(*), 0)") if truncate else F.avg("count")
    )
    return (
        facts.groupBy("session_id")
        .count()
        .agg(avg_plays.alias("average_listens_per_session"))
    )


def plays_by_level(facts: DataFrame) -> DataFrame:
    """Count plays by the pricing tier at the time of the play, including the null tier."""
    return facts.groupBy("level").agg(F.count("*").alias("songplays_per_tier"))


def build_report(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Combine the six standard queries into rows of ``question``, ``item``, ``rank`` and ``value``.

    Pass the stored table so that column pruning limits each query to the one column it needs.
    """
    top_k_rows = union_all(
        [
            _to_report_rows("top_songs", top_songs(songplays, k)),
            _to_report_rows("top_locations", top_locations(songplays, k)),
            _to_report_rows("top_user_agents", top_user_agents(songplays, k)),
            _to_report_rows("top_users", top_users(songplays, k)).withColumn(
                "number", F.col("item").cast("bigint")
            ),
        ]
    )
    ranked_rows = top_per_group(
        top_k_rows, ["question"], [F.desc("value"), "number", "item"], k
    )
    level_rows = _to_report_rows("plays_by_level", plays_by_level(songplays))
    avg_rows = _to_report_rows(
        "avg_plays_per_session",
        average_plays_per_session(songplays).select(F.lit(None), "*"),
    )
    return union_all([ranked_rows, level_rows, avg_rows]).select(
        "question", "item", "rank", "value"
    )


def _to_report_rows(question: str, result_df: DataFrame) -> DataFrame:
    item = F.col("item").cast("string")
    value = F.col("value").cast("double")
    return result_df.toDF("item", "value").select(
        F.lit(question).alias("question"), item, value
    )
