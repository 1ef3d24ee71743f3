"""Denormalize the star schema into one wide table for tools that don't support joins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.operators.sizing import fits_broadcast
from playmart.plans.star import FACT_COLUMNS
from playmart.scratch import materialize
from playmart.session import run_concurrently
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import SONGPLAYS, Table

WIDE_PLAYS = Table(
    "wide_plays",
    {
        **{name: SONGPLAYS.columns[name] for name in FACT_COLUMNS},
        "title": "string",
        "artist_name": "string",
        "gender": "string",
        "year": "int",
        "month": "int",
    },
    partitioned_by=("year", "month"),
)


def build_wide_plays(
    facts: DataFrame, songs: DataFrame, artists: DataFrame, current_users: DataFrame
) -> DataFrame:
    """Return exactly one row per fact, enriched with title, artist name, user gender, year and month.

    Song and artist keys may have duplicates, so each is first deduplicated to its minimum title or name.
    """
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    genders = current_users.select("user_id", "gender")
    lookups = run_concurrently(
        facts.sparkSession,
        *[partial(materialize, df) for df in (titles, names, genders)],
    )
    if not all(map(fits_broadcast, lookups)):
        # Each salted join first scans for hot keys, so materialize the facts to avoid recomputing them.
        facts = materialize(facts)
    wide_df = facts
    for join_key, lookup in zip(("song_id", "artist_id", "user_id"), lookups):
        wide_df = skew_aware_join(wide_df, lookup, [join_key], like=facts)
    output_df = wide_df.withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    return output_df.select(*WIDE_PLAYS.columns)


def write_wide_plays(warehouse: Warehouse, wide_df: DataFrame) -> None:
    """Write wide plays partitioned by year and month, replacing any previous export once the write completes."""
    warehouse.replace(WIDE_PLAYS, wide_df)
