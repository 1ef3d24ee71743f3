"""Incremental updates to the fact table and its daily totals.

Every job is idempotent: rerunning it with the same delivery changes nothing. Deliveries are read
several times, so pass materialized rows rather than freshly parsed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import DAY_MS
from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join, selective_semi_join, find_new_rows
from playmart.operators.sieve import split_by_possible_match
from playmart.operators.sizing import fits_broadcast
from playmart.plans import etl, star
from playmart.plans.star import FACT_COLUMNS, TRACK_KEYS
from playmart.scratch import materialize, release
from playmart.warehouse.database import Warehouse, get_partition_values
from playmart.warehouse.tables import SONGPLAYS, Table

DAILY_TOTALS = Table(
    "daily_totals",
    {"plays": "bigint", "listeners": "bigint", "play_date": "date"},
    partitioned_by=("play_date",),
)


def append_new_facts(
    warehouse: Warehouse, events: DataFrame, staged_songs: DataFrame
) -> int:
    """Append the facts from ``events`` that are not already stored, including late-arriving ones.

    Only the date partitions present in the delivery are read. Returns the first new id; the
    remaining ids are consecutive.
    """
    warehouse.create(SONGPLAYS)
    incoming_facts = materialize(star.build_facts_by_date(events, staged_songs))
    first_id = etl.next_songplay_id(warehouse)
    new_facts = find_new_rows(
        incoming_facts,
        warehouse.read(SONGPLAYS, get_partition_values(SONGPLAYS, incoming_facts)),
    )
    etl.store_facts(warehouse, star.numbered(new_facts, first_id))
    release(incoming_facts)
    return first_id


def backfill_song_ids(
    warehouse: Warehouse,
    events: DataFrame,
    staged_songs: DataFrame,
    new_songs: DataFrame,
) -> DataFrame:
    """Backfill song and artist ids in the stored facts of ``events`` after ``new_songs`` arrive.

    Facts don't store the played title, so the source events are required. Only event hashes with a
    play of a new song are recomputed, but from all plays sharing the hash: if one of them is still
    unmatched, the fact with null ids must be retained. Unchanged facts keep their ids, and only date
    partitions with a removed fact are rewritten.

    Returns the changed facts, with ``outcome`` 'removed' or 'added'.
    """
    plays = (
        star.filter_plays(events)
        .select("page", "ts", *TRACK_KEYS, *star.EVENT_FACT_COLUMNS)
        .withColumn("_moment", _event_hash())
    )
    newly_matched = selective_semi_join(
        plays, star.build_song_lookup(new_songs), TRACK_KEYS
    )
    affected_keys = materialize(
        newly_matched.select("_moment", "start_time").distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return selective_semi_join(df, affected_keys, ["_moment"]).drop("_moment")

    existing_facts = filter_affected(
        warehouse.read(
            SONGPLAYS, get_partition_values(SONGPLAYS, affected_keys)
        ).withColumn("_moment", _event_hash())
    )
    affected_plays = materialize(filter_affected(plays).drop("start_time"))
    recomputed_facts = star.matched_plays(
        affected_plays, staged_songs.unionByName(new_songs)
    )
    grouped = existing_facts.unionByName(
        recomputed_facts, allowMissingColumns=True
    ).groupBy(*FACT_COLUMNS)
    # A fact can have several ids, one for each build that appended it.
    compared = grouped.agg(
        F.collect_list(SONGPLAYS.key).alias("ids"),
        F.bool_or(F.isnull(SONGPLAYS.key)).alias("due"),
    )
    changes = materialize(compared.filter(F.col("due") == (F.size("ids") == 0)))
    release(affected_keys, affected_plays)

    if not changes.isEmpty():
        removed = changes.select("start_time", F.explode("ids").alias(SONGPLAYS.key))
        dates = get_partition_values(SONGPLAYS, removed)
        added = star.numbered(
            changes.filter("due").select(*FACT_COLUMNS), etl.next_songplay_id(warehouse)
        )
        etl.store_facts(
            warehouse,
            _apply_fact_changes(
                warehouse.read(SONGPLAYS, dates), removed.drop("start_time"), added
            ),
            dates,
        )
    return changes.select(
        *FACT_COLUMNS,
        F.when(F.col("due"), "added").otherwise("removed").alias("outcome"),
    )


def _apply_fact_changes(
    existing_facts: DataFrame, removed_ids: DataFrame, added_facts: DataFrame
) -> DataFrame:
    """Apply deletes and inserts, clustered by date. Facts known to be unaffected are copied without a shuffle."""
    if fits_broadcast(existing_facts.unionByName(added_facts)):
        return existing_facts.join(removed_ids, SONGPLAYS.key, "anti").unionByName(
            added_facts
        )
    delete_candidates, unaffected = split_by_possible_match(
        existing_facts, removed_ids, [SONGPLAYS.key]
    )
    to_rebalance = delete_candidates.join(
        removed_ids, SONGPLAYS.key, "anti"
    ).unionByName(added_facts)
    by_date = to_rebalance.withColumn("_date", F.col("start_time").cast("date")).hint(
        "rebalance", "_date"
    )
    return unaffected.unionByName(by_date.drop("_date"))


def _event_hash() -> Column:
    """Hash the fact columns that come from the event. A collision only causes extra facts to be recomputed."""
    return F.xxhash64(*star.EVENT_FACT_COLUMNS)


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Count plays and distinct listeners per date, excluding facts with a null ``start_time``."""
    by_date = _with_play_date(facts).groupBy("play_date")
    return by_date.agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def store_daily_totals(
    warehouse: Warehouse, events: DataFrame, staged_songs: DataFrame
) -> None:
    """Overwrite the totals for each date with a play in ``events``, which must contain all plays for those dates."""
    warehouse.replace_partitions(
        DAILY_TOTALS, compute_daily_totals(star.facts(events, staged_songs))
    )


def refresh_daily_totals(
    warehouse: Warehouse,
    historical_events: DataFrame,
    new_events: DataFrame,
    staged_songs: DataFrame,
) -> DataFrame:
    """Recompute the totals for each date with a play in ``new_events``, using both historical and new events.

    Other partitions are left untouched. Returns the ``play_date`` values that were rewritten.
    """
    new_plays = _with_play_date(star.filter_plays(new_events))
    dates = materialize(new_plays.select("play_date").distinct())
    min_ts, max_ts = new_plays.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is not None:
        # The range predicate is pushed down to the file scan; the semi join on dates is not.
        history_in_range = historical_events.filter(
            F.col("ts").between(min_ts - 2 * DAY_MS, max_ts + 2 * DAY_MS)
        )
        plays = _with_play_date(
            star.filter_plays(history_in_range.unionByName(new_events))
        )
        store_daily_totals(
            warehouse,
            skew_aware_join(plays, dates, ["play_date"], "semi"),
            staged_songs,
        )
    return dates


def _with_play_date(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("start_time")).withColumn(
        "play_date", F.col("start_time").cast("date")
    )
