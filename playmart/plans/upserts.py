"""Upsert deliveries into the stored dimensions.

Unaffected rows are copied as is. The merged table is swapped in atomically, so a failure at any
point leaves the old one readable. Merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import first_per_group
from playmart.plans import star
from playmart.scratch import materialize
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import SONGS, USERS, Table

CURRENT_USERS = Table(
    "current_users",
    {**USERS.columns, "last_ts": "bigint", "outcome": "string"},
    key=USERS.key,
    required=USERS.required,
)


def merge_current_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert events into the current users table. A late-arriving event never overwrites newer attributes.

    ``outcome`` records the result of the latest merge for each user: 'inserted', 'updated' or 'unchanged'.
    A newer ``last_ts`` alone does not count as an update.
    """
    warehouse.create(CURRENT_USERS)
    existing = warehouse.read(CURRENT_USERS).drop("outcome")
    if existing.isEmpty():
        warehouse.replace(
            CURRENT_USERS,
            star.build_current_users(events).withColumn("outcome", F.lit("inserted")),
        )
        return

    attributes = F.struct(*[name for name in USERS.columns if name != USERS.key])
    incoming = materialize(star.build_user_versions(events))
    matched, unmatched = (
        existing.join(incoming, USERS.key, how) for how in ("semi", "anti")
    )
    latest = star.get_latest_user_version(matched.unionByName(incoming))
    compared = latest.join(
        matched.select(USERS.key, attributes.alias("before")), USERS.key, "left"
    )
    outcome = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") != attributes, "updated"
    )
    merged = compared.withColumn("outcome", outcome).unionByName(
        unmatched, allowMissingColumns=True
    )
    warehouse.replace(CURRENT_USERS, merged.fillna({"outcome": "unchanged"}))


def merge_songs(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert staged song rows, which must include ``file_path``, into the song dimension.

    For each song, the incoming row with the greatest ``file_path`` replaces all existing rows.
    Returns each incoming ``song_id`` with ``outcome`` 'inserted' or 'replaced'.
    """
    warehouse.create(SONGS)
    existing = warehouse.read(SONGS)
    valid_songs = incoming.filter(all_not_null(*SONGS.required)).select(
        *SONGS.columns, "file_path"
    )
    deduplicated = first_per_group(
        valid_songs, [SONGS.key], [F.desc("file_path")]
    ).drop("file_path")
    existing_keys = (
        existing.select(SONGS.key).distinct().withColumn("outcome", F.lit("replaced"))
    )
    changes = materialize(
        deduplicated.join(existing_keys, SONGS.key, "left").fillna(
            {"outcome": "inserted"}
        )
    )
    unchanged = skew_aware_join(
        existing, changes.select(SONGS.key), [SONGS.key], "anti"
    )
    warehouse.replace(SONGS, unchanged.unionByName(changes.drop("outcome")))
    return changes.select(SONGS.key, "outcome")
