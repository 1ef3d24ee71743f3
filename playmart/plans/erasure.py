"""User data erasure across all warehouse tables that have a ``user_id`` column."""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize, release
from playmart.session import run_concurrently
from playmart.warehouse.database import Warehouse, get_partition_values
from playmart.warehouse.tables import SONGPLAYS, TIME, Table


def find_inactive_users(events: DataFrame, since_ms: int) -> DataFrame:
    """Return each ``user_id`` with no events of any kind at or after ``since_ms``."""
    recent_event_count = F.count_if(F.col("ts") >= since_ms).alias("active")
    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(recent_event_count)
        .filter("active = 0")
        .select("user_id")
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> dict[str, int]:
    """Delete all rows for these ``user_id`` values, and any time dimension rows that only their facts reference.

    Remaining facts keep their ids. Safe to rerun after a failure. The raw text of quarantined records is
    not searched. Superseded files written by an earlier process still contain the rows; in that case a warning
    is emitted, and erasure is complete only once the directories in ``Warehouse.leftovers`` are deleted.

    Returns:
        The number of deleted rows, keyed by table name.
    """
    user_ids = materialize(
        users.select("user_id").filter(all_not_null("user_id")).distinct()
    )
    # Delete from the time dimension first, while the facts that identify its rows still exist.
    deleted_counts = (
        {TIME.name: _erase_orphaned_times(warehouse, user_ids)}
        if all(map(warehouse.exists, (TIME, SONGPLAYS)))
        else {}
    )
    if tables := [table for table in warehouse.tables() if "user_id" in table.columns]:
        counts = run_concurrently(
            warehouse.spark,
            *[partial(_delete_by_keys, warehouse, table, user_ids) for table in tables],
        )
        deleted_counts |= {table.name: count for table, count in zip(tables, counts)}
    release(user_ids)
    if stale_dirs := warehouse.leftovers():
        warnings.warn(
            f"Erased rows may remain in {len(stale_dirs)} unused folders like {stale_dirs[0]}",
            stacklevel=2,
        )
    return deleted_counts


def _erase_orphaned_times(warehouse: Warehouse, user_ids: DataFrame) -> int:
    facts = warehouse.read(SONGPLAYS).select("user_id", "start_time")
    flagged = skew_aware_join(
        facts, user_ids.withColumn("erased", F.lit(True)), ["user_id"]
    )
    remaining_counts = flagged.groupBy("start_time").agg(
        F.count_if(F.isnull("erased")).alias("remaining")
    )
    orphaned_times = materialize(
        remaining_counts.filter("remaining = 0").select("start_time")
    )
    count = _delete_by_keys(warehouse, TIME, orphaned_times)
    release(orphaned_times)
    return count


def _delete_by_keys(warehouse: Warehouse, table: Table, keys: DataFrame) -> int:
    """Delete the rows matching ``keys``. For tables partitioned by day, only affected partitions are rewritten."""
    rows_to_delete = skew_aware_join(warehouse.read(table), keys, keys.columns, "semi")
    count = rows_to_delete.count()
    if count and len(table.partitioned_by) == 1:
        partitions = get_partition_values(table, rows_to_delete)
        warehouse.exchange(
            table,
            partitions,
            skew_aware_join(
                warehouse.read(table, partitions), keys, keys.columns, "anti"
            ),
        )
    elif count:
        warehouse.replace(
            table, skew_aware_join(warehouse.read(table), keys, keys.columns, "anti")
        )
    return count
