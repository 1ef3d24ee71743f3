"""Compaction of the small files created by frequent appends to a partitioned table."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import create_literal_df
from playmart.operators.joins import join_null_safe
from playmart.warehouse.database import StorageUsage, Warehouse
from playmart.warehouse.tables import Table

TARGET_FILE_BYTES = 128 << 20


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions whose average file size is under half of ``target_bytes``, without changing the data.

    Compaction is idempotent, and interrupting it never loses or duplicates rows.

    Returns:
        One row per ``partition`` (its value as a string) with ``files_before``, ``files_after`` and ``bytes_after``.
    """
    if len(table.partitioned_by) != 1 or target_bytes < 1:
        raise ValueError(
            "Compaction takes a table with one partition column, and a positive file size"
        )
    usage_before = usage_after = _get_partition_usage(warehouse, table)
    # Compacted files can be much smaller than estimated and need another pass. Each pass reduces the file count.
    while target_file_counts := {
        partition: max(1, round(usage.bytes / target_bytes))
        for partition, usage in usage_after.items()
        if usage.files > max(1, math.ceil(2 * usage.bytes / target_bytes))
    }:
        _rewrite_partitions(warehouse, table, target_file_counts)
        usage_after = _get_partition_usage(warehouse, table)
    report = [
        (partition, usage_before[partition].files, *usage)
        for partition, usage in usage_after.items()
    ]
    schema = (
        "partition string, files_before bigint, files_after bigint, bytes_after bigint"
    )
    return create_literal_df(warehouse.spark, report, schema)


def _get_partition_usage(
    warehouse: Warehouse, table: Table
) -> dict[str | None, StorageUsage]:
    return {
        partition: StorageUsage(*map(sum, zip(*writes)))
        for partition, writes in warehouse.usage(table).items()
    }


def _rewrite_partitions(
    warehouse: Warehouse, table: Table, file_counts: dict[str | None, int]
) -> None:
    """Rewrite each partition into the number of files given in ``file_counts``, using one task per file."""
    (partition_column,), df = table.partitioned_by, warehouse.read(table, file_counts)
    task_ranges = zip(
        file_counts, file_counts.values(), accumulate(file_counts.values(), initial=0)
    )
    task_ranges_df = create_literal_df(
        warehouse.spark, task_ranges, "_partition string, _files int, _first_task int"
    )
    keyed_df = df.withColumn(
        "_partition",
        F.expr(table.hidden.get(partition_column, partition_column)).cast("string"),
    )
    task_id = F.col("_first_task") + F.pmod(F.hash(*df.columns), "_files")
    joined_df = join_null_safe(
        keyed_df, F.broadcast(task_ranges_df), ["_partition"], "inner"
    )
    warehouse.exchange(
        table,
        file_counts,
        joined_df.repartitionById(sum(file_counts.values()), task_id),
        arranged=True,
    )
