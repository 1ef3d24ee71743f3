"""Broadcast and parallelism heuristics based on Spark's DataFrame size estimates.

Estimates are reliable for file scans and for filters or aggregations over them. After a join they are
far too high, which only makes these heuristics conservative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.session import get_shuffle_partitions

BYTES_PER_EXPLODE_TASK = 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_explode_tasks(rows: DataFrame) -> int:
    """Return the task count for a high fan-out stage. Based on input size alone, Spark would use too few."""
    spark = rows.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // BYTES_PER_EXPLODE_TASK,
    )
    return min(target_tasks, get_shuffle_partitions(spark))
