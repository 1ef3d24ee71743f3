"""Shared helpers for starting streaming queries and working with day-partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.scratch import short_lived
from playmart.storage import HadoopPath
from playmart.warehouse.database import Batch, Warehouse
from playmart.warehouse.tables import Table

DAY_COLUMN = "day"
# Out-of-range timestamps (before 1970 or after 2100) are clamped to the first and last partitions.
FIRST_DAY, LAST_DAY = -1, 47_847


def start(
    warehouse: Warehouse,
    stream: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, Batch], object],
    interval: str | None,
    state_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``table`` and to the ``state_tables`` private to this job.

    With an ``interval`` such as '5 minutes', the query runs until stopped; otherwise it processes the available
    data and stops. The checkpoint and state are tied to the table, so dropping or resetting it restarts the stream
    from the beginning. Spark can't prune columns through ``foreachBatch``, so ``stream`` should have only those needed.
    """
    warehouse.create(table)
    table_id = warehouse.manifest(table).identity
    checkpoint_path = f"{warehouse.folder(table)}/_progress/{table_id}"
    if not HadoopPath(warehouse.spark, checkpoint_path).exists():
        warehouse.drop(*state_tables)
    warehouse.create(*state_tables)

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(warehouse.spark):
            apply_batch(batch_df, Batch(table_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(apply_batch_with_cleanup).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def daily_table(name: str, columns: Mapping[str, str], day_sql: str) -> Table:
    """Define a table partitioned by days since the epoch, computed for each row by ``day_sql``."""
    clamped_day_sql = f"least(greatest({day_sql}, {FIRST_DAY}), {LAST_DAY})"
    return Table(
        name,
        columns,
        partitioned_by=(DAY_COLUMN,),
        hidden={DAY_COLUMN: clamped_day_sql},
    )


def shift_day_partitions(days: Iterable[int | str], offsets: Sequence[int]) -> set[int]:
    """Return the day partitions obtained by adding each offset to each day."""
    return {int(day) + offset for day in days for offset in offsets}
