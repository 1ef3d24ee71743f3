"""Gapless surrogate key generation."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import materialize


def with_dense_ids(df: DataFrame, id_column: str, start: int = 0) -> DataFrame:
    """Prepend ``id_column`` with consecutive ids from ``start``, in row order, without shuffling the rows.

    The input is materialized first, one file per partition. A row's id is its index in its file plus
    the row counts of the preceding files, so it is stable however the files are split, filtered or
    re-read. Only one count per file is collected to the driver.
    """
    materialized = materialize(df)
    # Spark file names start with "part-" followed by the partition number.
    partition_sql = "int(split_part(_metadata.file_name, '-', 2))"
    row_counts = dict(materialized.groupBy(F.expr(partition_sql)).count().collect())
    start_ids = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    offset = F.expr(
        f"array({', '.join(f'{start_id}L' for start_id in start_ids)})[{partition_sql}]"
    )
    return materialized.select(
        (offset + F.col("_metadata.row_index")).alias(id_column), *df.columns
    )
