"""Window functions over ordered groups that may be too large for one task.

A plain window sorts each group in a single task. Here the caller also passes a ``chunk``: an expression,
such as the hour, that is non-decreasing in the group's sort order. Each chunk is its own window partition,
and only the few rows at its boundaries go through a second window to resolve values across chunks.
If a group's row count within one chunk is unbounded, ``split_skewed_chunks`` subdivides the chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ROWS_PER_CHUNK = 1_000_000
# With more candidates than this, sub-chunks grow to about 0.1% of the total rows in skewed chunks.
MAX_SPLIT_POINTS = 1023
_SAMPLES_PER_CHUNK = 32
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def split_skewed_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> Column:
    """Return a refined ``chunk`` expression that splits skewed chunks into about ``rows_per_chunk`` rows each.

    Split points are sampled from ``df``, which can be the input itself or a cheaper DataFrame with the
    same skew. They only affect partitioning, never the result.
    """
    sort_key = F.struct(F.xxhash64(*keys, chunk).alias("_burst"), *order_by)
    sample = df.sample(min(1.0, _SAMPLES_PER_CHUNK / rows_per_chunk), seed=0).select(
        sort_key.alias("place")
    )
    ranked = sample.withColumn(
        "rank", F.row_number().over(Window.partitionBy("place._burst").orderBy("place"))
    )
    candidates = ranked.filter(F.col("rank") % _SAMPLES_PER_CHUNK == 0).orderBy(
        F.xxhash64("place")
    )
    json_points = [
        point
        for (point,) in candidates.select(
            F.to_json("place", _MICROSECOND_FORMAT_OPTIONS)
        ).take(MAX_SPLIT_POINTS)
    ]
    if not json_points:
        return chunk
    split_points = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(json_points)}]"),
            ArrayType(sample.schema["place"].dataType),
        )
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        """Run one step of a binary search for the number of split points before the row."""
        return F.when(
            F.get(split_points, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    steps = F.lit(
        [1 << power for power in reversed(range(len(json_points).bit_length()))]
    )
    return F.struct(
        chunk.alias("whole"),
        F.aggregate(steps, F.lit(0), binary_search_step).alias("piece"),
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    column: str,
) -> DataFrame:
    """Add ``next_<column>``, the column's value in the group's next row. ``order_by`` must have no ties."""
    return _with_bounded_window(
        df, keys, order_by, chunk, 1, f"next_{column}", F.lead(column).over
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    column: str,
) -> DataFrame:
    """Add ``previous_<column>``, the column's value in the group's previous row. ``order_by`` must have no ties."""
    return _with_bounded_window(
        df, keys, order_by, chunk, -1, f"previous_{column}", F.lag(column).over
    )


def with_lead_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    column: str,
    count: int,
) -> DataFrame:
    """Add ``following``, an array of the column's values in the group's next ``count`` rows, padded with nulls."""

    def build_lead_array(window: WindowSpec) -> Column:
        return F.array(
            *[F.lead(column, offset).over(window) for offset in range(1, count + 1)]
        )

    return _with_bounded_window(
        df, keys, order_by, chunk, count, "following", build_lead_array
    )


def _with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    max_offset: int,
    output_column: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add ``output_column`` from a window function that reads at most ``max_offset`` rows ahead (behind if negative)."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    flagged = df.withColumn("_chunk", chunk).select(
        *df.columns,
        window_fn(chunk_window).alias(output_column),
        F.lead(F.lit(False), max_offset, True)
        .over(chunk_window)
        .alias("_looks_across"),
        F.lag(F.lit(False), max_offset, True).over(chunk_window).alias("_seen_across"),
    )
    boundary_rows = flagged.filter(F.col("_looks_across") | F.col("_seen_across"))
    recomputed = boundary_rows.withColumn(
        output_column, window_fn(Window.partitionBy(*keys).orderBy(*order_by))
    )
    combined = flagged.filter(~F.col("_looks_across")).unionByName(
        recomputed.filter("_looks_across")
    )
    return combined.select(*df.columns, output_column)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    chunk: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the 1-based row number within the group. ``keys`` and ``chunk`` must not be null."""
    chunked = df.withColumn("_chunk", chunk)
    chunk_sizes = chunked.groupBy(*keys, "_chunk").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_chunk")
    ) - F.col("count")
    offsets = chunk_sizes.select(*keys, "_chunk", preceding_count.alias("_before"))
    chunk_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    )
    numbered = chunked.withColumn(output_column, chunk_row_number).join(
        offsets, [*keys, "_chunk"]
    )
    return numbered.select(
        *df.columns, (F.col("_before") + F.col(output_column)).alias(output_column)
    )


def with_nearest_markers(
    df: DataFrame, keys: Sequence[str], value_column: str, chunk: Column
) -> DataFrame:
    """Add ``below`` and ``above``, the group's nearest ``mark`` on each side of the row's ``value_column``.

    ``mark`` is a struct column whose first field is the row's value, and is null on probe rows.
    This is a backward and forward as-of join that never generates probe-marker pairs.
    """
    chunked = df.withColumn("_chunk", chunk)
    chunk_bounds = chunked.groupBy(*keys, "_chunk").agg(
        F.max("mark").alias("top"), F.min("mark").alias("bottom")
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_chunk_markers = chunk_bounds.select(
        *keys,
        "_chunk",
        F.max("top").over(preceding_window.orderBy("_chunk")).alias("_below"),
        F.min("bottom")
        .over(preceding_window.orderBy(F.desc("_chunk")))
        .alias("_above"),
    )
    chunk_window = Window.partitionBy(*keys, "_chunk")
    return chunked.join(cross_chunk_markers, [*keys, "_chunk"]).select(
        *df.columns,
        F.coalesce(
            F.max("mark").over(chunk_window.orderBy(value_column)), "_below"
        ).alias("below"),
        F.coalesce(
            F.min("mark").over(chunk_window.orderBy(F.desc(value_column))), "_above"
        ).alias("above"),
    )
