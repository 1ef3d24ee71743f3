"""Helpers for running NumPy code over texts on the executors, in Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.scratch import new_scratch_path
from playmart.storage import HadoopPath

BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, which also caps the number of rows in a batch.
ROW_BYTES = 256

Columns = Sequence[Any]
_SHIPPED_APPLICATIONS: set[str] = set()


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows with a ``text`` column. It must return the columns of ``schema``, in order."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` receives an iterator over all batches in a partition."""
    return _map_arrow(
        rows, lambda batches: func(rebatch_by_size(batches, batch_bytes)), schema
    )


def map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[pa.StructScalar]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_partitions``, but iterates over rows that each hold batch-sized arrays. Needs no ``text`` column."""
    return _map_arrow(
        rows,
        lambda batches: func(
            row for batch in batches for row in batch.to_struct_array()
        ),
        schema,
    )


def _map_arrow(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], data_type: str
) -> Column:
    """Apply ``func`` to batches of the ``text`` column as an Arrow UDF that returns one number per row."""
    ship_package(spark)

    def process_texts(texts):
        batches = rebatch_by_size(
            [pa.record_batch([texts], names=["text"])], BATCH_BYTES
        )
        return pa.array(np.concatenate([func(batch["text"]) for batch in batches]))

    return F.arrow_udf(process_texts, data_type)(
        F.coalesce(F.col("text").cast("string"), F.lit(""))
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each at the row that brings its size to at least ``batch_bytes``."""
    buffer, remaining_bytes = [], batch_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], batch_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def to_list_array(row_indices: np.ndarray, rows: int, values: Any) -> pa.Array:
    """Group ``values`` into a list array of length ``rows``. ``row_indices`` gives each value's row and must be sorted."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_indices, np.arange(rows + 1)), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def ship_package(spark: SparkSession) -> None:
    """Zip this package to the shared scratch directory so that executors can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APPLICATIONS:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    HadoopPath(spark, path).publish(buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED_APPLICATIONS.add(sc.applicationId)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type, safe=False)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
