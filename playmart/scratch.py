"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart.storage import HadoopPath

_SETUP_LOCK = threading.Lock()
_SCOPED_PATHS: ContextVar[list[str]] = ContextVar("short_lived")
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# With statistics enabled, the writer would keep a copy of every row group's values until the file is closed.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder within the one that ``spark.checkpoint.dir`` names, as a full URI.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or create_local_temp_dir(sc.master)
            )
    return sc.getCheckpointDir()


def create_local_temp_dir(master: str) -> str:
    """Create a temporary directory that is deleted at process exit. Raises unless ``master`` is local."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="playmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, large_rows: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given or else their own.

    Each partition becomes one file. Downstream joins are planned with the actual size of the result.
    With ``large_rows``, each row gets its own row group, so Parquet writers and readers buffer one row at a time.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(
        maxRecordsPerFile=0, **(_SINGLE_ROW_GROUP_OPTIONS if large_rows else {})
    ).parquet(path, compression="zstd")
    _SCOPED_PATHS.get([]).append(path)
    materialized_df = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    )
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def get_materialized_path(df: DataFrame) -> str:
    """Return the directory backing a DataFrame returned by ``materialize``."""
    return _MATERIALIZED_PATHS[df]


def release(*dfs: DataFrame) -> None:
    """Delete the directories backing DataFrames returned directly by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            _delete_dir(df.sparkSession, path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` wrote inside the block on the current thread."""
    paths: list[str] = []
    token = _SCOPED_PATHS.set(paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in paths:
            _delete_dir(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and the row order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def _delete_dir(spark: SparkSession, scratch_path: str) -> None:
    directory = HadoopPath(spark, scratch_path)
    directory.file_system.delete(directory.path, True)
