"""A database of ZSTD-compressed Parquet tables in a single directory, persistent across processes."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import replace
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.sizing import fits_broadcast
from playmart.scratch import new_scratch_path
from playmart.session import setting, clone_session
from playmart.storage import HadoopPath
from playmart.warehouse import rules
from playmart.warehouse.manifest import MANIFEST_DIR, Manifest
from playmart.warehouse.tables import ALL_TABLES, Table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE = "write"
# Maximum number of concurrent partition writers per task before Spark falls back to sorting the rows.
_OPEN_FILES = 32
# Data directories and manifests written by this process. Only these are ever deleted.
_MADE_HERE: set[str] = set()

# Values of a table's single partition column, either typed or as strings. None is the null partition.
Partitions = Collection[Any]


class Batch(NamedTuple):
    """Micro-batch ID for idempotent writes. A table accepts one write per batch and skips replays."""

    stream: str
    number: int


class StorageUsage(NamedTuple):
    """File count and total size of a data directory."""

    files: int
    bytes: int


class Warehouse:
    """Reads and writes the tables in ``location``, by default the database's folder in ``spark.sql.warehouse.dir``.

    Every write commits on its own, all at once, and fails on a null in a required column. A table
    takes one writer at a time. Files that a change supersedes are removed if this process wrote
    them. Those of earlier processes only stop being part of the table, and ``leftovers`` lists them.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name takes letters, digits and underscores: {database!r}"
            )
        if location and not urlsplit(location).path.startswith("/"):
            raise ValueError(
                f"A warehouse's location is an absolute path or a URI: {location!r}"
            )
        self.spark = spark
        self.database = database
        self.location = (
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db"
        ).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(
            spark, f"playmart_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def manifest(self, table: Table) -> Manifest:
        """Return the table's latest manifest."""
        return Manifest.latest(self.spark, self.folder(table))

    def folder(self, table: Table) -> str:
        """Return the table's root directory."""
        return f"{self.location}/{table.name}"

    def tables(self) -> list[Table]:
        """List the existing tables, as defined in their manifests."""
        names = HadoopPath(self.spark, self.location).names()
        return [
            table
            for name in names
            if (table := Manifest.latest(self.spark, f"{self.location}/{name}").table)
        ]

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self.manifest(table).table is not None

    def create(self, *tables: Table) -> None:
        """Create the tables if they don't exist."""
        for table in tables:
            self._created(table)

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist. The data files of external (linked) tables are not deleted."""
        for table in filter(self.exists, tables):
            self._commit(table, self.manifest(table), Manifest(None))

    def reset(self) -> None:
        """Recreate the staging and star schema tables as empty tables. Other tables are unaffected."""
        for table in ALL_TABLES:
            self._commit(table, self.manifest(table), Manifest(table))

    def link(self, table: Table, path: str) -> None:
        """Register the Parquet files at ``path`` as a read-only external table, without copying them."""
        self._commit(table, self.manifest(table), Manifest(table, linked=path))

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table's current snapshot. If ``partitions`` is given, all others are pruned before file listing."""
        manifest = self.manifest(table)
        if (stored_table := manifest.table) is None:
            raise ValueError(f"There is no table {table.name} in {self.location}")
        partition_names = (
            manifest.folders
            if partitions is None
            else _partition_names(stored_table, partitions)
        )
        paths = [
            f"{self.folder(table)}/{path}" for path in manifest.paths(*partition_names)
        ]
        if manifest.linked:
            return self.spark.read.schema(stored_table.ddl).parquet(manifest.linked)
        if not paths:
            return create_literal_df(self.spark, [], stored_table.ddl)
        schema = ", ".join(
            [
                stored_table.ddl,
                *(f"{name} string" for name in (_WRITE, *stored_table.hidden)),
            ]
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder(table))
            .parquet(*paths)
        )
        if stored_table.latest_by:
            row_number = F.expr(
                f"row_number() OVER (PARTITION BY {stored_table.key} ORDER BY {stored_table.latest_by})"
            )
            df = df.withColumn(_WRITE, row_number).filter(F.col(_WRITE) == 1)
        return df.select(*stored_table.columns)

    def append(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically append rows, matching columns by name."""
        self._write(
            table,
            _rebalance_by_partition(table, df),
            batch,
            lambda existing, written: (),
        )

    def append_checked(
        self, table: Table, df: DataFrame, max_bytes: int = rules.MAX_TEXT_BYTES
    ) -> None:
        """Append rows if all pass validation, including string length limits; otherwise raise ``RuleViolation``."""
        rules.validate_rows(df, table, rules.get_table_rules(table, max_bytes))
        self.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(
            table,
            _rebalance_by_partition(table, df),
            None,
            lambda existing, written: existing,
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not table.partitioned_by:
            raise ValueError(f"{table.name} has no partitions")
        self._write(
            table,
            _rebalance_by_partition(table, df),
            batch,
            lambda existing, written: written,
        )

    def exchange(
        self,
        table: Table,
        partitions: Partitions,
        df: DataFrame,
        batch: Batch | None = None,
        arranged: bool = False,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, whose rows may belong to any partition.

        Set ``arranged`` if ``df`` is already repartitioned for writing. This skips the shuffle and sort,
        and each task writes one file per partition.
        """
        df = (
            _select_storage_columns(table, df)
            if arranged
            else _rebalance_by_partition(table, df)
        )
        concurrent_writers = setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_OPEN_FILES),
        )
        with concurrent_writers if arranged else nullcontext():
            self._write(
                table,
                df,
                batch,
                lambda existing, written: _partition_names(table, partitions),
            )

    def usage(self, table: Table) -> dict[str | None, list[StorageUsage]]:
        """Map each partition value, as a string, to the storage usage of each of its writes, oldest first."""
        manifest = self.manifest(table)
        usage_by_partition = {}
        for name in manifest.folders:
            value = name.partition("=")[2]
            sizes_by_write = [
                HadoopPath(self.spark, f"{self.folder(table)}/{path}").sizes()
                for path in manifest.paths(name)
            ]
            usage_by_partition[None if value == _NULL_PARTITION else value] = [
                StorageUsage(len(sizes), sum(sizes)) for sizes in sizes_by_write
            ]
        return usage_by_partition

    def leftovers(self) -> list[str]:
        """List orphan data directories: superseded output of earlier processes, and uncommitted writes."""
        orphan_paths = []
        for name in HadoopPath(self.spark, self.location).names():
            folder = f"{self.location}/{name}"
            manifest = Manifest.latest(self.spark, folder)
            leaf_paths = set(self._leaves(folder)) - {""} if manifest.version else set()
            orphan_paths += [
                f"{folder}/{path}"
                for path in sorted(leaf_paths - set(manifest.paths(*manifest.folders)))
            ]
        return [path for path in orphan_paths if HadoopPath(self.spark, path).sizes()]

    def sql(self, text: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query that references tables by unqualified name, binding ``parameters`` to ``:name`` markers."""
        isolated_warehouse = Warehouse(
            clone_session(self.spark, {}), self.database, self.location
        )
        for table in isolated_warehouse.tables():
            if table.name in text.lower():
                isolated_warehouse.read(table).createTempView(table.name)
        return isolated_warehouse.spark.sql(text, dict(parameters or {}))

    def counts(self, tables: Iterable[Table] = ALL_TABLES) -> DataFrame:
        """Return each table's row count and, if it declares a key, its distinct key count."""

        def count_table(table: Table) -> DataFrame:
            key_count = (
                F.count_distinct(table.key) if table.key else F.lit(None).cast("bigint")
            )
            return self.read(table).select(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                key_count.alias("key_count"),
            )

        return union_all(map(count_table, tables))

    def describe(self, tables: Iterable[Table] = ALL_TABLES) -> DataFrame:
        """Return one row per column of each table's stored schema, along with the table's row count."""
        tables, columns = list(tables), []
        for table in tables:
            dtypes, required = (
                self.read(table).dtypes,
                self.manifest(table).table.required,
            )
            columns += [
                (table.name, name, position, data_type, name in required)
                for position, (name, data_type) in enumerate(dtypes, start=1)
            ]
        schema = "table_name string, column_name string, position int, data_type string, required boolean"
        row_counts = self.counts(tables).select("table_name", "row_count")
        return create_literal_df(self.spark, columns, schema).join(
            row_counts, "table_name"
        )

    def _created(self, table: Table) -> Manifest:
        current = self.manifest(table)
        return (
            current if current.table else self._commit(table, current, Manifest(table))
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        batch: Batch | None,
        get_dropped_partitions: Callable[..., Collection[str]],
    ) -> None:
        """Write to a new directory and commit it in place of ``get_dropped_partitions(existing, written)``."""
        current = self._created(table)
        if current.linked:
            raise ValueError(
                f"{table.name} only shows the files at {current.linked}, and can't be changed"
            )
        if batch and batch.number <= current.batches.get(batch.stream, -1):
            return
        write_dir = f"{_WRITE}={uuid.uuid4().hex}"
        max_key_observation = Observation()
        path = f"{self.folder(table)}/{write_dir}"
        if table.numbered:
            df = df.observe(
                max_key_observation,
                F.coalesce(F.max(table.key), F.lit(-1)).alias("key"),
            )
        df.write.parquet(
            path, partitionBy=list(table.partitioned_by), compression="zstd"
        )
        written_partitions = [
            name
            for name in self._leaves(path, len(table.partitioned_by))
            if name or not table.partitioned_by
        ]
        _MADE_HERE.update(
            [path, *(f"{path}/{name}" for name in written_partitions if name)]
        )

        dropped_partitions = set(
            get_dropped_partitions(current.folders, written_partitions)
        )
        retained_folders = {
            name: writes
            for name, writes in current.folders.items()
            if name not in dropped_partitions
        }
        updated = replace(
            current,
            folders=retained_folders
            | {
                name: [*retained_folders.get(name, []), write_dir]
                for name in written_partitions
            },
            next_key=max(
                current.next_key,
                max_key_observation.get["key"] + 1 if table.numbered else 0,
            ),
            batches=current.batches | dict([batch] if batch else []),
        )
        self._commit(table, current, updated)

    def _leaves(self, folder: str, depth: float = math.inf) -> list[str]:
        """List relative paths of leaf ``name=value`` directories up to ``depth`` levels deep, or ``[""]`` if none."""
        names = HadoopPath(self.spark, folder).names("*=*") if depth else []
        leaf_paths = [
            f"{name}/{subpath}"
            for name in names
            for subpath in self._leaves(f"{folder}/{name}", depth - 1)
        ]
        return [path.rstrip("/") for path in leaf_paths] or [""]

    def _commit(self, table: Table, current: Manifest, updated: Manifest) -> Manifest:
        folder = self.folder(table)
        if not current.version and set(HadoopPath(self.spark, folder).names()) - {
            MANIFEST_DIR
        }:
            raise ValueError(f"{folder} holds files but no table, and is left alone")
        updated = replace(updated, version=current.version + 1)
        updated.publish(self.spark, folder)
        _MADE_HERE.add(f"{folder}/{updated.file}")
        superseded_paths = {
            f"{folder}/{path}"
            for path in _get_referenced_paths(current) - _get_referenced_paths(updated)
        }
        for owned_path in superseded_paths & _MADE_HERE:
            hadoop_path = HadoopPath(self.spark, owned_path)
            hadoop_path.file_system.delete(hadoop_path.path, True)
            _MADE_HERE.remove(owned_path)
        return updated


def get_partition_values(table: Table, df: DataFrame) -> set[str | None]:
    """Return the distinct values of the table's partition column for the rows in ``df``, as strings."""
    (partition_column,) = table.partitioned_by
    return {
        value
        for (value,) in df.select(
            F.expr(table.hidden.get(partition_column, partition_column)).cast("string")
        )
        .distinct()
        .collect()
    }


def _partition_names(table: Table, partitions: Partitions) -> list[str]:
    (partition_column,) = table.partitioned_by
    return sorted(
        {
            f"{partition_column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
    )


def _get_referenced_paths(manifest: Manifest) -> set[str]:
    """Return the paths of the manifest file, its data directories and their parent write directories."""
    paths = manifest.paths(*manifest.folders)
    return {manifest.file, *paths, *(path.partition("/")[0] for path in paths)}


def _select_storage_columns(table: Table, df: DataFrame) -> DataFrame:
    return rules.enforce_schema(df, table).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in table.hidden.items())
    )


def _rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    df = _select_storage_columns(table, df)
    if table.sorted_by:
        return df.repartitionByRange(*table.sorted_by).sortWithinPartitions(
            *table.sorted_by
        )
    if not table.partitioned_by:
        return df.hint("rebalance") if table.compacted else df
    if fits_broadcast(df):
        # Opening files dominates the cost of small writes, and Spark would otherwise do it all in one task.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *table.partitioned_by
        )
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    return df.hint("rebalance", *table.partitioned_by)
