"""Manifest files, which track the Parquet directories that make up a table's current snapshot.

Each write goes to a new directory and is committed by publishing the next manifest. Changes are
therefore atomic for readers in any process, and no persistent catalog is needed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from playmart.storage import HadoopPath
from playmart.warehouse.tables import Table

MANIFEST_DIR = "_manifests"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    Attributes:
        table: The table definition, or None if the table has been dropped.
        identity: Unique ID that distinguishes a recreated table from earlier ones with the same name.
        folders: Write directories by partition name, such as ``day=3``, or the empty string if unpartitioned.
        linked: For an external table, the path to its Parquet files.
        next_key: For a table with a surrogate key, one more than the highest key ever written.
        batches: The last committed batch number for each stream.
    """

    table: Table | None
    version: int = 0
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)
    folders: dict[str, list[str]] = field(default_factory=dict)
    linked: str | None = None
    next_key: int = 0
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, table_folder: str) -> Manifest:
        """Load the table's latest manifest, or return one with ``table=None`` if there is none."""
        file_names = HadoopPath(spark, f"{table_folder}/{MANIFEST_DIR}").names("*.json")
        if not file_names:
            return cls(None)
        fields = json.loads(
            HadoopPath(
                spark, f"{table_folder}/{MANIFEST_DIR}/{file_names[-1]}"
            ).read_bytes()
        )
        return cls(**{**fields, "table": fields["table"] and Table(**fields["table"])})

    @property
    def file(self) -> str:
        """The path of this manifest file, relative to the table root."""
        return f"{MANIFEST_DIR}/{self.version:012d}.json"

    def paths(self, *partitions: str) -> list[str]:
        """Return the data directories of the given partitions, relative to the table root."""
        return [
            f"{write_dir}/{name}".rstrip("/")
            for name in partitions
            for write_dir in self.folders.get(name, [])
        ]

    def publish(self, spark: SparkSession, table_folder: str) -> None:
        """Commit this manifest as the current version. Fails if another writer has already published that version."""
        HadoopPath(spark, f"{table_folder}/{self.file}").publish(
            json.dumps(asdict(self)).encode()
        )
