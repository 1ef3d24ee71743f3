"""Read a folder of Parquet input containing the staged history and the next raw batch of both feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sources import feeds
from playmart.warehouse.tables import EVENTS_STAGE, SONGS_STAGE


@dataclass(frozen=True)
class DataFolder:
    """Reads ``<path>/<table>.parquet`` with explicit schemas."""

    spark: SparkSession
    path: str

    def path_of(self, table_name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.path}/{table_name}.parquet"

    def events(self) -> DataFrame:
        """Read the staged activity log."""
        return self._read(EVENTS_STAGE.name, EVENTS_STAGE.ddl)

    def songs(self) -> DataFrame:
        """Read the staged song metadata."""
        return self._read(SONGS_STAGE.name, SONGS_STAGE.ddl)

    def event_feed(self) -> feeds.Feed:
        """Return the event feed, configured with the folder's JSON path mapping."""
        paths = self._read(
            "event_json_paths", "path_no bigint, json_path string"
        ).orderBy("path_no")
        # Fetching one extra path is enough for validation to reject a list that is too long.
        return feeds.event_feed(
            [row.json_path for row in paths.take(len(EVENTS_STAGE.columns) + 1)]
        )

    def log_records(self) -> DataFrame:
        """Read the incoming log lines as raw records."""
        lines = self._read(
            "event_log_lines", "file_path string, line_no bigint, line_text string"
        )
        return self._spread(lines.withColumnRenamed("line_text", "text"))

    def song_records(self) -> DataFrame:
        """Read the incoming song files as raw records."""
        files = self._read("song_files", "file_path string, file_text string")
        line_no = F.lit(1).cast("bigint").alias("line_no")
        return files.select("file_path", line_no, F.col("file_text").alias("text"))

    def delivered_events(self) -> DataFrame:
        """Parse the incoming log and return its staging rows, materialized to scratch. Invalid lines are dropped."""
        feed = self.event_feed()
        return feeds.materialize_parsed(
            feeds.select_valid_rows(feeds.parse(self.log_records(), feed), feed)
        )

    def delivered_songs(self) -> DataFrame:
        """Parse the incoming song files and return the valid staging rows with ``file_path``, materialized to scratch."""
        valid_df = feeds.parse(self.song_records(), feeds.song_feed()).filter("is_good")
        return feeds.materialize_parsed(
            valid_df.select(*SONGS_STAGE.columns, "file_path")
        )

    def _read(self, table_name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self.path_of(table_name))

    def _spread(self, records: DataFrame) -> DataFrame:
        """Repartition if needed to use every core. JSON compresses well, so one split can be expensive to parse."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if records.rdd.getNumPartitions() >= parallelism:
            return records
        return records.repartition(parallelism, *feeds.PLACE)
