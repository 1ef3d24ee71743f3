"""Exact deduplication with stateful streaming, using only built-in Spark functions.

The keyed state is stored in RocksDB and never expires. For each digest it holds the id and the locator
(file and row) of the first document seen, but no text. When a later document matches that digest, both
texts are fetched by locator and compared in full, so results never rely on the digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.llm.corpus import filter_documents_by_id, select_texts
from playmart.operators.joins import skew_aware_join
from playmart.scratch import (
    get_materialized_path,
    materialize,
    release,
    new_scratch_path,
    short_lived,
)
from playmart.session import clone_session

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# When fetching texts, filter by path for up to this many files; beyond that, scan the whole input.
MAX_EXPLICIT_PATHS = 1000
_DOCUMENT_SCHEMA = "doc_id bigint, text string"
# By default Spark skips files that are more than a week older than the newest one.
_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "100000d"}
# `variant` holds the text on a hash collision (same digest as the first document, different text); otherwise null.
_OCCURRENCE_SCHEMA = "doc_id bigint, digest string, locator struct<file: string, row: bigint>, first_id bigint, variant string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hexadecimal."""
    return F.sha2(text, 256)


class StreamingDeduplicator:
    """Detects exact duplicates among all documents that arrive in ``input_path``, a Parquet file or directory.

    Input files must not be changed or removed, since the state references their rows. ``folder`` stores the
    checkpoint and the occurrence log; a new instance on the same folder resumes where the last one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        digest_fn: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark = spark
        self.inbox = input_path
        self.digest = digest_fn
        self.state_path = f"{folder}/state"
        self.log_path = f"{folder}/sightings"

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the stream. Without a trigger ``interval`` such as '5 minutes', it stops once it has caught up."""
        empty_log = self.spark.range(0, numPartitions=1).select(
            F.from_json(F.lit("{}"), _OCCURRENCE_SCHEMA).alias("row")
        )
        empty_log.select("row.*").write.parquet(self.log_path, mode="ignore")

        reader = (
            clone_session(self.spark, STATE_STORE_SETTINGS)
            .readStream.schema(_DOCUMENT_SCHEMA)
            .options(**_READ_OPTIONS)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        digest = self.digest(F.col("text")).alias("digest")
        incoming = select_texts(
            reader.parquet(self.inbox), _build_row_locator()
        ).select(digest, "doc_id", "locator")
        # Order by batch timestamp first so that a later document never replaces a digest's state entry.
        first_seen = F.min(F.struct("arrived", "doc_id", "locator")).alias("entry")
        state_entries = (
            incoming.withColumn("arrived", F.current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        writer = incoming.unionByName(
            state_entries, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._log_batch).option(
            "checkpointLocation", self.state_path
        )
        return writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        ).start()

    def decisions(self) -> DataFrame:
        """Return a keep decision for every row processed so far. Among identical texts, the largest id is kept.

        Null text is treated as empty. Rows with a duplicate ``doc_id`` all count toward ``group_size``,
        and exactly one row per group is ``kept``.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.
        """
        # Deduplicate the log, since a batch that is retried after a failure writes its rows twice.
        logged = (
            self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(self.log_path).distinct()
        )
        group_key = F.struct("digest", "first_id", "variant").alias("group")
        occurrences = logged.select(
            group_key, F.struct("doc_id", "locator").alias("own")
        )
        groups = occurrences.groupBy("group").agg(
            F.max("own").alias("keeper"), F.count("*").alias("group_size")
        )
        return skew_aware_join(occurrences, groups, ["group"], "inner").select(
            "own.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("own") == F.col("keeper")).alias("kept"),
            "group.digest",
        )

    def _log_batch(self, batch: DataFrame, _batch_id: int) -> None:
        """Join a micro-batch's documents to their state entries, verify digest matches and append all rows to the log."""
        with short_lived(self.spark):
            rows = materialize(batch, reader=self.spark)
            state_entries = rows.filter("entry IS NOT NULL").selectExpr(
                "digest", "entry.doc_id AS first_id", "entry.locator AS first_locator"
            )
            joined = materialize(
                skew_aware_join(
                    rows.filter("entry IS NULL").drop("entry"),
                    state_entries,
                    ["digest"],
                    "inner",
                )
            )
            is_match = F.col("locator") != F.col("first_locator")
            occurrences = joined.filter(~is_match).unionByName(
                self._checked(joined.filter(is_match)), allowMissingColumns=True
            )
            occurrences.drop("first_locator").write.parquet(
                self.log_path, mode="append"
            )

    def _checked(self, matches: DataFrame) -> DataFrame:
        """Add ``variant`` to each digest match by comparing its full text with the first document's."""
        locators = matches.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        ).distinct()
        texts = materialize(self._fetch(locators))
        with_text = matches.join(texts, "locator", "left")
        text_pairs = skew_aware_join(
            with_text,
            texts.toDF("first_locator", "first_text"),
            ["first_locator"],
            like=matches,
        )
        is_collision = F.col("text") != F.col("first_text")
        missing_source_error = F.raise_error(
            F.lit(
                f"A file that was delivered to {self.inbox} has since been changed or removed"
            )
        )
        variant = F.when(is_collision.isNull(), missing_source_error).when(
            is_collision, F.col("text")
        )
        return text_pairs.select(*matches.columns, variant.alias("variant"))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the ``locator`` and ``text`` of the documents at the given locators."""
        docs = (
            self.spark.read.schema(_DOCUMENT_SCHEMA)
            .options(**_READ_OPTIONS)
            .parquet(self.inbox)
        )
        files = [
            file
            for (file,) in locators.select("locator.file")
            .distinct()
            .take(MAX_EXPLICIT_PATHS + 1)
        ]
        if len(files) <= MAX_EXPLICIT_PATHS:
            docs = docs.filter(_source_file_path().isin(files))
        return (
            select_texts(docs, _build_row_locator())
            .join(locators, "locator", "semi")
            .select("locator", "text")
        )


def find_exact_duplicates_in_path(spark: SparkSession, path: str) -> DataFrame:
    """Stream the Parquet documents at ``path`` through a new ``StreamingDeduplicator`` and return its decisions."""
    deduplicator = StreamingDeduplicator(spark, path, new_scratch_path(spark, "copies"))
    deduplicator.start().awaitTermination()
    return deduplicator.decisions()


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``find_exact_duplicates_in_path`` on a DataFrame, materializing it first so that its rows have locators."""
    staged_docs = materialize(select_texts(docs))
    try:
        return find_exact_duplicates_in_path(
            docs.sparkSession, get_materialized_path(staged_docs)
        )
    finally:
        release(staged_docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ``doc_id``."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def _source_file_path() -> Column:
    """Return a row's source file path without the URI scheme, which streaming and batch reads format differently."""
    return F.regexp_replace("_metadata.file_path", r"^[^/]*/+", "")


def _build_row_locator() -> Column:
    return F.struct(
        _source_file_path().alias("file"), F.col("_metadata.row_index").alias("row")
    ).alias("locator")
