"""Load raw feed records into the staging tables.

Invalid records are handled by one of three policies: quarantine them, fail the load, or skip their file.
"""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize, release
from playmart.session import run_concurrently
from playmart.sources import feeds
from playmart.sources.feeds import Feed
from playmart.warehouse.database import Batch, Warehouse
from playmart.warehouse.tables import Table

REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "feed": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "text": "string",
    },
    compacted=True,
)


class StrictLoadError(ValueError):
    """Raised when a strict load finds an invalid record. Nothing is loaded; ``record`` is the first invalid record."""

    def __init__(self, record: Row) -> None:
        line = "" if record.line_no is None else f", line {record.line_no}"
        column = (
            "" if record.column_name is None else f" in column {record.column_name}"
        )
        super().__init__(f"{record.file_path}{line}: {record.reason}{column}")
        self.record = record


def get_quarantine_table(feed: Feed) -> Table:
    """Return the table for a feed's rejected records. Each feed has its own so that feeds can load concurrently."""
    return dataclasses.replace(REJECTED_RECORDS, name=f"{feed.name}_rejected")


def load(
    warehouse: Warehouse, records: DataFrame, feed: Feed, strict: bool = False
) -> None:
    """Append valid records to the feed's staging table and invalid records to its quarantine table.

    A ``strict`` load instead raises ``StrictLoadError`` if any record is invalid, and leaves the table unchanged.
    """
    parsed = feeds.materialize_parsed(feeds.parse(records, feed))
    try:
        load_parsed(warehouse, parsed, feed, strict)
    finally:
        release(parsed)


def load_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    feed: Feed,
    strict: bool = False,
    batch: Batch | None = None,
) -> None:
    """Like ``load``, but for records that are already parsed. ``parsed`` is read twice."""
    rejected = feeds.select_rejected_records(parsed, feed)
    outputs = {feed.table: feeds.select_valid_rows(parsed, feed)}
    if not strict:
        outputs[get_quarantine_table(feed)] = rejected
    elif (first_rejected := rejected.orderBy(*feeds.PLACE).first()) is not None:
        raise StrictLoadError(first_rejected)
    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.append, *output, batch) for output in outputs.items()],
    )


def load_clean_files(warehouse: Warehouse, records: DataFrame, feed: Feed) -> DataFrame:
    """Load each file all-or-nothing: a single invalid record rejects the whole file.

    All files are validated and written in one job. Returns each file's ``status``, ``rows_loaded``
    and ``first_bad_line``.
    """
    is_invalid = all_not_null("reason")
    failed = F.col("failed")
    parsed = feeds.materialize_parsed(feeds.parse(records, feed))
    file_stats = materialize(
        parsed.groupBy("file_path").agg(
            F.bool_or(is_invalid).alias("failed"),
            F.count_if("is_good").alias("good"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        )
    )
    clean_records = skew_aware_join(
        parsed, file_stats.filter(failed).select("file_path"), ["file_path"], "anti"
    )
    warehouse.append(feed.table, feeds.select_valid_rows(clean_records, feed))
    release(parsed)
    return file_stats.select(
        "file_path",
        F.when(failed, "failed").otherwise("loaded").alias("status"),
        F.when(failed, 0).otherwise(F.col("good")).alias("rows_loaded"),
        "first_bad_line",
    )
