"""Data quality checks for the raw JSON feeds: rejected records and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import json
from playmart.operators.frames import all_not_null, union_all
from playmart.plans.staging import REJECTED_RECORDS
from playmart.sources.feeds import Feed, select_rejected_records, parse
from playmart.warehouse.database import Warehouse


def record_rejections(
    warehouse: Warehouse, records_by_feed: Mapping[Feed, DataFrame]
) -> None:
    """Append raw records that fail validation to the error table, without loading the staging tables."""
    rejected = union_all(
        select_rejected_records(parse(records, feed), feed)
        for feed, records in records_by_feed.items()
    )
    warehouse.append(REJECTED_RECORDS, rejected)


def profile_json_keys(records: DataFrame, feed: Feed) -> DataFrame:
    """Count records by top-level key and JSON type, and flag whether each key is mapped to a column.

    Every record that is exactly one JSON object is counted, even if its values would fail validation.
    """
    text = F.col("text")
    field_map = F.when(
        all_not_null("fields"),
        F.from_json(json.clear_string_values(text), "map<string, string>"),
    )
    entries = json.with_parsed_fields(records, text, "fields").select(
        F.inline(F.array_distinct(F.map_entries(field_map)))
    )
    counts = entries.groupBy(
        "key", json.json_type(F.col("value")).alias("json_type")
    ).count()
    return counts.select(
        F.lit(feed.name).alias("feed"),
        F.col("key").alias("json_key"),
        "json_type",
        F.col("count").alias("records"),
        F.col("key").isin([key for key in feed.keys if key]).alias("mapped"),
    )
