"""Define the two JSON feeds and parse their raw records into typed rows.

A raw record has ``file_path``, ``line_no`` and ``text``, and is blank, valid or invalid. Invalid records are
rejected as ``malformed`` (not exactly one JSON object), ``bad_value`` (a value doesn't fit its column's
type) or ``too_long`` (a text value exceeds the byte limit).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import json
from playmart.scratch import materialize
from playmart.session import setting
from playmart.warehouse.rules import MAX_TEXT_BYTES
from playmart.warehouse.tables import EVENTS_STAGE, SONGS_STAGE, Table

PLACE = ("file_path", "line_no")

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_LONGEST_COMPILED_METHOD = 8000
_KEY_STEP = r"\.([^.\[*]+)|\['([^'?*]+)'\]"
_TOP_LEVEL_PATH = re.compile(rf"\$(?:{_KEY_STEP})")
_PATH = re.compile(rf"\$(?:{_KEY_STEP}|\[\d+\])+")


@dataclass(frozen=True)
class Feed:
    """A feed's staging table and the source JSON path for each column, in column order.

    Paths look like ``$.artist``, ``$['userId']`` or ``$.user.names[0]``. A text value over ``max_bytes`` in
    UTF-8 makes the record invalid; None disables the limit.
    """

    name: str
    table: Table
    json_paths: tuple[str, ...]
    max_bytes: int | None = MAX_TEXT_BYTES

    def __post_init__(self) -> None:
        expected = len(self.table.columns)
        actual = len(self.json_paths)
        if actual != expected:
            raise ValueError(
                f"{self.table.name} needs exactly {expected} JSON paths, not {actual}"
            )
        for path in self.json_paths:
            if not _PATH.fullmatch(path):
                raise ValueError(f"Not a JSON path to a single value: {path!r}")

    @property
    def keys(self) -> list[str | None]:
        """The top-level JSON key for each column, or None where the path is nested."""
        matches = map(_TOP_LEVEL_PATH.fullmatch, self.json_paths)
        return [match and (match[1] or match[2]) for match in matches]


def _default_json_paths(table: Table) -> tuple[str, ...]:
    return tuple(f"$['{name}']" for name in table.columns)


def event_feed(
    json_paths: Sequence[str] | None = None, max_bytes: int | None = MAX_TEXT_BYTES
) -> Feed:
    """Return the activity log feed. Without ``json_paths``, JSON keys map to columns by name."""
    paths = (
        _default_json_paths(EVENTS_STAGE) if json_paths is None else tuple(json_paths)
    )
    return Feed("events", EVENTS_STAGE, paths, max_bytes)


def song_feed(max_bytes: int | None = MAX_TEXT_BYTES) -> Feed:
    """Return the song metadata feed, whose JSON keys map to columns by name."""
    return Feed("songs", SONGS_STAGE, _default_json_paths(SONGS_STAGE), max_bytes)


def parse(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate raw records and cast them to the staging schema without a shuffle. Supports streaming input.

    Returns each record's source location, the staging table's columns and ``is_good``. An invalid record also
    has its ``reason``, the first invalid ``column_name`` if there is one, and its original ``text``.
    """
    text = F.col("text")
    fields = F.col("_fields")
    error = F.col("_fault")
    raw_cols, typed_cols, column_errors = {}, {}, []
    for (name, data_type), path, key in zip(
        feed.table.columns.items(), feed.json_paths, feed.keys
    ):
        value = F.col(f"_value_{name}")
        extracted = fields[key] if key else json.extract_value(text, path)
        raw_cols[f"_value_{name}"] = (
            json.restore_number_precision(extracted, text, path)
            if data_type in ("int", "bigint")
            else extracted
        )
        if data_type == "string":
            typed_cols[name] = json.restore_number_format(value, text, path)
            column_error = F.when(
                json.is_nested(value, text, path), _fault("bad_value", name)
            )
            if feed.max_bytes is not None:
                column_error = column_error.when(
                    F.octet_length(name) > feed.max_bytes, _fault("too_long", name)
                )
        else:
            typed_cols[name] = json.to_number(value, data_type)
            column_error = F.when(
                F.isnull(name) & (value != ""), _fault("bad_value", name)
            )
        column_errors.append(column_error)

    malformed_error = F.when(~json.is_blank(text), _fault("malformed", None))
    validated = (
        json.with_parsed_fields(records, text, "_fields")
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn(
            "_fault",
            F.when(fields.isNull(), malformed_error).otherwise(
                F.coalesce(*column_errors)
            ),
        )
    )
    result_struct = F.struct(
        *typed_cols,
        (fields.isNotNull() & error.isNull()).alias("is_good"),
        "_fault.reason",
        "_fault.column_name",
        F.when(error.isNotNull(), text).alias("text"),
    )
    # The generator blocks predicate pushdown, which would otherwise parse each record once per column.
    return validated.select(*PLACE, F.inline(F.array(result_struct)))


def materialize_parsed(parsed_df: DataFrame) -> DataFrame:
    """Materialize the output of ``parse`` with a limit on generated method size.

    By default, whole-stage codegen fuses all column checks into one method that is too large to JIT-compile.
    """
    with setting(
        parsed_df.sparkSession,
        "spark.sql.codegen.hugeMethodLimit",
        str(_LONGEST_COMPILED_METHOD),
    ):
        return materialize(parsed_df)


def select_valid_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid records with only the staging table's columns."""
    return parsed_df.filter("is_good").select(*feed.table.columns)


def select_rejected_records(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected records with their source location, rejection reason and original text."""
    rejected = parsed_df.filter(F.col("reason").isNotNull())
    return rejected.select(
        F.lit(feed.name).alias("feed"), *PLACE, "reason", "column_name", "text"
    )


def _fault(reason: str, column_name: str | None) -> Column:
    column_sql = f"'{column_name}'" if column_name else "string(NULL)"
    return F.expr(f"struct('{reason}' AS reason, {column_sql} AS column_name)")
