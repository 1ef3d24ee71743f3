"""Data quality audits for the staging and star tables. Audits report issues without deleting data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import to_period_index
from playmart.operators.frames import create_literal_df, all_not_null, union_all
from playmart.operators.joins import skew_aware_join
from playmart.operators.sequences import with_lead
from playmart.plans import star
from playmart.plans.star import TRACK_KEYS
from playmart.warehouse import rules
from playmart.warehouse.database import Warehouse
from playmart.warehouse.tables import Table

POSITIONS_PER_CHUNK = 1 << 16


def find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate values of the table's declared key, which would cause fan-out in a join."""
    duplicates = df.groupBy(table.key).count().filter(F.col("count") > 1)
    return duplicates.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).cast("string").alias("key_value"),
        F.col("count").alias("row_count"),
    )


def count_orphan_keys(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each dimension, count the facts with a null, orphaned or ambiguous foreign key, and the join's row count.

    Both sides are pre-aggregated by key, so the row-level join is never executed.
    """

    def audit_dimension(table: Table, dimension_df: DataFrame) -> DataFrame:
        fact_counts = facts.groupBy(table.key).agg(F.count("*").alias("facts"))
        dimension_counts = dimension_df.groupBy(table.key).agg(
            F.count("*").alias("targets")
        )
        fact_count = F.col("facts")
        match_count = F.col("targets")
        has_key = all_not_null(table.key)
        metrics = {
            "facts": fact_count,
            "null_keys": F.when(~has_key, fact_count),
            "orphans": F.when(has_key & match_count.isNull(), fact_count),
            "ambiguous": F.when(match_count > 1, fact_count),
            "joined_rows": fact_count * match_count,
        }
        return fact_counts.join(dimension_counts, table.key, "left").select(
            F.lit(table.name).alias("dimension"),
            *[
                F.zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            ],
        )

    return union_all(
        audit_dimension(table, dimension_df)
        for table, dimension_df in dimensions.items()
    )


def reconcile_plays(
    events: DataFrame, staged_songs: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile play events with fact rows per date, counting rows added by lookup fan-out and removed as duplicates."""
    date = F.col("start_time").cast("date").alias("play_date")
    lookup_counts = (
        star.build_song_lookup(staged_songs)
        .groupBy(*TRACK_KEYS)
        .agg(F.count("*").alias("records"))
    )
    event_counts = (
        skew_aware_join(
            star.filter_plays(events).select(*TRACK_KEYS, date),
            lookup_counts,
            TRACK_KEYS,
        )
        .groupBy("play_date")
        .agg(
            F.count("*").alias("play_events"),
            F.count_if(F.isnull("records")).alias("unmatched_events"),
            F.sum(F.col("records") - 1).alias("added_by_lookup"),
        )
    )
    fact_counts = facts.groupBy(date).agg(F.count("*").alias("fact_rows"))
    combined = union_all([event_counts, fact_counts])
    totals = combined.groupBy("play_date").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )
    duplicate_count = (
        F.col("play_events") + F.col("added_by_lookup") - F.col("fact_rows")
    )
    return totals.select(
        *event_counts.columns, duplicate_count.alias("removed_as_repeats"), "fact_rows"
    )


def profile_columns(table: Table, df: DataFrame) -> DataFrame:
    """Profile each column: null count, distinct count, top value frequency and, for text, empty count and max bytes.

    All columns are profiled in one scan by unpivoting each cell to a row, with one value column per data type.
    """
    column_names = list(table.columns)
    data_types = sorted({"string", *table.columns.values()})
    stack_args = [
        ", ".join(
            [
                str(position),
                *[
                    (
                        f"`{name}`"
                        if value_type == data_type
                        else f"CAST(NULL AS {value_type})"
                    )
                    for value_type in data_types
                ],
            ]
        )
        for position, (name, data_type) in enumerate(table.columns.items())
    ]
    value_columns = [f"as_{value_type}" for value_type in data_types]
    unpivoted = df.select(
        F.expr(f"stack({len(column_names)}, {', '.join(stack_args)})").alias(
            "position", *value_columns
        )
    )

    count = F.col("count")
    string_value = F.col("as_string")
    is_null = F.expr(" AND ".join(f"{column} IS NULL" for column in value_columns))
    column_stats = (
        unpivoted.groupBy("position", *value_columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(~is_null, count)).alias("top_count"),
            F.sum(F.when(string_value == "", count)).alias("empty_count"),
            F.max(F.octet_length(string_value)).alias("max_bytes"),
        )
    )
    columns_df = create_literal_df(
        df.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    return columns_df.join(column_stats, "position", "left").select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ],
        F.when(
            F.col("column_name").isin(table.text_columns), F.zeroifnull("empty_count")
        ).alias("empty_count"),
        "max_bytes",
    )


def write_conforming(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append rows to a table, falling back to only the valid rows if validation fails. Text is never truncated.

    Returns each rule's ``violations``, and the table's row count after the write as ``rows_written``.
    """
    table_rules = rules.get_table_rules(table)
    violations = dict.fromkeys(table_rules, 0)
    try:
        warehouse.append_checked(table, df)
    except rules.RuleViolation as error:
        violations = error.counts
        warehouse.append(table, rules.filter_valid_rows(df, table_rules))
    row_count = warehouse.read(table).count()
    return create_literal_df(
        warehouse.spark,
        [
            (table.name, rule.column, rule.name, count, row_count)
            for rule, count in violations.items()
        ],
        "table_name string, column_name string, rule string, violations bigint, rows_written bigint",
    )


def find_event_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's sequence numbers, with the last timestamp before and the first after each gap.

    Sessions are keyed by ``user_id`` and ``session_id``. Only gaps between a session's lowest and
    highest ``item_in_session`` are reported.
    """
    session_keys = ["user_id", "session_id"]
    position = F.col("item_in_session")
    by_position = events.filter(all_not_null(*session_keys, "item_in_session")).groupBy(
        *session_keys, position
    )
    observed = by_position.agg(
        F.max("ts").alias("before_ts"),
        F.struct(position, F.min("ts").alias("ts")).alias("seen"),
    )
    with_next = with_lead(
        observed,
        session_keys,
        ["item_in_session"],
        to_period_index(position, POSITIONS_PER_CHUNK),
        "seen",
    )
    missing_count = F.col("next_seen.item_in_session").cast("bigint") - position - 1
    return with_next.filter(missing_count > 0).select(
        *session_keys,
        (position + 1).alias("first_missing"),
        (F.col("next_seen.item_in_session") - 1).alias("last_missing"),
        missing_count.alias("missing_events"),
        "before_ts",
        F.col("next_seen.ts").alias("after_ts"),
    )
