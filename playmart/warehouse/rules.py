"""Validation rules for column constraints that Parquet tables don't enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.warehouse.tables import Table

MAX_TEXT_BYTES = 256


@dataclass(frozen=True)
class Rule:
    """A column constraint: NOT NULL by default, or a maximum UTF-8 byte length if ``max_bytes`` is set."""

    column: str
    max_bytes: int | None = None

    @property
    def name(self) -> str:
        """The rule type: ``required`` or ``max_length``."""
        return "required" if self.max_bytes is None else "max_length"

    @property
    def broken(self) -> Column:
        """A non-null boolean column that is true for rows that violate the rule."""
        value = F.col(self.column)
        if self.max_bytes is None:
            return value.isNull()
        return value.isNotNull() & (F.octet_length(value) > self.max_bytes)


class RuleViolation(ValueError):
    """Raised when a write fails validation. ``counts`` maps every rule to its violation count, including zeros."""

    def __init__(self, table: Table, counts: Mapping[Rule, int]) -> None:
        summary = ", ".join(
            f"{rule.column} {rule.name}: {count}"
            for rule, count in counts.items()
            if count
        )
        super().__init__(f"Rows offered to {table.name} break its rules ({summary})")
        self.counts = counts


def get_table_rules(table: Table, max_bytes: int | None = MAX_TEXT_BYTES) -> list[Rule]:
    """Return a NOT NULL rule per required column and, unless ``max_bytes`` is None, a length rule per string column."""
    length_limited_columns = [] if max_bytes is None else table.text_columns
    return [Rule(name) for name in table.required] + [
        Rule(name, max_bytes) for name in length_limited_columns
    ]


def validate_rows(df: DataFrame, table: Table, rules: Sequence[Rule]) -> None:
    """Count the violations of all rules in one pass, and raise ``RuleViolation`` if there are any."""
    violation_counts = (
        df.agg(*[F.count_if(rule.broken) for rule in rules]).first() if rules else ()
    )
    if any(violation_counts):
        raise RuleViolation(table, dict(zip(rules, violation_counts)))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that satisfy all rules."""
    return df.filter(~reduce(or_, (rule.broken for rule in rules), F.lit(False)))


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. A null in a required column fails at execution time."""

    def build_cast_expr(name: str, data_type: str) -> str:
        error_expr = f"raise_error('{table.name}.{name} is required')"
        value_expr = (
            f"coalesce(`{name}`, {error_expr})"
            if name in table.required
            else f"`{name}`"
        )
        return f"cast({value_expr} AS {data_type}) AS `{name}`"

    return df.selectExpr(
        *[build_cast_expr(*column_def) for column_def in table.columns.items()]
    )
