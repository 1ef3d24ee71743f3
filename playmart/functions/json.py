"""Strict JSON parsing on top of Spark's built-in functions, which are lenient by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?\z"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Matches numbers that Spark may have reformatted during parsing.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?\d++\.|0\z|"-?Infinity"\z)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only JSON whitespace."""
    return text.rlike(_BLANK_PATTERN)


def with_parsed_fields(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add ``output_col``, a string map of the top-level fields, or null unless ``text`` is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array between two sentinels containing its hash. Both sentinels end up at their
    expected positions only if the text is a single, complete value.
    """
    digest = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":[{"seal":"'),
        digest,
        F.lit('"},'),
        text,
        F.lit(',{"seal":"'),
        digest,
        F.lit('"}]}'),
    )
    parsed = F.from_json(
        wrapped,
        "items array<map<string, string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    items = F.col(f"{output_col}.items")
    is_valid = (
        text.rlike(_OBJECT_START_PATTERN)
        & F.col(f"{output_col}.corrupt").isNull()
        & (F.get(items, 0)["seal"] == digest)
        & (F.get(items, 2)["seal"] == digest)
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_valid, F.get(items, 1))
    )


def extract_value(text: Column, path: str) -> Column:
    """Extract the value at any ``path`` of valid JSON, in the format of ``with_parsed_fields``. Reparses the text."""
    return F.when(
        F.get_json_object(clear_string_values(text), path) != "null",
        F.get_json_object(text, path),
    )


def restore_number_format(value: Column, text: Column, path: str) -> Column:
    """Restore the source formatting of a number such as 1.50 or 1e3, reparsing the text only for such values."""
    # Digits sort before the colon and letters after it, so most values skip the regex match.
    maybe_reformatted = (value < ":") & value.rlike(_REFORMATTED_NUMBER_PATTERN)
    return F.when(maybe_reformatted, _extract_raw_value(text, path)).otherwise(value)


def restore_number_precision(value: Column, text: Column, path: str) -> Column:
    """Like ``restore_number_format``, but only for numbers that Spark rounded to a double during parsing."""
    return F.when(value.contains("."), _extract_raw_value(text, path)).otherwise(value)


def _extract_raw_value(text: Column, path: str) -> Column:
    return F.get_json_object(
        F.regexp_replace(
            text, rf'"({_STRING_BODY_PATTERN})"|(-?\d[\d.eE+-]*)', '"$1$2"'
        ),
        path,
    )


def is_nested(value: Column, text: Column, path: str) -> Column:
    """Return true if the value is an object or array. Reparses the text only if the value looks like one."""
    return F.when(
        value.substr(1, 1).isin("[", "{"),
        F.get_json_object(clear_string_values(text), path) != "",
    )


def clear_string_values(text: Column) -> Column:
    """Replace each string value in valid JSON with an empty string so it cannot be mistaken for another type."""
    return F.regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a value extracted as a string from the output of ``clear_string_values``."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )


def to_number(text: Column, data_type: str) -> Column:
    """Parse text as a ``double``, ``int`` or ``bigint``, returning null unless it is a plain number that fits the type.

    A cast alone would also accept ``NaN``, ``1d`` and padded text.
    """
    if data_type == "double":
        number = text.try_cast("double")
        return F.when(
            text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    num_digits = F.length(
        F.regexp_replace(text, r"(?<![0.])[0.]*+(?:[eE].*)?\z|[+.-]", "")
    )
    point_pos = F.length(F.regexp_extract(text, r"\A[+-]?(\d*)", 1))
    exponent = F.zeroifnull(F.regexp_extract(text, "[eE](.+)", 1).try_cast("int"))
    # A number is an integer if all digits except trailing zeros precede the decimal point after applying the exponent.
    int_value = F.when(num_digits == 0, 0).when(
        num_digits <= point_pos + exponent,
        text.try_cast("decimal(38,0)").try_cast(data_type),
    )
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.coalesce(text.try_cast(data_type), int_value)
    )
