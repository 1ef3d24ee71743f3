"""DuckDB reference implementation of the JSON load rules, as CTEs for tests to compare against.

``EVENT_FEED_CTES`` and ``SONG_FEED_CTES`` each define, for ``events`` or ``songs``:
``<feed>_records`` (raw records), ``<feed>_checked`` (validation results) and ``<feed>_delivered`` (valid rows).
"""

from playmart.warehouse.tables import EVENTS_STAGE, SONGS_STAGE, Table

# DuckDB also accepts NaN, Infinity and trailing commas as valid JSON.
_IS_NONSTANDARD_JSON = r"""regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')"""


def _build_feed_ctes(feed: str, table: Table, records: str, path: str) -> str:
    indexed_columns = list(enumerate(table.columns.items(), start=1))
    columns = ", ".join(
        f"({n}, '{name}', '{data_type}')" for n, (name, data_type) in indexed_columns
    )
    cast_exprs = ", ".join(
        f'try_cast(max(value) FILTER (n = {n}) AS {data_type}) AS "{name}"'
        for n, (name, data_type) in indexed_columns
    )
    return rf"""
{feed}_records AS (
    SELECT *, regexp_full_match(text, '[ \t\r\n]*') AS is_blank,
           CASE WHEN NOT json_valid(text) OR {_IS_NONSTANDARD_JSON} THEN NULL
                WHEN json_type(text) = 'OBJECT' THEN text END AS object
    FROM ({records}) AS raw(file_path, line_no, text)
),
{feed}_columns AS (SELECT *, {path} AS path FROM (VALUES {columns}) AS listed(n, name, data_type)),
{feed}_cells AS (
    SELECT file_path, line_no, is_blank, object IS NOT NULL AS is_object, n, name,
           json_extract_string(object, path) AS value,
           CASE WHEN json_type(object, path) IN ('OBJECT', 'ARRAY') THEN 'bad_value'
                WHEN data_type = 'string' THEN CASE WHEN strlen(value) > 256 THEN 'too_long' END
                WHEN value IS NULL OR value = '' THEN NULL
                WHEN NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_value'
                WHEN NOT isfinite(try_cast(value AS double)) THEN 'bad_value'
                WHEN data_type = 'double' THEN NULL
                WHEN try_cast(value AS double) % 1 <> 0 OR try_cast(value AS bigint) IS NULL THEN 'bad_value'
                WHEN data_type = 'int' AND try_cast(value AS int) IS NULL THEN 'bad_value' END AS fault
    FROM {feed}_records, {feed}_columns
),
{feed}_checked AS (
    SELECT file_path, line_no, is_object AND count(fault) = 0 AS is_good,
           CASE WHEN is_object THEN arg_min(fault, n) WHEN NOT is_blank THEN 'malformed' END AS reason,
           arg_min(name, n) FILTER (fault IS NOT NULL) AS column_name, {cast_exprs}
    FROM {feed}_cells GROUP BY file_path, line_no, is_object, is_blank
),
{feed}_delivered AS (
    SELECT * EXCLUDE (file_path, line_no, is_good, reason, column_name) FROM {feed}_checked WHERE is_good
)"""


EVENT_FEED_CTES = _build_feed_ctes(
    "events",
    EVENTS_STAGE,
    records="SELECT file_path, line_no, line_text FROM event_log_lines",
    path="""(SELECT replace(replace(json_path, '[''', '."'), ''']', '"')
             FROM event_json_paths WHERE path_no = n)""",
)

SONG_FEED_CTES = _build_feed_ctes(
    "songs",
    SONGS_STAGE,
    records="SELECT file_path, 1::bigint, file_text FROM song_files",
    path="'$.' || name",
)
