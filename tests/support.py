"""Test data builders and result comparison helpers. All names and titles are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playmart.functions.time import start_of_day_ms
from playmart.operators.frames import create_literal_df
from playmart.warehouse.tables import EVENTS_STAGE, SONGS_STAGE

MONDAY_MS = start_of_day_ms(dt.date(2024, 12, 30))
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
FOLDER_TABLES = {
    "events_stage": EVENTS_STAGE.columns,
    "songs_stage": SONGS_STAGE.columns,
    "event_log_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "song_files": {"file_path": "string", "file_text": "string"},
    "event_json_paths": {"path_no": "bigint", "json_path": "string"},
}


def to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


JSON_PATHS = [f"$['{to_camel_case(name)}']" for name in EVENTS_STAGE.columns]


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_event(**overrides) -> dict:
    """Build a staging event. By default, user 1 plays the song returned by ``make_song()``."""
    defaults = {
        "artist": "Band",
        "song": "Tune",
        "length": 200.0,
        "page": "NextSong",
        "ts": MONDAY_MS,
        "user_id": 1,
        "session_id": 1,
        "first_name": "Ana",
        "last_name": "Lee",
        "gender": "F",
        "level": "free",
    }
    return {**dict.fromkeys(EVENTS_STAGE.columns), **defaults, **overrides}


def make_song(**overrides) -> dict:
    """Build a staging song record."""
    defaults = {
        "artist_id": "A1",
        "artist_name": "Band",
        "song_id": "S1",
        "title": "Tune",
        "duration": 200.0,
    }
    return {**dict.fromkeys(SONGS_STAGE.columns), **defaults, **overrides}


def to_log_line(row: dict) -> str:
    return json.dumps({to_camel_case(name): value for name, value in row.items()})


def make_events_df(spark, rows):
    return create_literal_df(
        spark, [list(row.values()) for row in rows], EVENTS_STAGE.ddl
    )


def make_songs_df(spark, rows):
    return create_literal_df(
        spark, [list(row.values()) for row in rows], SONGS_STAGE.ddl
    )


def make_records_df(spark, texts, file_path="feed.json"):
    rows = [(file_path, line_no, text) for line_no, text in enumerate(texts, start=1)]
    return create_literal_df(
        spark, rows, "file_path string, line_no bigint, text string"
    )


def write_parquet(path: Path, columns: dict, rows) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_folder(path: Path, **tables) -> str:
    """Write a data folder from rows keyed by table name. Omitted tables are empty, except for ``event_json_paths``."""
    tables.setdefault("event_json_paths", list(enumerate(JSON_PATHS, start=1))[::-1])
    for name, columns in FOLDER_TABLES.items():
        write_parquet(path / f"{name}.parquet", columns, tables.get(name, []))
    return str(path)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in FOLDER_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def bag(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to ten significant digits for comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            f"{value + 0.0:.10g}" if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(result_df, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert bag(to_tuples(actual)) == bag(to_tuples(expected))


def column(df, name: str) -> list:
    """Collect a column's values as a sorted list."""
    return sorted(row[0] for row in df.select(name).collect())


def find_key_shuffles(dfs) -> list[str]:
    """Return the hash-partitioning exchange lines from the DataFrames' physical plans."""
    plans = (df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line
    ]


def list_local_files(df) -> list[str]:
    return sorted(uri.removeprefix("file://") for uri in df.inputFiles())


def corrupt_input_files(df) -> list[str]:
    """Overwrite a DataFrame's input files with invalid bytes so that any job that reads them fails."""
    for path in (paths := list_local_files(df)):
        Path(path).write_bytes(b"not Parquet")
    assert paths
    return paths
