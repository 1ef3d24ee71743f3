"""End-to-end tests of the ETL job on JSON files, through the Python API and the CLI."""

import dataclasses
import json
import subprocess
import sys

import pytest

from playmart import cli
from playmart.plans import staging
from playmart.sources import feeds
from playmart.warehouse.tables import EVENTS_STAGE
from tests.support import (
    JSON_PATHS,
    bag,
    column,
    make_event,
    to_log_line,
    make_records_df,
    make_song,
    write_text,
)

EVENTS = [
    make_event(),
    make_event(),
    make_event(ts=5_000, level="paid"),
    make_event(user_id=2, song="Later"),
    make_event(page="Home"),
]
SONGS = [
    make_song(),
    make_song(song_id="S2", title="Other"),
    make_song(song_id=None, artist_location="Town, AA", title="Demo"),
]
EXPECTED_COUNTS = {
    "events_stage": (5, None),
    "songs_stage": (3, None),
    "songplays": (3, 3),
    "users": (3, 2),
    "songs": (2, 2),
    "artists": (2, 1),
    "time": (2, 2),
}


def counts(df):
    return {row.table_name: (row.row_count, row.key_count) for row in df.collect()}


def collect_rejections(warehouse):
    rejected_df = warehouse.sql(
        "SELECT feed, reason FROM events_rejected UNION ALL SELECT feed, reason FROM songs_rejected"
    )
    return sorted(map(tuple, rejected_df.collect()))


def test_loads_only_files_without_invalid_records(spark, warehouse):
    clean_df = make_records_df(
        spark, [to_log_line(make_event()), "", to_log_line(make_event())], "clean.json"
    )
    corrupt_df = make_records_df(
        spark, [to_log_line(make_event(user_id=2)), "{", "}"], "spoiled.json"
    )
    report_df = staging.load_clean_files(
        warehouse, clean_df.union(corrupt_df), feeds.event_feed(JSON_PATHS)
    )
    assert bag(report_df) == bag(
        [("clean.json", "loaded", 2, None), ("spoiled.json", "failed", 0, 2)]
    )
    assert column(warehouse.read(EVENTS_STAGE), "user_id") == [1, 1]


def test_cli_runs_named_query(spark, messy_folder, capsys):
    cli.main(["query", "plays_by_level", messy_folder])
    assert "songplays_per_tier" in capsys.readouterr().out
