"""Tests for analytics and audit queries on seven events and four songs, with hand-computed expected results."""

import datetime as dt

import pytest

from playmart.cli import get_query_registry
from tests.support import MONDAY_MS, bag, make_event, make_song, write_folder

WEEK_BEFORE, SUNDAY, MONDAY, TUESDAY = (
    dt.date(2024, 12, day) for day in (23, 29, 30, 31)
)
DAY_SECONDS = 86_400


def epoch_ms_at(seconds):
    return MONDAY_MS + 1000 * seconds


def datetime_at(seconds):
    return dt.datetime(2024, 12, 30) + dt.timedelta(seconds=seconds)


SONGS = [
    make_song(year=1999, artist_location="Town"),
    make_song(
        song_id="S2",
        artist_id="A2",
        artist_name="Duo",
        title="Twin",
        duration=100.0,
        year=2005,
    ),
    make_song(
        song_id="S3",
        artist_id="A3",
        artist_name="Duo",
        title="Twin",
        duration=300.0,
        year=0,
    ),
    make_song(song_id="S4", title="Rest", year=1991),
]
AMBIGUOUS_TRACK = {"artist": "Duo", "song": "Twin", "length": 290.0}
# These events produce five fact rows: the first play is duplicated, "Twin" matches two songs, and "tunes" is unmatched.
EVENTS = [
    *[make_event(ts=epoch_ms_at(-60), item_in_session=0, location="X", user_agent="a")]
    * 2,
    make_event(ts=epoch_ms_at(0), item_in_session=1, page="Upgrade"),
    make_event(ts=epoch_ms_at(10), item_in_session=4, page="ConfirmUpgrade"),
    make_event(
        ts=epoch_ms_at(20),
        item_in_session=5,
        level="paid",
        location="Y",
        user_agent="a",
        **AMBIGUOUS_TRACK,
    ),
    make_event(
        ts=epoch_ms_at(30),
        user_id=2,
        gender="M",
        session_id=2,
        location="X",
        user_agent="b",
    ),
    make_event(
        ts=epoch_ms_at(DAY_SECONDS),
        user_id=2,
        gender="M",
        session_id=3,
        location="X",
        user_agent="a",
        song="tunes",
        length=100.0,
    ),
]
TIERS = [(False, "free", 3, 2), (False, "paid", 2, 1), (True, None, 5, 2)]
PERIODS = [
    ("month", 2024, 12, None),
    ("year", 2024, None, None),
    ("all", None, None, None),
]
# Per column: (null count, distinct count, count of the most frequent value, empty string count, max string length).
EVENT_PROFILES = {
    **dict.fromkeys(["auth", "method", "status"], (7, 0, 0, 0, None)),
    **dict.fromkeys(["first_name", "last_name"], (0, 1, 7, 0, 3)),
    **dict.fromkeys(["artist", "level"], (0, 2, 6, 0, 4)),
    **dict.fromkeys(["location", "user_agent"], (2, 2, 4, 0, 1)),
    "gender": (0, 2, 5, 0, 1),
    "item_in_session": (2, 4, 2, None, None),
    "length": (0, 3, 5, None, None),
    "page": (0, 3, 5, 0, 14),
    "registration": (7, 0, 0, None, None),
    "session_id": (0, 3, 5, None, None),
    "song": (0, 3, 5, 0, 5),
    "ts": (0, 6, 2, None, None),
    "user_id": (0, 2, 5, None, None),
}
SONG_PROFILES = {
    **dict.fromkeys(
        ["artist_latitude", "artist_longitude", "num_songs"], (4, 0, 0, None, None)
    ),
    "artist_id": (0, 3, 2, 0, 2),
    "artist_location": (3, 1, 1, 0, 4),
    "artist_name": (0, 2, 2, 0, 4),
    "duration": (0, 3, 2, None, None),
    "song_id": (0, 4, 1, 0, 2),
    "title": (0, 3, 2, 0, 4),
    "year": (0, 4, 1, None, None),
}


@pytest.fixture(scope="module")
def small_folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("small"), events_stage=EVENTS, songs_stage=SONGS
    )


def test_column_rules_measure_length_in_bytes_and_allow_empty_strings(spark, tmp_path):
    events = [
        make_event(),
        make_event(user_id=None, first_name=None),
        make_event(user_id=2, last_name="é" * 129),
    ]
    events += [make_event(user_id=3, first_name="", last_name="é" * 128)]
    songs = [
        make_song(),
        make_song(song_id=None, title="x" * 257),
        make_song(song_id="S2", artist_id=None, artist_name=None),
    ]
    expected_violations = {
        ("users", "required", 2): {"user_id": 1, "first_name": 1, "last_name": 0},
        ("users", "max_length", 2): {
            "first_name": 0,
            "last_name": 1,
            "gender": 0,
            "level": 0,
        },
        ("songs", "required", 1): {"song_id": 1, "artist_id": 1},
        ("songs", "max_length", 1): {"song_id": 0, "title": 1, "artist_id": 0},
        ("artists", "required", 1): {"artist_id": 1, "name": 1},
        ("artists", "max_length", 1): {"artist_id": 0, "name": 0, "location": 0},
    }
    folder = write_folder(tmp_path, events_stage=events, songs_stage=songs)
    assert bag(get_query_registry()["enforce_column_rules"](spark, folder)) == bag(
        (table, column_name, rule, count, rows_written)
        for (table, rule, rows_written), counts in expected_violations.items()
        for column_name, count in counts.items()
    )
