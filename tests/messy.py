"""Generate a small synthetic data folder full of edge cases.

Every column has nulls, and values have low cardinality so that ties and key collisions are common. The events
are skewed, with one user and session holding a third of the rows, and the feeds contain deliberately corrupted records.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from playmart.functions.time import DAY_MS, HOUR_MS
from tests.support import MONDAY_MS, make_event, to_log_line, make_song, write_folder

ARTISTS = ["Band", "band", " Band  ", "Bänd", "Bänd", "Other", "Solo", ""]
TITLES = [
    "Tune",
    "Tune ",
    "tunes",
    "Mörk",
    "Mörk",
    "Night 🎵",
    "Night ～",
    "P",
    "M",
    "",
    "é" * 129,
]
LENGTHS = [
    0.0,
    -0.0,
    -5.0,
    0.4,
    100.0,
    150.0,
    200.0,
    200.2,
    7300.5,
    86400.5,
    math.nan,
    math.inf,
]
PAGES = ["NextSong"] * 14 + [
    "nextsong",
    "Home",
    "Advert",
    "Advert",
    "Upgrade",
    "ConfirmUpgrade",
    "Like",
]

# Cover the year boundary, the surrounding weeks, and the start of daylight saving time in New York.
DAY_OFFSETS = [-45, -38, -30, -22, -14, -8, -7, -1, 0, 1, 2, 3, 69]
TIMES_OF_DAY = [
    0,
    999,
    1_000,
    60_000,
    HOUR_MS // 2,
    HOUR_MS - 1,
    HOUR_MS,
    5 * HOUR_MS // 2,
    DAY_MS - 1,
]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def generate_messy_events(count: int, seed: int) -> list[dict]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_hot_key = rng.random() < 1 / 3
        row = make_event(
            artist=rng.choice(ARTISTS),
            song=rng.choice(TITLES),
            length=rng.choice(LENGTHS),
            page=rng.choice(PAGES),
            ts=MONDAY_MS + rng.choice(DAY_OFFSETS) * DAY_MS + rng.choice(TIMES_OF_DAY),
            user_id=9 if is_hot_key else rng.choice([-1, 0, 2**40, *range(5, 17)]),
            session_id=1 if is_hot_key else rng.randrange(4),
            item_in_session=rng.randrange(3),
            first_name=rng.choice(["Ana", "Ána", ""]),
            last_name=rng.choice(["Lee", "x" * 257]),
            gender=rng.choice("FM"),
            level=rng.choice(["free", "free", "paid", "Paid"]),
            location=rng.choice(["", "Town, AA", "Town, BB"]),
            user_agent=rng.choice(["Agent/1", '"Agent/1"', "Agent\\2"]),
        )
        rows.append(_inject_nulls(rng, row))
    pre_epoch_events = [
        make_event(ts=ts, user_id=7) for ts in (-1, -1_500, -DAY_MS - 1)
    ]
    return _inject_duplicates(rng, rows + pre_epoch_events)


def generate_messy_songs(count: int, seed: int) -> list[dict]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        artist_index = rng.randrange(len(ARTISTS))
        row = make_song(
            artist_name=ARTISTS[artist_index],
            artist_id=f"A{artist_index // 4}{artist_index % 4 + rng.randrange(2)}",
            title=rng.choice(TITLES),
            song_id=f"S{rng.randrange(count)}",
            duration=rng.choice(LENGTHS),
            year=rng.choice([0, -3, 7, 1999, 2000]),
            artist_location=rng.choice(["", "Town, AA", "Town, BB"]),
            artist_latitude=rng.choice([None, 1.5, -2.0]),
            artist_longitude=rng.choice([None, 3.0, 4.0]),
            num_songs=1,
        )
        rows.append(_inject_nulls(rng, row))
    return _inject_duplicates(rng, rows)


def write_messy_folder(path: Path) -> str:
    valid_line = to_log_line(make_event())
    corrupted_lines = [
        "",
        "  ",
        valid_line[:-9],
        valid_line + valid_line,
        f"[{valid_line}]",
        "not json",
        '{"song": {"a": 1}}',
        '{"ts": 1.5}',
    ]
    lines = [
        to_log_line(row) for row in generate_messy_events(300, seed=3)
    ] + corrupted_lines
    clean_file_lines = [
        ("logs/blank.json", 1, " "),
        ("logs/clean.json", 1, valid_line),
        ("logs/clean.json", 2, valid_line),
    ]
    song_texts = [
        json.dumps(row, indent=2) for row in generate_messy_songs(50, seed=4)
    ] + ["\n", "{}{}", '{"year": "x"}']
    return write_folder(
        path,
        events_stage=generate_messy_events(1200, seed=1),
        songs_stage=generate_messy_songs(45, seed=2),
        event_log_lines=[
            (f"logs/{n % 3}/_a b+.json", n // 3 + 1, text)
            for n, text in enumerate(lines)
        ]
        + clean_file_lines,
        song_files=[
            (f"songs/{n % 4}/{n}.json", text) for n, text in enumerate(song_texts)
        ],
    )
