"""Test the streaming jobs against brute-force results, with out-of-order events, a restart and a replayed batch."""

import datetime as dt
import os
import subprocess
import sys
from itertools import count
from pathlib import Path

import pytest
from playmart.functions.time import DAY_MS, HOUR_MS
from playmart.streaming import attribution, counts, loading, sessions
from playmart.warehouse.database import Batch
from tests.messy import generate_messy_events
from tests.support import (
    MONDAY_MS,
    bag,
    column,
    make_event,
    make_events_df,
    list_local_files,
    corrupt_input_files,
    write_text,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

EVENTS = generate_messy_events(900, seed=5)
TIMED_PLAYS = [
    row for row in EVENTS if row["page"] == "NextSong" and row["ts"] is not None
]


def epoch_ms_to_datetime(epoch_ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=epoch_ms)


def backdate_file(path):
    """Move a file's modification time back 30 days to simulate a file copied from an archive."""
    os.utime(path, (path.stat().st_mtime - 30 * 86_400,) * 2)


def delete_last_checkpoint_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits = Path(warehouse.location.removeprefix("file:")).glob(
        "*/_progress/*/commits/[0-9]*"
    )
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def apply(spark, warehouse):
    """Return a helper that passes events to a job's batch function as the next micro-batch."""
    batch_ids = count()
    return lambda batch_fn, events: batch_fn(
        warehouse, make_events_df(spark, events), Batch("test", next(batch_ids))
    )


def test_late_play_merges_sessions_across_midnight_without_rewriting_other_partitions(
    apply, warehouse
):
    first_ts = MONDAY_MS - sessions.SESSION_GAP_MS
    last_ts = MONDAY_MS + sessions.SESSION_GAP_MS
    old_ts = MONDAY_MS - 9 * DAY_MS
    apply(
        sessions.update_sessions,
        [make_event(ts=ts) for ts in (first_ts, last_ts, old_ts)],
    )
    unchanged_file = list_local_files(warehouse.read(sessions.LISTENING_SESSIONS))[0]
    apply(sessions.update_sessions, [make_event(ts=MONDAY_MS)])
    sessions_df = warehouse.read(sessions.LISTENING_SESSIONS)
    assert bag(sessions_df) == bag([(1, old_ts, old_ts, 1), (1, first_ts, last_ts, 3)])
    assert unchanged_file in list_local_files(sessions_df)


def test_late_advert_from_previous_day_replaces_unattributed_upgrade_row(
    apply, warehouse
):
    apply(attribution.link_adverts, [make_event(page="ConfirmUpgrade")])
    adverts = [
        make_event(page="Advert", ts=MONDAY_MS - offset_ms)
        for offset_ms in (0, 1, HOUR_MS, HOUR_MS + 1)
    ]
    apply(attribution.link_adverts, adverts)
    assert column(warehouse.read(attribution.UPGRADE_ADVERTS), "advert_ts") == [
        MONDAY_MS - HOUR_MS,
        MONDAY_MS - 1,
    ]


def test_sessionization_and_attribution_handle_nanosecond_timestamps(apply, warehouse):
    ts = MONDAY_MS * 1_000_000
    for offset in (0, 5):
        apply(sessions.update_sessions, [make_event(ts=ts + offset)])
    apply(attribution.link_adverts, [make_event(ts=ts, page="ConfirmUpgrade")])
    assert bag(warehouse.read(sessions.LISTENING_SESSIONS)) == bag([(1, ts, ts + 5, 2)])
    assert bag(warehouse.read(attribution.UPGRADE_ADVERTS)) == bag([(1, ts, None)])


def test_late_play_extends_multi_day_session_without_reading_intermediate_partitions(
    apply, warehouse
):
    monday = MONDAY_MS // DAY_MS
    gap_ms = sessions.SESSION_GAP_MS
    long_session_plays = [
        make_event(user_id=2, ts=MONDAY_MS + step * gap_ms) for step in range(400)
    ]
    apply(
        sessions.update_sessions,
        [make_event(ts=MONDAY_MS + day * DAY_MS) for day in range(10)]
        + long_session_plays,
    )
    corrupt_input_files(
        warehouse.read(sessions.LISTENING_SESSIONS, range(monday + 2, monday + 8))
    )
    apply(
        sessions.update_sessions,
        [
            make_event(user_id=2, ts=MONDAY_MS - 1),
            make_event(ts=MONDAY_MS + 9 * DAY_MS + 1),
        ],
    )
    updated_df = warehouse.read(
        sessions.LISTENING_SESSIONS, [sessions.FIRST_DAY, monday + 9]
    )
    assert bag(updated_df.select("user_id", "play_events")) == bag([(2, 401), (1, 2)])


def test_upsert_writes_only_batch_users_until_changes_are_merged(
    apply, warehouse, monkeypatch
):
    monkeypatch.setattr(loading, "MIN_CHANGES_TO_MERGE", 2)
    apply(loading.upsert_users, [make_event(user_id=user_id) for user_id in range(50)])
    files_before = set(list_local_files(warehouse.read(loading.LATEST_USERS)))
    apply(loading.upsert_users, [make_event(ts=MONDAY_MS + 1, level="paid")])
    (change_file,) = (
        set(list_local_files(warehouse.read(loading.LATEST_USERS))) ^ files_before
    )
    assert warehouse.spark.read.parquet(change_file).count() == 1
    apply(loading.upsert_users, [make_event(ts=0)])
    assert len(warehouse.usage(loading.LATEST_USERS)[""]) == 1
    assert column(warehouse.read(loading.LATEST_USERS), "level") == ["free"] * 49 + [
        "paid"
    ]
