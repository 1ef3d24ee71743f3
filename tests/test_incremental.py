"""Tests for the side effects of incremental jobs on warehouse tables."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.functions.time import DAY_MS
from playmart.plans import export, incremental, star, upserts
from playmart.warehouse.tables import SONGPLAYS, SONGS
from tests.support import (
    MONDAY_MS,
    bag,
    column,
    make_event,
    make_events_df,
    list_local_files,
    find_key_shuffles,
    make_song,
    make_songs_df,
    corrupt_input_files,
)


def test_append_skips_duplicates_and_accepts_late_arriving_plays(spark, warehouse):
    songs_df = make_songs_df(spark, [make_song()])
    warehouse.append(
        SONGPLAYS,
        star.build_songplays(
            make_events_df(spark, [make_event(), make_event(ts=None)]), songs_df
        ),
    )
    rows_before = bag(warehouse.read(SONGPLAYS))
    batch_df = make_events_df(
        spark,
        [
            make_event(ts=MONDAY_MS + 500),
            make_event(ts=None),
            make_event(ts=0),
            make_event(user_id=None),
        ],
    )
    assert incremental.append_new_facts(warehouse, batch_df, songs_df) == 2
    assert incremental.append_new_facts(warehouse, batch_df, songs_df) == 4
    assert column(warehouse.read(SONGPLAYS), "songplay_id") == [0, 1, 2, 3]
    assert bag(warehouse.read(SONGPLAYS).filter("songplay_id < 2")) == rows_before


def test_backfill_preserves_ids_and_facts_shared_with_unmatched_plays(spark, warehouse):
    plays = [
        make_event(),
        make_event(user_id=2, song="New"),
        make_event(user_id=3, song="New"),
        make_event(user_id=3, song="Never"),
    ]
    events_df = make_events_df(spark, plays)
    staged_songs_df = make_songs_df(spark, [make_song()])
    new_songs_df = make_songs_df(spark, [make_song(song_id="S2", title="New")])
    warehouse.append(SONGPLAYS, star.build_songplays(events_df, staged_songs_df))
    original_ids = dict(
        warehouse.read(SONGPLAYS).select("user_id", "songplay_id").collect()
    )

    changes_df = incremental.backfill_song_ids(
        warehouse, events_df, staged_songs_df, new_songs_df
    )
    assert bag(changes_df.select("user_id", "song_id", "outcome")) == bag(
        [(2, None, "removed"), (2, "S2", "added"), (3, "S2", "added")]
    )
    stored_ids = {
        (row.user_id, row.song_id): row.songplay_id
        for row in warehouse.read(SONGPLAYS).collect()
    }
    assert {stored_ids.pop((2, "S2")), stored_ids.pop((3, "S2"))} == {3, 4}
    assert stored_ids == {(1, "S1"): original_ids[1], (3, None): original_ids[3]}

    files_before = list_local_files(warehouse.read(SONGPLAYS))
    assert incremental.backfill_song_ids(
        warehouse, events_df, staged_songs_df, new_songs_df
    ).isEmpty()
    assert list_local_files(warehouse.read(SONGPLAYS)) == files_before


def test_refresh_rewrites_only_affected_date_partitions(spark, warehouse):
    songs_df = make_songs_df(spark, [])
    history_df = make_events_df(
        spark, [make_event(ts=MONDAY_MS + day * DAY_MS) for day in range(3)]
    )
    batch_df = make_events_df(
        spark,
        [
            make_event(),
            make_event(ts=MONDAY_MS + 3 * DAY_MS - 1, user_id=2),
            make_event(ts=None),
        ],
    )
    incremental.store_daily_totals(warehouse, history_df, songs_df)
    files_before = set(list_local_files(warehouse.read(incremental.DAILY_TOTALS)))
    for _ in range(2):
        incremental.refresh_daily_totals(warehouse, history_df, batch_df, songs_df)
    totals_df = warehouse.read(incremental.DAILY_TOTALS)
    expected = [
        (1, 1, dt.date(2024, 12, 30)),
        (1, 1, dt.date(2024, 12, 31)),
        (2, 2, dt.date(2025, 1, 1)),
    ]
    assert bag(totals_df) == bag(expected)
    assert [
        Path(path).parent.name
        for path in files_before & set(list_local_files(totals_df))
    ] == ["play_date=2024-12-31"]


def test_user_upsert_ignores_stale_events_and_leaves_table_unchanged_on_failure(
    spark, warehouse
):
    upserts.merge_current_users(
        warehouse,
        make_events_df(spark, [make_event(user_id=n, ts=10) for n in (1, 2, 3)]),
    )
    batch = [
        make_event(ts=5, level="paid"),
        make_event(user_id=2, ts=20, gender=None),
        make_event(user_id=3, ts=30),
    ]
    upserts.merge_current_users(
        warehouse, make_events_df(spark, [*batch, make_event(user_id=4, ts=None)])
    )
    failing_df = make_events_df(spark, batch).withColumn(
        "level", F.raise_error("unreadable").cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        upserts.merge_current_users(warehouse, failing_df)
    assert bag(
        warehouse.read(upserts.CURRENT_USERS).select("user_id", "last_ts", "outcome")
    ) == bag(
        [
            (1, 10, "unchanged"),
            (2, 20, "updated"),
            (3, 30, "unchanged"),
            (4, None, "inserted"),
        ]
    )


def test_song_upsert_replaces_all_matching_rows_with_latest_file(spark, warehouse):
    warehouse.append(
        SONGS,
        star.songs(
            make_songs_df(
                spark, [make_song(year=1), make_song(year=2), make_song(song_id="S2")]
            )
        ),
    )
    batch_df = make_songs_df(
        spark,
        [
            make_song(title="a", year=3),
            make_song(title="b"),
            make_song(title="c", artist_id=None),
        ],
    )
    for _ in range(2):
        upserts.merge_songs(warehouse, batch_df.withColumn("file_path", F.col("title")))
        stored_df = warehouse.read(SONGS).select("song_id", "title", "year")
        assert bag(stored_df) == bag([("S1", "b", None), ("S2", "Tune", None)])


def test_export_partitions_by_month_and_overwrites_previous_export(spark, warehouse):
    staged_songs_df = make_songs_df(spark, [make_song()])
    for plays in ([make_event(ts=0)], [make_event(), make_event(ts=None)]):
        events_df = make_events_df(spark, plays)
        dimensions = (
            star.songs(staged_songs_df),
            star.build_artist_dim(staged_songs_df),
            star.build_current_users(events_df),
        )
        export.write_wide_plays(
            warehouse,
            export.build_wide_plays(
                star.facts(events_df, staged_songs_df), *dimensions
            ),
        )
    table_path = Path(warehouse.location.removeprefix("file:")) / export.WIDE_PLAYS.name
    partition_dirs = {
        "/".join(path.parts[-3:-1]) for path in table_path.rglob("*.zstd.parquet")
    }
    assert len(partition_dirs) == 2 and "year=2024/month=12" in partition_dirs
    assert bag(warehouse.read(export.WIDE_PLAYS).select("year", "title")) == bag(
        [(2024, "Tune"), (None, "Tune")]
    )


def test_append_and_backfill_read_and_write_only_affected_partitions(spark, warehouse):
    history_df = make_events_df(
        spark,
        [
            make_event(ts=MONDAY_MS + day * DAY_MS, song=f"Day {day}")
            for day in range(3)
        ],
    )
    empty_songs_df = make_songs_df(spark, [])
    warehouse.append(SONGPLAYS, star.build_songplays(history_df, empty_songs_df))
    corrupted_files = corrupt_input_files(
        warehouse.read(SONGPLAYS, ["2024-12-31", "2025-01-01"])
    )
    incremental.append_new_facts(
        warehouse,
        make_events_df(spark, [make_event(), make_event(user_id=2)]),
        empty_songs_df,
    )
    incremental.backfill_song_ids(
        warehouse,
        history_df,
        empty_songs_df,
        make_songs_df(spark, [make_song(title="Day 0")]),
    )
    monday_df = warehouse.read(SONGPLAYS, ["2024-12-30"])
    assert bag(monday_df.select("songplay_id", "user_id", "song_id")) == bag(
        [(3, 2, None), (4, 1, "S1")]
    )
    assert set(list_local_files(warehouse.read(SONGPLAYS))) - set(
        list_local_files(monday_df)
    ) == set(corrupted_files)


def test_batch_too_large_to_broadcast_is_not_reshuffled_on_write(
    spark, warehouse, no_broadcast, written
):
    songs_df = make_songs_df(spark, [make_song()])
    plays = [
        make_event(user_id=n or None, ts=n % 3 * DAY_MS or None) for n in range(60)
    ]
    for batch in (plays[:30], plays[:5] + plays[25:], plays):
        incremental.append_new_facts(warehouse, make_events_df(spark, batch), songs_df)
    assert bag(warehouse.read(SONGPLAYS).drop("songplay_id")) == bag(
        star.facts(make_events_df(spark, plays), songs_df)
    )
    assert column(warehouse.read(SONGPLAYS), "songplay_id") == list(range(60))
    assert not find_key_shuffles(df for df in written if "songplay_id" in df.columns)
