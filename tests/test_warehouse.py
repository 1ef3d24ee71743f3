"""Tests for table lifecycle, column constraints and file layout."""

import math
import os

import pyarrow.parquet as pq
import pytest

from playmart.operators.frames import create_literal_df
from playmart.plans import star
from playmart.plans.queries import reset_warehouse
from playmart.scratch import materialize, release, short_lived, create_local_temp_dir
from playmart.warehouse import database
from playmart.warehouse.compaction import compact
from playmart.warehouse.database import Batch, Warehouse
from playmart.warehouse.manifest import Manifest
from playmart.warehouse.rules import RuleViolation
from playmart.warehouse.tables import ALL_TABLES, SONGS, SONGS_STAGE, USERS, Table
from tests.support import (
    bag,
    column,
    list_local_files,
    make_song,
    make_songs_df,
    write_folder,
    write_text,
)

NOTES = Table("notes", {"note": "string", "day": "int"}, partitioned_by=("day",))


def users(spark, *user_ids, name="Ana"):
    return create_literal_df(
        spark, [(user_id, name, "Lee", None, "free") for user_id in user_ids], USERS.ddl
    )


def test_reset_creates_seven_empty_tables_with_expected_schemas(spark, messy_folder):
    # Column specs are "name[:type]". The type defaults to string, and a leading "!" marks a required column.
    schemas = {
        "events_stage": "artist auth first_name gender item_in_session:int last_name length:double level location "
        "method page registration:double session_id:bigint song status ts:bigint user_agent user_id:bigint",
        "songs_stage": "artist_id artist_latitude:double artist_location artist_longitude:double artist_name "
        "duration:double num_songs:int song_id title year:int",
        "songplays": "songplay_id:bigint start_time:timestamp_ntz user_id:bigint level song_id artist_id "
        "session_id:bigint location user_agent",
        "users": "!user_id:bigint !first_name !last_name gender level",
        "songs": "!song_id title !artist_id year:int duration:double",
        "artists": "!artist_id !name location latitude:double longitude:double",
        "time": "!start_time:timestamp_ntz hour:int day:int week:int month:int year:int weekday:int",
    }
    expected = []
    for table, columns in schemas.items():
        for position, column_spec in enumerate(columns.split(), start=1):
            name, _, data_type = column_spec.lstrip("!").partition(":")
            expected.append(
                (
                    table,
                    name,
                    position,
                    data_type or "string",
                    column_spec.startswith("!"),
                    0,
                )
            )
    assert bag(reset_warehouse(spark, messy_folder)) == bag(expected)


def test_reset_deletes_data_but_preserves_other_tables_and_linked_files(
    spark, warehouse, tmp_path
):
    linked_path = (
        f"{write_folder(tmp_path, songs_stage=[make_song()])}/songs_stage.parquet"
    )
    warehouse.link(SONGS_STAGE, linked_path)
    warehouse.append(USERS, users(spark, 1))
    warehouse.append(NOTES, create_literal_df(spark, [("keep", 1)], NOTES.ddl))
    user_files = list_local_files(warehouse.read(USERS))
    warehouse.reset()
    assert column(warehouse.counts(), "row_count") == [0] * 7
    assert not any(map(os.path.exists, user_files))
    assert warehouse.read(NOTES).count() == 1 and os.path.exists(linked_path)


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    warehouse.append(USERS, users(spark, 1))
    with pytest.raises(Exception, match="users.user_id is required"):
        warehouse.append(USERS, users(spark, 2, 3, None, 4).repartition(4))
    assert column(warehouse.read(USERS), "user_id") == [1]


def test_append_checked_measures_max_length_in_bytes(spark, warehouse):
    warehouse.append_checked(USERS, users(spark, 1, name="é" * 128))
    with pytest.raises(RuleViolation, match="first_name max_length: 2"):
        warehouse.append_checked(USERS, users(spark, 2, 3, name="é" * 129))
    assert column(warehouse.read(USERS), "user_id") == [1]


def test_song_files_are_sorted_and_compressed_despite_title_skew(
    spark, warehouse, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    titles = [
        None,
        "～",
        "🎵",
        *["Intro"] * 300,
        *[f"T{n * 7919 % 600}" for n in range(600)],
    ]
    staged_df = make_songs_df(
        spark,
        [make_song(song_id=f"S{n}", title=title) for n, title in enumerate(titles)],
    )
    warehouse.append(SONGS, star.songs(staged_df))
    files = [pq.ParquetFile(path) for path in list_local_files(warehouse.read(SONGS))]
    assert [title for file in files for title in file.read()["title"].to_pylist()] == [
        None,
        *sorted(titles[1:]),
    ]
    assert max(file.metadata.num_rows for file in files) < 300
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.append(USERS, users(spark, 1, 2))
    warehouse.replace(USERS, warehouse.read(USERS).filter("user_id > 1"))
    assert column(warehouse.read(USERS), "user_id") == [2]
    assert [table.name for table in warehouse.tables()] == [
        "users"
    ] and not warehouse.leftovers()


def test_failed_replace_preserves_existing_data(spark, warehouse):
    warehouse.append(USERS, users(spark, 1))
    with pytest.raises(Exception, match="is required"):
        warehouse.replace(USERS, users(spark, 2, None))
    assert column(warehouse.read(USERS), "user_id") == [1]
    warehouse.replace(USERS, users(spark, 3))
    assert column(warehouse.read(USERS), "user_id") == [3]


@pytest.mark.parametrize(("published", "ids"), [(False, [1]), (True, [2])])
def test_replace_is_atomic_on_crash_before_or_after_manifest_publish(
    spark, warehouse, monkeypatch, published, ids
):
    original_publish = Manifest.publish

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise InterruptedError

    warehouse.append(USERS, users(spark, 1))
    monkeypatch.setattr(Manifest, "publish", failing_publish)
    with pytest.raises(InterruptedError):
        warehouse.replace(USERS, users(spark, 2))
    assert (
        column(Warehouse(spark, "other", warehouse.location).read(USERS), "user_id")
        == ids
    )
    assert len(warehouse.leftovers()) == 1


def test_files_from_previous_process_are_superseded_but_not_deleted(
    spark, warehouse, monkeypatch
):
    warehouse.append(USERS, users(spark, 1))
    (old_file,) = list_local_files(warehouse.read(USERS))
    monkeypatch.setattr(database, "_MADE_HERE", set())
    warehouse.reset()
    assert warehouse.read(USERS).isEmpty() and os.path.exists(old_file)
    assert warehouse.leftovers() == [f"file:{os.path.dirname(old_file)}"]


def test_append_is_idempotent_per_batch_and_rejects_linked_tables(
    spark, warehouse, empty_folder
):
    for batch_id in (0, 0, 1):
        warehouse.append(USERS, users(spark, batch_id), Batch("stream", batch_id))
    assert column(warehouse.read(USERS), "user_id") == [0, 1]
    warehouse.link(SONGS_STAGE, f"{empty_folder}/songs_stage.parquet")
    with pytest.raises(ValueError, match="can't be changed"):
        warehouse.append(SONGS_STAGE, make_songs_df(spark, []))


def test_compaction_rewrites_only_fragmented_partitions_to_target_file_size(
    spark, warehouse
):
    day_expr = "CASE WHEN id % 100 = 0 THEN 1 END AS day"
    notes = spark.range(6000, numPartitions=20).selectExpr(
        "sha(string(id)) AS note", day_expr
    )
    warehouse.exchange(NOTES, [], notes, arranged=True)
    warehouse.append(NOTES, create_literal_df(spark, [("tidy", 2)], NOTES.ddl))
    expected_rows = bag(warehouse.read(NOTES))
    unchanged_files = list_local_files(warehouse.read(NOTES, [2]))
    target_bytes = 40_000
    report = {
        row.partition: row for row in compact(warehouse, NOTES, target_bytes).collect()
    }
    files = list_local_files(warehouse.read(NOTES))
    assert {day: row.files_before for day, row in report.items()} == {
        None: 20,
        "1": 20,
        "2": 1,
    }
    assert all(
        1 <= row.files_after <= math.ceil(2 * row.bytes_after / target_bytes)
        for row in report.values()
    )
    assert (
        bag(warehouse.read(NOTES)) == expected_rows
        and set(unchanged_files) < set(files)
        and not warehouse.leftovers()
    )
    assert max(map(os.path.getsize, files)) < 2 * target_bytes
    compact(warehouse, NOTES, target_bytes)
    assert list_local_files(warehouse.read(NOTES)) == files


def test_partitions_can_be_replaced_and_dropped_individually(spark, warehouse):
    warehouse.append(
        NOTES, create_literal_df(spark, [("a", 1), ("b", 2), ("c", 3)], NOTES.ddl)
    )
    warehouse.replace_partitions(
        NOTES, create_literal_df(spark, [("new", 2)], NOTES.ddl)
    )
    warehouse.exchange(NOTES, [3, 4], create_literal_df(spark, [], NOTES.ddl))
    assert bag(warehouse.read(NOTES)) == bag([("a", 1), ("new", 2)])


def test_sql_resolves_all_tables_by_name_without_changing_current_database(
    spark, warehouse
):
    warehouse.reset()
    warehouse.append(USERS, users(spark, 1, 2))
    assert [
        warehouse.sql(f"SELECT * FROM {table.name}").columns for table in ALL_TABLES
    ] == [list(table.columns) for table in ALL_TABLES]
    assert column(
        warehouse.sql("SELECT * FROM users WHERE user_id > :low", {"low": 1}), "user_id"
    ) == [2]
    assert spark.catalog.currentDatabase() == "default"


def test_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a`b")


def test_location_must_be_absolute_and_is_sufficient_to_reopen_warehouse(
    spark, tmp_path
):
    Warehouse(spark, "first", f"{tmp_path}/o'clock mart").append(USERS, users(spark, 1))
    reopened = Warehouse(spark.newSession(), "second", f"{tmp_path}/o'clock mart/")
    assert [column(reopened.read(table), "user_id") for table in reopened.tables()] == [
        [1]
    ]
    with pytest.raises(ValueError, match="absolute"):
        Warehouse(spark, "elsewhere", "mart")


def test_reset_refuses_to_delete_unmanaged_files(spark, tmp_path):
    write_text(tmp_path / "users" / "notes.txt", "not a table")
    with pytest.raises(ValueError, match="is left alone"):
        Warehouse(spark, "occupied", str(tmp_path)).reset()
    assert (tmp_path / "users" / "notes.txt").exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = list_local_files(materialize(spark.range(3, numPartitions=1)))
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_short_lived_deletes_only_files_materialized_in_its_scope(spark):
    outer_files = list_local_files(materialize(spark.range(3)))
    with short_lived(spark):
        scoped_files = list_local_files(materialize(spark.range(3)))
    assert all(map(os.path.exists, outer_files)) and not any(
        map(os.path.exists, scoped_files)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_create_local_temp_dir_rejects_cluster_masters(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_local_temp_dir(master)


def test_release_deletes_only_materialized_files(spark, empty_folder):
    source_df = spark.read.parquet(f"{empty_folder}/songs_stage.parquet")
    materialized_df = materialize(spark.range(3))
    files = list_local_files(materialized_df)
    release(source_df, materialized_df.select("id"))
    assert all(map(os.path.exists, files + list_local_files(source_df)))
    release(materialized_df)
    assert not any(map(os.path.exists, files))
