"""Tests for the physical plans of the main queries: scans, pushdown and join strategies."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.analytics import queries as analytics
from playmart.analytics import sessions
from playmart.plans import queries as plans
from playmart.scratch import materialize
from playmart.sources.feeds import parse
from playmart.sources.folder import DataFolder
from tests.support import get_sample_folder


def get_final_plan(query, spark, scale="sf0.001"):
    result = query(spark, get_sample_folder(scale))
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_event_scans(plan):
    return re.findall(r"FileScan .*events_stage\.parquet.*", plan)


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "10000")
    settings("spark.sql.debug.maxToStringFields", "1000")


def test_facts_scan_pushes_down_page_filter_and_prunes_columns(spark):
    (scan,) = find_event_scans(get_final_plan(analytics.top_songs, spark))
    assert "EqualTo(page,NextSong)" in scan
    assert scan.split("ReadSchema: ")[1].count(":") == 9


def test_songs_are_broadcast_only_below_threshold(spark, settings):
    assert re.search(
        r"BroadcastHashJoin \[artist#\d+, song#\d+\]",
        get_final_plan(analytics.plays_by_level, spark),
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert re.search(
        r"SortMergeJoin \[artist#\d+, song#\d+, _slice",
        get_final_plan(analytics.plays_by_level, spark),
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.listeners_per_user_agent,
        analytics.listener_profiles,
        analytics.session_summaries,
        analytics.page_transitions,
        analytics.song_skip_rates,
        analytics.next_song_transitions,
    ],
)
def test_query_branches_share_one_event_scan(spark, monkeypatch, query):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(get_final_plan(lambda *_: df, spark))
        return materialize(df)

    monkeypatch.setattr(sessions, "materialize", materialize_spy)
    assert (
        len(
            find_event_scans(
                "".join([get_final_plan(query, spark), *materialized_plans])
            )
        )
        == 1
    )


def test_title_range_filter_is_pushed_down(spark):
    assert "GreaterThanOrEqual(title,M), LessThan(title,P)" in get_final_plan(
        plans.songs_sorted_title_lookup, spark
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    def read_paid_plays(session, folder):
        data = DataFolder(session, folder)
        return parse(data.log_records(), data.event_feed()).filter(
            "is_good AND page = 'NextSong' AND level = 'paid'"
        )

    assert get_final_plan(read_paid_plays, spark).count("from_json") == 1


def test_scalable_plans_fixture_rejects_cross_joins_and_unpartitioned_windows(
    spark, scalable_plans
):
    df = spark.range(9)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.row_number().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            unscalable_df.collect()


@pytest.mark.parametrize(
    ("query", "columns"),
    [(analytics.approx_listeners_per_artist, 4), (analytics.top_songs, 9)],
)
def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    spark, no_broadcast, query, columns
):
    plan = get_final_plan(query, spark, "sf0.01")
    (scan,) = find_event_scans(plan)
    assert (
        "_slice" in plan and "IsNotNull(artist)" in scan and "IsNotNull(song)" in scan
    )
    assert scan.split("ReadSchema: ")[1].count(":") == columns
