"""Tests for the star schema and the standard analytics queries, using small inputs with hand-computed results."""

import datetime as dt

import pytest

from playmart.analytics import standard
from playmart.functions.time import start_of_day_ms
from playmart.plans import star
from tests.support import (
    MONDAY_MS,
    bag,
    column,
    make_event,
    make_events_df,
    make_song,
    make_songs_df,
)


def build_test_facts(spark, events, songs=()):
    return star.facts(make_events_df(spark, events), make_songs_df(spark, songs))


@pytest.mark.parametrize(
    ("play", "songs", "ids"),
    [
        (make_event(), [make_song(), make_song(duration=1.0)], [("S1", "A1")]),
        (
            make_event(),
            [make_song(), make_song(song_id="S2")],
            [("S1", "A1"), ("S2", "A1")],
        ),
        (make_event(), [make_song(artist_id=None)], [("S1", None)]),
        (make_event(song="tune"), [make_song()], [(None, None)]),
        (make_event(song="Tune "), [make_song()], [(None, None)]),
        (make_event(artist=None), [make_song(artist_name=None)], [(None, None)]),
        (make_event(page="Home"), [make_song()], []),
    ],
)
def test_song_lookup(spark, play, songs, ids):
    assert bag(
        build_test_facts(spark, [play], songs).select("song_id", "artist_id")
    ) == bag(ids)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_facts_deduplicate_plays_within_same_second_in_any_time_zone(
    spark, settings, zone
):
    settings("spark.sql.session.timeZone", zone)
    plays = [
        make_event(ts=MONDAY_MS + 1),
        make_event(ts=MONDAY_MS + 999, song="Other"),
        make_event(ts=-999),
        make_event(ts=None),
    ]
    expected = [(dt.datetime(2024, 12, 30),), (dt.datetime(1970, 1, 1),), (None,)]
    assert bag(build_test_facts(spark, plays).select("start_time")) == bag(expected)


def test_out_of_range_timestamp_keeps_fact_with_null_start_time(spark):
    assert column(
        build_test_facts(spark, [make_event(ts=2**63 - 1)]), "start_time"
    ) == [None]


def test_time_dimension_uses_sunday_based_weekdays_and_iso_weeks(spark):
    dates = [dt.date(2018, 11, 15), dt.date(2018, 11, 18), dt.date(2024, 12, 31)]
    plays = [
        make_event(ts=start_of_day_ms(date) + 18 * 3_600_000) for date in dates
    ] + [make_event(ts=None)]
    expected = [
        (18, 15, 46, 11, 2018, 4),
        (18, 18, 46, 11, 2018, 0),
        (18, 31, 1, 12, 2024, 2),
    ]
    assert bag(
        star.build_time_dim(build_test_facts(spark, plays)).drop("start_time")
    ) == bag(expected)


def test_user_has_one_row_per_tier_and_one_current_row(spark):
    plays = [
        make_event(level="paid", ts=2),
        make_event(ts=1),
        make_event(ts=None),
        make_event(first_name=None, ts=3),
    ]
    events = make_events_df(spark, [*plays, make_event(user_id=2, page="Home")])
    assert column(star.users(events), "level") == ["free", "paid"]
    assert bag(star.build_current_users(events)) == bag(
        [(1, "Ana", "Lee", "F", "paid", 2)]
    )


def test_top_users_are_sorted_by_plays_with_ties_broken_by_user_id(spark):
    plays = [make_event(user_id=user_id) for user_id in (None, *range(1, 13))] + [
        make_event(user_id=12, ts=0)
    ]
    assert [
        row.user_id
        for row in standard.top_users(build_test_facts(spark, plays)).collect()
    ] == [12, *range(1, 10)]


def test_average_plays_per_session_treats_null_session_ids_as_one_session(spark):
    facts = build_test_facts(
        spark,
        [
            make_event(),
            make_event(session_id=None),
            make_event(session_id=None, user_id=2),
        ],
    )
    assert standard.average_plays_per_session(facts).first()[0] == 1.5
    assert standard.average_plays_per_session(facts, truncate=True).first()[0] == 1
    assert (
        standard.average_plays_per_session(
            build_test_facts(spark, []), truncate=True
        ).first()[0]
        is None
    )
