"""Check that approximate queries and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.analytics import listeners, queries, sketches
from playmart.plans.expected_sql import FACTS_WITHOUT_IDS, STAR
from tests.support import MONDAY_MS, bag, column, run_sql, to_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans")


def query_exact_result(folder, select_sql):
    return to_tuples(run_sql(folder, f"WITH {STAR} {select_sql}"))


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_listeners_per_artist(spark, folder):
    pairs = query_exact_result(folder, "SELECT DISTINCT artist_id, user_id FROM facts")
    exact_counts = Counter(pair[0] for pair in pairs if None not in pair)
    estimates = dict(queries.approx_listeners_per_artist(spark, folder).collect())
    assert estimates.keys() == exact_counts.keys()
    assert all(
        estimates[artist] >= 1 and is_close(estimates[artist], n)
        for artist, n in exact_counts.items()
    )


def test_listeners_by_period(spark, folder):
    exact_rows = query_exact_result(
        folder,
        """SELECT grain, date_trunc(grain, day)::date, count(DISTINCT day), count(DISTINCT user_id)
           FROM (SELECT user_id, epoch_ms(ts)::date AS day, unnest(['day', 'week', 'month']) AS grain FROM plays)
           WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(queries.approx_listeners_by_period(spark, folder).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert all(
        is_close(estimate[3], row[3]) for estimate, row in zip(estimates, exact_rows)
    )


def test_daily_sketches_merge_overlapping_batches_with_bounded_size(spark, warehouse):
    for start_id in (0, 200_000):
        users_df = spark.range(start_id, start_id + 300_000)
        plays_df = users_df.selectExpr(
            "id AS user_id", "'NextSong' AS page", f"{MONDAY_MS} AS ts"
        )
        sketches.merge_daily_audiences(warehouse, plays_df)
    sketches_df = warehouse.read(sketches.DAILY_AUDIENCES)
    assert len(sketches_df.first().sketch) < 20_000
    estimates = column(
        sketches.estimate_listeners_by_period(sketches_df), "approx_listeners"
    )
    assert [is_close(n, 500_000) for n in estimates] == [True] * 3


def test_session_quantiles(spark, folder):
    sessions = defaultdict(list)
    for row in query_exact_result(
        folder, "SELECT user_id, session_id, epoch(start_time) FROM facts"
    ):
        if None not in row:
            sessions[row[:2]].append(row[2])
    metrics = {
        "plays": [len(times) for times in sessions.values()],
        "seconds": [max(times) - min(times) for times in sessions.values()],
    }
    rows = queries.approx_session_quantiles(spark, folder).collect()
    n = len(sessions)
    assert len({row[:2] for row in rows}) == len(rows) == (10 if n else 0)
    for metric, percentile, session_count, value in rows:
        assert session_count == n and value in metrics[metric]
        assert (
            sum(x < value for x in metrics[metric])
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(x <= value for x in metrics[metric])
            >= (percentile / 100 - 0.001) * n - 1
        )


def assert_heavy_hitter_estimates(result_df, exact_counts):
    estimates = {row[:2]: row[2] for row in result_df.collect()}
    total = sum(exact_counts.values())
    assert {
        track for track, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    assert all(
        exact_counts[track] >= 0.001 * total >= abs(n - exact_counts[track])
        for track, n in estimates.items()
    )


def test_heavy_hitter_songs(spark, folder):
    exact_counts = Counter(
        track
        for track in query_exact_result(folder, "SELECT artist, song FROM plays")
        if None not in track
    )
    assert_heavy_hitter_estimates(
        queries.approx_heavy_songs(spark, folder), exact_counts
    )


def test_heavy_hitter_songs_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 500 = 0 THEN 'just' WHEN id % 3 = 0 THEN 'hit' ELSE string(id) END AS song"
    plays_df = spark.range(300_000, numPartitions=3).selectExpr(
        "'NextSong' AS page", "0L AS ts", "'a' AS artist", title_expr
    )
    assert_heavy_hitter_estimates(
        sketches.find_heavy_hitter_tracks(plays_df),
        Counter(to_tuples(plays_df.select("artist", "song").toArrow())),
    )


def test_sample_contains_full_history_for_ten_percent_of_users(spark, folder):
    facts = to_tuples(run_sql(folder, FACTS_WITHOUT_IDS))
    sample = queries.sample_listeners(spark, folder).collect()
    sampled_users = {row.user_id for row in sample}
    all_users = {fact[1] for fact in facts} - {None}
    assert bag(sample) == bag(
        fact for fact in facts if fact[1] in sampled_users & all_users
    )
    assert abs(len(sampled_users) - len(all_users) / 10) <= 1 + 1.2 * math.sqrt(
        len(all_users)
    )


def test_sample_is_stable_when_users_are_added(spark):
    small_df, large_df = (
        spark.range(n, numPartitions=n // 5000).select(F.col("id").alias("user_id"))
        for n in (10_000, 40_000)
    )
    sampled_users = column(listeners.sample_listeners(small_df), "user_id")
    assert sampled_users == [
        user
        for user in column(listeners.sample_listeners(large_df), "user_id")
        if user < 10_000
    ]
    assert sampled_users != column(
        listeners.sample_listeners(small_df, seed=1), "user_id"
    )
