"""Tests for the ML models: output invariants on any dataset, and accuracy on a holdout period."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from playmart.analytics.sessions import count_song_transitions
from playmart.functions.time import DAY_MS, start_of_day, start_of_day_ms
from playmart.learning import embeddings, forecast, propensity, queries, tastes
from playmart.learning.queries import CUTOFF, FORECAST_START
from playmart.learning.segments import DAYPARTS
from playmart.operators.frames import create_literal_df
from playmart.plans import star
from playmart.plans.expected_sql import STAR
from playmart.sources.folder import DataFolder
from tests.support import (
    assert_matches_sql,
    bag,
    column,
    make_event,
    make_events_df,
    run_sql,
    get_sample_folder,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

BEFORE_CUTOFF = f"ts < {start_of_day_ms(CUTOFF)}"
IN_HOLDOUT_WINDOW = (
    f"NOT {BEFORE_CUTOFF} AND ts < {start_of_day_ms(CUTOFF + dt.timedelta(14))}"
)


def roc_auc(predictions, label_col):
    pdf = predictions.toPandas()
    positives = pdf[label_col].sum()
    negatives = (~pdf[label_col]).sum()
    rank_sum = pdf.probability.rank()[pdf[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def songs_by_user(folder, time_filter):
    pairs = to_tuples(
        run_sql(
            folder,
            f"WITH {STAR} SELECT DISTINCT user_id, song_id FROM facts WHERE {time_filter}",
        )
    )
    played = defaultdict(set)
    for user, song in (pair for pair in pairs if None not in pair):
        played[user].add(song)
    return played


def test_churn_scores_all_users_with_plays_before_cutoff(spark, folder):
    predictions = queries.predict_listener_churn(spark, folder)
    assert all(
        0 <= probability <= 1 for probability in column(predictions, "probability")
    )
    expected = f"""WITH {STAR} SELECT user_id, NOT bool_or({IN_HOLDOUT_WINDOW}) AS churned FROM plays
                   WHERE user_id IS NOT NULL GROUP BY user_id HAVING bool_or({BEFORE_CUTOFF})"""
    assert_matches_sql(predictions.drop("probability"), folder, expected)


def test_upgrade_model_scores_all_free_tier_users_at_cutoff(spark, folder):
    predictions = queries.predict_upgrades(spark, folder)
    assert all(
        0 <= probability <= 1 for probability in column(predictions, "probability")
    )
    expected = f"""WITH {STAR} SELECT user_id, bool_or({IN_HOLDOUT_WINDOW} AND level = 'paid') AS upgraded FROM plays
                   WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY user_id
                   HAVING first(level ORDER BY ts DESC, level) FILTER ({BEFORE_CUTOFF}) = 'free'"""
    assert_matches_sql(predictions.drop("probability"), folder, expected)


@pytest.mark.parametrize(
    ("predict", "outcome", "least"),
    [
        (propensity.predict_churn, "churned", 0.72),
        (propensity.predict_upgrades, "upgraded", 0.68),
    ],
)
def test_propensity_models_meet_min_auc_without_data_leakage(
    spark, predict, outcome, least
):
    events = DataFolder(spark, get_sample_folder("sf0.1")).events()
    with_holdout = predict(events, CUTOFF)
    without_holdout = predict(events.where(BEFORE_CUTOFF), CUTOFF)
    assert roc_auc(with_holdout, outcome) >= least
    assert dict(with_holdout.drop(outcome).collect()) == pytest.approx(
        dict(without_holdout.drop(outcome).collect())
    )


def predict_cohort_probabilities(spark, predict):
    """Return the predicted probability by user ID for two synthetic cohorts.

    Users with even IDs play once. Users with odd IDs play weekly and are on the paid tier from week three.
    """
    spark.range(1).observe(Observation(), F.count("*")).collect()
    user_weeks = [
        (user, week) for user in range(24) for week in range(8 if user % 2 else 1)
    ]
    start_ms = start_of_day_ms(CUTOFF) - 40 * DAY_MS
    plays = [
        make_event(
            user_id=user,
            ts=start_ms + (user // 4 + week) * 7 * DAY_MS,
            level="paid" if week > 1 else "free",
        )
        for user, week in user_weeks
    ]
    return dict(
        predict(make_events_df(spark, plays), CUTOFF)
        .select("user_id", "probability")
        .collect()
    )


def test_predict_churn_works_after_spark_session_uses_observation(spark):
    probabilities = predict_cohort_probabilities(spark, propensity.predict_churn)
    assert (
        len(probabilities) == 24 and 0 < probabilities[1] < 0.5 < probabilities[0] < 1
    )


def test_predict_upgrades_works_after_spark_session_uses_observation(spark):
    probabilities = predict_cohort_probabilities(spark, propensity.predict_upgrades)
    assert (
        probabilities.keys() == {*range(0, 24, 2), 17, 19, 21, 23}
        and 0 < probabilities[0] < 0.5 < probabilities[17] < 1
    )


def test_recommendations_are_unplayed_songs_ranked_by_score(spark, folder):
    played = songs_by_user(folder, f"start_time < '{CUTOFF}'")
    catalog = set().union(*played.values())
    recs_by_user = defaultdict(list)
    for row in sorted(queries.recommend_songs(spark, folder).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= played.keys()
    for user, songs in played.items():
        expected_count = min(10, len(catalog - songs))
        scores = [row.score for row in recs_by_user[user]]
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({row.song_id for row in recs_by_user[user]} & (catalog - songs))
            == expected_count
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline(spark):
    folder = get_sample_folder("sf0.01")
    played, holdout = (
        songs_by_user(folder, f"start_time {op} '{CUTOFF}'") for op in ("<", ">=")
    )
    listener_counts = Counter(song for songs in played.values() for song in songs)
    popular = sorted(listener_counts, key=lambda song: (-listener_counts[song], song))
    baseline_hits = sum(
        bool(holdout[user] & {*[s for s in popular if s not in played[user]][:10]})
        for user in played
    )
    recommended = queries.recommend_songs(spark, folder).collect()
    hits = {row.user_id for row in recommended if row.song_id in holdout[row.user_id]}
    assert len(hits) > 1.3 * baseline_hits


def test_detects_planted_communities(spark):
    rng = random.Random(3)
    plays = [
        (user, f"{user % 5}-{rng.randrange(30)}")
        for user in range(300)
        for _ in range(12)
    ]
    noise = [(user, f"{rng.randrange(5)}-{rng.randrange(30)}") for user in range(300)]
    edge_cases = [(999, "alone"), (None, "0-1"), (1, None)]
    communities = tastes.detect_artist_communities(
        create_literal_df(
            spark, plays + noise + edge_cases, "user_id bigint, artist_id string"
        )
    )
    actual = {
        (row.artist_id.split("-")[0], row.scene_id, row.scene_artists)
        for row in communities.collect()
    }
    assert sorted((label, size) for label, _, size in actual) == [
        *[(str(n), 30) for n in range(5)],
        ("alone", 1),
    ]


def test_detects_many_communities_and_separates_small_from_adjacent_large_one(spark):
    rng = random.Random(4)
    plays = [
        (user, f"{user % 100}-{n}")
        for user in range(3000)
        for n in rng.sample(range(20), 8)
    ]
    plays += [
        (user, f"big-{n}")
        for user in range(3000, 4000)
        for n in rng.sample(range(100), 30)
    ]
    plays += [(user, f"niche-{n}") for user in range(4000, 4050) for n in range(20)]
    plays += [
        (user, f"big-{n}")
        for user in range(4000, 4050)
        for n in rng.sample(range(100), 3)
    ]
    communities = tastes.detect_artist_communities(
        create_literal_df(spark, plays, "user_id bigint, artist_id string")
    ).collect()
    actual = {
        (row.artist_id.split("-")[0], row.scene_id, row.scene_artists)
        for row in communities
    }
    expected = [*[(str(n), 20) for n in range(100)], ("big", 100), ("niche", 20)]
    assert sorted((label, size) for label, _, size in actual) == sorted(expected)
    assert (
        sum(round(row.listeners * (1 - row.loyalty)) for row in communities) == 50 * 3
    )


def test_every_played_artist_has_one_community(spark, folder):
    expected = f"""WITH {STAR} SELECT artist_id, count(DISTINCT user_id) AS listeners FROM facts
                   WHERE artist_id IS NOT NULL AND user_id IS NOT NULL GROUP BY artist_id"""
    communities = queries.artist_communities(spark, folder).where(
        "scene_id IS NOT NULL AND loyalty BETWEEN 0 AND 1"
    )
    assert_matches_sql(communities.select("artist_id", "listeners"), folder, expected)


def test_segment_daypart_shares_match_sql(spark, folder):
    share_exprs = ", ".join(
        f"avg((hour(start_time) // 6 = {n})::int) AS {name}"
        for n, name in enumerate(DAYPARTS)
    )
    expected = f"""WITH {STAR} SELECT user_id, {share_exprs} FROM (SELECT DISTINCT user_id, start_time FROM plays)
                   WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY user_id"""
    segments = queries.listener_segments(spark, folder)
    assert_matches_sql(
        segments.where("segment BETWEEN 0 AND 3").drop("segment"), folder, expected
    )


def test_segments_explain_at_least_half_of_variance(spark):
    users = queries.listener_segments(spark, get_sample_folder("sf0.01")).toPandas()
    points = users[list(DAYPARTS)].values
    centroids = users.groupby("segment")[list(DAYPARTS)].mean().values
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 4
        and (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    )
    assert ((points - centroids[users.segment]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_forecast_includes_every_hour_with_actual_play_counts(spark, folder):
    result = queries.forecast_hourly_plays(spark, folder)
    expected = f"""WITH {STAR}, slots AS (
                       SELECT unnest(['free', 'paid']) AS level,
                              TIMESTAMP '{FORECAST_START}' + to_hours(range) AS hour_start
                       FROM range(168))
                   SELECT *, (SELECT count(*) FROM facts WHERE level = slots.level
                              AND date_trunc('hour', start_time) = hour_start) AS actual FROM slots"""
    assert all(0 <= value < math.inf for value in column(result, "forecast"))
    assert_matches_sql(result.drop("forecast"), folder, expected)


def test_forecast_beats_mean_baseline_without_data_leakage(spark):
    facts = star.build_facts_from_folder(spark, get_sample_folder("sf0.1"))
    train_df = facts.where(F.col("start_time") < start_of_day(FORECAST_START))
    with_holdout, without_holdout = (
        forecast.forecast_hourly_plays(df, FORECAST_START) for df in (facts, train_df)
    )
    assert bag(with_holdout.drop("actual")) == bag(without_holdout.drop("actual"))

    holdout = with_holdout.toPandas()
    history = train_df.select("level", "start_time").toPandas()
    history_hours = (
        pd.Timestamp(FORECAST_START) - history.start_time.min().floor("h")
    ) / pd.Timedelta(hours=1)
    baseline = holdout.level.map(history.level.value_counts() / history_hours)
    assert ((holdout.forecast - holdout.actual) ** 2).sum() <= 0.8 * (
        (baseline - holdout.actual) ** 2
    ).sum()


def test_every_song_has_one_unit_norm_embedding(spark, folder):
    transitions = count_song_transitions(
        star.build_facts_from_folder(spark, folder)
    ).collect()
    rows = queries.song_embeddings(spark, folder).collect()
    all_songs_sql = f"WITH {STAR} SELECT song_id FROM songs UNION SELECT song_id FROM facts WHERE song_id IS NOT NULL"
    assert bag(row[:1] for row in rows) == bag(
        to_tuples(run_sql(folder, all_songs_sql))
    )
    assert {row.song_id for row in rows if row.learned_from == "plays"} == {
        song for transition in transitions for song in transition[:2]
    }
    assert [np.linalg.norm(row.vector) for row in rows] == pytest.approx(
        [1] * len(rows), abs=1e-5
    )


def test_embeddings_rank_holdout_next_songs_above_negative_samples(spark):
    folder = get_sample_folder("sf0.01")
    facts = star.build_facts_from_folder(spark, folder)
    songs = star.songs(DataFolder(spark, folder).songs())
    is_train = F.col("start_time") < start_of_day(CUTOFF)
    embeddings_df = embeddings.train_song_embeddings(facts.where(is_train), songs)
    vectors = {row.song_id: np.array(row.vector) for row in embeddings_df.collect()}
    holdout_pairs = sorted(
        row[:2]
        for row in count_song_transitions(facts.where(~is_train)).collect()
        if set(row[:2]) <= vectors.keys()
    )
    negatives = random.Random(0).sample(
        [next_song for _, next_song in holdout_pairs], len(holdout_pairs)
    )
    margins = [
        vectors[song] @ (vectors[next_song] - vectors[negative])
        for (song, next_song), negative in zip(holdout_pairs, negatives)
    ]
    assert np.mean(np.sign(margins) + 1) / 2 > 0.65

    song = holdout_pairs[0][0]
    nearest = sorted(
        vectors.keys() - {song},
        key=lambda other: (-round(vectors[song] @ vectors[other], 6), other),
    )
    assert [
        row.song_id
        for row in embeddings.find_nearest_songs(embeddings_df, song, 3).collect()
    ] == nearest[:3]


def test_song_pair_ratings_use_unordered_pairs_of_numeric_ids(spark, written):
    plays = [
        (1, 1, dt.datetime(2024, 12, 1, hour), song_id, "A1")
        for hour, song_id in enumerate("abca")
    ]
    schema = "user_id bigint, session_id bigint, start_time timestamp_ntz, song_id string, artist_id string"
    facts = create_literal_df(spark, plays, schema)
    assert column(
        embeddings.train_song_embeddings(facts, facts).where("learned_from = 'plays'"),
        "song_id",
    ) == list("abc")
    (ratings_df,) = [df for df in written if "rating" in df.columns]
    assert ratings_df.dtypes == [
        ("low", "bigint"),
        ("high", "bigint"),
        ("rating", "float"),
    ]


def test_community_detection_iterations_write_no_string_columns(spark, written):
    plays = [(user, f"{user % 2}-{n}") for user in range(6) for n in range(3)]
    communities = tastes.detect_artist_communities(
        create_literal_df(spark, plays, "user_id bigint, artist_id string")
    )
    assert dict(communities.select("artist_id", "scene_id").collect()) == {
        artist_id: f"{artist_id[0]}-0" for _, artist_id in plays
    }
    iteration_schemas = [dict(df.dtypes) for df in written if "community" in df.columns]
    assert iteration_schemas and not any(
        "string" in schema.values() for schema in iteration_schemas
    )
