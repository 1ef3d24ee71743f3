"""Who will stop listening, and who will start paying, within two weeks of a cutoff date.

A model learns from earlier cutoffs: how users behaved up to then, and what they did in the two
weeks after. Those weeks all end by the real cutoff, so later events reach nothing but the outcome
that is reported beside each prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import DAY_MS, start_of_day_ms, to_period_index
from playmart.operators.frames import all_not_null
from playmart.plans.star import PLAY_PAGE
from playmart.scratch import materialize

HORIZON_DAYS = 14
TRAINING_OFFSET_DAYS = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)
SIGNAL_PAGES = ("Advert", "Like", "Dislike", "Error", "Upgrade", "Downgrade")


def predict_churn(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """For each user with a play before the cutoff: the ``probability`` that they play nothing after it."""
    users = _build_user_snapshots(events, cutoff, is_play=F.col("page") == PLAY_PAGE)
    return _fit_and_predict(users, ~F.col("plays_later"), "churned")


def predict_upgrades(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """For each user whose last play before the cutoff was free: the ``probability`` of a paid one after it."""
    users = _build_user_snapshots(
        events, cutoff, is_play=(F.col("page") == PLAY_PAGE) & all_not_null("level")
    )
    return _fit_and_predict(users.filter("is_free"), F.col("pays_later"), "upgraded")


def _build_user_snapshots(
    events: DataFrame, cutoff: dt.date, is_play: Column
) -> DataFrame:
    """Each user's past and next two weeks, as seen from the cutoff and from some ``days_back`` before it."""
    day = (
        to_period_index(F.col("ts"), DAY_MS) - start_of_day_ms(cutoff) // DAY_MS
    ).alias("day")
    known = events.filter(
        all_not_null("user_id")
        & (F.col("ts") < start_of_day_ms(cutoff) + HORIZON_DAYS * DAY_MS)
    )
    level = F.col("level")
    played_at = F.when(is_play, F.col("ts"))
    counted = {
        "events": F.lit(True),
        "free_events": level == "free",
        "plays": is_play,
        "paid_plays": is_play & (level == "paid"),
        **{page: F.col("page") == page for page in SIGNAL_PAGES},
    }
    # Of plays in the same millisecond, the smallest level counts as the last.
    latest = {
        "last_play": played_at,
        "last_free": F.when(level == "free", played_at),
        "last_smaller": F.when(level < "free", played_at),
    }
    user_days = known.groupBy("user_id", day).agg(
        *[F.count_if(condition).alias(name) for name, condition in counted.items()],
        *[F.max(moment).alias(name) for name, moment in latest.items()],
    )
    viewed = user_days.withColumn(
        "days_back", F.explode(F.lit([0, *TRAINING_OFFSET_DAYS]))
    )
    viewed = viewed.withColumn("ago", -F.col("day") - F.col("days_back")).filter(
        F.col("ago") > -HORIZON_DAYS
    )

    past = {
        **{name: f"sum({name})" for name in counted},
        **{name: f"max({name})" for name in latest},
        "days_idle": "min(ago)",
        "days_known": "max(ago)",
        "active_days": "count(*)",
        "days_of_week": "count_if(ago <= 7)",
        "days_of_fortnight": "count_if(ago <= 14)",
    }
    users = viewed.groupBy("user_id", "days_back").agg(
        *[
            F.expr(f"{measure} FILTER (WHERE ago > 0) AS {name}")
            for name, measure in past.items()
        ],
        F.expr("bool_or(ago <= 0 AND plays > 0) AS plays_later"),
        F.expr("bool_or(ago <= 0 AND paid_plays > 0) AS pays_later"),
    )
    is_free = F.expr("last_free <=> last_play AND NOT last_smaller <=> last_play")
    return users.filter(F.col("plays") > 0).withColumn("is_free", is_free)


def _build_features() -> Column:
    """Recency, regularity and depth of listening, and smoothed rates of the pages that show a mood."""
    features = [
        "log1p(days_idle)",
        "log1p(days_known)",
        "log(active_days / (days_known + 7))",
        "log1p(days_of_week)",
        "log1p(days_of_fortnight)",
        "log1p(plays / active_days)",
        "free_events / events",
        *[f"sqrt(({page} + 0.5D) / (events + 50))" for page in SIGNAL_PAGES],
    ]
    return F.expr(f"array({', '.join(features)})")


def _fit_and_predict(users: DataFrame, outcome: Column, name: str) -> DataFrame:
    examples = materialize(
        users.select(
            "user_id",
            "days_back",
            outcome.alias(name),
            _build_features().alias("features"),
        )
    )
    examples = examples.withColumns(
        {"vector": array_to_vector("features"), "label": F.col(name).cast("double")}
    )
    training = examples.filter(F.col("days_back") > 0)
    current = examples.filter(F.col("days_back") == 0)
    size, positives = training.agg(F.count("*"), F.count_if(name)).first()
    if positives in (0, size):
        # With only one outcome seen there is nothing to tell apart, and everyone gets its smoothed rate.
        return current.select(
            "user_id", name, F.lit((positives + 1) / (size + 2)).alias("probability")
        )
    model = LogisticRegression(featuresCol="vector", regParam=0.01, tol=1e-4).fit(
        training
    )
    return current.select(
        "user_id", name, _predict_probability(model).alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """The model's probability for the array ``features``, from its coefficients alone.

    ``model.transform`` would send the tasks its training summary and with that the session, which
    can't be serialized once it has observed a metric, as a write to the fact table does.
    """
    terms = (
        F.col("features")[place] * weight
        for place, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
