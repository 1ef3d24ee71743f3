"""Entry points that run each model on a data directory.

Predictive models train only on data before a cutoff date, so the following weeks serve as a holdout
set for evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import start_of_day
from playmart.learning import embeddings, forecast, propensity, segments, tastes
from playmart.plans import star
from playmart.plans.star import build_facts_from_folder
from playmart.sources.folder import DataFolder

CUTOFF = dt.date(2024, 12, 23)
FORECAST_START = dt.date(2024, 12, 30)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists with many shared listeners, as a proxy for genres."""
    return tastes.detect_artist_communities(build_facts_from_folder(spark, data_dir))


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Recommend ten songs per listener that they had not played before the cutoff."""
    return tastes.recommend_songs(
        build_facts_from_folder(spark, data_dir).filter(
            F.col("start_time") < start_of_day(cutoff)
        )
    )


def predict_listener_churn(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict each listener's probability of having no plays in the two weeks from the cutoff."""
    return propensity.predict_churn(DataFolder(spark, data_dir).events(), cutoff)


def predict_upgrades(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict each free listener's probability of a paid play in the two weeks from the cutoff."""
    return propensity.predict_upgrades(DataFolder(spark, data_dir).events(), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.cluster_listeners(DataFolder(spark, data_dir).events())


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start_date: dt.date = FORECAST_START
) -> DataFrame:
    """Forecast one week of hourly plays per tier from the preceding weeks."""
    return forecast.forecast_hourly_plays(
        build_facts_from_folder(spark, data_dir), start_date
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each song from the play sequences within sessions."""
    return embeddings.train_song_embeddings(
        build_facts_from_folder(spark, data_dir),
        star.songs(DataFolder(spark, data_dir).songs()),
    )
