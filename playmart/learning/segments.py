"""Listener segmentation by time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import all_not_null
from playmart.plans import star
from playmart.scratch import materialize

DAYPARTS = ("night", "morning", "afternoon", "evening")


def compute_daypart_shares(events: DataFrame) -> DataFrame:
    """Compute each user's share of plays per six-hour UTC daypart, deduplicating plays by user and second."""
    plays = (
        star.filter_plays(events)
        .filter(all_not_null("user_id", "start_time"))
        .select("user_id", "start_time")
        .distinct()
    )
    daypart_index = F.floor(F.hour("start_time") / 6)
    shares = [
        (F.count_if(daypart_index == i) / F.count("*")).alias(name)
        for i, name in enumerate(DAYPARTS)
    ]
    return plays.groupBy("user_id").agg(*shares)


def cluster_listeners(
    events: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster users by their daypart shares with k-means, returning the shares and a zero-based ``segment``."""
    user_shares = materialize(compute_daypart_shares(events))
    if user_shares.isEmpty():
        return user_shares.withColumn("segment", F.lit(0))
    features_df = user_shares.withColumn(
        "features", array_to_vector(F.array(*DAYPARTS))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=4,
        maxIter=50,
        tol=1e-3,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
