"""Account sharing detection, based on concurrent plays from multiple locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.functions.time import HOUR_SECONDS
from playmart.operators.frames import all_not_null
from playmart.plans import star

MAX_TRACK_SECONDS = 86_400


def detect_account_sharing(events: DataFrame) -> DataFrame:
    """Return each user's location count, listening seconds, multi-location seconds and peak concurrent locations.

    A play is assumed to last the full track length, rounded up to whole seconds. Plays without a user,
    timestamp, location or valid length are excluded. The sweep-line pass is partitioned by clock hour, so
    window partition size is bounded by the seconds in an hour regardless of how active an account is.
    """
    length, start, end, hour = (
        F.col(name) for name in ("length", "start", "end", "hour")
    )
    is_valid = (
        all_not_null("user_id", "ts")
        & (F.col("location") != "")
        & (length > 0)
        & (length <= MAX_TRACK_SECONDS)
    )
    plays = (
        star.filter_plays(events)
        .filter(is_valid)
        .withColumn("start", time.to_epoch_seconds(F.col("ts")))
    )
    hours = F.sequence(
        time.to_period_index(start, HOUR_SECONDS),
        time.to_period_index(end - 1, HOUR_SECONDS),
    )
    intervals = plays.withColumn("end", start + F.ceil(length)).withColumn(
        "hour", F.explode(hours)
    )
    intervals = intervals.groupBy(
        "user_id",
        "hour",
        "location",
        F.greatest(start, hour * HOUR_SECONDS).alias("start"),
    ).agg(F.max(F.least(end, (hour + 1) * HOUR_SECONDS)).alias("end"))

    location_window = Window.partitionBy("user_id", "hour", "location").orderBy("start")
    max_previous_end = F.max("end").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = intervals.withColumn(
        "start", F.greatest(start, max_previous_end)
    ).filter(start < end)
    deltas = disjoint_intervals.selectExpr(
        "user_id", "hour", "stack(2, start, 1, end, -1) AS (second, step)"
    )
    deltas = deltas.groupBy("user_id", "hour", "second").agg(
        F.sum("step").alias("step")
    )
    hour_window = Window.partitionBy("user_id", "hour").orderBy("second")
    duration = F.lead("second").over(hour_window) - F.col("second")
    segments = deltas.select(
        "user_id",
        F.sum("step").over(hour_window).alias("places"),
        duration.alias("seconds"),
    )
    totals = segments.groupBy("user_id").agg(
        F.expr("sum(if(places >= 1, seconds, 0)) AS listening_seconds"),
        F.expr("sum(if(places >= 2, seconds, 0)) AS shared_seconds"),
        F.max("places").alias("peak_locations"),
    )
    return (
        plays.groupBy("user_id")
        .agg(F.count_distinct("location").alias("locations"))
        .join(totals, "user_id")
    )
