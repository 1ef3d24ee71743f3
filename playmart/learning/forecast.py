"""Hourly play forecasts based on weekly and daily seasonality."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.scratch import materialize

HALF_LIFE_DAYS = 28


def forecast_hourly_plays(
    facts: DataFrame,
    start_date: dt.date,
    horizon_days: int = 7,
    levels: Sequence[str] = ("free", "paid"),
) -> DataFrame:
    """Return ``forecast`` and ``actual`` plays for each tier and hour from ``start_date``.

    The forecast is the tier's average plays on that weekday times its share of plays in that hour,
    which is the fitted two-factor Poisson model. It uses only facts before ``start_date``, weighted by
    exponential decay. A date with no facts is treated as missing data rather than zero plays.
    """
    start_time = F.col("start_time")
    date = F.col("date")
    facts_in_range = facts.filter(
        start_time < time.start_of_day(start_date + dt.timedelta(horizon_days))
    )
    grouped = facts_in_range.groupBy(
        "level", start_time.cast("date").alias("date"), F.hour(start_time).alias("hour")
    )
    hourly_counts = materialize(grouped.count())

    weight = F.pow(0.5, F.datediff(F.lit(start_date), date) / HALF_LIFE_DAYS)
    weighted_plays = F.sum(weight * F.col("count"))
    history = hourly_counts.filter(date < start_date).withColumn(
        "weekday", time.weekday(date)
    )
    exposure = (
        history.select("weekday", date)
        .distinct()
        .groupBy("weekday")
        .agg(F.sum(weight).alias("dates"))
    )
    per_weekday = (
        history.groupBy("level", "weekday")
        .agg(weighted_plays.alias("plays"))
        .join(exposure, "weekday")
    )
    per_hour = history.groupBy("level", "hour").agg(weighted_plays.alias("share"))
    per_hour = per_hour.withColumn(
        "share", F.try_divide("share", F.sum("share").over(Window.partitionBy("level")))
    )

    hour_start = time.from_epoch_seconds(
        time.start_of_day_ms(start_date) // time.SECOND_MS
        + F.col("id") * time.HOUR_SECONDS
    )
    time_spine = facts.sparkSession.range(24 * horizon_days, numPartitions=1).select(
        F.explode(F.lit(list(levels))).alias("level"),
        hour_start.alias("hour_start"),
        hour_start.cast("date").alias("date"),
        time.weekday(hour_start).alias("weekday"),
        F.hour(hour_start).alias("hour"),
    )
    forecast = F.zeroifnull(F.try_divide("plays", "dates") * F.col("share"))
    return (
        time_spine.join(hourly_counts, ["level", "date", "hour"], "left")
        .join(per_weekday, ["level", "weekday"], "left")
        .join(per_hour, ["level", "hour"], "left")
        .select(
            "level",
            "hour_start",
            F.zeroifnull("count").alias("actual"),
            forecast.alias("forecast"),
        )
    )
