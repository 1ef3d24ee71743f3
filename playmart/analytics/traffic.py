"""Traffic analytics: calendar breakdowns and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time
from playmart.functions.time import HOUR_SECONDS
from playmart.operators.frames import all_not_null
from playmart.plans import star

MAX_TRACK_SECONDS = 86_400


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour and tier, with their ``share`` of the tier's timestamped plays."""
    start_time = F.col("start_time")
    grouped = facts.filter(start_time.isNotNull()).groupBy(
        time.weekday(start_time).alias("weekday"),
        F.hour(start_time).alias("hour"),
        "level",
    )
    counts = grouped.agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    return counts.withColumn(
        "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    )


def plays_calendar_rollup(facts: DataFrame) -> DataFrame:
    """Roll up plays and exact distinct listeners by day, month, year and overall, per tier and across tiers.

    Facts are pre-aggregated to one row per day, tier and user, so only those rows are expanded into
    the eight grouping sets.
    """
    start_time = F.col("start_time")
    date_parts = {
        "year": F.year(start_time),
        "month": F.month(start_time),
        "day": F.dayofmonth(start_time),
    }
    dated_facts = facts.filter(start_time.isNotNull()).withColumns(date_parts)
    daily_user_plays = dated_facts.groupBy(*date_parts, "level", "user_id").count()

    periods = [["year", "month", "day"], ["year", "month"], ["year"], []]
    grouping_sets = [period + tier for period in periods for tier in (["level"], [])]
    grain = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .otherwise("all")
    )
    totals = daily_user_plays.groupingSets(grouping_sets, *date_parts, "level").agg(
        grain.alias("grain"),
        (F.grouping("level") == 1).alias("all_levels"),
        F.sum("count").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    return totals.select(
        "grain", *date_parts, "all_levels", "level", "plays", "listeners"
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each clock hour's peak concurrent plays, the first second at that peak, and total seconds played.

    Uses a sweep line: plays are split at hour boundaries, and each interval emits +1 at its start and
    -1 at its end. Each hour is then an independent running sum over at most 3,601 rows.
    """
    valid_plays = star.filter_plays(events).filter(
        all_not_null("start_time")
        & (F.col("length") > 0)
        & (F.col("length") <= MAX_TRACK_SECONDS)
    )
    start, hour = F.col("start"), F.col("hour")
    plays = valid_plays.select(
        "user_id",
        "session_id",
        time.to_epoch_seconds(F.col("ts")).alias("start"),
        "length",
    )
    end = start + F.ceil("length")
    hour_starts = F.sequence(
        start - F.pmod(start, F.lit(HOUR_SECONDS)), end - 1, F.lit(HOUR_SECONDS)
    )
    endpoints = F.array(
        F.struct(
            F.greatest(start - hour, F.lit(0)).alias("second"), F.lit(1).alias("change")
        ),
        F.struct(
            F.least(end - hour, F.lit(HOUR_SECONDS)).alias("second"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = (
        plays.distinct()
        .withColumn("hour", F.explode(hour_starts))
        .select("hour", F.inline(endpoints))
    )
    net_deltas = deltas.groupBy("hour", "second").agg(F.sum("change").alias("change"))

    concurrent_plays = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    )
    peaks = (
        net_deltas.withColumn("running", concurrent_plays)
        .groupBy("hour")
        .agg(
            F.max("running").alias("peak_plays"),
            F.min_by("second", F.struct(-F.col("running"), "second")).alias(
                "peak_second"
            ),
            F.sum(-F.col("change") * F.col("second")).alias("play_seconds"),
        )
    )
    return peaks.select(
        time.from_epoch_seconds(hour).alias("hour_start"),
        "peak_plays",
        time.from_epoch_seconds(hour + F.col("peak_second")).alias("peak_time"),
        "play_seconds",
    )
