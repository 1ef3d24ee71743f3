"""Subscription analytics: pricing tier history and conversion funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import HOUR_MS, SECOND_MS, to_period_index
from playmart.operators.frames import all_not_null, union_all
from playmart.operators.joins import skew_aware_join
from playmart.operators.sequences import with_lead, with_row_number, with_lag
from playmart.plans import star
from playmart.scratch import materialize


def build_user_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's tier, with contiguous ``valid_from`` to ``valid_to`` ranges.

    If plays in the same millisecond have different levels, the minimum level is used.
    """
    valid_plays = star.filter_plays(events).filter(
        all_not_null("user_id", "ts", "level")
    )
    user_levels = valid_plays.groupBy("user_id", "ts").agg(
        F.min("level").alias("level")
    )
    window_args = ["user_id"], ["ts"], to_period_index(F.col("ts"), 6 * HOUR_MS)
    lagged_levels = with_lag(user_levels, *window_args, "level")
    level_changes = materialize(
        lagged_levels.filter(~F.col("level").eqNullSafe(F.col("previous_level")))
    )
    return with_lead(
        with_row_number(level_changes, *window_args, "version"), *window_args, "ts"
    ).select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
    )


def compute_funnel(events: DataFrame, steps: Sequence[Column]) -> DataFrame:
    """Compute the user count, conversion rate and mean time to convert for each of the ordered ``steps``.

    A user reaches a step at their first matching event strictly after reaching the previous step. Each
    step is one filtered scan, joined to the shrinking set of users still in the funnel.
    """
    valid_events = events.filter(all_not_null("user_id", "ts"))
    step_dfs: list[DataFrame] = []
    for condition in steps:
        candidates = valid_events.filter(condition).select("user_id", "ts")
        if step_dfs:
            prev_step = step_dfs[-1].select("user_id", F.col("ts").alias("since"))
            candidates = skew_aware_join(
                candidates, prev_step, ["user_id"], "inner"
            ).filter(F.col("ts") > F.col("since"))
        else:
            candidates = candidates.withColumn("since", F.lit(None).cast("bigint"))
        step_dfs.append(
            materialize(
                candidates.groupBy("user_id", "since").agg(F.min("ts").alias("ts"))
            )
        )

    step = F.col("step")
    elapsed_ms = F.col("ts").cast("double") - F.col("since")
    user_steps = union_all(
        df.withColumn("step", F.lit(step_num))
        for step_num, df in enumerate(step_dfs, start=1)
    )
    step_metrics = [
        F.struct(
            F.lit(step_num).alias("step"),
            F.count_if(step == step_num).alias("users"),
            F.try_divide(
                F.count_if(step == step_num), F.count_if(step == step_num - 1)
            ).alias("conversion"),
            (F.avg(F.when(step == step_num, elapsed_ms)) / SECOND_MS).alias(
                "mean_seconds"
            ),
        )
        for step_num in range(1, len(steps) + 1)
    ]
    return user_steps.agg(F.array(*step_metrics).alias("steps")).select(
        F.inline("steps")
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel from a free play, through the Upgrade and ConfirmUpgrade pages, to a paid play."""
    page, level = F.col("page"), F.col("level")
    free_play, paid_play = (
        (page == star.PLAY_PAGE) & (level == tier) for tier in ("free", "paid")
    )
    return compute_funnel(
        events, [free_play, page == "Upgrade", page == "ConfirmUpgrade", paid_play]
    )
