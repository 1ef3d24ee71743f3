"""Attribute each upgrade to the adverts that the user received in the preceding hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import time
from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join, find_new_rows
from playmart.scratch import materialize
from playmart.streaming.batches import daily_table, shift_day_partitions, start
from playmart.warehouse.database import Batch, Warehouse, get_partition_values

INPUT_COLUMNS = ("page", "ts", "user_id")
LOOKBACK_MS = time.HOUR_MS
ADVERT_PAGE = "Advert"
UPGRADE_PAGE = "ConfirmUpgrade"

MARKETING_EVENTS = daily_table(
    "marketing_events",
    {"user_id": "bigint", "ts": "bigint", "page": "string"},
    f"ts div {time.DAY_MS}",
)
UPGRADE_ADVERTS = daily_table(
    "upgrade_adverts",
    {"user_id": "bigint", "upgrade_ts": "bigint", "advert_ts": "bigint"},
    f"upgrade_ts div {time.DAY_MS}",
)


def follow_upgrade_adverts(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``upgrade_adverts``. ``advert_ts`` is null until a matching advert arrives."""
    process_batch = partial(link_adverts, warehouse)
    return start(
        warehouse,
        events.select(*INPUT_COLUMNS),
        UPGRADE_ADVERTS,
        process_batch,
        interval,
        [MARKETING_EVENTS],
    )


def link_adverts(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    """Store the batch's new adverts and upgrades, then recompute attribution for the affected users and days."""
    warehouse.create(MARKETING_EVENTS, UPGRADE_ADVERTS)
    page = F.col("page")
    marketing_events = events.filter(
        page.isin(ADVERT_PAGE, UPGRADE_PAGE) & all_not_null("user_id", "ts")
    )
    incoming = materialize(
        marketing_events.select(*MARKETING_EVENTS.columns).distinct()
    )
    days = get_partition_values(MARKETING_EVENTS, incoming)
    warehouse.append(
        MARKETING_EVENTS,
        find_new_rows(incoming, warehouse.read(MARKETING_EVENTS, days)),
        batch,
    )

    def read_user_events(page_name: str, day_offsets: tuple[int, ...]) -> DataFrame:
        stored = warehouse.read(
            MARKETING_EVENTS, shift_day_partitions(days, day_offsets)
        ).filter(page == page_name)
        return skew_aware_join(stored, batch_users, ["user_id"], "semi")

    batch_users = incoming.select("user_id").distinct()
    attributions = join_preceding_adverts(
        read_user_events(UPGRADE_PAGE, (0, 1)),
        read_user_events(ADVERT_PAGE, (-1, 0, 1)),
    )
    unchanged = skew_aware_join(
        warehouse.read(UPGRADE_ADVERTS, shift_day_partitions(days, (0, 1))),
        batch_users,
        ["user_id"],
        "anti",
    )
    warehouse.replace_partitions(
        UPGRADE_ADVERTS, unchanged.unionByName(attributions), batch
    )


def join_preceding_adverts(upgrades: DataFrame, adverts: DataFrame) -> DataFrame:
    """Left join upgrades to the user's adverts in the preceding hour. Inputs must be unique on ``user_id`` and ``ts``.

    The range join is binned by hour: each upgrade probes its own clock hour and the previous one, which
    avoids a per-user Cartesian product for very active users.
    """
    hour = time.to_period_index(F.col("ts"), LOOKBACK_MS)
    upgrade_ts = F.col("ts").alias("upgrade_ts")
    advert_ts = F.col("ts").alias("advert_ts")
    probes = upgrades.select(
        "user_id", upgrade_ts, F.explode(F.array(hour - 1, hour)).alias("hour")
    )
    candidates = skew_aware_join(
        adverts.select("user_id", advert_ts, hour.alias("hour")),
        probes,
        ["user_id", "hour"],
        "inner",
    )
    attributed = candidates.filter(
        (F.col("upgrade_ts") - F.col("advert_ts")).between(1, LOOKBACK_MS)
    ).drop("hour")
    unattributed = upgrades.select("user_id", upgrade_ts).subtract(
        attributed.drop("advert_ts").distinct()
    )
    return attributed.unionByName(unattributed, allowMissingColumns=True)
