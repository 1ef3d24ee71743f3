"""Entity resolution for artists: consolidate records to one row per id and group related ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import first_per_group
from playmart.scratch import materialize
from playmart.warehouse.tables import ARTISTS


def merge_artist_records(staged_songs: DataFrame) -> DataFrame:
    """Build an artist dimension with a unique key, using the most frequent values in each artist's distinct records.

    Name, location and the coordinate pair are resolved independently; ties go to the smaller value.
    """
    song_records = staged_songs.filter(
        all_not_null("artist_id", "artist_name")
    ).distinct()

    def select_most_frequent(columns: list[str], is_valid: Column) -> DataFrame:
        grouped = song_records.groupBy(
            "artist_id",
            *[F.when(is_valid, F.col(name)).alias(name) for name in columns],
        )
        order_by = [F.isnull(columns[0]), F.desc("count"), *columns]
        return first_per_group(grouped.count(), ["artist_id"], order_by).drop("count")

    coordinates = ["artist_latitude", "artist_longitude"]
    return (
        select_most_frequent(["artist_name"], F.lit(True))
        .join(
            select_most_frequent(["artist_location"], F.col("artist_location") != ""),
            "artist_id",
        )
        .join(
            select_most_frequent(coordinates, all_not_null(*coordinates)), "artist_id"
        )
        .toDF(*ARTISTS.columns)
    )


def build_identity_groups(staged_songs: DataFrame) -> DataFrame:
    """Group artist ids into connected components, where ids that share a name are linked.

    ``group_id`` is the group's smallest id; ``group_ids`` and ``group_names`` count its ids and names.
    """
    valid_records = staged_songs.filter(
        all_not_null("artist_id") & (F.col("artist_name") != "")
    )
    id_name_pairs = valid_records.select("artist_id", "artist_name").distinct()
    # Linking each id to the smallest id with the same name gives the same components as linking all pairs.
    min_ids = valid_records.groupBy("artist_name").agg(
        F.min("artist_id").alias("anchor")
    )
    edges = materialize(
        skew_aware_join(
            id_name_pairs, min_ids, ["artist_name"], like=valid_records
        ).drop("artist_name")
    )
    components = connected_components(edges.toDF("source", "target")).toDF(
        "artist_id", "group_id"
    )

    name_counts = edges.groupBy("artist_id").agg(
        F.count_if(F.col("artist_id") == F.col("anchor")).alias("names")
    )
    members = name_counts.join(components, "artist_id", "left")
    members = materialize(
        members.withColumn("group_id", F.coalesce("group_id", "artist_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_ids"), F.sum("names").alias("group_names")
    )
    return skew_aware_join(members, group_sizes, ["group_id"]).select(
        "artist_id", "group_id", "group_ids", "group_names"
    )
