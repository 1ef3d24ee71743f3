"""Community detection on listening history: artist communities and community-based song recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.coclustering import cocluster
from playmart.operators.frames import all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import with_row_number
from playmart.scratch import materialize

PRIOR_LISTENERS = 10
POSITIONS_PER_PAGE = 1024
SCORE_BUCKETS_PER_HALVING = 4


def _build_user_item_edges(facts: DataFrame, item_column: str) -> DataFrame:
    """Return the distinct edges from each user (``member``) to each ``item`` they played."""
    pairs = (
        facts.filter(all_not_null("user_id", item_column))
        .select("user_id", item_column)
        .distinct()
    )
    return materialize(pairs.toDF("member", "item"))


def detect_artist_communities(facts: DataFrame) -> DataFrame:
    """Assign each played artist to a scene: a community of artists sharing more listeners than expected by chance.

    ``scene_id`` is the id of the scene's artist with the most listeners. ``loyalty`` is the fraction of
    an artist's ``listeners`` who belong to the scene.
    """
    _, artists = cocluster(_build_user_item_edges(facts, "artist_id"))
    scenes = artists.groupBy("community").agg(
        F.min_by("item", F.struct(-F.col("edges"), "item")).alias("scene_id"),
        F.count("*").alias("scene_artists"),
    )
    return skew_aware_join(artists, scenes, ["community"]).selectExpr(
        "item AS artist_id",
        "scene_id",
        "scene_artists",
        "edges AS listeners",
        "ties / edges AS loyalty",
    )


def recommend_songs(facts: DataFrame, k: int = 10) -> DataFrame:
    """Recommend to each user the ``k`` unplayed songs that their community is most likely to play.

    Songs are ranked once per community. For a user who has played n songs, the top ``k`` unplayed songs
    are within the first n + k of that ranking, so the result is exact without scoring every
    user-song pair.
    """
    edges = _build_user_item_edges(facts, "song_id")
    users = cocluster(edges)[0].select(
        "member", "community", (F.col("edges") + k).alias("depth")
    )
    rankings = materialize(_rank_songs_by_community(edges, users))

    # Generate positions in pages so that a user with very many songs is spread across tasks.
    page_start, depth = F.col("first"), F.col("depth")
    pages = users.withColumn(
        "first", F.explode(F.sequence(F.lit(1), depth, F.lit(POSITIONS_PER_PAGE)))
    )
    positions = F.explode(
        F.sequence(page_start, F.least(page_start + POSITIONS_PER_PAGE - 1, depth))
    ).alias("position")
    candidates = pages.repartition("member", "first").select(
        "member", "community", positions
    )
    unplayed = skew_aware_join(
        candidates, rankings, ["community", "position"], "inner"
    ).join(edges, ["member", "item"], "anti")
    top_songs = top_per_group(unplayed, ["member"], ["position"], k)
    return top_songs.select(
        F.col("member").alias("user_id"),
        "rank",
        F.col("item").alias("song_id"),
        "score",
    )


def _rank_songs_by_community(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return each community's top songs with ``score`` and ``position``, up to the maximum ``depth`` of its users.

    The score is the fraction of the community that played the song, smoothed toward global popularity
    with ``PRIOR_LISTENERS`` pseudo-counts, which stabilizes small communities. Songs that no member has
    played therefore keep their global order, so only the top of the global ranking is added as fallback.
    """
    communities = materialize(
        users.groupBy("community").agg(
            F.count("*").alias("size"), F.max("depth").alias("depth")
        )
    )
    songs = edges.groupBy("item").agg(
        (F.count("*") / max(users.count(), 1)).alias("popularity")
    )
    songs = materialize(
        with_dense_ids(songs.orderBy(F.desc("popularity"), "item"), "position", start=1)
    )

    top_positions = communities.select(
        "community", F.explode(F.sequence(F.lit(1), "depth")).alias("position")
    )
    fallback = skew_aware_join(
        top_positions, songs.select("position", "item"), ["position"], "inner"
    ).drop("position")
    candidates = skew_aware_join(edges, users.drop("depth"), ["member"]).unionByName(
        fallback, allowMissingColumns=True
    )
    counts = materialize(
        candidates.groupBy("community", "item").agg(
            F.count("member").alias("listeners")
        )
    )
    enriched = skew_aware_join(
        skew_aware_join(counts, songs.drop("position"), ["item"]),
        communities,
        ["community"],
        like=counts,
    )
    score = (F.col("listeners") + PRIOR_LISTENERS * F.col("popularity")) / (
        F.col("size") + PRIOR_LISTENERS
    )
    scored = enriched.select("community", "item", "depth", score.alias("score"))
    score_bucket = F.floor(-F.log2("score") * SCORE_BUCKETS_PER_HALVING)
    ranked = with_row_number(
        scored, ["community"], [F.desc("score"), "item"], score_bucket, "position"
    )
    return ranked.filter("position <= depth").drop("depth")
