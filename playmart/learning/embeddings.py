"""Song embeddings trained on the co-occurrence of songs in play sequences.

The model factorizes the co-occurrence matrix with ALS. MLlib's Word2Vec trains on the same signal,
but holds every song's vector on one machine, whereas ALS keeps them partitioned.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import SESSION, build_song_sequences
from playmart.functions.time import to_epoch_hour
from playmart.operators.frames import create_literal_df, all_not_null
from playmart.operators.joins import skew_aware_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.sequences import with_lead_values
from playmart.scratch import materialize, release

CONTEXT_WINDOW_SIZE = 4
# Each ALS iteration shuffles a song's vector to every block with a co-occurring song, so use the largest
# blocks that fit in a task.
PAIRS_PER_BLOCK = 10_000_000
MIN_BLOCKS = 4


def train_song_embeddings(
    facts: DataFrame, songs: DataFrame, dimensions: int = 16, seed: int = 0
) -> DataFrame:
    """Train a unit-length ``vector`` per song, so that the dot product of two is their cosine similarity.

    ``learned_from`` is 'plays' for a song that co-occurs with another. Any other song in ``facts`` or
    ``songs`` falls back to the mean vector of its 'artist' or, failing that, of the whole 'catalog'.
    """
    played_songs = facts.select("song_id", "artist_id").distinct()
    catalog = played_songs.unionByName(songs.select("song_id", "artist_id")).filter(
        all_not_null("song_id")
    )
    catalog = with_dense_ids(
        catalog.groupBy("song_id").agg(F.min("artist_id").alias("artist_id")), "id"
    )
    factors = _normalize_vectors(
        _factorize(
            _build_cooccurrence_ratings(facts, catalog.select("song_id", "id")),
            dimensions,
            seed,
        )
    )
    song_vectors = materialize(factors.join(catalog, "id"))
    mean_vector = vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias(
        "vector"
    )
    artist_vectors = materialize(
        _normalize_vectors(song_vectors.groupBy("artist_id").agg(mean_vector))
    )
    global_mean = _normalize_vectors(
        song_vectors.groupBy(F.size("vector")).agg(mean_vector)
    ).first()
    default_vector = F.lit(
        global_mean.vector if global_mean else [dimensions**-0.5] * dimensions
    ).cast("array<float>")
    cold_start_songs = skew_aware_join(
        catalog.join(song_vectors, "id", "anti"),
        artist_vectors,
        ["artist_id"],
        like=catalog,
    )
    fallback_source = (
        F.when(F.isnull("vector"), "catalog").otherwise("artist").alias("learned_from")
    )
    return song_vectors.select(
        "song_id", "vector", F.lit("plays").alias("learned_from")
    ).unionByName(
        cold_start_songs.select(
            "song_id",
            F.coalesce("vector", default_vector).alias("vector"),
            fallback_source,
        )
    )


def find_nearest_songs(embeddings: DataFrame, song_id: str, k: int = 10) -> DataFrame:
    """Return the ``k`` songs most similar to ``song_id``, using a single brute-force scan of the vectors."""
    query_vector = (
        embeddings.filter(F.col("song_id") == song_id).select("vector").scalar()
    )
    products = F.zip_with("vector", "own", lambda a, b: a * b)
    similarity = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias(
        "similarity"
    )
    candidates = (
        embeddings.filter(F.col("song_id") != song_id)
        .withColumn("own", query_vector)
        .select("song_id", similarity)
    )
    return (
        candidates.filter(all_not_null("similarity"))
        .orderBy(F.desc("similarity"), "song_id")
        .limit(k)
    )


def _build_cooccurrence_ratings(facts: DataFrame, song_index: DataFrame) -> DataFrame:
    """Materialize one distance-weighted co-occurrence ``rating`` per song pair, keyed by ``low`` and ``high`` ID."""
    sequences = materialize(build_song_sequences(facts))
    plays = skew_aware_join(sequences, song_index, ["song_id"]).drop("song_id")
    hour = to_epoch_hour(F.col("start_time"))
    contexts = with_lead_values(
        plays, SESSION, ["start_time"], hour, "id", CONTEXT_WINDOW_SIZE
    )
    cooccurrences = contexts.select(
        "id", F.posexplode("following").alias("between", "later")
    ).filter("id != later")
    pairs = cooccurrences.groupBy(
        F.least("id", "later").alias("low"), F.greatest("id", "later").alias("high")
    )
    ratings = materialize(
        pairs.agg(
            F.log1p(F.sum(1 / (F.col("between") + 1))).cast("float").alias("rating")
        )
    )
    release(sequences)
    return ratings


def _factorize(pairs: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Fit ALS and return an unnormalized ``vector`` for each song ``id`` that appears in a pair."""
    num_ratings = 2 * pairs.count()
    if num_ratings == 0:
        return create_literal_df(pairs.sparkSession, [], "id int, vector array<float>")

    ratings = pairs.selectExpr(
        "stack(2, low, high, high, low) AS (item, user)", "rating"
    )
    als = ALS(
        rank=dimensions,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        maxIter=6,
        seed=seed,
    )
    model = als.setNumBlocks(
        max(MIN_BLOCKS, math.ceil(num_ratings / PAIRS_PER_BLOCK))
    ).fit(ratings)
    # The ratings are symmetric, so each song has both item and user factors. Weight them equally.
    item_factors, user_factors = (
        _normalize_vectors(factors.toDF("id", "vector"))
        for factors in (model.itemFactors, model.userFactors)
    )
    vector_sum = F.zip_with("vector", "other", lambda a, b: a + b).alias("vector")
    return item_factors.join(user_factors.toDF("id", "other"), "id").select(
        "id", vector_sum
    )


def _normalize_vectors(df: DataFrame) -> DataFrame:
    l2_norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform(
        "vector", lambda x: F.zeroifnull(F.try_divide(x, "length")).cast("float")
    )
    return (
        df.withColumn("length", l2_norm).withColumn("vector", normalized).drop("length")
    )
