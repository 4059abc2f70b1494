"""Song embeddings learned from co-occurrence within sessions.

The song-by-context counts are factorised with implicit ALS. Unlike Word2Vec, whose whole model must
fit on one machine, ALS keeps its factors distributed, so it scales to any catalogue size.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    transform,
    try_subtract,
    when,
    zip_with,
)

from playmart.functions.conditions import is_play, present
from playmart.operators.events import EVENT_KEY, SONG_KEY, session_events
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows, top_overall
from playmart.session import shuffle_width
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log

# Context window: songs up to this many items apart co-occur, weighted by inverse distance.
CONTEXT_ITEMS = 3
# Each ALS iteration shuffles a song's vector to every block that holds one of its neighbours, so
# blocks are made as large as a task can hold, regardless of the shuffle partition count.
PAIRS_PER_BLOCK = 8_000_000
DEFAULT_BLOCKS = 8


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _compute_context_weights(plays: DataFrame) -> DataFrame:
    """Compute symmetric co-occurrence weights for each (``id``, ``context``) pair of songs."""
    item = col("item_in_session")
    distances = sequence(lit(1), lit(CONTEXT_ITEMS))
    context_plays = plays.withColumn("distance", explode(distances)).select(
        "session_id",
        try_subtract(item, "distance").alias("item_in_session"),
        col("id").alias("context"),
        "distance",
    )
    pair_key = least("id", "context").alias("low"), greatest("id", "context").alias(
        "high"
    )
    proximity = F.sum(1 / col("distance")).alias("nearness")
    pairs = materialize(
        plays.join(context_plays, list(EVENT_KEY)).groupBy(*pair_key).agg(proximity),
        "contexts",
    )
    # Self-pairs are not mirrored, so count them twice to cover both directions.
    multiplier = when(col("low") == col("high"), 2).otherwise(1)
    strength = log1p(multiplier * col("nearness"))
    mirrored = pairs.filter("low < high").select("high", "low", strength)
    return (
        pairs.select("low", "high", strength)
        .union(mirrored)
        .toDF("id", "context", "strength")
    )


def _block_count(spark: SparkSession, pairs: int) -> int:
    return max(
        min(DEFAULT_BLOCKS, shuffle_width(spark)), math.ceil(pairs / PAIRS_PER_BLOCK)
    )


def embed_songs(log: DataFrame, dimensions: int = 48, iterations: int = 5) -> DataFrame:
    """Return each played song with its play count and a unit-length ``vector`` for cosine search.

    Songs with no co-occurrences get a zero vector.
    """
    events = session_events(log, "page", *SONG_KEY)
    plays = materialize(
        events.filter(is_play() & present(*SONG_KEY)).drop("page"), "plays"
    )
    play_counts = plays.groupBy(*SONG_KEY).agg(count("*").alias("plays"))
    songs = materialize(number_rows(play_counts, SONG_KEY, "id"), "songs")
    indexed_plays = lookup_join(plays, songs.drop("plays"), SONG_KEY).select(
        *EVENT_KEY, "id"
    )
    context_weights = _compute_context_weights(
        materialize(indexed_plays, "numbered-plays")
    )

    zero_vector = array_repeat(lit(0).cast("float"), dimensions)
    if not (num_pairs := context_weights.count()):
        return songs.select(*play_counts.columns, zero_vector.alias("vector"))
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20.0,
        regParam=0.1,
        seed=0,
        # Truncate the lineage so that Spark can clean up shuffle files from finished iterations.
        checkpointInterval=1,
        userCol="id",
        itemCol="context",
        ratingCol="strength",
    )
    factors = (
        als.setNumBlocks(_block_count(log.sparkSession, num_pairs))
        .fit(context_weights)
        .userFactors
    )
    nonzero_factors = factors.withColumn(
        "norm", sqrt(_dot("features", "features"))
    ).filter("norm > 0")
    unit_vector = transform(
        "features", lambda value: (value / col("norm")).cast("float")
    )
    vector = coalesce(unit_vector, zero_vector).alias("vector")
    return songs.join(nonzero_factors, "id", "left").select(
        *play_counts.columns, vector
    )


def find_most_similar_songs(
    embeddings: DataFrame, artist: str, song: str, size: int = 10
) -> DataFrame:
    """Return the songs most similar to a seed song by cosine similarity, for a radio playlist."""
    is_seed = (col("artist") == artist) & (col("song") == song)
    seed_vector = embeddings.filter(is_seed).select("vector").scalar()
    candidates = (
        embeddings.filter(~is_seed)
        .withColumn("seed", seed_vector)
        .filter(present("seed"))
    )
    scored = candidates.select(*SONG_KEY, _dot("vector", "seed").alias("similarity"))
    return top_overall(scored, [-col("similarity"), *SONG_KEY], size)


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each song, for similarity search and radio playlists."""
    return embed_songs(read_log(spark, data_dir))
