"""Geographic nearest-neighbour search for artists and Jaccard similarity search for listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.conditions import all_non_empty, is_play, present
from playmart.operators.dedup import first_per_key
from playmart.operators.dimensions import rename_artist_columns
from playmart.operators.events import SONG_KEY
from playmart.operators.nearest import POINT, nearest_neighbours
from playmart.operators.similar_sets import find_similar_sets
from playmart.sources.tables import read_catalog, read_log


def find_nearby_artists(
    catalog: DataFrame, k: int = 5, max_km: float = 25.0
) -> DataFrame:
    """Find each artist's nearest neighbours, using its first record with valid coordinates."""
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    artists = rename_artist_columns(catalog).filter(
        present("artist_id") & has_valid_coords
    )
    points = first_per_key(artists, ["artist_id"]).select(
        col("artist_id").alias("id"), *POINT
    )
    return nearest_neighbours(points, k, max_km).withColumnRenamed("id", "artist_id")


def find_similar_listeners(
    log: DataFrame, min_jaccard: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find all user pairs whose played songs have a Jaccard similarity of at least ``min_jaccard``.

    The search is exact, with no false negatives.
    """
    plays = log.filter(is_play() & present(*SONG_KEY) & all_non_empty("user_id"))
    user_songs = plays.select(col("user_id").alias("id"), *SONG_KEY).distinct()
    pairs = find_similar_sets(user_songs, SONG_KEY, min_jaccard, min_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five nearest neighbours within 25 km, for local recommendations."""
    return find_nearby_artists(read_catalog(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who have played largely the same songs."""
    return find_similar_listeners(read_log(spark, data_dir))
