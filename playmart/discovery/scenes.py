"""Artist community detection.

A scene is a community of artists who share far more listeners with each other than with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from playmart.functions.conditions import all_non_empty, is_play, present
from playmart.operators.communities import find_bipartite_communities
from playmart.operators.joins import lookup_join
from playmart.sources.tables import read_log


def assign_artist_communities(plays: DataFrame) -> DataFrame:
    """Assign each artist a ``community``, given plays that have both a user and an artist.

    Artist-listener edges are weighted by the number of distinct songs played, so a single hit
    that everyone plays repeatedly does not merge communities.
    """
    distinct_plays = plays.select("artist", "user_id", "song").distinct()
    edges = distinct_plays.groupBy("artist", "user_id").agg(count("*").alias("weight"))
    return find_bipartite_communities(edges, "artist", "user_id")


def find_artist_communities(log: DataFrame) -> DataFrame:
    """Return each artist's community (``scene``) and its size.

    A community is named after its artist with the highest weighted degree. ``loyalty`` is the
    fraction of an artist's edge weight that comes from listeners in the same community.
    """
    artists = assign_artist_communities(
        log.filter(is_play() & present("artist") & all_non_empty("user_id"))
    )
    communities = artists.groupBy("community").agg(
        min_by("artist", struct(-col("degree"), "artist")).alias("scene"),
        count("*").alias("scene_artists"),
    )
    loyalty = (col("inside") / col("degree")).alias("loyalty")
    labelled_artists = lookup_join(artists, communities, ["community"])
    return labelled_artists.select("artist", "scene", "scene_artists", loyalty)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities in the bipartite artist-listener graph."""
    return find_artist_communities(read_log(spark, data_dir))
