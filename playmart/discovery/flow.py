"""Song-to-song transition counts and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from playmart.functions.conditions import is_play, present
from playmart.operators.events import SONG_KEY, scan_sessions, session_events
from playmart.operators.graphs import breadth_first_search, pagerank
from playmart.operators.ranking import top_per_group
from playmart.operators.scans import lead, scan_groups
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log, read_table

NEXT_SONG_KEY = ("next_artist", "next_song")


def count_song_transitions(log: DataFrame) -> DataFrame:
    """Count the ``transitions`` from each song to the next song played in the same session."""
    events = session_events(log, "page", *SONG_KEY)
    plays = events.filter(is_play() & present(*SONG_KEY)).drop("page")
    transitions = scan_sessions(
        plays, next_artist=lead("artist"), next_song=lead("song")
    )
    grouped = transitions.filter(present("next_song")).groupBy(
        *SONG_KEY, *NEXT_SONG_KEY
    )
    return grouped.agg(count("*").alias("transitions"))


def get_top_next_songs(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each song's ``top_n`` most frequent next songs with their transition probabilities."""
    counts = count_song_transitions(log)
    totals = counts.groupBy(*SONG_KEY).agg(F.sum("transitions").alias("total"))
    top_next = top_per_group(
        counts, SONG_KEY, [desc("transitions"), *NEXT_SONG_KEY], top_n
    )
    probability = (col("transitions") / col("total")).alias("probability")
    return top_next.join(totals, list(SONG_KEY)).select(
        *SONG_KEY, "position", *NEXT_SONG_KEY, "transitions", probability
    )


def song_graph(songplays: DataFrame) -> DataFrame:
    """Build directed edges between song ids, weighted by transition count, without self-loops."""
    session_keys = ["user_id", "session_id"]
    order_by = ["start_time", "songplay_id"]
    plays = songplays.filter(present("session_id"))
    plays = plays.select(*session_keys, *order_by, col("song_id").alias("src"))
    transitions = scan_groups(plays, session_keys, order_by, dst=lead("src"))
    edges = transitions.filter(col("src") != col("dst")).groupBy("src", "dst")
    return materialize(edges.agg(count("*").alias("weight")), "song-graph")


def compute_song_pagerank(songplays: DataFrame) -> DataFrame:
    """Compute each song's PageRank score in the weighted transition graph."""
    songs = songplays.select(col("song_id").alias("id")).distinct()
    return pagerank(songs, song_graph(songplays)).toDF("song_id", "score")


def find_paths_from_top_song(
    songplays: DataFrame, min_transitions: int = 2
) -> DataFrame:
    """Return each song's hop count and predecessor on a shortest path from the most played song.

    Only edges with at least ``min_transitions`` transitions are followed. Both values are null
    for unreachable songs.
    """
    songs = songplays.groupBy(col("song_id").alias("id")).count()
    top_song = songs.orderBy(desc("count"), "id").limit(1)
    frequent_edges = song_graph(songplays).filter(col("weight") >= min_transitions)
    paths = songs.join(breadth_first_search(top_song, frequent_edges), "id", "left")
    return paths.select("id", "hops", "via").toDF("song_id", "hops", "via_song_id")


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often played after each song, as autoplay candidates."""
    return get_top_next_songs(read_log(spark, data_dir))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank centrality in the song transition graph."""
    return compute_song_pagerank(read_table(spark, data_dir, "stored_songplays"))


def song_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's hop distance from the most played song over frequent transitions."""
    return find_paths_from_top_song(read_table(spark, data_dir, "stored_songplays"))
