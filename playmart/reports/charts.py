"""Top-N rankings of songs and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, date_add, desc, explode

from playmart.functions.conditions import all_non_empty, is_play, present
from playmart.functions.text import regions
from playmart.functions.times import week_start
from playmart.operators.events import SONG_KEY, distinct_song_plays
from playmart.operators.ranking import number_rows, top_per_group
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log


def rank_weekly_songs(log: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's top songs by plays, then listeners, with their previous week's rank.

    Duplicate plays count once. The previous rank is exact even if it was outside the chart, which
    requires ranking every song in every week.
    """
    weekly_counts = (
        distinct_song_plays(log)
        .groupBy(week_start("ts").alias("week_start"), *SONG_KEY)
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    order_by = [desc("plays"), desc("listeners"), *SONG_KEY]
    ranked = number_rows(
        weekly_counts, order_by, "place", start=1, group=["week_start"]
    )
    rank = col("place").cast("int")
    join_keys = ["week_start", *SONG_KEY]

    chart = materialize(ranked.filter(col("place") <= top_n), "chart")
    previous_ranks = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        *SONG_KEY,
        rank.alias("previous_position"),
    )
    return chart.join(
        previous_ranks.join(chart, join_keys, "left_semi"), join_keys, "left"
    ).select(
        "week_start",
        rank.alias("position"),
        *SONG_KEY,
        "plays",
        "listeners",
        "previous_position",
    )


def rank_artists_by_region(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's top artists by listener count, with their share of its listeners.

    A location that spans several regions counts towards each of them.
    """
    artist_listeners = (
        log.filter(is_play() & present("artist") & all_non_empty("user_id"))
        .select(explode(regions("location")).alias("region"), "artist", "user_id")
        .distinct()
    )
    listener_counts = artist_listeners.groupBy("region", "artist").agg(
        count("*").alias("listeners")
    )
    region_totals = artist_listeners.groupBy("region").agg(
        count_distinct("user_id").alias("population")
    )
    top_artists = top_per_group(
        listener_counts, ["region"], [desc("listeners"), "artist"], top_n
    )
    reach = (col("listeners") / col("population")).alias("reach")
    with_totals = top_artists.join(region_totals, "region")
    return with_totals.select("region", "position", "artist", "listeners", reach)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs per week, with each song's rank in the previous week."""
    return rank_weekly_songs(read_log(spark, data_dir))


def top_artists_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by listener count in each region."""
    return rank_artists_by_region(read_log(spark, data_dir))
