"""Aggregate reports over the stored star schema.

The warehouse does not enforce primary keys, so each dimension is deduplicated on its join key
first. This prevents duplicate dimension rows from fanning out the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    unix_millis,
)

from playmart.functions.conditions import PAID, at_level, is_positive_finite
from playmart.functions.text import UNKNOWN
from playmart.functions.times import floor_to, month_start
from playmart.operators.joins import lookup_join
from playmart.sources.tables import read_table

CUBE_DIMENSIONS = ["level", "gender", "decade"]


def cube_plays(songplays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and listeners by level, gender and song decade, including all subtotals.

    Missing values are reported as ``unknown``; null marks a dimension that has been rolled up.
    """
    genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    decade = floor_to(F.max("year"), 10).cast("string").alias("decade")
    decades = songs.filter(col("year") > 0).groupBy("song_id").agg(decade)

    by_song = songplays.groupBy("user_id", "level", "song_id").agg(
        count("*").alias("plays")
    )
    by_decade = (
        lookup_join(by_song, decades, ["song_id"], "left")
        .groupBy("user_id", "level", "decade")
        .agg(F.sum("plays").alias("plays"))
    )
    return (
        lookup_join(by_decade, genders, ["user_id"], "left")
        .fillna(UNKNOWN, CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.sum("plays").alias("plays"), count_distinct("user_id").alias("listeners")
        )
    )


def compute_listening_time_shares(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute each artist's monthly plays, listening time and share of total listening time."""
    songs_with_duration = songs.filter(is_positive_finite("duration"))
    durations = songs_with_duration.groupBy("song_id").agg(
        F.max("duration").alias("duration")
    )
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))

    month = month_start(unix_millis("start_time")).alias("month_start")
    by_song = songplays.groupBy(month, "artist_id", "song_id").agg(
        count("*").alias("plays"), count_if(at_level(PAID)).alias("paid_plays")
    )
    by_artist = (
        lookup_join(by_song, durations, ["song_id"], "left")
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            F.sum(col("plays") * coalesce("duration", lit(0.0))).alias("seconds"),
        )
    )
    # Safe to broadcast: one row per calendar month, regardless of fact table size.
    monthly_totals = by_artist.groupBy("month_start").agg(
        F.sum("seconds").alias("month_seconds")
    )
    share = try_divide("seconds", "month_seconds").alias("share")
    return (
        by_artist.join(broadcast(monthly_totals), "month_start")
        .join(artist_names, "artist_id", "left")
        .select(
            "month_start", "artist_id", "name", "plays", "paid_plays", "seconds", share
        )
    )


def allocate_subscription_fees(songplays: DataFrame) -> DataFrame:
    """Compute each artist's share of monthly fees, assuming all paid listeners pay the same fee.

    ``pro_rata_share`` pools the fees and allocates them by play count. ``user_centric_share`` splits
    each user's fee among the artists they played, so no single account can skew the payouts.
    """
    month = month_start(unix_millis("start_time")).alias("month_start")
    play_counts = (
        songplays.filter(at_level(PAID)).groupBy(month, "user_id", "artist_id").count()
    )
    user_month_key = ["month_start", "user_id"]
    user_totals = play_counts.groupBy(*user_month_key).agg(
        F.sum("count").alias("own_plays")
    )
    by_artist = lookup_join(play_counts, user_totals, user_month_key).groupBy(
        "month_start", "artist_id"
    )
    artist_totals = by_artist.agg(
        F.sum("count").alias("paid_plays"),
        count("*").alias("paying_listeners"),
        F.sum(col("count") / col("own_plays")).alias("fees"),
    )
    # Safe to broadcast: one row per calendar month, regardless of fact table size.
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("own_plays").alias("all_plays"), count("*").alias("all_fees")
    )
    return artist_totals.join(broadcast(monthly_totals), "month_start").select(
        "month_start",
        "artist_id",
        "paid_plays",
        "paying_listeners",
        (col("paid_plays") / col("all_plays")).alias("pro_rata_share"),
        (col("fees") / col("all_fees")).alias("user_centric_share"),
    )


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's monthly pro-rata and user-centric share of subscription fees."""
    return allocate_subscription_fees(read_table(spark, data_dir, "stored_songplays"))


def star_plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored plays by subscription level, gender and decade, including all subtotals."""
    table_names = ("stored_songplays", "stored_users", "stored_songs")
    return cube_plays(*(read_table(spark, data_dir, name) for name in table_names))


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's monthly plays, listening time and share of total listening time."""
    table_names = ("stored_songplays", "stored_songs", "stored_artists")
    return compute_listening_time_shares(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
