"""Per-user reports: listening profiles and shared account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    min_by,
    struct,
    when,
)

from playmart.functions.conditions import has_time_and_user, present
from playmart.functions.times import ms_to_timestamp, utc_date
from playmart.operators.events import distinct_song_plays
from playmart.operators.intervals import with_first_conflict
from playmart.sources.tables import read_log


def profile_listeners(log: DataFrame) -> DataFrame:
    """Summarise each user's play volume, diversity and top artist. Duplicate plays count once.

    ``effective_artists`` is the inverse Simpson index: the number of equally played artists that
    would give the same diversity.
    """
    plays = distinct_song_plays(log)
    activity = plays.groupBy("user_id").agg(
        count_distinct(utc_date("ts")).alias("active_days"),
        ms_to_timestamp(F.min("ts")).alias("first_play"),
        ms_to_timestamp(F.max("ts")).alias("last_play"),
    )
    user_artist_counts = plays.groupBy("user_id", "artist").agg(
        count("*").alias("heard"), count_distinct("song").alias("songs")
    )
    total_plays = F.sum("heard")
    effective_artists = least(
        F.pow(total_plays, 2) / F.sum(F.pow("heard", 2)), count("*")
    )
    preferences = user_artist_counts.groupBy("user_id").agg(
        total_plays.alias("plays"),
        F.sum("songs").alias("songs"),
        count("*").alias("artists"),
        min_by("artist", struct(-col("heard"), "artist")).alias("top_artist"),
        (F.max("heard") / total_plays).alias("top_artist_share"),
        effective_artists.alias("effective_artists"),
    )
    return preferences.join(activity, "user_id").select(
        "user_id",
        "plays",
        "songs",
        "artists",
        "active_days",
        "first_play",
        "last_play",
        "top_artist",
        "top_artist_share",
        "effective_artists",
    )


def find_shared_accounts(log: DataFrame) -> DataFrame:
    """Find users with overlapping sessions in different locations."""
    sessions = (
        log.filter(has_time_and_user() & present("session_id", "location"))
        .groupBy("user_id", "session_id")
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.min("location").alias("place"),
        )
    )
    has_conflict = present("clash_at")
    account_stats = (
        with_first_conflict(
            sessions, group="user_id", span_id="session_id", label="place"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            count_if(has_conflict).alias("clashing_sessions"),
            count_distinct(when(has_conflict, col("place"))).alias("places"),
            ms_to_timestamp(F.min("clash_at")).alias("first_clash"),
        )
    )
    return account_stats.filter(col("clashing_sessions") > 0)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening profile: play volume, diversity and top artist."""
    return profile_listeners(read_log(spark, data_dir))


def shared_account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected shared accounts, based on overlapping sessions in different locations."""
    return find_shared_accounts(read_log(spark, data_dir))
