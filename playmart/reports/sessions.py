"""App session reports. Resent events are deduplicated, keeping the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from playmart.functions.conditions import (
    all_non_empty,
    is_play,
    is_positive_finite,
    present,
)
from playmart.functions.times import SECOND_MS, ms_to_timestamp
from playmart.operators.events import SONG_KEY, scan_sessions, session_events
from playmart.operators.scans import lead
from playmart.sources.tables import read_log

SKIP_THRESHOLD = 0.5


def summarise_sessions(log: DataFrame) -> DataFrame:
    """Return one row per session with its user, timing, activity counts and entry and exit pages."""
    item_index = col("item_in_session")
    events = session_events(log, "user_id", "ts", "page", "artist")
    return events.groupBy("session_id").agg(
        min_by("user_id", when(all_non_empty("user_id"), item_index)).alias("user_id"),
        ms_to_timestamp(F.min("ts")).alias("started"),
        ms_to_timestamp(F.max("ts")).alias("ended"),
        (F.max("ts") - F.min("ts")).alias("duration_ms"),
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_distinct(when(is_play(), col("artist"))).alias("artists"),
        min_by("page", item_index).alias("entry_page"),
        max_by("page", item_index).alias("exit_page"),
    )


def measure_skips(log: DataFrame) -> DataFrame:
    """Compute each song's skip rate and mean completion from the time to the next session event.

    Plays are excluded if the next consecutive item is missing, as their listening time is unknown.
    """
    events = session_events(log, "ts", "page", "length", *SONG_KEY)
    with_next = scan_sessions(
        events, next_item=lead("item_in_session"), next_ts=lead("ts")
    )
    plays = with_next.filter(
        is_play() & present(*SONG_KEY) & is_positive_finite("length")
    )

    elapsed_seconds = (col("next_ts") - col("ts")) / SECOND_MS
    completion_ratio = least(elapsed_seconds / col("length"), lit(1.0))
    skip_count = count_if(completion_ratio < SKIP_THRESHOLD)
    return (
        plays.filter(col("next_item") - 1 == col("item_in_session"))
        .filter(col("next_ts") >= col("ts"))
        .groupBy(*SONG_KEY)
        .agg(
            count("*").alias("measured_plays"),
            skip_count.alias("skips"),
            (skip_count / count("*")).alias("skip_rate"),
            avg(completion_ratio).alias("mean_heard"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each app session's user, timing, activity counts and entry and exit pages."""
    return summarise_sessions(read_log(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each song is skipped before its halfway point."""
    return measure_skips(read_log(spark, data_dir))
