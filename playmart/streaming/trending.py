"""The most played songs in sliding 24-hour windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.conditions import present
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    ms_to_timestamp,
    utc_hour,
)
from playmart.operators.events import SONG_KEY, timed_plays
from playmart.operators.ranking import top_per_group
from playmart.schemas import TIMESTAMP, INT, LONG, TEXT, schema
from playmart.sources.store import Changes, Store, Table
from playmart.streaming.batches import start_batches

WINDOW_HOURS = 24
SLIDE_HOURS = 6

# A window's ranking never shrinks, so upserting by position replaces it entirely.
TRENDING_SONGS = Table(
    "trending_songs",
    schema(window_start=TIMESTAMP, position=INT, artist=TEXT, song=TEXT, plays=LONG),
    upsert_key=("window_start", "position"),
)


def count_plays_per_window(log: DataFrame) -> DataFrame:
    """Count plays per song and sliding window in a batch or streaming log, including duplicates.

    Windows that start on the same day share a state row, so a play updates two rows, not four.
    """
    window = F.window(
        ms_to_timestamp("ts"), f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"
    )
    plays = timed_plays(log).filter(present(*SONG_KEY)).select(window, *SONG_KEY)
    start_ms = unix_millis("window.start")
    counts = [
        struct(
            lit(hour).alias("hour"), count_if(utc_hour(start_ms) == hour).alias("plays")
        )
        for hour in range(0, 24, SLIDE_HOURS)
    ]
    window_start = ms_to_timestamp(col("day") + col("hour") * HOUR_MS).alias(
        "window_start"
    )
    return (
        plays.groupBy(floor_to(start_ms, DAY_MS).alias("day"), *SONG_KEY)
        .agg(array(*counts).alias("windows"))
        .select("day", *SONG_KEY, inline("windows"))
        .filter(col("plays") > 0)
        .select(window_start, *SONG_KEY, "plays")
    )


def _update_rankings(rankings: DataFrame, updates: DataFrame, size: int) -> DataFrame:
    """Recompute the top songs for each window that has counts in ``updates``.

    Counts only increase, so only previously ranked songs and updated songs are candidates.
    """
    keys = ["window_start"]
    order_by = [desc("plays"), *SONG_KEY]
    top_updates = top_per_group(updates, keys, order_by, size).withColumn(
        "changed", lit(True)
    )
    candidates = (
        top_updates.unionByName(rankings.withColumn("changed", lit(False)))
        .withColumn("changed", bool_or("changed").over(Window.partitionBy(*keys)))
        .filter("changed")
        .groupBy(*keys, *SONG_KEY)
        .agg(F.max("plays").alias("plays"))
    )
    return top_per_group(candidates, keys, order_by, size)


def start_trending_songs(
    log: DataFrame, store: Store, every: str | None = None, size: int = 10
) -> StreamingQuery:
    """Upsert the top songs for every window affected by a batch, regardless of the window's age."""
    store.create(TRENDING_SONGS)

    def build_changes(updates: DataFrame) -> Changes:
        return {
            TRENDING_SONGS: _update_rankings(store.read(TRENDING_SONGS), updates, size)
        }

    return start_batches(
        count_plays_per_window(log),
        store,
        TRENDING_SONGS,
        build_changes,
        every,
        "update",
    )
