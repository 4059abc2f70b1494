"""Helpers for building dimension tables from song records and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct, unix_millis, when

from playmart.functions.conditions import present
from playmart.functions.times import WeekdayNumbering, ms_to_timestamp, time_parts

# Maps a song record's artist fields to their column names in the artists dimension.
ARTIST_FIELDS = {
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}
# Attributes taken from a user's first record; only the level is updated afterwards.
PERSON_COLUMNS = ("first_name", "last_name", "gender")
EVENT_TIME = ("ts", "arrival_no")


def filter_records_with_ids(records: DataFrame) -> DataFrame:
    """Keep song records that have both a ``song_id`` and an ``artist_id``."""
    return records.filter(present("song_id", "artist_id"))


def rename_artist_columns(records: DataFrame) -> DataFrame:
    """Rename the artist columns of song records to match the artists dimension."""
    return records.withColumnsRenamed(ARTIST_FIELDS)


def build_time_dimension(
    events: DataFrame, numbering: WeekdayNumbering, step_ms: int = 1
) -> DataFrame:
    """Build one time dimension row per distinct event timestamp, floored to ``step_ms``."""
    timestamps = events.filter(present("ts")).select(
        ms_to_timestamp("ts", step_ms).alias("start_time")
    )
    return timestamps.distinct().withColumns(
        time_parts(unix_millis("start_time"), numbering)
    )


def build_user_records(
    plays: DataFrame,
    first_play_order: Sequence[str] = EVENT_TIME,
    skip_null_levels: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Build one row per user, with attributes from the first play and the level from the latest.

    ``level_seen`` holds the timestamp and arrival number of the play that supplied the level, so
    incremental loads can tell whether their value is newer. ``extra_aggs`` adds named aggregates.
    """
    event_order = struct(*EVENT_TIME)
    level_order = (
        when(present("level"), event_order) if skip_null_levels else event_order
    )
    users = plays.groupBy("user_id").agg(
        min_by(struct(*PERSON_COLUMNS), struct(*first_play_order)).alias("person"),
        max_by("level", level_order).alias("level"),
        F.max(level_order).alias("level_seen"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return users.select("user_id", "person.*", "level", "level_seen", *extra_aggs)
