"""Common views of the event log, used as input by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.conditions import has_time_and_user, is_play, present
from playmart.operators.dedup import last_per_key
from playmart.operators.joins import hot_keys
from playmart.operators.scans import Measure, scan_groups

EVENT_KEY = ("session_id", "item_in_session")
# The log has no song ids, so artist name and title serve as the natural key.
SONG_KEY = ("artist", "song")

# Sessions rarely have an item number above this threshold.
USUAL_LAST_ITEM = 4096


def timed_plays(log: DataFrame) -> DataFrame:
    """Return plays that have a timestamp, including anonymous plays."""
    return log.filter(is_play() & present("ts"))


def user_plays(log: DataFrame) -> DataFrame:
    """Return plays that have a timestamp and a logged-in user."""
    return log.filter(is_play() & has_time_and_user())


def distinct_song_plays(log: DataFrame) -> DataFrame:
    """Return the user, timestamp and song of each play, dropping duplicate deliveries."""
    plays = user_plays(log).filter(present(*SONG_KEY))
    return plays.select("user_id", "ts", *SONG_KEY).distinct()


def session_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per session and item with the given columns, keeping the latest arrival."""
    keyed_events = log.filter(present(*EVENT_KEY)).select(
        *EVENT_KEY, "arrival_no", *columns
    )
    return last_per_key(keyed_events, EVENT_KEY).drop("arrival_no")


def scan_sessions(
    events: DataFrame, session_key: Sequence[str] = ("session_id",), **measures: Measure
) -> DataFrame:
    """Compute measures over each session in item order. Expects at most one row per session and item.

    Only out-of-range item numbers can make a session a hot key, and data skipping finds them cheaply.
    """
    outliers = events.filter(~col("item_in_session").between(0, USUAL_LAST_ITEM))
    return scan_groups(
        events,
        session_key,
        ["item_in_session"],
        hot_keys(outliers, session_key),
        **measures,
    )
