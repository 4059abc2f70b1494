"""Maintain a current-state table with one row per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.conditions import has_time_and_user, is_play, present
from playmart.functions.times import ms_to_timestamp
from playmart.schemas import TIMESTAMP, LONG, TEXT, schema
from playmart.sources.store import Store, Table
from playmart.streaming.batches import start_batches

USER_STATE = Table(
    "user_state",
    schema(
        user_id=TEXT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        level=TEXT,
        plays=LONG,
        last_artist=TEXT,
        last_song=TEXT,
    ),
    upsert_key=("user_id",),
)


def _latest_matching_row(condition: Column, *columns: str) -> Column:
    """Return an aggregate that selects ``columns`` from the latest row matching ``condition``.

    Timestamp ties are broken by arrival number or, if it is missing, by ``item_in_session`` and
    then the column values, so the result does not depend on micro-batch boundaries.
    """
    return F.max(
        when(condition, struct("ts", "arrival_no", "item_in_session", *columns))
    )


def compute_user_states(log: DataFrame) -> DataFrame:
    """Compute each user's latest state by event time, from a batch or streaming log."""
    last_play = _latest_matching_row(is_play(), "artist", "song")
    events_by_user = log.filter(has_time_and_user()).groupBy("user_id")
    return events_by_user.agg(
        ms_to_timestamp(F.min("ts")).alias("first_seen"),
        ms_to_timestamp(F.max("ts")).alias("last_seen"),
        _latest_matching_row(present("level"), "level")["level"].alias("level"),
        count_if(is_play()).alias("plays"),
        last_play["artist"].alias("last_artist"),
        last_play["song"].alias("last_song"),
    )


def start_user_state(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the users updated by each batch. The state store holds one fixed-size row per user."""
    store.create(USER_STATE)
    return start_batches(
        compute_user_states(log),
        store,
        USER_STATE,
        lambda df: {USER_STATE: df},
        every,
        "update",
    )
