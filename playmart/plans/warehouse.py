"""The warehouse: an append-only star schema loaded from two staging tables.

A load appends the distinct rows whose keys are not stored yet, and never updates a stored row.
Plays are matched to songs by title only. Each table is committed separately and skips existing
keys, so a load that was interrupted between tables can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    unix_micros,
    unix_millis,
)

from playmart import schemas
from playmart.functions.conditions import (
    all_non_empty,
    has_time_and_user,
    is_play,
    present,
)
from playmart.functions.times import (
    SECOND_MS,
    WeekdayNumbering,
    ms_to_timestamp,
    month_parts,
)
from playmart.operators.dimensions import (
    rename_artist_columns,
    filter_records_with_ids,
    build_time_dimension,
)
from playmart.operators.events import user_plays
from playmart.operators.joins import fits_broadcast
from playmart.operators.matching import match_by_title
from playmart.operators.periods import get_affected_period
from playmart.operators.unions import union_with_label
from playmart.operators.unseen import filter_new_keys, filter_new_rows
from playmart.parallel import run_concurrently
from playmart.plans import staging
from playmart.schemas import (
    BY_MONTH,
    MONTH,
    NATURAL_KEYS,
    PLAY_CONTEXT,
    camel_case,
    schema,
)
from playmart.sources import files
from playmart.sources.scratch import scratch_scope
from playmart.sources.store import Marks, Store, Table

logger = logging.getLogger(__name__)

SONGS = Table("songs", schemas.SONG)
ARTISTS = Table("artists", schemas.ARTIST)
USERS = Table("users", schemas.USER)
TIME = Table("time", schemas.TIME, BY_MONTH, sort_by="start_time")
SONGPLAYS = Table(
    "songplays",
    schema(schemas.SONGPLAY, MONTH),
    BY_MONTH,
    sort_by="start_time",
    large_dictionaries=True,
)
SNAPSHOT_TABLES = (SONGS, ARTISTS, USERS, SONGPLAYS)
STAR_TABLES = (*SNAPSHOT_TABLES, TIME)

# Rows rejected by the most recent load because they would violate a NOT NULL constraint.
UNKEYED_SONGS = Table("unkeyed_songs", schemas.SONG_RECORD)
UNATTRIBUTED_PLAYS = Table("unattributed_plays", schemas.EVENT)

TABLES = (
    staging.STAGING_EVENTS,
    staging.STAGING_SONGS,
    staging.BAD_EVENT_LINES,
    staging.BAD_SONG_LINES,
    *STAR_TABLES,
    UNKEYED_SONGS,
    UNATTRIBUTED_PLAYS,
)

_NEXT_ID = "next_songplay_id"


class InsertGuard(Enum):
    """Strategy for deciding which stored rows block the insert of a new user or songplay.

    Only ``WHOLE_KEY`` is lossless. The others reproduce tables that were built with coarser guards.
    """

    WHOLE_KEY = "whole_key"
    USER_ONLY = "user_only"
    FIRST_LOAD_ONLY = "first_load_only"

    def admit(
        self, candidates: DataFrame, stored: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the candidate rows that this guard allows to be inserted."""
        if self is InsertGuard.FIRST_LOAD_ONLY:
            return candidates.filter(~stored.exists())
        return filter_new_rows(
            candidates, stored, ["user_id"] if self is InsertGuard.USER_ONLY else key
        )


def reset(store: Store) -> None:
    """Drop the staging and star schema tables and recreate them empty."""
    store.reset(*TABLES)


def _unstored(
    store: Store,
    table: Table,
    rows: DataFrame,
    guard: InsertGuard = InsertGuard.WHOLE_KEY,
) -> DataFrame:
    candidates = rows.select(*table.schema.names).distinct()
    return guard.admit(candidates, store.read(table), NATURAL_KEYS[table.name])


def insert_songs(store: Store, records: DataFrame) -> None:
    """Append every version of each new song, and quarantine records with a missing id."""
    store.commit(
        append={SONGS: _unstored(store, SONGS, filter_records_with_ids(records))},
        replace={UNKEYED_SONGS: records.filter(~present("song_id", "artist_id"))},
    )


def insert_artists(store: Store, records: DataFrame) -> None:
    """Append every version of each new artist."""
    artists = rename_artist_columns(records).filter(present("artist_id"))
    store.commit(append={ARTISTS: _unstored(store, ARTISTS, artists)})


def insert_users(
    store: Store, events: DataFrame, guard: InsertGuard = InsertGuard.WHOLE_KEY
) -> None:
    """Append every version of each new user who has played a song."""
    plays_with_user = events.filter(is_play() & all_non_empty("user_id"))
    store.commit(append={USERS: _unstored(store, USERS, plays_with_user, guard)})


def insert_time(store: Store, events: DataFrame) -> None:
    """Append new timestamps from events on any page to the time dimension, at one-second grain."""
    time_rows = build_time_dimension(events, WeekdayNumbering.SUNDAY_0, SECOND_MS)
    if not store.is_new(TIME):
        in_period = get_affected_period(events).covers_instant("start_time", SECOND_MS)
        time_rows = filter_new_keys(
            time_rows, store.read(TIME).filter(in_period), ["start_time"]
        )
    store.commit(append={TIME: time_rows})


def build_songplay_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Match plays by title and return the distinct songplays at one-second grain, without ids."""
    start_time = ms_to_timestamp("ts", SECOND_MS).alias("start_time")
    plays = user_plays(events).select(start_time, "song", *PLAY_CONTEXT)
    return match_by_title(plays, songs)


def _filter_new_songplays(
    candidates: DataFrame, stored: DataFrame, guard: InsertGuard
) -> DataFrame:
    key = NATURAL_KEYS["songplays"]
    if guard is not InsertGuard.WHOLE_KEY or fits_broadcast(stored):
        return guard.admit(candidates, stored, key)
    # Candidates later than the latest stored songplay must be new, so they can skip the join.
    start_micros = unix_micros("start_time")
    if (max_stored_micros := stored.agg(F.max(start_micros)).first()[0]) is None:
        return candidates
    new_in_overlap = guard.admit(
        candidates.filter(start_micros <= max_stored_micros), stored, key
    )
    return new_in_overlap.unionByName(
        candidates.filter(start_micros > max_stored_micros)
    )


def track_next_id(
    songplays: DataFrame, min_next_id: int = 0
) -> tuple[DataFrame, Marks]:
    """Return the observed songplays and an id high-water mark to commit with them.

    The next load assigns its ids starting from this mark.
    """
    observation = Observation()
    observed = songplays.observe(
        observation, (F.max("songplay_id") + 1).alias(_NEXT_ID)
    )
    return observed, {
        _NEXT_ID: lambda: max(observation.get.get(_NEXT_ID) or 0, min_next_id)
    }


def insert_songplays(
    store: Store,
    events: DataFrame,
    songs: DataFrame,
    guard: InsertGuard = InsertGuard.WHOLE_KEY,
) -> None:
    """Append songplays with a new (user, second, session) key, assigning them unused ids.

    Each task assigns ids from its own range, above the highest stored id. The ids have gaps, but
    need no shuffle and stay unique when a task is retried.
    """
    stored, next_id = store.read(SONGPLAYS), 0
    if not store.is_new(SONGPLAYS):
        if (next_id := store.mark(_NEXT_ID)) is None:
            # The mark is only missing if the fact table was loaded externally. This load sets it.
            next_id = stored.agg(greatest(F.max("songplay_id") + 1, lit(0))).first()[0]
        if guard is InsertGuard.WHOLE_KEY:
            stored = stored.filter(
                get_affected_period(events).covers_instant("start_time", SECOND_MS)
            )
    with scratch_scope(store.spark):
        new_songplays = _filter_new_songplays(
            build_songplay_candidates(events, songs), stored, guard
        )
        numbered = new_songplays.withColumn(
            "songplay_id", monotonically_increasing_id() + next_id
        )
        observed, marks = track_next_id(numbered, next_id)
        store.commit(
            {SONGPLAYS: observed.withColumns(month_parts(unix_millis("start_time")))},
            marks=marks,
        )


def load_star(store: Store) -> DataFrame:
    """Load the five star schema tables from staging.

    Return each table's ``rows_before``, ``rows_inserted`` and ``rows_after`` counts.
    """
    events = store.read(staging.STAGING_EVENTS)
    records = store.read(staging.STAGING_SONGS)
    version_before = store.version
    run_concurrently(
        store.spark,
        [
            partial(insert_songplays, store, events, records),
            partial(insert_users, store, user_plays(events)),
            partial(insert_songs, store, records),
            partial(insert_artists, store, records),
            partial(insert_time, store, events),
            lambda: store.commit(
                replace={
                    UNATTRIBUTED_PLAYS: events.filter(is_play() & ~has_time_and_user())
                }
            ),
        ],
    )
    logger.info(
        "Kept out of the star: %d song records without an id, %d plays without a time or user",
        store.read(UNKEYED_SONGS).count(),
        store.read(UNATTRIBUTED_PLAYS).count(),
    )
    counts = {
        table.name: store.read_marking_new(table, version_before).agg(
            count_if(~col("is_new")).alias("rows_before"),
            count_if("is_new").alias("rows_inserted"),
            count("*").alias("rows_after"),
        )
        for table in STAR_TABLES
    }
    return union_with_label("table_name", counts)


def load_files(
    store: Store, input_root: str, event_key_mapper: files.JsonKeyMapper = camel_case
) -> DataFrame:
    """Stage the log and song files under ``input_root``, then run ``load_star``."""
    store.create(*TABLES)
    lines = files.read_json_lines(store.spark, f"{input_root}/{files.LOG_FOLDER}")
    song_files = files.read_whole_files(store.spark, input_root, files.SONG_FOLDER)
    run_concurrently(
        store.spark,
        [
            partial(staging.stage_event_lines, store, lines, key_of=event_key_mapper),
            partial(staging.stage_song_files, store, song_files),
        ],
    )
    return load_star(store)
