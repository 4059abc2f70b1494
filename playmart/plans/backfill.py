"""Backfill songplays whose song file arrived after they were loaded.

The fact table is split into resolved and unresolved tables. A backfill reads only the unresolved
rows and moves those it can match in one commit, so its cost does not grow with the full fact table
and readers never see duplicate or missing plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from playmart.functions.conditions import is_play, present
from playmart.operators.dedup import first_per_key
from playmart.operators.dimensions import filter_records_with_ids
from playmart.operators.joins import lookup_join
from playmart.operators.matching import STRICT_KEY, rename_to_log_columns
from playmart.schemas import (
    DATE,
    EVENT,
    PLAY_CONTEXT,
    INGEST_METADATA,
    TEXT,
    schema,
    subset,
)
from playmart.sources.scratch import scratch_path
from playmart.sources.store import Split, Store, Table
from playmart.sources.tables import read_catalog, read_log

_PLAY = subset(
    schema(INGEST_METADATA, EVENT),
    "arrival_no",
    "file_date",
    "ts",
    *PLAY_CONTEXT,
    *STRICT_KEY,
)
UNRESOLVED = Table("unresolved_songplays", _PLAY)
RESOLVED = Table(
    "resolved_songplays", schema(_PLAY, song_id=TEXT, artist_id=TEXT, resolved_on=DATE)
)


def _with_earliest_match(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    records = rename_to_log_columns(filter_records_with_ids(catalog)).filter(
        present(*STRICT_KEY)
    )
    candidates = records.select(
        *STRICT_KEY,
        "song_id",
        "artist_id",
        col("file_date").alias("resolved_on"),
        "arrival_no",
    )
    earliest = first_per_key(
        candidates, STRICT_KEY, ["resolved_on", "arrival_no"]
    ).drop("arrival_no")
    return lookup_join(plays, earliest, STRICT_KEY, "left")


def read_songplays(store: Store) -> DataFrame:
    """Read the full fact table, with null ids for unresolved plays."""
    return store.read(RESOLVED).unionByName(
        store.read(UNRESOLVED), allowMissingColumns=True
    )


def load_point_in_time(store: Store, log: DataFrame, catalog: DataFrame) -> None:
    """Overwrite the fact table, matching each play against the catalogue as of its file date."""
    store.create(RESOLVED, UNRESOLVED)
    plays = _with_earliest_match(log.filter(is_play()).select(*_PLAY.names), catalog)
    is_resolved = present("resolved_on") & (col("resolved_on") <= col("file_date"))
    split = Split(plays, is_resolved, RESOLVED, UNRESOLVED)
    store.commit(replace={RESOLVED: split, UNRESOLVED: split})


def backfill(store: Store, catalog: DataFrame) -> DataFrame:
    """Resolve and return the unresolved plays that now have a catalogue match."""
    version_before = store.version
    plays = _with_earliest_match(store.read(UNRESOLVED), catalog)
    split = Split(plays, present("song_id"), RESOLVED, UNRESOLVED)
    store.commit(append={RESOLVED: split}, replace={UNRESOLVED: split})
    return (
        store.read_marking_new(RESOLVED, version_before).filter("is_new").drop("is_new")
    )


def late_song_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill plays with a late-arriving song file and return them with the delay in days."""
    store = Store(spark, scratch_path(spark, "backfill"))
    catalog = read_catalog(spark, data_dir)
    load_point_in_time(store, read_log(spark, data_dir), catalog)
    backfilled = backfill(store, catalog)
    days_waited = datediff("resolved_on", "file_date").alias("days_waited")
    return backfilled.select(
        "arrival_no", "song_id", "artist_id", "resolved_on", days_waited
    )
