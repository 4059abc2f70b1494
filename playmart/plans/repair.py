"""Restore key uniqueness and referential integrity in a star schema that never enforced them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, min_by, unix_millis

from playmart.functions.times import WeekdayNumbering, time_parts
from playmart.operators.dedup import first_per_key
from playmart.operators.dimensions import PERSON_COLUMNS, rename_artist_columns
from playmart.operators.joins import chain_lookup_joins
from playmart.plans.increments import restore_snapshot
from playmart.plans.warehouse import (
    ARTISTS,
    SNAPSHOT_TABLES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from playmart.sources.scratch import materialize, scratch_path, scratch_scope
from playmart.sources.store import Store
from playmart.sources.tables import read_catalog, read_log


def _repair_dimension(
    existing: DataFrame,
    referenced: DataFrame,
    source: DataFrame,
    order: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a dimension on its key (the first column) and backfill missing keys.

    For each existing key, keep the row that sorts first. A missing ``referenced`` key takes the
    columns available in ``referenced``, and the rest from its earliest record in ``source``.
    """
    key, *attributes = existing.columns
    deduplicated = first_per_key(
        existing, [key], [asc_nulls_last(name) for name in order or attributes]
    )
    missing_columns = [name for name in attributes if name not in referenced.columns]
    earliest = first_per_key(
        source.select(key, *missing_columns, "arrival_no"), [key]
    ).drop("arrival_no")
    return deduplicated.unionByName(
        referenced.join(deduplicated, key, "left_anti").join(earliest, key, "left")
    )


def repair_star(store: Store, log: DataFrame, catalog: DataFrame) -> None:
    """Repair the five warehouse tables in one commit. The repair is idempotent.

    Plays are deduplicated, keeping the lowest id. Every dimension gets exactly one row per existing
    or referenced key, and ``time`` is rebuilt from the plays.
    """
    with scratch_scope(store.spark):
        existing = store.read(SONGPLAYS)
        dedup_columns = [name for name in existing.columns if name != "songplay_id"]
        plays = existing.groupBy(*dedup_columns).agg(
            F.min("songplay_id").alias("songplay_id")
        )
        plays = materialize(plays, "songplays")
        played_songs = plays.groupBy("song_id").agg(
            min_by("artist_id", "songplay_id").alias("artist_id")
        )
        songs = materialize(
            _repair_dimension(store.read(SONGS), played_songs, catalog), "songs"
        )
        artist_ids = (
            plays.select("artist_id").union(songs.select("artist_id")).distinct()
        )
        user_ids, start_times = (
            plays.select(name).distinct() for name in ("user_id", "start_time")
        )
        store.commit(
            replace={
                SONGPLAYS: plays,
                SONGS: songs,
                ARTISTS: _repair_dimension(
                    store.read(ARTISTS), artist_ids, rename_artist_columns(catalog)
                ),
                USERS: _repair_dimension(
                    store.read(USERS), user_ids, log, ["level", *PERSON_COLUMNS]
                ),
                TIME: start_times.withColumns(
                    time_parts(unix_millis("start_time"), WeekdayNumbering.SUNDAY_0)
                ),
            }
        )


def stored_star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored star schema and join its plays to all four dimensions."""
    store = Store(spark, scratch_path(spark, "warehouse"))
    restore_snapshot(store, data_dir, *SNAPSHOT_TABLES)
    repair_star(store, read_log(spark, data_dir), read_catalog(spark, data_dir))
    output_columns = {
        TIME: ("start_time", "weekday"),
        USERS: ("user_id", "last_name", "level"),
        SONGS: ("song_id", "title", "year", "duration"),
        ARTISTS: ("artist_id", "name"),
    }
    dimensions = {
        columns[:1]: store.read(table).select(*columns)
        for table, columns in output_columns.items()
    }
    plays = store.read(SONGPLAYS).select("songplay_id", *(key for (key,) in dimensions))
    return chain_lookup_joins(plays, dimensions).select(
        "songplay_id", *sum(output_columns.values(), ())
    )
