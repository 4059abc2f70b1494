"""Dry runs of incremental loads against a copy of the warehouse snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis, when

from playmart import schemas
from playmart.functions.times import month_parts
from playmart.operators.joins import lookup_join
from playmart.plans import staging, warehouse
from playmart.plans.warehouse import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.sources.scratch import materialize, scratch_path
from playmart.sources.store import Store, Table
from playmart.sources.tables import read_catalog, read_log, read_table


def restore_snapshot(store: Store, data_dir: str, *tables: Table) -> None:
    """Create the warehouse and restore ``tables`` from the ``stored_`` tables in ``data_dir``."""
    store.create(*warehouse.TABLES)
    snapshots = {
        table: read_table(store.spark, data_dir, f"stored_{table.name}")
        for table in tables
    }
    marks = {}
    if SONGPLAYS in snapshots:
        monthly_plays = snapshots[SONGPLAYS].withColumns(
            month_parts(unix_millis("start_time"))
        )
        snapshots[SONGPLAYS], marks = warehouse.track_next_id(monthly_plays)
    store.commit(replace=snapshots, marks=marks)


def _create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> tuple[Store, int]:
    store = Store(spark, scratch_path(spark, "warehouse"))
    restore_snapshot(store, data_dir, *tables)
    return store, store.version


def songs_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored songs with new catalogue songs appended and flagged ``is_new``."""
    store, base_version = _create_working_copy(spark, data_dir, SONGS)
    warehouse.insert_songs(
        store, staging.truncate_text_columns(read_catalog(spark, data_dir))
    )
    return store.read_marking_new(SONGS, base_version)


def artists_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored artists with new catalogue artists appended and flagged ``is_new``."""
    store, base_version = _create_working_copy(spark, data_dir, ARTISTS)
    warehouse.insert_artists(
        store, staging.truncate_text_columns(read_catalog(spark, data_dir))
    )
    return store.read_marking_new(ARTISTS, base_version)


def users_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users with the log's new listeners appended and flagged ``is_new``."""
    store, base_version = _create_working_copy(spark, data_dir, USERS)
    warehouse.insert_users(store, read_log(spark, data_dir))
    return store.read_marking_new(USERS, base_version)


def time_insert_new(
    spark: SparkSession, data_dir: str, second_load: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Return the per-second time dimension after two loads, with each row's ``load_no``.

    The first load covers files dated before ``second_load``; the second reprocesses the full log.
    """
    store, _ = _create_working_copy(spark, data_dir)
    log = read_log(spark, data_dir)
    warehouse.insert_time(store, log.filter(col("file_date") < second_load))
    first_load_version = store.version
    warehouse.insert_time(store, log)
    load_no = when(col("is_new"), 2).otherwise(1).alias("load_no")
    return store.read_marking_new(TIME, first_load_version).select(
        *TIME.schema.names, load_no
    )


def songplays_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplays that the log adds to the stored fact table, skipping existing ones.

    ``user_known`` flags the rows that an existence check on ``user_id`` alone would have dropped.
    """
    store, base_version = _create_working_copy(spark, data_dir, SONGPLAYS)
    users = store.read(SONGPLAYS).select("user_id").distinct()
    known_users = materialize(users.withColumn("user_known", lit(True)), "known-users")
    songs = read_table(spark, data_dir, "stored_songs")
    warehouse.insert_songplays(store, read_log(spark, data_dir), songs)
    inserted = store.read_marking_new(SONGPLAYS, base_version).filter("is_new")
    flagged = lookup_join(inserted, known_users, ["user_id"], "left").fillna(
        {"user_known": False}
    )
    return flagged.select(*schemas.SONGPLAY.names, "user_known")


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's row count before and after loading the log and catalogue."""
    store, _ = _create_working_copy(spark, data_dir, *warehouse.SNAPSHOT_TABLES)
    staging.stage_tables(
        store, read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
    return warehouse.load_star(store).filter(col("table_name") != TIME.name)
