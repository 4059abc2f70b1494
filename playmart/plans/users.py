"""User subscription levels as a slowly changing dimension: Type 1 (upsert) or Type 2 (history)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    struct,
    when,
)

from playmart.functions.conditions import has_time_and_user, present
from playmart.functions.times import DAY_MS, floor_div, ms_to_timestamp
from playmart.operators.dedup import first_per_key, last_per_key
from playmart.operators.dimensions import PERSON_COLUMNS, build_user_records
from playmart.operators.events import user_plays
from playmart.operators.joins import hot_keys, lookup_join
from playmart.operators.scans import lead, position, lag, scan_groups
from playmart.plans.warehouse import USERS
from playmart.schemas import TEXT, schema
from playmart.sources.scratch import materialize, scratch_path, scratch_scope
from playmart.sources.sinks import save
from playmart.sources.store import Store, Table
from playmart.sources.tables import read_log, read_table

# Users inserted or updated by the most recent merge.
USER_ACTIONS = Table("user_actions", schema(user_id=TEXT, action=TEXT))


def merged_users(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per user who is stored or has a play, with the merge ``action``.

    For existing users, only the level is updated, from their latest play with a non-null level.
    Stored rows are deduplicated by keeping the first per user, ordered by level and then by name.
    """
    sort_cols = [asc_nulls_last(name) for name in ("level", *PERSON_COLUMNS)]
    existing_users = first_per_key(stored, ["user_id"], sort_cols)
    incoming_users = build_user_records(user_plays(log), skip_null_levels=True)
    old, new = (
        df.select("user_id", struct(*PERSON_COLUMNS, "level").alias(name))
        for df, name in ((existing_users, "old"), (incoming_users, "new"))
    )
    level = coalesce("new.level", "old.level")
    action = (
        when(~present("old"), "inserted")
        .when(level.eqNullSafe(col("old.level")), "unchanged")
        .otherwise("updated")
    )
    person_cols = (coalesce("old", "new")[name].alias(name) for name in PERSON_COLUMNS)
    return old.join(new, "user_id", "full").select(
        "user_id", *person_cols, level.alias("level"), action.alias("action")
    )


def merge_users(store: Store, log: DataFrame) -> None:
    """Atomically upsert the log's users into the warehouse. Readers never see a partial update."""
    store.create(USER_ACTIONS)
    with scratch_scope(store.spark):
        merged = materialize(merged_users(store.read(USERS), log), "merged-users")
        changed = merged.filter(col("action") != "unchanged")
        store.commit(replace={USERS: merged, USER_ACTIONS: changed})


def _get_level_change_candidates(log: DataFrame) -> DataFrame:
    """Return each user's level at the timestamps where it may have changed.

    These are the first timestamp of each single-level day and every timestamp of other days.
    """
    user_day_key = ["user_id", "day"]
    output_cols = ["user_id", "ts", "level"]
    events = log.filter(has_time_and_user() & present("level")).select(
        *output_cols, "arrival_no", floor_div("ts", DAY_MS).alias("day")
    )
    by_level = events.groupBy(*user_day_key, "level").agg(F.min("ts").alias("ts"))
    days = by_level.groupBy(*user_day_key).agg(
        F.min("ts").alias("ts"),
        F.min("level").alias("level"),
        count("*").alias("levels"),
    )
    days = materialize(days, "days")
    mixed_day_events = lookup_join(
        events,
        days.filter("levels > 1").select(*user_day_key),
        user_day_key,
        "left_semi",
    )
    latest_per_ts = last_per_key(mixed_day_events, ["user_id", "ts"]).select(
        *output_cols
    )
    return days.filter("levels = 1").select(*output_cols).unionByName(latest_per_ts)


def level_history(log: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 level history in event time, with no gaps or overlaps.

    If a user has several events with the same timestamp, the last to arrive takes precedence.
    """
    levels = materialize(_get_level_change_candidates(log), "levels")
    scan_by_user = partial(
        scan_groups, group=["user_id"], order=["ts"], hot=hot_keys(levels, ["user_id"])
    )
    with_previous = scan_by_user(levels, level_before=lag("level"))
    changes = with_previous.filter(~col("level").eqNullSafe(col("level_before")))
    versions = scan_by_user(
        materialize(changes, "changes"), version=position(), until=lead("ts")
    )
    return versions.select(
        "user_id",
        col("version").cast("int"),
        "level",
        ms_to_timestamp("ts").alias("valid_from"),
        ms_to_timestamp("until").alias("valid_to"),
        isnull("until").alias("is_current"),
    )


def users_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a copy of the stored users and return each user with the merge action."""
    store = Store(spark, scratch_path(spark, "warehouse"))
    store.create(USERS, USER_ACTIONS)
    store.commit(replace={USERS: read_table(spark, data_dir, "stored_users")})
    merge_users(store, read_log(spark, data_dir))
    merged = store.read(USERS).join(store.read(USER_ACTIONS), "user_id", "left")
    return merged.fillna({"action": "unchanged"})


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's subscription level."""
    return save(
        level_history(read_log(spark, data_dir)), scratch_path(spark, "level-history")
    )
