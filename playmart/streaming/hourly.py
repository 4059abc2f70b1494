"""Hourly play and exact distinct listener counts, with very late rows routed to a separate table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.conditions import PAID, at_level, all_non_empty
from playmart.functions.times import (
    HOUR_MS,
    floor_to,
    ms_to_timestamp,
    month_parts,
    utc_date,
)
from playmart.operators.events import timed_plays
from playmart.operators.periods import get_affected_period
from playmart.operators.unseen import filter_new_keys
from playmart.schemas import (
    BY_MONTH,
    EVENT,
    TIMESTAMP,
    LONG,
    MONTH,
    INGEST_METADATA,
    TEXT,
    schema,
)
from playmart.sources.scratch import materialize
from playmart.sources.store import Changes, Store, Table
from playmart.streaming.batches import start_batches

_COUNTS = schema(plays=LONG, paid_plays=LONG, listeners=LONG, late_plays=LONG)
HOURLY_PLAYS = Table(
    "hourly_plays",
    schema(schema(hour_start=TIMESTAMP), _COUNTS),
    upsert_key=("hour_start",),
)
# Users already counted in each hour; ts is the start of the hour.
HOURLY_LISTENERS = Table(
    "hourly_listeners", schema(MONTH, ts=LONG, user_id=TEXT), BY_MONTH
)
LATE_PLAYS = Table("late_plays", schema(INGEST_METADATA, EVENT))


def _count_by_hour_and_user(plays: DataFrame, is_late: Column) -> DataFrame:
    return plays.groupBy(floor_to("ts", HOUR_MS).alias("ts"), "user_id").agg(
        count_if(~is_late).alias("plays"),
        count_if(~is_late & at_level(PAID)).alias("paid_plays"),
        count_if(is_late).alias("late_plays"),
    )


def _find_new_listeners(store: Store, counts: DataFrame) -> DataFrame:
    """Return new (hour, user) pairs. Late plays are excluded, which bounds the history read."""
    listeners = counts.filter((col("plays") > 0) & all_non_empty("user_id")).select(
        "ts", "user_id"
    )
    if store.is_new(HOURLY_LISTENERS):
        return listeners
    existing = store.read(HOURLY_LISTENERS).filter(
        get_affected_period(listeners).covers("ts")
    )
    return filter_new_keys(listeners, existing, listeners.columns)


def _merge_hourly_counts(store: Store, increments: DataFrame) -> DataFrame:
    hourly_increments = increments.groupBy(
        ms_to_timestamp("ts").alias("hour_start")
    ).agg(*(F.sum(name).alias(name) for name in _COUNTS.names))
    existing = store.read(HOURLY_PLAYS).select(
        "hour_start", struct(*_COUNTS.names).alias("old")
    )
    totals = {
        name: zeroifnull(name) + zeroifnull(col("old")[name]) for name in _COUNTS.names
    }
    return hourly_increments.join(existing, "hour_start", "left").withColumns(totals)


def start_hourly_plays(
    log: DataFrame, store: Store, every: str | None = None, allowance_days: int = 2
) -> StreamingQuery:
    """Maintain ``hourly_plays``. Plays more than ``allowance_days`` late go to ``late_plays``.

    Lateness is based on the delivery date, which, unlike a watermark, does not depend on
    micro-batch boundaries.
    """
    store.create(HOURLY_PLAYS, HOURLY_LISTENERS, LATE_PLAYS)
    is_late = datediff("file_date", utc_date("ts")) > allowance_days

    def build_changes(batch: DataFrame) -> Changes:
        counts = materialize(_count_by_hour_and_user(batch, is_late), "hourly-counts")
        new_listeners = _find_new_listeners(store, counts)
        increments = counts.unionByName(
            new_listeners.withColumn("listeners", lit(1)), allowMissingColumns=True
        )
        return {
            HOURLY_PLAYS: _merge_hourly_counts(store, increments),
            HOURLY_LISTENERS: new_listeners.withColumns(month_parts("ts")),
            LATE_PLAYS: batch.filter(is_late),
        }

    return start_batches(timed_plays(log), store, HOURLY_PLAYS, build_changes, every)
