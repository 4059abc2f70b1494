"""Incremental play counts per day and song that handle late, duplicate and corrected events.

An event's current version is the one that arrived last. A store holds the event versions and the
published changes, whose deltas sum to the counts for any day. The rollup itself is a plain Parquet
table partitioned by day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from playmart.functions.conditions import any_of, is_play, present
from playmart.functions.times import month_parts, utc_date
from playmart.operators.events import EVENT_KEY, SONG_KEY
from playmart.operators.joins import fits_broadcast
from playmart.operators.periods import Period, get_affected_period
from playmart.operators.sieves import sieve_of, sift
from playmart.schemas import BY_MONTH, DATE, EVENT, LONG, MONTH, TEXT, schema, subset
from playmart.sources.rewrites import FolderTable
from playmart.sources.scratch import materialize, scratch_path, scratch_scope
from playmart.sources.store import Store, Table
from playmart.sources.tables import read_log

_DEDUP_KEY = (*EVENT_KEY, "ts")
_DAY_AND_SONG = schema(play_date=DATE, artist=TEXT, song=TEXT)

# Every event version that has ever been current. Artist and song are null for non-play versions.
EVENT_VERSIONS = Table(
    "event_versions",
    schema(subset(EVENT, *_DEDUP_KEY, *SONG_KEY), MONTH, arrival_no=LONG),
    BY_MONTH,
    sort_by="ts",
)
ROLLUP_CHANGES = Table(
    "rollup_changes",
    schema(
        schema(delivery_week=DATE), _DAY_AND_SONG, plays_before=LONG, plays_after=LONG
    ),
)


def get_rollup_table(store: Store) -> FolderTable:
    """Return the table of ``plays`` per day and song. Zero counts are not stored."""
    rollup_schema = schema(_DAY_AND_SONG, plays=LONG)
    return FolderTable(
        store.spark, f"{store.root}/song_days", rollup_schema, ("play_date",)
    )


def _prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Return a superset of the stored rows that share a key with ``incoming``.

    ``time_col`` must be part of the key.
    """
    if fits_broadcast(stored):
        return stored
    late_rows = incoming.filter(col(time_col) <= stored.agg(F.max(time_col)).scalar())
    return sift(stored, key, sieve_of(late_rows.to(subset(stored.schema, *key)), key))[
        0
    ]


def _find_newer_versions(
    store: Store, incoming: DataFrame, period: Period
) -> DataFrame:
    """Return the events whose current version changes, with ``before`` and ``after`` structs."""
    stored = store.read(EVENT_VERSIONS).filter(period.covers("ts"))
    candidates = _prefilter_stored_rows(stored, incoming, _DEDUP_KEY, "ts")
    versions = candidates.withColumn("stored", lit(True)).unionByName(incoming, True)
    version = struct("arrival_no", *SONG_KEY)
    events = versions.groupBy(*_DEDUP_KEY).agg(
        F.max(when(col("stored"), version)).alias("before"),
        F.max(version).alias("after"),
    )
    return events.filter(~col("after").eqNullSafe(col("before")))


def _to_deltas(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        *_DAY_AND_SONG.names, "plays_after - plays_before AS plays"
    )


def _read_published_deltas(store: Store, period: Period) -> DataFrame:
    """Read the ``plays`` deltas published by earlier deliveries for the days in ``period``."""
    date_ranges = (
        [utc_date(lit(bound).cast(LONG)) for bound in bounds]
        for bounds in period.ranges
    )
    in_period = any_of(col("play_date").between(*bounds) for bounds in date_ranges)
    return _to_deltas(store.read(ROLLUP_CHANGES).filter(in_period))


def _compute_rollup_changes(
    newer_versions: DataFrame, published_deltas: DataFrame
) -> DataFrame:
    def build_delta(version_col: str, delta: int) -> Column:
        return struct(
            lit(delta).alias("gain"), *(f"{version_col}.{name}" for name in SONG_KEY)
        )

    delta_cols = inline(array(build_delta("before", -1), build_delta("after", 1)))
    new_deltas = newer_versions.select(
        utc_date("ts").alias("play_date"), delta_cols
    ).filter(present(*SONG_KEY))
    prior_deltas = _prefilter_stored_rows(
        published_deltas, new_deltas, _DAY_AND_SONG.names, "play_date"
    )
    plays_before = zeroifnull(F.sum("plays"))
    net_delta = zeroifnull(F.sum("gain"))
    by_key = prior_deltas.unionByName(new_deltas, True).groupBy(*_DAY_AND_SONG.names)
    counts = by_key.agg(
        plays_before.alias("plays_before"),
        (plays_before + net_delta).alias("plays_after"),
    )
    return counts.filter(col("plays_before") != col("plays_after"))


def apply_delivery(store: Store, delivery: DataFrame, week: dt.date) -> None:
    """Apply a log delivery to the rollup and publish the counts that changed.

    Only changed day partitions are rewritten, without recounting their other events. Versions and
    changes are committed atomically as the last step, so an interrupted run can be retried with the
    same delivery. The operation is idempotent.
    """
    store.create(EVENT_VERSIONS, ROLLUP_CHANGES)
    rollup = get_rollup_table(store)
    key = _DAY_AND_SONG.names
    is_countable = is_play() & present(*SONG_KEY)
    incoming = delivery.filter(present(*_DEDUP_KEY)).select(
        *_DEDUP_KEY,
        "arrival_no",
        *(when(is_countable, col(name)).alias(name) for name in SONG_KEY),
    )
    period = get_affected_period(incoming)
    published_deltas = _read_published_deltas(store, period)
    with scratch_scope(store.spark):
        newer_versions = materialize(
            _find_newer_versions(store, incoming, period), "events"
        )
        changes = materialize(
            _compute_rollup_changes(newer_versions, published_deltas), "changes"
        )

        changed_partitions = rollup.partitions_of(changes)
        deltas = published_deltas.union(_to_deltas(changes)).filter(
            rollup.is_in(changed_partitions)
        )
        total_plays = F.sum("plays").alias("plays")
        empty_partitions = rollup.partitions_of(
            deltas.groupBy("play_date").agg(total_plays).filter("plays = 0")
        )
        # A single shuffle both aggregates the deltas and clusters each day into a few files.
        play_counts = deltas.repartitionByRange(*key).groupBy(*key).agg(total_plays)
        rollup.overwrite(play_counts.filter("plays > 0"), empty_partitions)

        store.commit(
            append={
                EVENT_VERSIONS: newer_versions.select(
                    *_DEDUP_KEY, "after.*"
                ).withColumns(month_parts("ts")),
                ROLLUP_CHANGES: changes.withColumn("delivery_week", lit(week)),
            }
        )


def song_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log in weekly batches and return every change to the plays per day and song."""
    store = Store(spark, scratch_path(spark, "song-rollup"))
    log = read_log(spark, data_dir)
    store.create(ROLLUP_CHANGES)
    for (week_start,) in sorted(
        log.select(trunc("file_date", "week")).distinct().collect()
    ):
        in_week = col("file_date").between(
            week_start, week_start + dt.timedelta(days=6)
        )
        apply_delivery(store, log.filter(in_week), week_start)
    return store.read(ROLLUP_CHANGES)
