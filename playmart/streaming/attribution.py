"""Attribute each upgrade to the songs the user played in the preceding hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.conditions import (
    UPGRADE_PAGE,
    has_time_and_user,
    is_play,
    on_page,
    present,
)
from playmart.functions.times import HOUR_MS, floor_div, ms_to_timestamp, month_parts
from playmart.operators.events import SONG_KEY
from playmart.operators.joins import lookup_join
from playmart.operators.periods import get_affected_period
from playmart.operators.unseen import filter_new_keys
from playmart.schemas import BY_MONTH, TIMESTAMP, LONG, MONTH, TEXT, schema
from playmart.sources.scratch import materialize
from playmart.sources.store import Changes, Store, Table
from playmart.streaming.batches import start_batches

LOOK_BACK_MS = HOUR_MS

_UPGRADE = schema(user_id=TEXT, ts=LONG)
_PLAY = schema(_UPGRADE, artist=TEXT, song=TEXT)
_PAIR = schema(
    user_id=TEXT, upgraded_at=TIMESTAMP, played_at=TIMESTAMP, artist=TEXT, song=TEXT
)
SEEN_UPGRADES = Table("seen_upgrades", schema(_UPGRADE, MONTH), BY_MONTH)
SEEN_PLAYS = Table("seen_plays", schema(_PLAY, MONTH), BY_MONTH, sort_by="ts")
UPGRADE_PLAYS = Table("upgrade_plays", _PAIR)


def join_plays_to_upgrades(plays: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Join each upgrade to the user's plays in the preceding hour, with both bounds inclusive.

    The join key is user and hour bucket, so a play is only compared with two hours of upgrades.
    """
    hour = floor_div("ts", LOOK_BACK_MS)
    upgrade_buckets = upgrades.select(
        "user_id",
        col("ts").alias("upgrade_ts"),
        explode(array(hour - 1, hour)).alias("hour"),
    )
    candidates = lookup_join(
        plays.withColumn("hour", hour), upgrade_buckets, ["user_id", "hour"]
    )
    return candidates.filter(
        (col("upgrade_ts") - col("ts")).between(0, LOOK_BACK_MS)
    ).select(
        "user_id",
        ms_to_timestamp("upgrade_ts").alias("upgraded_at"),
        ms_to_timestamp("ts").alias("played_at"),
        *SONG_KEY,
    )


def _compute_attribution_changes(store: Store, batch: DataFrame) -> Changes:
    """Compute a batch's changes, deduplicating the few joined pairs instead of all the plays."""
    period = get_affected_period(batch, LOOK_BACK_MS)
    old_plays = store.read(SEEN_PLAYS).filter(period.covers("ts")).select(*_PLAY.names)
    old_upgrades = (
        store.read(SEEN_UPGRADES).filter(period.covers("ts")).select(*_UPGRADE.names)
    )
    emitted = store.read(UPGRADE_PLAYS).filter(
        col("played_at") >= ms_to_timestamp(lit(period.first_ms))
    )

    plays = batch.filter(is_play()).select(*_PLAY.names)
    upgrades = materialize(
        batch.filter(~is_play()).select(*_UPGRADE.names).distinct(), "upgrades"
    )
    new_play_pairs = join_plays_to_upgrades(plays, old_upgrades.unionByName(upgrades))
    old_play_pairs = join_plays_to_upgrades(old_plays, upgrades)
    pairs = new_play_pairs.unionByName(old_play_pairs).distinct()
    return {
        SEEN_PLAYS: plays.withColumns(month_parts("ts")),
        SEEN_UPGRADES: upgrades.withColumns(month_parts("ts")),
        UPGRADE_PLAYS: filter_new_keys(pairs, emitted, _PAIR.names),
    }


def start_attribution(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each upgrade-play pair exactly once, as soon as both events have arrived."""
    store.create(SEEN_UPGRADES, SEEN_PLAYS, UPGRADE_PLAYS)
    is_relevant = has_time_and_user() & (
        on_page(UPGRADE_PAGE) | (is_play() & present(*SONG_KEY))
    )
    events = log.filter(is_relevant).select("page", *_PLAY.names)
    return start_batches(
        events,
        store,
        UPGRADE_PLAYS,
        lambda batch: _compute_attribution_changes(store, batch),
        every,
    )
