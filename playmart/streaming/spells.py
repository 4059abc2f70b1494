"""Sessionize each user's plays into listening spells separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import MINUTE_MS, floor_div, ms_to_timestamp, month_parts
from playmart.operators.events import user_plays
from playmart.operators.intervals import with_chain_start
from playmart.operators.periods import Period, get_affected_period
from playmart.operators.unseen import filter_new_keys
from playmart.schemas import BY_MONTH, LONG, MONTH, TEXT, schema
from playmart.sources.scratch import materialize
from playmart.sources.store import Changes, Store, Table
from playmart.streaming.batches import start_batches

MAX_INACTIVITY_GAP_MS = 30 * MINUTE_MS

SPELL_PLAYS = Table(
    "spell_plays", schema(MONTH, user_id=TEXT, ts=LONG), BY_MONTH, sort_by="ts"
)
# A spell that is merged into a longer one is upserted as a tombstone (plays = 0).
SPELLS = Table(
    "spells",
    schema(user_id=TEXT, started=LONG, ended=LONG, plays=LONG),
    upsert_key=("ended", "started", "user_id"),
)


def read_spells(store: Store) -> DataFrame:
    """Read all users' spells, including those that are still open."""
    spells = store.read(SPELLS).filter(col("plays") > 0)
    return spells.withColumns(
        {name: ms_to_timestamp(name) for name in ("started", "ended")}
    )


def _get_candidate_spells(store: Store, plays: DataFrame, period: Period) -> DataFrame:
    """Return a superset of the stored spells that the plays could extend or merge."""
    overlaps = (col("ended") >= period.first_ms) & (col("started") <= period.last_ms)
    spells = store.read(SPELLS).filter(overlaps).filter("plays > 0")
    return spells.join(plays.select("user_id").distinct(), "user_id", "left_semi")


def _compute_spell_changes(new_plays: DataFrame, stored_spells: DataFrame) -> DataFrame:
    """Return the spells with new plays, plus tombstones for the stored spells they supersede."""
    # Plays in the same gap-sized time bucket always share a spell, so pre-aggregating limits each
    # user to 48 intervals per day, regardless of play count.
    new_intervals = (
        new_plays.groupBy(
            "user_id", floor_div("ts", MAX_INACTIVITY_GAP_MS).alias("slot")
        )
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            count("*").alias("plays"),
        )
        .select(*stored_spells.columns, lit(True).alias("is_new"))
    )
    intervals = new_intervals.unionByName(
        stored_spells.withColumn("is_new", lit(False))
    )
    spell_window = Window.partitionBy("user_id", "chain_start")
    merged_spell = struct(
        col("chain_start").alias("started"),
        F.max("ended").over(spell_window).alias("ended"),
        F.sum("plays").over(spell_window).alias("plays"),
    )
    tombstone = when(~col("is_new"), struct("started", "ended", lit(0).alias("plays")))
    return (
        with_chain_start(intervals, ["user_id"], MAX_INACTIVITY_GAP_MS)
        .withColumns(
            {"whole": merged_spell, "grew": bool_or("is_new").over(spell_window)}
        )
        .filter("grew")
        .select("user_id", inline(array_compact(array("whole", tombstone))))
        # Deduplicate: each interval emits its merged spell, which overrides a same-key tombstone.
        .groupBy(*SPELLS.upsert_key)
        .agg(F.max("plays").alias("plays"))
    )


def start_spells(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``spells``. A late play may extend a spell or merge two; duplicates count once."""
    store.create(SPELL_PLAYS, SPELLS)

    def build_changes(batch: DataFrame) -> Changes:
        period = get_affected_period(batch, MAX_INACTIVITY_GAP_MS)
        existing = store.read(SPELL_PLAYS).filter(period.covers("ts"))
        plays = materialize(
            filter_new_keys(batch.distinct(), existing, batch.columns), "new-plays"
        )
        return {
            SPELL_PLAYS: plays.withColumns(month_parts("ts")),
            SPELLS: _compute_spell_changes(
                plays, _get_candidate_spells(store, plays, period)
            ),
        }

    return start_batches(
        user_plays(log).select("user_id", "ts"), store, SPELLS, build_changes, every
    )
