"""Deduplicate the event stream, regardless of how often or how late events are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.conditions import present
from playmart.functions.times import month_parts
from playmart.operators.events import EVENT_KEY
from playmart.operators.periods import get_affected_period
from playmart.operators.unseen import deduplicate_new_rows, deduplicate_new_wide_rows
from playmart.schemas import BY_MONTH, EVENT, MONTH, INGEST_METADATA, schema
from playmart.sources.files import number_arrivals
from playmart.sources.store import Changes, Store, Table
from playmart.streaming.batches import start_batches

DEDUP_KEY = (*EVENT_KEY, "ts")
EVENTS = Table("events", schema(INGEST_METADATA, EVENT, MONTH), BY_MONTH, sort_by="ts")
UNKEYED_EVENTS = Table("unkeyed_events", schema(INGEST_METADATA, EVENT))


def start_dedup(
    log: DataFrame, store: Store, every: str | None = None, stamped: bool = False
) -> StreamingQuery:
    """Append the first event per ``DEDUP_KEY``; rows with incomplete keys go to ``unkeyed_events``.

    The output table doubles as deduplication state, so even very late duplicates are detected.
    """
    store.create(EVENTS, UNKEYED_EVENTS)

    def build_changes(batch: DataFrame) -> Changes:
        df = batch if stamped else number_arrivals(batch, store.next_arrival_no())
        has_key = present(*DEDUP_KEY)
        existing_events = store.read(EVENTS)
        if not store.is_new(EVENTS):
            existing_events = existing_events.filter(
                get_affected_period(df).covers("ts")
            )
        new_events = deduplicate_new_wide_rows(
            df.filter(has_key), existing_events, DEDUP_KEY
        )
        unkeyed = deduplicate_new_rows(
            df.filter(~has_key), store.read(UNKEYED_EVENTS), ["arrival_no"]
        )
        return {
            EVENTS: new_events.withColumns(month_parts("ts")),
            UNKEYED_EVENTS: unkeyed,
        }

    return start_batches(log, store, EVENTS, build_changes, every)
