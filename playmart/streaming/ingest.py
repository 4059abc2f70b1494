"""Incrementally load the keyed star schema as song and log files arrive.

Unless the input already has arrival numbers (``stamped``), each batch is numbered by path and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from playmart.plans import star
from playmart.sources.files import materialize_records
from playmart.sources.store import Changes, Store
from playmart.streaming.batches import start_batches


def start_catalog_ingest(
    records: DataFrame, store: Store, every: str | None = None, stamped: bool = False
) -> StreamingQuery:
    """Insert each new song and artist from its first record; quarantine records without IDs."""
    store.create(*star.TABLES)

    def build_changes(batch: DataFrame) -> Changes:
        return star.song_changes(
            store, materialize_records(batch, stamped, store.next_arrival_no())
        )

    return start_batches(records, store, star.SONGS, build_changes, every)


def start_log_ingest(
    events: DataFrame, store: Store, every: str | None = None, stamped: bool = False
) -> StreamingQuery:
    """Load songplays and the time and user dimensions in a single commit per batch.

    Plays are deduplicated by user, session and timestamp, keeping the first to arrive. Songs are
    resolved against a snapshot of the store's catalog taken when the job starts.
    """
    store.create(*star.TABLES)
    song_index = star.song_index(store)

    def build_changes(batch: DataFrame) -> Changes:
        parsed = materialize_records(batch, stamped, store.next_arrival_no())
        return star.event_changes(store, parsed, song_index, star.STREAM_RULES)

    return start_batches(events, store, star.SONGPLAYS, build_changes, every)


def read_artists(store: Store) -> DataFrame:
    """Read the ingested artists with a ``songs`` count, based on each song's first record."""
    song_counts = (
        store.read(star.SONGS).groupBy("artist_id").agg(count("*").alias("songs"))
    )
    artists = store.read(star.ARTISTS).drop("file_path")
    return artists.join(song_counts, "artist_id", "left").fillna({"songs": 0})
