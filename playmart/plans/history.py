"""Listening history, denormalised into three tables: one per query pattern.

Each table is range-partitioned and sorted by its key. Lookups can therefore skip most data using
Parquet statistics, and a skewed key simply spans several files. Rows are deduplicated by key,
keeping the highest arrival number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.functions.conditions import all_of, all_non_empty
from playmart.functions.text import parse_decimal, parse_id, parse_item
from playmart.operators.dedup import last_per_key
from playmart.operators.events import scan_sessions
from playmart.operators.ranking import number_rows
from playmart.operators.scans import position
from playmart.operators.unions import union_with_label
from playmart.plans.consolidation import PLAY_FILE, consolidate, read_play_file
from playmart.schemas import FLOAT, INT, LONG, schema, subset
from playmart.sources.files import number_arrivals, read_csv_events
from playmart.sources.scratch import materialize, scratch_path
from playmart.sources.store import Store, Table
from playmart.sources.tables import read_table

_TEXT_PLAY = schema(PLAY_FILE, arrival_no=LONG)
_TYPED_PLAY = schema(
    _TEXT_PLAY, session_id=LONG, user_id=LONG, item_in_session=INT, length=FLOAT
)
_PARSERS = {
    "session_id": parse_id,
    "user_id": parse_id,
    "item_in_session": parse_item,
    "length": parse_decimal,
}


def _lookup_table(name: str, key: tuple[str, ...], *value_columns: str) -> Table:
    table_schema = subset(_TYPED_PLAY, *key, *value_columns, "arrival_no")
    return Table(name, table_schema, upsert_key=key, newest_by="arrival_no")


BY_ITEM = _lookup_table(
    "by_item", ("session_id", "item_in_session"), "artist", "song", "length"
)
BY_PLAYLIST = _lookup_table(
    "by_playlist",
    ("session_id", "user_id", "item_in_session"),
    "artist",
    "song",
    "first_name",
    "last_name",
)
BY_SONG = _lookup_table("by_song", ("song", "user_id"), "first_name", "last_name")
TABLES = (BY_ITEM, BY_PLAYLIST, BY_SONG)


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table that holds the plays rejected by ``table`` as raw strings."""
    return Table(f"{table.name}_quarantine", _TEXT_PLAY, upsert_key=("arrival_no",))


def load(
    store: Store, plays: DataFrame, *tables: Table, all_numbers: bool = False
) -> None:
    """Upsert raw plays that have an artist into the tables, in one commit.

    Each table quarantines plays with an empty key or an unparseable value in a numeric column it
    uses. With ``all_numbers``, every numeric column must parse, keeping the tables consistent.
    """
    store.create(*tables, *map(quarantine_of, tables))
    plays = plays.filter(all_non_empty("artist"))
    numeric_columns = {name: parse(name) for name, parse in _PARSERS.items()}
    changes = {}
    for table in tables:
        key, columns = table.upsert_key, table.schema.names
        required = (
            numeric_columns[name]
            for name in numeric_columns
            if all_numbers or name in columns
        )
        is_valid = all_non_empty(*key) & all_of(
            column.isNotNull() for column in required
        )
        latest = last_per_key(
            plays.filter(is_valid).withColumns(numeric_columns).select(*columns), key
        )
        changes[table] = latest.repartitionByRange(*key).sortWithinPartitions(*key)
        changes[quarantine_of(table)] = plays.filter(~is_valid)
    store.commit(append=changes)


def _with_playlist_position(items: DataFrame) -> DataFrame:
    session_key = BY_PLAYLIST.upsert_key[:2]
    item_col = "item_in_session"
    numbered = scan_sessions(items, session_key, place=position())
    position_col = col("place").cast("int").alias("position")
    return numbered.select(
        *session_key,
        item_col,
        position_col,
        "artist",
        "song",
        "first_name",
        "last_name",
    )


def get_song_at_item(store: Store, session_id: int, item: int) -> DataFrame:
    """Return the artist, song and length for the given session item."""
    matches_item = (col("session_id") == session_id) & (col("item_in_session") == item)
    return store.read(BY_ITEM).filter(matches_item).select("artist", "song", "length")


def get_playlist(store: Store, user_id: int, session_id: int) -> DataFrame:
    """Return a user's plays in a session, with the user's name and each song's ``position``."""
    in_session = (col("session_id") == session_id) & (col("user_id") == user_id)
    items = _with_playlist_position(store.read(BY_PLAYLIST).filter(in_session))
    return items.drop(*BY_PLAYLIST.upsert_key)


def get_song_listeners(store: Store, song: str) -> DataFrame:
    """Return the names of all users who played a title, with ``position`` ordered by user id."""
    listeners = store.read(BY_SONG).filter(col("song") == song)
    numbered = number_rows(listeners, ["user_id"], "place", start=1)
    return numbered.select(
        col("place").cast("int").alias("position"), "first_name", "last_name"
    )


def query_history_from_csv(
    spark: SparkSession,
    csv_path: str,
    session_item: tuple[int, int],
    user_session: tuple[int, int],
    song: str,
    stamped: bool = False,
) -> DataFrame:
    """Load CSV event files into temporary tables and run the three history queries.

    The ``question`` column identifies the query: 1 for ``get_song_at_item``, 2 for
    ``get_playlist`` and 3 for ``get_song_listeners``.
    """
    work_dir = scratch_path(spark, "history")
    events = read_csv_events(spark, csv_path, stamped=stamped)
    consolidate(events if stamped else number_arrivals(events), work_dir, stamped=True)
    store = Store(spark, f"{work_dir}/tables")
    plays = materialize(read_play_file(spark, work_dir, stamped=True), "plays")
    load(store, plays, *TABLES, all_numbers=True)

    query_results = {
        1: get_song_at_item(store, *session_item).select(lit(1).alias("position"), "*"),
        2: get_playlist(store, *user_session),
        3: get_song_listeners(store, song),
    }
    result = materialize(union_with_label("question", query_results), "answers")
    store.drop(*TABLES)
    return result


def _load_from_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = Store(spark, scratch_path(spark, "history"))
    load(store, read_table(spark, data_dir, "event_export"), table)
    return store.read(table).drop("arrival_no")


def song_in_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of songs by session and item."""
    return _load_from_export(spark, data_dir, BY_ITEM)


def session_playlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of playlists by user and session, numbered in listening order."""
    return _with_playlist_position(_load_from_export(spark, data_dir, BY_PLAYLIST))


def song_listeners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of listeners by song title."""
    return _load_from_export(spark, data_dir, BY_SONG)
