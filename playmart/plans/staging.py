"""Bulk loads of raw JSON into the warehouse's typed staging tables.

An invalid line never fails a load. It is written to a quarantine table with its file path, raw text
and reject reason, in the same commit as the valid lines.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, substring, when
from pyspark.sql.types import StructType

from playmart.functions.conditions import any_of, present
from playmart.functions.json_text import json_number, json_object
from playmart.functions.text import has_content
from playmart.schemas import (
    BOOLEAN,
    EVENT,
    INT,
    LONG,
    SONG_RECORD,
    TEXT,
    camel_case,
    schema,
    subset,
)
from playmart.sources import filesystem
from playmart.sources.files import JsonKeyMapper, split_into_lines
from playmart.sources.scratch import scratch_path
from playmart.sources.store import Split, Store, Table
from playmart.sources.tables import read_for_parsing

# Maximum length of the warehouse's catalogue text columns, in code points.
COLUMN_WIDTH = 256

_EVENT_LINE = schema(arrival_no=LONG, file_path=TEXT)
_SONG_LINE = schema(file_path=TEXT, line_no=INT)
_REJECTED = schema(raw_text=TEXT, reject_reason=TEXT)

STAGING_EVENTS = Table(
    "staging_events", schema(schema(arrival_no=LONG), EVENT), large_dictionaries=True
)
# Variant for feeds that require numeric user ids. Lines with a non-numeric id are rejected.
STAGING_EVENTS_NUMERIC_USER = Table(
    "staging_events",
    schema(STAGING_EVENTS.schema, user_id=LONG),
    large_dictionaries=True,
)
STAGING_SONGS = Table(
    "staging_songs", schema(_SONG_LINE, SONG_RECORD, truncated=BOOLEAN)
)
BAD_EVENT_LINES = Table("bad_event_lines", schema(_EVENT_LINE, _REJECTED))
BAD_SONG_LINES = Table("bad_song_lines", schema(_SONG_LINE, _REJECTED))

# Matches a JSONPath to a top-level key, in dot or bracket notation.
_TOP_LEVEL_PATH = re.compile(r"""\$(?:\.(\w+)|\['([^']+)'\]|\["([^"]+)"\])""")


def read_json_paths(spark: SparkSession, path: str) -> JsonKeyMapper:
    """Read a JSONPaths file and return a function that maps column names to JSON keys.

    The file lists the paths in column order, e.g. ``{"jsonpaths": ["$.artist", ...]}``.
    """
    json_paths = json.loads(filesystem.read_text(spark, path))["jsonpaths"]
    matches = [_TOP_LEVEL_PATH.fullmatch(entry) for entry in json_paths]
    if len(matches) != len(EVENT) or not all(matches):
        raise ValueError(
            f"{path} must list one top-level key for each of {EVENT.names}"
        )
    key_by_column = dict(
        zip(EVENT.names, (match[match.lastindex] for match in matches))
    )
    return lambda column: key_by_column[column]


def parse_lines(
    lines: DataFrame, fields: StructType, key_of: JsonKeyMapper
) -> DataFrame:
    """Parse non-blank JSON lines into typed ``fields`` and add a ``reject_reason``.

    ``key_of`` maps each column to its top-level JSON key. Numeric fields may be quoted or unquoted,
    and treat an empty string as null. The reason is ``malformed`` if the line is not a single JSON
    object, ``bad_number`` if a numeric field cannot be parsed, and null for a valid line.
    """
    parsed = json_object(col("raw_text"), map(key_of, fields.names))
    raw_cols = {name: col("_object")[key_of(name)] for name in fields.names}
    numeric_cols = {
        f.name: json_number(raw_cols[f.name], f.dataType)
        for f in fields
        if f.dataType != TEXT
    }
    has_bad_number = any_of(
        (raw_cols[name] != "") & ~present(name) for name in numeric_cols
    )
    reject_reason = when(~present("_object"), "malformed").when(
        has_bad_number, "bad_number"
    )
    return (
        lines.filter(has_content(col("raw_text")))
        .withColumn("_object", parsed)
        .withColumns(raw_cols | numeric_cols)
        .withColumn("reject_reason", reject_reason)
        .drop("_object")
    )


def truncate_text_columns(
    records: DataFrame, max_length: int = COLUMN_WIDTH
) -> DataFrame:
    """Truncate song text columns to ``max_length`` and flag affected records as ``truncated``."""
    text_cols = [field.name for field in SONG_RECORD if field.dataType == TEXT]
    longest = greatest(lit(0), *(length(name) for name in text_cols))
    truncated_cols = {name: substring(name, 1, max_length) for name in text_cols}
    return records.withColumns({"truncated": longest > max_length, **truncated_cols})


def _replace_staged(
    store: Store, parsed: DataFrame, staging: Table, quarantine: Table
) -> None:
    store.create(staging, quarantine)
    is_rejected = present("reject_reason")
    lines = parsed.withColumn("raw_text", when(is_rejected, col("raw_text")))
    split = Split(lines, is_rejected, quarantine, staging)
    store.commit(replace={staging: split, quarantine: split})


def stage_event_lines(
    store: Store,
    lines: DataFrame,
    staging: Table = STAGING_EVENTS,
    key_of: JsonKeyMapper = camel_case,
) -> None:
    """Parse JSON log lines and overwrite the staged events. JSON keys default to camel case."""
    parsed = parse_lines(lines, subset(staging.schema, *EVENT.names), key_of)
    _replace_staged(store, parsed, staging, BAD_EVENT_LINES)


def stage_song_files(store: Store, files: DataFrame) -> None:
    """Parse whole song files line by line and overwrite the staged songs, matching keys by name."""
    parsed = truncate_text_columns(
        parse_lines(split_into_lines(files), SONG_RECORD, str)
    )
    _replace_staged(store, parsed, STAGING_SONGS, BAD_SONG_LINES)


def stage_tables(store: Store, log: DataFrame, catalog: DataFrame) -> None:
    """Overwrite both staging tables with already parsed sources."""
    store.create(STAGING_EVENTS, STAGING_SONGS)
    songs = truncate_text_columns(catalog).withColumn("line_no", lit(None).cast("int"))
    store.commit(replace={STAGING_EVENTS: log, STAGING_SONGS: songs})


def warehouse_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log lines and return both the staged and the rejected rows.

    Rejected rows have only ``arrival_no`` and ``reject_reason`` populated.
    """
    store = Store(spark, scratch_path(spark, "staging"))
    lines = read_for_parsing(spark, data_dir, "log_lines")
    stage_event_lines(store, lines, STAGING_EVENTS_NUMERIC_USER)
    rejected = store.read(BAD_EVENT_LINES).select("arrival_no", "reject_reason")
    return rejected.unionByName(
        store.read(STAGING_EVENTS_NUMERIC_USER), allowMissingColumns=True
    )


def warehouse_stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw song files, truncating text to the column width, and return the staged rows."""
    store = Store(spark, scratch_path(spark, "staging"))
    stage_song_files(store, read_for_parsing(spark, data_dir, "song_files"))
    return store.read(STAGING_SONGS)
