"""Helpers for building small test datasets. All names, titles and locations are fictional."""

from __future__ import annotations

import csv
import datetime as dt
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.schemas import CSV_EVENT, EVENT, SONG_RECORD, camel_case
from playmart.sources.tables import TABLES

# Monday, 2024-11-04 at 00:00 UTC.
MONDAY = dt.datetime(2024, 11, 4)
MONDAY_MS = 1_730_678_400_000


def at(ms: int) -> dt.datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def make_event(**overrides) -> dict:
    """Build a valid play event for the default song from ``make_song_record``."""
    return {
        "file_path": "log_data/2024/11/2024-11-04-events.json",
        "file_date": MONDAY.date(),
        "artist": "Ola Vex",
        "auth": "Logged In",
        "first_name": "Ana",
        "gender": "F",
        "item_in_session": 0,
        "last_name": "Brik",
        "length": 200.5,
        "level": "free",
        "location": "Aa-Bb, QB-QD",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.7e12,
        "session_id": 1,
        "song": "Low Tide",
        "status": 200,
        "ts": MONDAY_MS,
        "user_agent": '"Tune/5.0 (Slate 11; x64)"',
        "user_id": "1",
    } | overrides


def make_song_record(**overrides) -> dict:
    """Build a valid song record."""
    return {
        "file_path": "song_data/A/B/C/TRABC.json",
        "file_date": MONDAY.date(),
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": 10.0,
        "artist_longitude": 20.0,
        "artist_location": "Aa, QB",
        "artist_name": "Ola Vex",
        "song_id": "SO1",
        "title": "Low Tide",
        "duration": 200.5,
        "year": 1999,
    } | overrides


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    numbered_rows = [{"arrival_no": index} | row for index, row in enumerate(rows)]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; ``arrival_no`` defaults to the row index."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def event_json(row: dict) -> str:
    return json.dumps({camel_case(name): row[name] for name in EVENT.names})


def song_record_to_json(row: dict) -> str:
    return json.dumps({name: row[name] for name in SONG_RECORD.names})


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")


def write_input_root(
    root: Path, song_records: Iterable[dict], *daily_events: Iterable[dict]
) -> str:
    """Write one JSON file per song and per day of events, using the app's directory layout."""
    for index, row in enumerate(song_records):
        write_lines(
            root / f"song_data/A/B/C/TR{index:03}.json", [song_record_to_json(row)]
        )
    for day, events in enumerate(daily_events, MONDAY.day):
        path = root / f"log_data/2024/11/2024-11-{day:02}-events.json"
        write_lines(path, map(event_json, events))
    return str(root)


def write_csv(path: Path, rows: Iterable[dict], line_end: str = "\r\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(map(camel_case, CSV_EVENT.names))
        writer.writerows([row[name] for name in CSV_EVENT.names] for row in rows)
