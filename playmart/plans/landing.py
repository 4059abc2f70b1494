"""Ingest source files into the data directory that all reports and models read from.

Each source is landed twice: parsed for the reports, and as raw text for the staging jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct, to_csv

from playmart.functions.conditions import present
from playmart.functions.csv_text import RFC_4180
from playmart.operators.ranking import number_rows
from playmart.plans import warehouse
from playmart.schemas import CSV_EVENT
from playmart.sources import files
from playmart.sources.sinks import overwrite
from playmart.sources.store import Store
from playmart.sources.tables import TABLES, table_path


def _overwrite_table(data_dir: str, name: str, df: DataFrame) -> None:
    overwrite(
        df.select(*TABLES[name].names).to(TABLES[name]), table_path(data_dir, name)
    )


def _overwrite_with_parsed(data_dir: str, name: str, records: DataFrame) -> None:
    _overwrite_table(data_dir, name, records.filter(~present("unparsed")))


def land_json(spark: SparkSession, input_root: str, data_dir: str) -> None:
    """Overwrite ``song_catalog``, ``song_files``, ``listen_log`` and ``log_lines``."""
    song_path = f"{input_root}/{files.SONG_FOLDER}"
    log_path = f"{input_root}/{files.LOG_FOLDER}"
    songs = files.read_json_songs(spark, song_path)
    events = files.read_json_events(spark, log_path)
    _overwrite_with_parsed(data_dir, "song_catalog", files.number_arrivals(songs))
    _overwrite_with_parsed(data_dir, "listen_log", files.number_arrivals(events))
    song_files = files.read_whole_files(
        spark, input_root, files.SONG_FOLDER, with_empty=True
    )
    _overwrite_table(data_dir, "song_files", song_files)
    _overwrite_table(
        data_dir,
        "log_lines",
        files.number_arrivals(files.read_json_lines(spark, log_path)),
    )


def land_csv(spark: SparkSession, csv_path: str, data_dir: str) -> None:
    """Overwrite ``event_export`` and ``csv_lines`` from the CSV files under ``csv_path``."""
    records = files.number_arrivals(files.read_csv_events(spark, csv_path))
    _overwrite_with_parsed(data_dir, "event_export", records)
    quoted = to_csv(struct(*CSV_EVENT.names), {**RFC_4180, "quoteAll": "true"})
    text = coalesce("unparsed", quoted)
    lines = records.select("arrival_no", "file_path", text.alias("raw_text"))
    numbered = number_rows(
        lines, ["arrival_no"], "line_no", start=1, group=["file_path"]
    )
    _overwrite_table(data_dir, "csv_lines", numbered)


def snapshot_warehouse(store: Store, data_dir: str) -> None:
    """Overwrite the ``stored_`` tables with a snapshot of the current warehouse."""
    for table in warehouse.SNAPSHOT_TABLES:
        _overwrite_table(data_dir, f"stored_{table.name}", store.read(table))
