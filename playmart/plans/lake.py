"""Data lake: a star schema in plain Parquet, fully rebuilt from all JSON files on every run.

Records are not deduplicated. Plays are joined to songs by title and, independently, to artists by
name. Each table is overwritten, so an interrupted run can simply be restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playmart import schemas
from playmart.functions.conditions import is_play, present
from playmart.functions.text import empty_as_null
from playmart.functions.times import (
    WeekdayNumbering,
    ms_to_timestamp,
    month_parts,
    time_parts,
)
from playmart.operators.dimensions import ARTIST_FIELDS, PERSON_COLUMNS
from playmart.operators.events import SONG_KEY
from playmart.operators.joins import SALT, with_salt
from playmart.operators.matching import match_by_title_and_name
from playmart.operators.unions import union_with_label
from playmart.parallel import run_concurrently
from playmart.schemas import BY_MONTH, PLAY_CONTEXT, TEXT, schema, subset
from playmart.session import shuffle_width
from playmart.sources.files import (
    LOG_FOLDER,
    SONG_FOLDER,
    read_json_events,
    read_json_songs,
)
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.sinks import overwrite
from playmart.sources.small_partitions import (
    overwrite_small_partitions,
    read_small_partitions,
)

STAR_TABLES = {
    "songs": schemas.SONG,
    "artists": subset(schemas.SONG_RECORD, "artist_id", *ARTIST_FIELDS),
    "users": schemas.USER,
    "time": schemas.TIME,
    "songplays": schema(
        subset(schemas.SONGPLAY, "start_time"), schemas.MONTH, schemas.SONGPLAY[1:]
    ),
}
_UNPARSED = schema(file_path=TEXT, unparsed=TEXT)
TABLES = {**STAR_TABLES, "unparsed_songs": _UNPARSED, "unparsed_events": _UNPARSED}

SONG_PARTITIONS = ("year", "artist_id")


def read_lake_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a lake table, keeping the declared types and positions of its partition columns."""
    if name == "songs":
        return read_small_partitions(
            spark, f"{root}/{name}", TABLES[name], SONG_PARTITIONS
        )
    return (
        spark.read.schema(TABLES[name])
        .parquet(f"{root}/{name}")
        .select(*TABLES[name].names)
    )


def _write(
    root: str, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> None:
    write = (
        overwrite_small_partitions
        if tuple(partition_by) == SONG_PARTITIONS
        else overwrite
    )
    write(rows.select(*TABLES[name].names), f"{root}/{name}", partition_by)


def load_songs(
    spark: SparkSession,
    song_path: str,
    root: str,
    partition_by: Sequence[str] = SONG_PARTITIONS,
) -> None:
    """Overwrite ``songs`` and ``artists``, each with one row per record in the song files.

    The default partitioning by year and artist suits lookups by artist. For workloads that are
    mostly full scans, ``("year",)`` produces far fewer files.
    """
    source = read_json_songs(spark, song_path).select(
        *schemas.SONG_RECORD.names, *_UNPARSED.names
    )
    with scratch_scope(spark):
        raw_records = materialize(source, "song-records")
        parsed = raw_records.filter(~present("unparsed"))
        songs = records = parsed.withColumn("artist_id", empty_as_null("artist_id"))
        if partition_by:
            # Write one file per partition; salting spreads large partitions over several tasks.
            salted = with_salt(records.select(*schemas.SONG.names), partition_by)
            songs = salted.repartition(shuffle_width(spark), *partition_by, SALT)
        run_concurrently(
            spark,
            [
                partial(_write, root, "songs", songs, partition_by),
                partial(_write, root, "artists", records),
                partial(
                    _write,
                    root,
                    "unparsed_songs",
                    raw_records.filter(present("unparsed")),
                ),
            ],
        )


def load_log(
    spark: SparkSession, log_path: str, root: str, songs: DataFrame | None = None
) -> None:
    """Overwrite ``users``, ``time`` and ``songplays`` from the log files and the loaded catalogue.

    ``users`` and ``time`` get one row per play. ``songplays`` gets one row per combination of play,
    song id matched by title and artist id matched by name; plays missing either match are dropped.
    Pass the lake's ``songs`` table if it has already been read.
    """
    songs = read_lake_table(spark, root, "songs") if songs is None else songs
    artists = read_lake_table(spark, root, "artists")
    play_columns = ["ts", *SONG_KEY, *PLAY_CONTEXT]
    is_timed_play = is_play() & present("ts")
    source = read_json_events(spark, log_path).filter(
        is_timed_play | present("unparsed")
    )
    with scratch_scope(spark):
        raw_events = materialize(
            source.select(*play_columns, *PERSON_COLUMNS, *_UNPARSED.names), "plays"
        )
        plays = raw_events.filter(~present("unparsed")).withColumn(
            "start_time", ms_to_timestamp("ts")
        )
        time = plays.withColumns(time_parts("ts", WeekdayNumbering.SUNDAY_1))
        # Materialize to scan the many song partitions only once and give the join size statistics.
        titles = materialize(songs.select("title", "song_id"), "titles")
        matched = match_by_title_and_name(plays.select(*play_columns), titles, artists)
        songplays = matched.withColumns(
            {"start_time": ms_to_timestamp("ts"), **month_parts("ts")}
        )
        run_concurrently(
            spark,
            [
                partial(_write, root, "users", plays),
                partial(_write, root, "time", time, BY_MONTH),
                partial(_write, root, "songplays", songplays, BY_MONTH),
                partial(
                    _write,
                    root,
                    "unparsed_events",
                    raw_events.filter(present("unparsed")),
                ),
            ],
        )


def count_rows(
    spark: SparkSession, root: str, songs: DataFrame | None = None
) -> DataFrame:
    """Count the rows in each star schema table, by year and month where those columns exist."""
    tables = {} if songs is None else {"songs": songs}
    tables |= {
        name: read_lake_table(spark, root, name)
        for name in STAR_TABLES
        if name not in tables
    }
    rows = union_with_label("table_name", tables)
    return rows.groupBy("table_name", *BY_MONTH).agg(count("*").alias("row_count"))


def refresh(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    song_partitions: Sequence[str] = SONG_PARTITIONS,
) -> DataFrame:
    """Rebuild the whole lake, catalogue first, and return the row counts per table."""
    load_songs(spark, f"{input_root}/{SONG_FOLDER}", output_root, song_partitions)
    songs = read_lake_table(spark, output_root, "songs")
    load_log(spark, f"{input_root}/{LOG_FOLDER}", output_root, songs)
    return count_rows(spark, output_root, songs)
