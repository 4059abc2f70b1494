"""Loads, streams and queries over a music app's song catalogue and listening log."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import (
    consolidation,
    history,
    lake,
    landing,
    song_files,
    staging,
    star_files,
    warehouse,
)
from playmart.quality import stars
from playmart.queries import find_queries
from playmart.schemas import camel_case
from playmart.session import build_session
from playmart.sources import files
from playmart.sources.scratch import scratch_scope
from playmart.sources.store import Store
from playmart.streaming import (
    attribution,
    dedup,
    hourly,
    ingest,
    spells,
    trending,
    user_state,
)

# Jobs in which the first arrival wins number the records themselves unless they come stamped.
SEQUENCED_STREAMS = {
    "catalog": ingest.start_catalog_ingest,
    "star": ingest.start_log_ingest,
    "dedup": dedup.start_dedup,
}
STREAMS = {
    **SEQUENCED_STREAMS,
    "user-state": user_state.start_user_state,
    "hourly": hourly.start_hourly_plays,
    "trending": trending.start_trending_songs,
    "spells": spells.start_spells,
    "attribution": attribution.start_attribution,
}
RESETS = {"warehouse": warehouse.reset, "star": star_files.reset}

INPUT_ROOT_HELP = f"a folder that holds {files.SONG_FOLDER}/ and {files.LOG_FOLDER}/"
ARRIVAL_NO_HELP = "the records carry their own arrival_no"


def _lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the Parquet lake from JSON files."""
    return lake.refresh(spark, args.input_root, args.output_root, args.song_partitions)


def _warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage JSON files and append their new rows to the warehouse."""
    key_of = (
        staging.read_json_paths(spark, args.json_paths)
        if args.json_paths
        else camel_case
    )
    return warehouse.load_files(Store(spark, args.store), args.input_root, key_of)


def _star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the JSON files that the keyed star has not loaded yet."""
    store = Store(spark, args.store)
    limits = (args.files_per_commit, args.max_commits)
    return star_files.load_files(
        store, args.input_root, args.stamped, *limits, args.first_record_only
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the warehouse's five tables for size, repeated keys and broken references."""
    return stars.check_warehouse(Store(spark, args.store))


def _diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a keyed star with a rebuilt one, table by table."""
    return stars.compare_stars(
        Store(spark, args.store), Store(spark, args.rebuilt), args.details
    )


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the tables of the warehouse or the keyed star and create them empty."""
    RESETS[args.kind](Store(spark, args.store))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables of a store, which many commits have built, in well-sized files."""
    store = Store(spark, args.store)
    for table in store.tables():
        store.compact(table)


def _discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the JSON song files at any depth, with each one's first record."""
    found = files.read_whole_files(
        spark, args.input_root, files.SONG_FOLDER, with_empty=True
    )
    return song_files.inspect_song_files(found)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV event files into one quoted play file."""
    consolidation.consolidate(
        files.read_csv_events(spark, args.csv_path), args.output_root
    )


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the session, playlist and listener questions from CSV event files."""
    questions = (args.session_item, args.user_session, args.song)
    answers = history.query_history_from_csv(
        spark, args.csv_path, *questions, args.stamped
    )
    return answers.orderBy("question", "position")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on arriving JSON files."""
    read = (
        files.stream_json_songs if args.job == "catalog" else files.stream_json_events
    )
    numbering = {"stamped": args.stamped} if args.job in SEQUENCED_STREAMS else {}
    arriving = read(spark, args.inbox, args.files_per_batch)
    running = STREAMS[args.job](
        arriving, Store(spark, args.store), args.every, **numbering
    )
    running.awaitTermination()


def _land(spark: SparkSession, args: Namespace) -> None:
    """Fill a data folder, on which the ready-made queries run."""
    if args.json:
        landing.land_json(spark, args.json, args.data_dir)
    if args.csv:
        landing.land_csv(spark, args.csv, args.data_dir)
    if args.warehouse:
        landing.snapshot_warehouse(Store(spark, args.warehouse), args.data_dir)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    query = find_queries()[args.name]
    if not args.date:
        return query(spark, args.data_dir)
    if len(inspect.signature(query).parameters) < 3:
        raise SystemExit(f"{args.name} takes no date")
    return query(spark, args.data_dir, args.date)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the tables of a store."""
    Store(spark, args.store).create_views()
    return spark.sql(args.statement)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, has_result: bool = True) -> Callable:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=_get_docstring_summary(run)
        )
        sub.set_defaults(run=run)
        if has_result:
            sub.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            sub.add_argument(
                "--show", type=int, default=20, metavar="ROWS", help="rows to print"
            )
        return sub.add_argument

    add = command(_lake)
    add("input_root", help=INPUT_ROOT_HELP)
    add("output_root")
    add("--song-partitions", nargs="*", default=lake.SONG_PARTITIONS, metavar="COLUMN")

    add = command(_warehouse)
    add("input_root", help=INPUT_ROOT_HELP)
    add("store")
    add(
        "--json-paths",
        metavar="FILE",
        help="a JSON paths file that maps event keys to columns",
    )

    add = command(_star)
    add("input_root", help=INPUT_ROOT_HELP)
    add("store")
    add("--stamped", action="store_true", help=ARRIVAL_NO_HELP)
    add("--files-per-commit", type=int, default=star_files.FILES_PER_GROUP)
    add("--max-commits", type=int, help="stop after this many commits of log files")
    add(
        "--first-record-only",
        action="store_true",
        help="ignore the rest of each song file",
    )

    add = command(_check)
    add("store")

    add = command(_diff)
    add("store")
    add("rebuilt")
    add("details", help="a new folder for the keys that differ")

    add = command(_reset, has_result=False)
    add("kind", choices=RESETS)
    add("store")

    add = command(_compact, has_result=False)
    add("store")

    add = command(_discover)
    add("input_root", help=INPUT_ROOT_HELP)

    add = command(_consolidate, has_result=False)
    add("csv_path")
    add("output_root")

    add = command(_history)
    add("csv_path")
    add("--session-item", type=int, nargs=2, required=True, metavar=("SESSION", "ITEM"))
    add("--user-session", type=int, nargs=2, required=True, metavar=("USER", "SESSION"))
    add("--song", required=True, metavar="TITLE")
    add("--stamped", action="store_true", help=ARRIVAL_NO_HELP)

    add = command(_stream, has_result=False)
    add("job", choices=STREAMS)
    add("inbox", help="the folder in which files arrive")
    add("store")
    add(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when caught up",
    )
    add("--files-per-batch", type=int)
    add("--stamped", action="store_true", help=ARRIVAL_NO_HELP)

    add = command(_land, has_result=False)
    add("data_dir")
    add("--json", metavar="INPUT_ROOT", help=INPUT_ROOT_HELP)
    add("--csv", metavar="CSV_PATH", help="a folder of CSV event files")
    add(
        "--warehouse",
        metavar="STORE",
        help="a warehouse to take the stored_ tables from",
    )

    add = command(_query)
    add("name", choices=find_queries(), metavar="NAME", help="see the queries command")
    add("data_dir")
    add(
        "--date",
        type=dt.date.fromisoformat,
        help="a model's cutoff, or the day of a second load",
    )

    add = command(_sql)
    add("store")
    add("statement")

    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """The command line's entry point."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in find_queries().items():
            print(f"{name:28} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = args.run(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.show, truncate=False)
