"""Tests for the warehouse load, from JSON files through staging to the star schema."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, md5, struct, to_json

from playmart.plans import staging, warehouse
from playmart.plans.warehouse import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, InsertGuard
from playmart.quality.stars import check_warehouse
from playmart.schemas import EVENT
from playmart.sources.store import Store
from tests.comparing import assert_rows, collect_rows
from tests.samples import (
    MONDAY_MS,
    at,
    make_event,
    make_song_record,
    table,
    write_input_root,
    write_lines,
)
from tests.wide_logs import hash_padding

LONG_TITLE = "\U0001f3b5" * 300
RECORDS = [
    make_song_record(),
    make_song_record(),
    make_song_record(year=2001),
    make_song_record(song_id="SO2", artist_id="AR2", artist_name="Band K"),
    make_song_record(song_id="SO3", title=LONG_TITLE),
    make_song_record(song_id=None, artist_id="AR3"),
]
EVENTS = [
    make_event(ts=MONDAY_MS + 100),
    make_event(ts=MONDAY_MS + 900),
    make_event(ts=MONDAY_MS + 1000, song=LONG_TITLE, level="paid"),
    make_event(ts=MONDAY_MS + 2000, page="Home", user_id="2"),
    make_event(user_id=""),
]
EXPECTED_ROW_COUNTS = {"songs": 4, "artists": 3, "users": 2, "songplays": 2, "time": 3}


@pytest.fixture
def source(tmp_path):
    return write_input_root(tmp_path / "input", RECORDS, EVENTS)


def test_initial_load_populates_all_tables(store, source):
    report_df = warehouse.load_files(store, source)
    assert_rows(
        report_df,
        [(name, 0, count, count) for name, count in EXPECTED_ROW_COUNTS.items()],
    )

    songs = [("SO1", "Low Tide"), ("SO1", "Low Tide"), ("SO2", "Low Tide")]
    assert_rows(
        store.read(SONGS).select("song_id", "title"),
        [*songs, ("SO3", LONG_TITLE[:256])],
    )
    assert_rows(store.read(ARTISTS).select("artist_id"), [("AR1",), ("AR2",), ("AR3",)])
    assert_rows(
        store.read(USERS).select("user_id", "level"), [("1", "free"), ("1", "paid")]
    )
    timestamps = (at(MONDAY_MS + ms) for ms in (0, 1000, 2000))
    assert_rows(store.read(TIME), [(ts, 0, 4, 45, 11, 2024, 1) for ts in timestamps])
    plays_df = store.read(SONGPLAYS).select("start_time", "song_id", "artist_id")
    assert_rows(
        plays_df, [(at(MONDAY_MS), "SO1", "AR1"), (at(MONDAY_MS), "SO2", "AR2")]
    )
    assert store.read(warehouse.UNKEYED_SONGS).count() == 1
    assert store.read(warehouse.UNATTRIBUTED_PLAYS).count() == 1

    warehouse.reset(store)
    assert all(store.is_new(warehouse_table) for warehouse_table in warehouse.TABLES)


def test_interrupted_load_resumes_without_duplicates(store, source, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "insert_users", raise_interrupted)
        warehouse.load_files(store, source)
    report_df = warehouse.load_files(Store(store.spark, store.root), source)
    expected = [
        (name, count if name == "users" else 0, count)
        for name, count in EXPECTED_ROW_COUNTS.items()
    ]
    assert_rows(report_df.drop("rows_before"), expected)


@pytest.mark.parametrize(
    ("guard", "users", "songplays"),
    [
        (InsertGuard.WHOLE_KEY, 2, 3),
        (InsertGuard.USER_ONLY, 2, 2),
        (InsertGuard.FIRST_LOAD_ONLY, 1, 1),
    ],
)
def test_insert_guard_controls_rows_added_by_second_load(
    spark, store, guard, users, songplays
):
    warehouse.reset(store)
    songs_df = table(spark, "song_catalog", [make_song_record()])
    first_event = make_event(session_id=None)
    for batch in [first_event], [
        first_event,
        make_event(ts=0),
        make_event(user_id="2"),
    ]:
        events_df = table(spark, "listen_log", batch)
        warehouse.insert_users(store, events_df, guard)
        warehouse.insert_songplays(store, events_df, songs_df, guard)
    ids = [row[0] for row in collect_rows(store.read(SONGPLAYS))]
    assert (store.read(USERS).count(), len(ids), len(set(ids))) == (
        users,
        songplays,
        songplays,
    )


def test_jsonpaths_file_maps_keys_to_columns(spark, store, tmp_path):
    path = tmp_path / "paths.json"
    json_paths = [
        "$['the artist']",
        '$["a.b"]',
        *(f"$.{name}" for name in EVENT.names[2:]),
    ]
    write_lines(path, [json.dumps({"jsonpaths": json_paths})])
    line = json.dumps(
        {"the artist": "Ola Vex", "a.b": "Logged In", "ts": 5, "artist": "other"}
    )
    lines_df = table(spark, "log_lines", [{"file_path": "a.json", "raw_text": line}])
    staging.stage_event_lines(
        store, lines_df, key_of=staging.read_json_paths(spark, str(path))
    )
    staged_df = store.read(staging.STAGING_EVENTS).select("artist", "auth", "ts")
    assert_rows(staged_df, [("Ola Vex", "Logged In", 5)])

    write_lines(path, [json.dumps({"jsonpaths": json_paths[1:]})])
    with pytest.raises(ValueError, match="one top-level key for each"):
        staging.read_json_paths(spark, str(path))


def test_incremental_load_prunes_other_months_and_assigns_unique_ids(spark, store):
    warehouse.reset(store)
    songs_df = table(spark, "song_catalog", [make_song_record()])
    warehouse.insert_songplays(
        store,
        table(spark, "listen_log", [make_event(ts=0), make_event(ts=5000)]),
        songs_df,
    )
    max_existing_id = max(row[0] for row in collect_rows(store.read(SONGPLAYS)))
    # Corrupt the old month's partition so that any attempt to read it fails.
    for file in Path(store.root).rglob("year=1970/*/*.parquet"):
        file.write_bytes(b"not parquet")
    for batch in [make_event()], [make_event()], [make_event(user_id="2")]:
        warehouse.insert_songplays(store, table(spark, "listen_log", batch), songs_df)
    first_id, second_id = sorted(
        row[0] for row in collect_rows(store.read(SONGPLAYS).filter("year = 2024"))
    )
    assert max_existing_id < first_id < second_id


@pytest.mark.parametrize("target", ["event_lines", "events", "songplays"])
def test_large_catalog_strings_are_dictionary_encoded(spark, store, target):
    # 3 MB of synthetic titles or IDs, each played ten times.
    num_songs, text_bytes = 3_000, 1_024
    text_col = hash_padding(floor(col("id") / 1_000) * 100 + col("id") % 100)
    plays_df = spark.range(0, num_songs * 10, numPartitions=1)
    target_table, column = staging.STAGING_EVENTS, "song"
    if target == "songplays":
        target_table, column = SONGPLAYS, "song_id"
    warehouse.reset(store)
    if target == "event_lines":
        line_cols = {
            "file_path": lit("a.json"),
            "raw_text": to_json(struct(text_col.alias("song"))),
        }
        lines_df = plays_df.withColumns(line_cols).withColumnRenamed("id", "arrival_no")
        staging.stage_event_lines(store, lines_df)
    else:
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in target_table.schema
        }
        store.commit(
            {target_table: plays_df.withColumns(null_cols | {column: text_col})}
        )
    assert_rows(
        store.read(target_table).select(md5(column)), plays_df.select(md5(text_col))
    )
    total_bytes = sum(
        file.stat().st_size for file in Path(store.root).rglob("*.parquet")
    )
    assert total_bytes < num_songs * text_bytes * 1.5


def test_check_warehouse_reports_duplicate_and_missing_keys(store, source, caplog):
    caplog.set_level(logging.INFO, "playmart")
    warehouse.load_files(store, source)
    store.commit(replace={ARTISTS: store.read(ARTISTS).filter("artist_id <> 'AR2'")})
    expected = [
        ("songs", 4, 3, 1, 1, 0, False),
        ("artists", 2, 2, 0, 1, 1, False),
        ("users", 2, 1, 1, 0, 0, False),
        ("songplays", 2, 1, 1, None, None, False),
        ("time", 3, 3, 0, 2, 0, True),
    ]
    assert_rows(check_warehouse(store), expected)
    assert "1 song records without an id, 1 plays without a time or user" in caplog.text
    assert all(
        f"First rows of {name}:\n  Row(" in caplog.text for name in EXPECTED_ROW_COUNTS
    )
