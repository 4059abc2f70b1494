"""End-to-end tests for the data lake job, from JSON input to Parquet output."""

import pytest
from pyspark.sql.functions import udf

from playmart.functions.times import DAY_MS, HOUR_MS
from playmart.plans import lake
from tests.comparing import assert_rows
from tests.samples import (
    MONDAY_MS,
    at,
    make_event,
    make_song_record,
    write_input_root,
    write_lines,
)

EVENING_MS = MONDAY_MS + 21 * HOUR_MS + 796
DECEMBER_MS = MONDAY_MS + 56 * DAY_MS
RECORDS = [
    make_song_record(),
    make_song_record(),
    make_song_record(song_id="SO2", artist_id="007", artist_name="Band K", year=0),
    make_song_record(song_id=None, artist_id="", title="Nameless", year=None),
]
EVENTS = [
    make_event(ts=EVENING_MS),
    make_event(ts=EVENING_MS, user_id="", song="Not Listed"),
    make_event(ts=DECEMBER_MS, artist="Not Listed", level="paid"),
    make_event(ts=None),
    make_event(page="Home"),
]
EXPECTED_COUNTS = [
    ("songs", 1999, None, 2),
    ("songs", 0, None, 1),
    ("songs", None, None, 1),
    ("artists", None, None, 4),
    ("users", None, None, 3),
    ("time", 2024, 11, 2),
    ("time", 2024, 12, 1),
    ("songplays", 2024, 11, 2),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("lake")
    source = write_input_root(base_dir / "input", RECORDS, EVENTS)
    # This JSON line is intentionally truncated.
    write_lines(
        base_dir / "input/log_data/broken.json", ['{"page": "NextSong", "ts": 1']
    )
    lake.refresh(spark, source, str(base_dir / "output"))
    return base_dir / "output"


@pytest.fixture
def read(spark, root):
    return lambda name: lake.read_lake_table(spark, str(root), name)


def test_counts_rows_per_table_and_partition(spark, root):
    assert_rows(lake.count_rows(spark, str(root)), EXPECTED_COUNTS)


def test_writes_one_song_row_per_record(read):
    default_song = ("SO1", "Low Tide", "AR1", 1999, 200.5)
    other_songs = [
        ("SO2", "Low Tide", "007", 0, 200.5),
        (None, "Nameless", None, None, 200.5),
    ]
    assert_rows(read("songs"), [default_song, default_song, *other_songs])


def test_writes_partition_directories(root):
    assert (root / "songs/year=0/artist_id=007").is_dir()
    assert (root / "time/year=2024/month=12").is_dir()
    assert (root / "songplays/year=2024/month=11").is_dir()


def test_writes_one_user_and_time_row_per_play(read):
    users = [("1", "free"), ("", "free"), ("1", "paid")]
    assert_rows(
        read("users"), [(user, "Ana", "Brik", "F", level) for user, level in users]
    )
    evening_row = (at(EVENING_MS), 21, 4, 45, 11, 2024, 2)
    assert_rows(
        read("time"),
        [evening_row, evening_row, (at(DECEMBER_MS), 0, 30, 1, 12, 2024, 2)],
    )


def test_matches_title_and_artist_independently_without_duplicate_fanout(read):
    matches = [(at(EVENING_MS), song_id, "AR1") for song_id in ("SO1", "SO2")]
    assert_rows(read("songplays").select("start_time", "song_id", "artist_id"), matches)


def test_quarantines_malformed_lines(read):
    assert_rows(
        read("unparsed_events").select("unparsed"), [('{"page": "NextSong", "ts": 1',)]
    )


def test_refresh_overwrites_previous_output(spark, tmp_path):
    output = str(tmp_path / "output")
    previous_source = write_input_root(
        tmp_path / "earlier", [make_song_record(year=1970)], [make_event(ts=0)]
    )
    lake.refresh(spark, previous_source, output)
    source = write_input_root(tmp_path / "input", RECORDS, EVENTS)
    assert_rows(
        lake.refresh(spark, source, output, song_partitions=["year"]), EXPECTED_COUNTS
    )


def test_load_log_scans_songs_table_once(spark, tmp_path, at_scale, monkeypatch):
    source = write_input_root(tmp_path / "input", RECORDS, EVENTS)
    output = str(tmp_path / "output")
    lake.load_songs(spark, f"{source}/song_data", output)
    original_match = lake.match_by_title_and_name
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(title):
        rows_read.add(1)
        return title

    def collect_then_match(plays, songs, artists):
        songs.collect()
        return original_match(plays, songs, artists)

    monkeypatch.setattr(lake, "match_by_title_and_name", collect_then_match)
    songs = lake.read_lake_table(spark, output, "songs")
    instrumented_songs = songs.withColumn("title", udf(count_read)("title"))
    lake.load_log(spark, f"{source}/log_data", output, instrumented_songs)
    assert rows_read.value == len(RECORDS)
