"""Tests for the JSON and CSV source file readers."""

import datetime as dt
import gzip

import pytest

from playmart.schemas import CSV_EVENT, EVENT
from playmart.session import default_settings
from playmart.sources import files
from tests.comparing import assert_rows, collect_rows
from tests.samples import (
    make_event,
    event_json,
    make_song_record,
    song_record_to_json,
    write_csv,
    write_lines,
)


def test_json_events_are_parsed_with_schema_and_file_date(spark, tmp_path):
    row = make_event(song='Café "\\" \U0001f3b5')
    # The second line is intentionally truncated.
    write_lines(
        tmp_path / "2024/11/2024-11-05-events.json", [event_json(row), '{"ts": 17']
    )
    write_lines(tmp_path / "notes.txt", [event_json(row)])
    events_df = files.read_json_events(spark, str(tmp_path))[
        "file_date", "unparsed", *EVENT.names
    ]
    file_date = dt.date(2024, 11, 5)
    parsed_values = [row[name] for name in EVENT.names]
    null_values = [None] * len(EVENT)
    assert_rows(
        events_df,
        [(file_date, None, *parsed_values), (file_date, '{"ts": 17', *null_values)],
    )


def test_directories_are_read_recursively_and_globs_at_fixed_depth(spark, tmp_path):
    for path in (
        "A/B/C/usual.json",
        "A/shallow.json",
        "A/B/C/D/deep.json",
        "A/B/C/draft.json.tmp",
    ):
        write_lines(
            tmp_path / path,
            [song_record_to_json(make_song_record(title=(tmp_path / path).stem))],
        )
    recursive_df = files.read_json_songs(spark, str(tmp_path))
    assert_rows(recursive_df.select("title"), [("usual",), ("shallow",), ("deep",)])
    assert files.list_json_sources(spark, str(tmp_path)).count() == 3
    glob_df = files.read_json_songs(spark, f"{tmp_path}/*/*/*/*.json")
    assert_rows(glob_df.select("title"), [("usual",)])


def test_arrival_numbers_follow_path_and_line_order_across_splits(
    spark, tmp_path, at_scale
):
    for name, items in {
        "b.json": range(30, 100),
        "a.json": range(30),
        "c.json": [100],
    }.items():
        write_lines(
            tmp_path / name,
            (event_json(make_event(item_in_session=item)) for item in items),
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbered_df = files.number_arrivals(
            files.read_json_events(spark, str(tmp_path)), start=7
        )
    assert_rows(
        numbered_df.select("item_in_session", "arrival_no"),
        [(n, n + 7) for n in range(101)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_fields_are_preserved_verbatim(spark, tmp_path, line_end):
    rows = [
        make_event(artist=' A, "B" \\', song="Two\nLines"),
        make_event(artist="", length="n/a"),
    ]
    write_csv(tmp_path / "a.csv", rows[:1], line_end)
    write_csv(tmp_path / "later/b.csv", rows[1:], line_end)
    events_df = files.read_csv_events(spark, str(tmp_path)).select(*CSV_EVENT.names)
    assert_rows(
        events_df, [tuple(str(row[name]) for name in CSV_EVENT.names) for row in rows]
    )


def test_csv_records_with_wrong_field_count_keep_raw_text(spark, tmp_path):
    short_line, valid_line, long_line = (
        ",".join("x" * field_count) for field_count in (16, 17, 18)
    )
    write_lines(tmp_path / "a.csv", [valid_line, short_line, valid_line, long_line])
    events_df = files.read_csv_events(spark, str(tmp_path)).select("artist", "unparsed")
    assert_rows(events_df, [("x", short_line), ("x", None), ("x", long_line)])


def test_read_whole_files_returns_relative_paths(spark, tmp_path):
    contents_by_path = {"songs/a b+c%20é.json": "one\ntwo", "songs/x/empty.json": ""}
    for path, text in contents_by_path.items():
        write_lines(tmp_path / path, [text])
    all_files_df = files.read_whole_files(
        spark, str(tmp_path), "songs", with_empty=True
    )
    assert dict(collect_rows(all_files_df)) == contents_by_path
    assert files.read_whole_files(spark, str(tmp_path), "songs").count() == 1


@pytest.mark.parametrize("mounted", [True, False])
def test_reads_gzipped_log_part_files(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(files.filesystem, "mounted_path", lambda spark, path: None)
    (tmp_path / "day.json").mkdir()
    compressed = gzip.compress(event_json(make_event(song="Packed")).encode())
    for name in "day.json/part-0.json.gz", "archive.json.gz":
        (tmp_path / name).write_bytes(compressed)
    assert_rows(
        files.read_json_events(spark, str(tmp_path)).select("song"), [("Packed",)]
    )
    assert files.read_json_lines(spark, str(tmp_path)).count() == 1
    sources_df = files.list_json_sources(spark, str(tmp_path), is_log=True)
    assert_rows(sources_df, [("day.json", len(compressed))])
