"""End-to-end CLI tests, from raw input files to results."""

from itertools import count
from pathlib import Path

import pytest

from playmart import cli
from playmart.functions.times import DAY_MS
from playmart.queries import find_queries
from tests.comparing import assert_rows
from tests.samples import (
    MONDAY_MS,
    make_event,
    make_song_record,
    write_csv,
    write_input_root,
)

FIRST_DAY_EVENTS = [make_event(), make_event(page="Home", item_in_session=1)]
SECOND_DAY_EVENTS = [
    make_event(ts=MONDAY_MS + DAY_MS, session_id=2, song="Not Listed", level="paid")
]


@pytest.fixture
def playmart(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to a directory with ``json`` and ``csv`` inputs."""
    write_input_root(
        tmp_path / "json", [make_song_record()], FIRST_DAY_EVENTS, SECOND_DAY_EVENTS
    )
    write_csv(tmp_path / "csv/events.csv", FIRST_DAY_EVENTS + SECOND_DAY_EVENTS)
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command: str, *extra_args: str) -> None:
        cli.main(
            [*(arg.replace("~", str(tmp_path)) for arg in command.split()), *extra_args]
        )

    return run_cli


@pytest.fixture
def result_of(spark, tmp_path, playmart):
    output_paths = (str(tmp_path / f"result-{index}") for index in count())

    def run_and_read_output(*command: str):
        playmart(*command, "--output", output_path := next(output_paths))
        return spark.read.parquet(output_path)

    return run_and_read_output


def test_lists_all_queries_with_descriptions(playmart, capsys):
    playmart("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_queries().keys()


def test_readme_lists_all_queries():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_queries() if f"`{name}`" not in readme] == []


def test_prints_result_when_no_output_path_is_given(playmart, capsys):
    playmart("discover ~/json")
    assert "song_data/A/B/C/TR000.json" in capsys.readouterr().out


def test_lake_reports_table_row_counts(result_of):
    counts_df = result_of("lake ~/json ~/lake --song-partitions year").drop(
        "year", "month"
    )
    assert_rows(
        counts_df,
        {"songs": 1, "artists": 1, "users": 2, "time": 2, "songplays": 1}.items(),
    )


def test_star_schema_incremental_load_compaction_and_reset(playmart, result_of):
    assert (
        result_of("star ~/json ~/star --files-per-commit 1 --max-commits 1").count()
        == 1
    )
    assert result_of("star ~/json ~/star").count() == 2
    playmart("compact ~/star")
    playmart("star ~/json ~/rebuilt --first-record-only")
    diff_df = result_of("diff ~/star ~/rebuilt ~/details")
    assert_rows(
        diff_df.select("only_incremental", "only_rebuilt", "changed"), [(0, 0, 0)] * 5
    )
    query = "SELECT song_id, users.level FROM songplays JOIN users USING (user_id)"
    assert_rows(result_of("sql ~/star", query), [("SO1", "paid"), (None, "paid")])
    playmart("reset star ~/star")
    assert_rows(result_of("sql ~/star", query), [])


def test_queries_run_on_landed_files_and_warehouse(playmart, result_of):
    playmart("warehouse ~/json ~/warehouse")
    failed_checks_df = result_of("check ~/warehouse").filter("NOT passed")
    assert_rows(failed_checks_df.select("table_name", "repeated_keys"), [("users", 1)])
    playmart("land ~/data --json ~/json --csv ~/csv --warehouse ~/warehouse")
    reconciliation_df = result_of("query fact_log_reconciliation ~/data").drop(
        "play_date"
    )
    assert_rows(reconciliation_df, [(1, 0, 0, 0), (0, 0, 1, 0)])
    feeds_df = result_of("query log_feeds_union ~/data").select("found_in", "differs")
    assert_rows(feeds_df, [("both", False)] * 3)
    audit_df = result_of("query source_row_audit ~/data").select(
        "table_name", "files", "rows_read"
    )
    expected_counts = [
        ("listen_log", 2, 3),
        ("log_lines", 2, 3),
        ("event_export", 1, 3),
        ("csv_lines", 1, 3),
    ]
    assert_rows(
        audit_df, [*expected_counts, ("song_catalog", 1, 1), ("song_files", 1, 1)]
    )
    assert result_of("query csv_event_consolidation ~/data").count() == 3


def test_query_accepts_date_override_only_if_supported(playmart, result_of):
    playmart("land ~/data --json ~/json")
    predictions_df = result_of("query churn_prediction ~/data --date 2024-11-05")
    assert_rows(predictions_df.drop("probability"), [("1", 1, False)])
    with pytest.raises(SystemExit, match="takes no date"):
        playmart("query session_summary ~/data --date 2024-11-05")


def test_consolidates_and_queries_csv_files(playmart, result_of, tmp_path):
    playmart("consolidate ~/csv ~/merged")
    [part_file] = (tmp_path / "merged/plays").glob("*.csv")
    assert len(part_file.read_text().splitlines()) == 4
    result_df = result_of(
        "history ~/csv --session-item 1 0 --user-session 1 2 --song", "Low Tide"
    )
    expected = [(1, "Low Tide", None), (2, "Not Listed", "Brik"), (3, None, "Brik")]
    assert_rows(result_df.select("question", "song", "last_name"), expected)


def test_streams_process_available_files(playmart, result_of):
    playmart("stream catalog ~/json/song_data ~/live")
    playmart("stream star ~/json/log_data ~/live --files-per-batch 1")
    playmart("stream user-state ~/json/log_data ~/live")
    query = "SELECT song_id, last_song FROM songplays JOIN user_state USING (user_id)"
    assert_rows(
        result_of("sql ~/live", query), [("SO1", "Not Listed"), (None, "Not Listed")]
    )
