"""Tests for the three listening history lookup tables, from CSV ingestion to query results."""

from pathlib import Path

from playmart.plans import history
from playmart.schemas import CSV_EVENT
from tests.comparing import assert_rows, get_physical_plan
from tests.samples import make_event, table, write_csv


def make_csv_event(**overrides) -> dict:
    return make_event(**overrides) | {
        name: str(make_event(**overrides)[name]) for name in CSV_EVENT.names
    }


def test_runs_all_three_history_queries_from_csv(spark, tmp_path):
    first_day_events = [
        make_event(session_id=5, item_in_session=10, song="Overwritten"),
        make_event(session_id=5, item_in_session=9, song='Two\r\n"Lines"'),
        make_event(session_id=5, item_in_session=11, artist=""),
        make_event(session_id=5, item_in_session="#3"),
        make_event(user_id="10", last_name="Cole"),
        make_event(user_id="9", item_in_session=1),
    ]
    write_csv(tmp_path / "2024-11-04-events.csv", first_day_events)
    write_csv(
        tmp_path / "2024-11-05-events.csv",
        [make_event(session_id="05", item_in_session=10)],
    )
    result_df = history.query_history_from_csv(
        spark, str(tmp_path), (5, 10), (1, 5), "Low Tide"
    )
    expected = [
        (1, 1, "Ola Vex", "Low Tide", 200.5, None, None),
        (2, 1, "Ola Vex", 'Two\r\n"Lines"', None, "Ana", "Brik"),
        (2, 2, "Ola Vex", "Low Tide", None, "Ana", "Brik"),
        (3, 1, None, None, None, "Ana", "Brik"),
        (3, 2, None, None, None, "Ana", "Brik"),
        (3, 3, None, None, None, "Ana", "Cole"),
    ]
    assert_rows(result_df, expected)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    remaining_tables = {
        file.parent.name
        for file in checkpoint_dir.glob("*/history-*/tables/**/*.parquet")
    }
    assert remaining_tables == {
        f"table={history.quarantine_of(lookup_table).name}"
        for lookup_table in history.TABLES
    }


def test_upsert_keeps_highest_arrival_number_regardless_of_load_order(spark, store):
    newer_batch = [
        make_csv_event(arrival_no=8, song="Newer"),
        make_csv_event(arrival_no=9, length="201.5 s"),
    ]
    for batch in newer_batch, [make_csv_event(arrival_no=3, song="Older")], newer_batch:
        history.load(store, table(spark, "event_export", batch), history.BY_ITEM)
    assert_rows(history.get_song_at_item(store, 1, 0), [("Ola Vex", "Newer", 200.5)])
    assert_rows(history.get_song_at_item(store, 1, 1), [])
    quarantined_df = store.read(history.quarantine_of(history.BY_ITEM))
    assert_rows(quarantined_df.select("arrival_no", "length"), [(9, "201.5 s")])
    assert "EqualTo(session_id,1)" in get_physical_plan(
        history.get_song_at_item(store, 1, 0)
    )
