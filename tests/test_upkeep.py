"""Tests for maintenance jobs that modify already populated tables."""

import datetime as dt

import pytest

from playmart.functions.times import DAY_MS
from playmart.plans import (
    backfill,
    erasure,
    partitions,
    repair,
    song_rollup,
    users,
    warehouse,
)
from playmart.plans.increments import restore_snapshot
from playmart.plans.warehouse import USERS
from playmart.quality.stars import check_warehouse
from playmart.quality.validation import validate_plays
from playmart.sources import filesystem
from playmart.sources.rewrites import FolderTable
from playmart.sources.store import Store
from playmart.sources.tables import read_catalog, read_log
from tests.comparing import assert_rows, collect_rows
from tests.samples import MONDAY, MONDAY_MS, make_event, make_song_record, table

DECEMBER_MS = MONDAY_MS + 30 * DAY_MS


def test_reload_rewrites_only_affected_month_partitions(spark, tmp_path):
    path = tmp_path / "plays"

    def list_month_files(month: int) -> set:
        return set(path.glob(f"year=2024/month={month}/*.parquet"))

    initial_df = table(spark, "listen_log", [make_event(), make_event(ts=DECEMBER_MS)])
    partitions.reload_months(initial_df, str(path))
    november_files = list_month_files(11)
    december_files = list_month_files(12)
    late_df = table(
        spark,
        "listen_log",
        [make_event(arrival_no=5), make_event(arrival_no=6, page="Home")],
    )
    partitions.reload_months(late_df, str(path))
    partitions.reload_months(late_df, str(path))
    assert list_month_files(12) == december_files
    assert not list_month_files(11) & november_files

    # Corrupt December's file to verify partition pruning: reading November must not open it.
    december_files.pop().write_bytes(b"not parquet")
    plays_df = partitions.read_month(spark, str(path), 2024, 11)
    assert_rows(plays_df.select("arrival_no"), [(0,), (5,)])


def test_compaction_deduplicates_and_partitions_by_date(spark, tmp_path):
    log_df = table(
        spark,
        "listen_log",
        [make_event(), make_event(ts=None), make_event(), make_event(song="")],
    )
    compacted_df = partitions.compact_log(log_df, str(tmp_path / "log"))
    day = MONDAY.date()
    expected = [(0, day, 2), (1, None, 1), (3, day, 1)]
    assert_rows(compacted_df.select("arrival_no", "event_date", "copies"), expected)
    assert len(list(tmp_path.glob(f"log/event_date={day}/*.parquet"))) == 1


def test_backfill_preserves_row_count_and_is_idempotent(spark, store):
    late_date = MONDAY.date() + dt.timedelta(3)
    catalog_df = table(
        spark,
        "song_catalog",
        [
            make_song_record(),
            make_song_record(song_id="SO2", title="Late", file_date=late_date),
        ],
    )
    log_df = table(
        spark,
        "listen_log",
        [make_event(), make_event(song="Late"), make_event(song="Never")],
    )
    backfill.load_point_in_time(store, log_df, catalog_df)

    def read_song_ids():
        return backfill.read_songplays(store).select("arrival_no", "song_id")

    assert_rows(read_song_ids(), enumerate(["SO1", None, None]))
    assert_rows(
        backfill.backfill(store, catalog_df).select("arrival_no", "resolved_on"),
        [(1, late_date)],
    )
    assert backfill.backfill(store, catalog_df).isEmpty()
    assert_rows(read_song_ids(), enumerate(["SO1", "SO2", None]))


def test_merge_users_is_atomic(spark, store, monkeypatch):
    store.create(USERS, users.USER_ACTIONS)
    store.commit(
        replace={
            USERS: table(spark, "stored_users", [make_event(), make_event(user_id="2")])
        }
    )
    original_rows = collect_rows(store.read(USERS))
    log_df = table(
        spark,
        "listen_log",
        [make_event(level="paid", last_name="Cole"), make_event(user_id="3")],
    )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", raise_interrupted)
        users.merge_users(store, log_df)
    assert_rows(Store(spark, store.root).read(USERS), original_rows)

    levels = {"1": "paid", "2": "free", "3": "free"}
    expected_users = [
        (user_id, "Ana", "Brik", "F", level) for user_id, level in levels.items()
    ]
    for expected_actions in [("1", "updated"), ("3", "inserted")], []:
        users.merge_users(store, log_df)
        assert_rows(store.read(USERS), expected_users)
        assert_rows(store.read(users.USER_ACTIONS), expected_actions)


def test_validation_accounts_for_every_play(spark, tmp_path):
    events = [
        make_event(),
        make_event(ts=None, level="Paid"),
        make_event(song=" "),
        make_event(page="Home", ts=None),
    ]
    log_df = table(spark, "listen_log", events)
    result = validate_plays(log_df, str(tmp_path))
    assert (result.read, result.kept, result.quarantined) == (3, 2, 1)
    assert result.valid.columns == log_df.columns
    assert_rows(
        result.quarantine.select("level", "reasons"), [("Paid", "no_time,bad_level")]
    )


def stop_between_removal_and_move(table: FolderTable, rows, emptied=()):
    """Simulate an overwrite that fails after deleting old rows but before moving new ones in."""
    for partition in table.partitions_of(rows):
        rows.drop(*table.partition_by).limit(0).write.parquet(
            f"{table.path}/{partition}", "overwrite"
        )
    raise InterruptedError


def test_interrupted_reload_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "plays")
    first_df, second_df, third_df = (
        table(spark, "listen_log", [make_event(arrival_no=n)]) for n in range(3)
    )
    partitions.reload_months(first_df, path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "overwrite", stop_between_removal_and_move)
        partitions.reload_months(second_df, path)
    partitions.reload_months(third_df, path)
    assert_rows(
        partitions.read_monthly_plays(spark, path).select("arrival_no"),
        [(0,), (1,), (2,)],
    )


def test_interrupted_erasure_purges_user_from_all_files_on_retry(
    spark, tmp_path, monkeypatch
):
    days = [MONDAY.date() + dt.timedelta(n) for n in range(3)]
    day_user_pairs = [(0, "7"), (0, "07"), (0, None), (1, "7"), (2, "")]
    log_df = table(
        spark,
        "listen_log",
        [
            make_event(file_date=days[n], user_id=user_id)
            for n, user_id in day_user_pairs
        ],
    )
    log_table = FolderTable(spark, str(tmp_path / "log"), log_df.schema, ("file_date",))
    log_table.overwrite(log_df)
    unaffected_files = set(tmp_path.glob(f"log/file_date={days[2]}/*"))
    requests_df = table(
        spark, "erasure_requests", [{"user_id": user_id} for user_id in ("7", "", None)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "overwrite", stop_between_removal_and_move)
        erasure.erase_users(log_table, requests_df)

    report_df = erasure.erase_users(log_table, requests_df)
    assert_rows(report_df, [(days[0], 2, 0, 0, 2, False), (days[2], 1, 0, 0, 1, False)])
    assert set(tmp_path.glob(f"log/file_date={days[2]}/*")) == unaffected_files
    all_files_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert set(collect_rows(all_files_df.select("user_id"))) == {
        ("07",),
        (None,),
        ("",),
    }


def test_repair_star_passes_key_checks_and_is_idempotent(spark, store, untidy_dir):
    restore_snapshot(store, untidy_dir, *warehouse.SNAPSHOT_TABLES)
    sources = read_log(spark, untidy_dir), read_catalog(spark, untidy_dir)
    repair.repair_star(store, *sources)
    checks_df = (
        check_warehouse(store).filter("table_name <> 'songplays'").select("passed")
    )
    assert_rows(checks_df, [(True,)] * 4)
    repaired = {
        star_table: store.read(star_table) for star_table in warehouse.STAR_TABLES
    }
    repair.repair_star(store, *sources)
    for star_table, expected_df in repaired.items():
        assert_rows(store.read(star_table), expected_df)


def test_rollup_correction_applies_exactly_once_after_interruption(
    spark, store, monkeypatch
):
    days = [MONDAY.date() + dt.timedelta(n) for n in range(3)]
    initial_events = [make_event(ts=MONDAY_MS + n * DAY_MS) for n in range(3)] + [
        make_event(ts=MONDAY_MS + DAY_MS - 1)
    ]
    song_rollup.apply_delivery(
        store, table(spark, "listen_log", initial_events), days[0]
    )
    rollup = song_rollup.get_rollup_table(store)
    unaffected_files = [
        file for file in rollup.read().inputFiles() if str(days[2]) in file
    ]

    changes = [{"song": "Other"}, {"page": "Home"}, {}]
    resent_events = [
        initial_events[n] | change | {"arrival_no": 10 + n}
        for n, change in enumerate(changes)
    ]
    corrections_df = table(spark, "listen_log", resent_events)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", raise_interrupted)
        song_rollup.apply_delivery(store, corrections_df, days[1])
    for _ in range(2):
        song_rollup.apply_delivery(store, corrections_df, days[1])

    expected_counts = [
        (days[0], "Other", 1),
        (days[0], "Low Tide", 1),
        (days[2], "Low Tide", 1),
    ]
    assert_rows(rollup.read().select("play_date", "song", "plays"), expected_counts)
    assert set(unaffected_files) <= set(rollup.read().inputFiles())
    changelog_df = store.read(song_rollup.ROLLUP_CHANGES).filter(
        f"delivery_week = '{days[1]}'"
    )
    expected_changes = [
        (days[0], "Other", 0, 1),
        (days[0], "Low Tide", 2, 1),
        (days[1], "Low Tide", 1, 0),
    ]
    assert_rows(changelog_df.drop("delivery_week", "artist"), expected_changes)
