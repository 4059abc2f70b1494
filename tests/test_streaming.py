"""Check streaming jobs against a Python reference across micro-batches and a mid-run restart."""

import os
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.times import HOUR_MS, MINUTE_MS
from playmart.sources.files import stream_landed_log
from playmart.sources.store import Store
from playmart.sources.tables import TABLES
from playmart.streaming import attribution, dedup, hourly, spells, trending, user_state
from playmart.streaming.batches import commit_batch
from tests.comparing import assert_rows, group_rows
from tests.samples import at, make_event, table, write_parquet
from tests.untidy import generate_dirty_tables

LOG, CATALOG = (
    sorted(generate_dirty_tables()[name], key=itemgetter("arrival_no"))
    for name in ("listen_log", "song_catalog")
)
TIMED_PLAYS = [
    row for row in LOG if row["page"] == "NextSong" and row["ts"] is not None
]
USER_PLAYS = [row for row in TIMED_PLAYS if row["user_id"]]
USER_EVENTS = [row for row in LOG if row["user_id"] and row["ts"] is not None]
EVENT_TIME_SORT_KEY = itemgetter("ts", "arrival_no")


class FailAfterCommitStore(Store):
    """Store that fails after committing the second micro-batch, before Spark checkpoints it."""

    def commit(self, append=None, replace=None, marks=None):
        super().commit(append, replace, marks)
        if marks and 1 in marks.values():
            raise InterruptedError("stopped for the test")


@pytest.fixture
def replay(spark, tmp_path, at_scale):
    def run_with_restart(
        start_query: Callable, rows: list[dict] = LOG, table_name: str = "listen_log"
    ) -> Store:
        input_dir = tmp_path / "inbox"
        store_root = str(tmp_path / "store")
        batch_bounds = [0, len(rows) // 4, len(rows) // 2, len(rows)]
        for batch_id, (start, end) in enumerate(zip(batch_bounds, batch_bounds[1:])):
            write_parquet(
                input_dir / f"{batch_id}.parquet", table_name, rows[start:end]
            )
            os.utime(input_dir / f"{batch_id}.parquet", (1e9 + batch_id,) * 2)
        reader = spark.readStream.schema(TABLES[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start_query(
                reader.parquet(str(input_dir)), FailAfterCommitStore(spark, store_root)
            ).awaitTermination()
        start_query(
            reader.parquet(str(input_dir)), Store(spark, store_root)
        ).awaitTermination()
        return Store(spark, store_root)

    return run_with_restart


def test_deduplicates_redelivered_log(replay):
    store = replay(partial(dedup.start_dedup, stamped=True), LOG + LOG)
    events_by_key = group_rows(LOG, *dedup.DEDUP_KEY)
    first_occurrences = [
        rows[0] for key, rows in events_by_key.items() if None not in key
    ]
    null_key_rows = [
        row for key, rows in events_by_key.items() if None in key for row in rows
    ]
    columns = ["arrival_no", "song", "length"]
    assert_rows(
        store.read(dedup.EVENTS).select(columns),
        map(itemgetter(*columns), first_occurrences),
    )
    assert_rows(
        store.read(dedup.UNKEYED_EVENTS).select(columns),
        map(itemgetter(*columns), null_key_rows),
    )


def test_user_state(replay):
    expected = []
    for user_id, events in group_rows(
        sorted(USER_EVENTS, key=EVENT_TIME_SORT_KEY), "user_id"
    ).items():
        levels = [row["level"] for row in events if row["level"] is not None]
        songs = [
            (row["artist"], row["song"]) for row in events if row["page"] == "NextSong"
        ]
        time_range = at(events[0]["ts"]), at(events[-1]["ts"])
        expected.append(
            (
                user_id,
                *time_range,
                [None, *levels][-1],
                len(songs),
                *[(None, None), *songs][-1],
            )
        )
    assert_rows(
        replay(user_state.start_user_state).read(user_state.USER_STATE), expected
    )


def test_hourly_plays(replay):
    plays_by_hour = defaultdict(list)
    for play in TIMED_PLAYS:
        plays_by_hour[at(play["ts"] // HOUR_MS * HOUR_MS)].append(play)
    expected = []
    for hour, plays in plays_by_hour.items():
        on_time = [
            play for play in plays if (play["file_date"] - hour.date()).days <= 2
        ]
        paid_count = sum(play["level"] == "paid" for play in on_time)
        listeners = {play["user_id"] for play in on_time} - {None, ""}
        expected.append(
            (hour, len(on_time), paid_count, len(listeners), len(plays) - len(on_time))
        )
    store = replay(hourly.start_hourly_plays)
    assert_rows(store.read(hourly.HOURLY_PLAYS), expected)
    assert store.read(hourly.LATE_PLAYS).count() == sum(row[-1] for row in expected) > 0


def test_trending_songs(replay):
    slide_ms = 6 * HOUR_MS
    counts_by_window = defaultdict(Counter)
    for play in TIMED_PLAYS:
        if None not in (song := (play["artist"], play["song"])):
            for offset in range(4):
                counts_by_window[at((play["ts"] // slide_ms - offset) * slide_ms)][
                    song
                ] += 1
    expected = []
    for start, counts in counts_by_window.items():
        top_songs = sorted((-count, song) for song, count in counts.items())[:10]
        expected += [
            (start, rank, *song, counts[song])
            for rank, (_, song) in enumerate(top_songs, 1)
        ]
    assert_rows(
        replay(trending.start_trending_songs).read(trending.TRENDING_SONGS), expected
    )


def test_sessionizes_plays_by_inactivity_gap(replay):
    expected = []
    for user_id, plays in group_rows(USER_PLAYS, "user_id").items():
        sessions = []
        for ts in sorted({play["ts"] for play in plays}):
            if not sessions or ts - sessions[-1][-1] > 30 * MINUTE_MS:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (user_id, at(session[0]), at(session[-1]), len(session))
            for session in sessions
        ]
    assert_rows(spells.read_spells(replay(spells.start_spells)), expected)


def test_upgrade_attribution(replay):
    expected = {
        (
            play["user_id"],
            at(upgrade["ts"]),
            at(play["ts"]),
            play["artist"],
            play["song"],
        )
        for upgrade in group_rows(USER_EVENTS, "page")["Submit Upgrade"]
        for play in USER_PLAYS
        if play["user_id"] == upgrade["user_id"]
        and 0 <= upgrade["ts"] - play["ts"] <= HOUR_MS
        and None not in (play["artist"], play["song"])
    }
    assert_rows(
        replay(attribution.start_attribution).read(attribution.UPGRADE_PLAYS), expected
    )


def test_query_reprocesses_input_after_table_reset(spark, store, tmp_path):
    write_parquet(
        tmp_path / "inbox/0.parquet", "listen_log", [make_event(), make_event()]
    )
    for _ in range(2):
        store.reset(user_state.USER_STATE)
        log_stream = stream_landed_log(spark, str(tmp_path / "inbox"))
        user_state.start_user_state(log_stream, store).awaitTermination()
        assert_rows(store.read(user_state.USER_STATE).select("plays"), [(2,)])


def test_processing_time_trigger_ingests_new_files(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    log_stream = stream_landed_log(spark, str(tmp_path / "inbox"))
    query = user_state.start_user_state(log_stream, store, every="100 milliseconds")
    try:
        for file_no in 1, 2:
            write_parquet(tmp_path / "draft", "listen_log", [make_event()])
            (tmp_path / "draft").rename(tmp_path / f"inbox/{file_no}.parquet")
            query.processAllAvailable()
            assert_rows(store.read(user_state.USER_STATE).select("plays"), [(file_no,)])
    finally:
        query.stop()


def test_stale_checkpoint_is_rejected(spark, store):
    store.commit(marks={"job": 5})
    with pytest.raises(RuntimeError, match="older than the tables"):
        commit_batch(store, "job", lambda batch_df: {}, spark.range(1), batch_id=0)


def test_user_state_is_order_independent_without_arrival_numbers(spark):
    tied_events = [
        make_event(arrival_no=None, level="paid", song="A"),
        make_event(arrival_no=None, song="B"),
    ]
    for rows in tied_events, tied_events[::-1]:
        states_df = user_state.compute_user_states(
            table(spark, "listen_log", rows).coalesce(1)
        )
        assert_rows(states_df.select("level", "last_song"), [("paid", "B")])
