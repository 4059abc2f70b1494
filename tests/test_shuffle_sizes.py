"""Test that large loads shuffle keys instead of full rows wherever possible."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    md5,
    sequence,
    spark_partition_id,
    when,
)

from playmart.functions.times import DAY_MS
from playmart.operators import joins, matching
from playmart.plans import partitions, song_rollup, staging, warehouse
from playmart.quality.resolution import audit_match_rules
from playmart.quality.stars import compare_stars
from playmart.session import default_settings
from playmart.streaming import dedup
from tests.comparing import assert_rows, shuffled_bytes
from tests.samples import MONDAY, MONDAY_MS
from tests.wide_logs import (
    LOG_BYTES,
    PLAYS,
    SONGS,
    make_large_catalog,
    hash_padding,
    low_broadcast_threshold,
    make_wide_log,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with low_broadcast_threshold(spark):
        yield


@pytest.fixture(scope="module")
def log(spark):
    return make_wide_log(spark)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_large_catalog(spark)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partial_broadcast_join_avoids_shuffling_hot_keys(spark, log, catalog, how):
    songs = catalog.filter("arrival_no % 7 != 0").select(
        col("title").alias("song"), "song_id"
    )
    lookup = joins.materialize(songs.union(songs.filter("song_id LIKE '%3'")), "lookup")
    plays = log.withColumn("song", when(col("arrival_no") % 99 != 0, col("song")))
    expected = plays.join(lookup, "song", how).collect()
    with shuffled_bytes(spark) as sizes:
        assert_rows(
            joins.partial_broadcast_join(plays, lookup, ["song"], how),
            map(tuple, expected),
        )
    assert 0 < sum(sizes) < LOG_BYTES / 2


def test_late_correction_does_not_shuffle_other_same_day_events(spark, store):
    log = make_wide_log(spark, song=hash_padding(col("id") % 200))
    song_rollup.apply_delivery(store, log, MONDAY)
    updates = {"arrival_no": col("arrival_no") + PLAYS, "song": lit("Other")}
    late_correction = log.filter("arrival_no = 0").withColumns(updates)
    with shuffled_bytes(spark) as sizes:
        song_rollup.apply_delivery(store, late_correction, MONDAY)
    play_histogram = song_rollup.get_rollup_table(store).read().groupBy("plays").count()
    assert_rows(play_histogram, [(1, 1), (29, 1), (30, 199)])
    assert 0 < sum(sizes) < LOG_BYTES / 10


def test_initial_warehouse_load_shuffles_plays_once(spark, store, log, catalog):
    warehouse.reset(store)
    with shuffled_bytes(spark) as sizes:
        warehouse.insert_songplays(store, log, catalog)
    assert store.read(warehouse.SONGPLAYS).count() == PLAYS
    assert 0 < sum(sizes) < LOG_BYTES * 1.6


def test_long_tail_song_plays_are_shuffled_once(spark, store, catalog):
    log = make_wide_log(spark, song=md5((col("id") % SONGS).cast("string")))
    warehouse.reset(store)
    with shuffled_bytes(spark) as sizes:
        warehouse.insert_songplays(store, log, catalog)
    assert store.read(warehouse.SONGPLAYS).count() == PLAYS
    assert 0 < sum(sizes) < LOG_BYTES * 1.3


def test_match_by_title_scales_partitions_with_row_count_and_avoids_skew(
    log, catalog, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    plays = log.selectExpr("IF(arrival_no % 10 = 0, song, md5('1')) AS song", "ts")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(log.sparkSession, no_coalesce_conf):
        partition_ids = (
            matching.match_by_title(plays, catalog)
            .select(spark_partition_id())
            .collect()
        )
    partition_sizes = Counter(partition_ids).values()
    assert sum(partition_sizes) == PLAYS
    assert len(partition_sizes) >= PLAYS / 200
    assert max(partition_sizes) < PLAYS / 4


def test_matching_by_title_and_name_shuffles_few_plays(spark, log, catalog):
    plays = log.withColumn("artist", col("song"))
    artists = catalog.withColumn("artist_name", col("title"))
    with shuffled_bytes(spark) as sizes:
        assert (
            len(matching.match_by_title_and_name(plays, catalog, artists).collect())
            == PLAYS
        )
    assert 0 < sum(sizes) < LOG_BYTES / 2


def test_joins_only_overlapping_plays_to_stored_songplays(spark, store, log, catalog):
    warehouse.reset(store)
    earlier_plays = log.withColumn("ts", col("ts") - (PLAYS - 100) * 1000)
    other_sessions = earlier_plays.withColumn(
        "session_id", explode(sequence(lit(-20), lit(-1)))
    )
    warehouse.insert_songplays(store, earlier_plays.union(other_sessions), catalog)
    version = store.version
    # One old play extends the batch's time range to cover all stored plays.
    batch = log.union(earlier_plays.filter("arrival_no = 0"))
    with shuffled_bytes(spark) as sizes:
        warehouse.insert_songplays(store, batch, catalog)
    songplays = store.read_marking_new(warehouse.SONGPLAYS, version)
    assert songplays.filter("is_new").count() == PLAYS - 100
    assert songplays.select("songplay_id").distinct().count() == songplays.count()
    assert sum(size > LOG_BYTES * 0.9 for size in sizes) == 1


def test_incremental_warehouse_load_shuffles_plays_once(spark, store, log, catalog):
    warehouse.reset(store)
    warehouse.insert_songplays(store, log.filter("arrival_no < 300"), catalog)
    staging.stage_tables(store, log, catalog)
    with shuffled_bytes(spark) as sizes:
        counts = warehouse.load_star(store)
    assert_rows(
        counts.filter("table_name = 'songplays'"),
        [("songplays", 300, PLAYS - 300, PLAYS)],
    )
    assert 0 < sum(sizes) < LOG_BYTES * 1.6


def test_match_audit_does_not_shuffle_daily_song_rows_per_rule(spark, catalog):
    row_id = col("id")
    ts = MONDAY_MS + floor(row_id / 300) * DAY_MS + row_id
    log = make_wide_log(spark, song=hash_padding(row_id % 300), ts=ts)
    with shuffled_bytes(spark) as sizes:
        audit = audit_match_rules(log, catalog).collect()
    assert [(row.plays, row.unmatched) for row in audit] == [(300, 300)] * 60
    assert 0 < sum(sizes) < LOG_BYTES * 2.8


def test_streaming_dedup_does_not_shuffle_new_or_replayed_events(
    spark, store, log, monkeypatch
):
    monkeypatch.setattr(
        dedup, "start_batches", lambda log, store, table, changes, every: changes
    )
    compute_changes = dedup.start_dedup(log, store, stamped=True)
    with shuffled_bytes(spark) as sizes:
        for batch in log.union(log.filter("arrival_no < 50")), log:
            store.commit(compute_changes(batch))
    assert_rows(store.read(dedup.EVENTS).select(*log.columns), log)
    assert 0 < sum(sizes) < LOG_BYTES / 2


def test_compaction_groups_only_candidate_duplicates(spark, log, tmp_path):
    def make_variant(arrival_no: int, **overrides):
        values = {
            name: lit(v) for name, v in {"arrival_no": arrival_no, **overrides}.items()
        }
        return log.filter("arrival_no = 0").withColumns(values)

    events = (
        log.union(make_variant(-1))
        .union(make_variant(-2, length=0.0))
        .union(make_variant(-3, length=-0.0))
    )
    # These two rows differ but have the same hash.
    events = events.union(make_variant(-4, artist=None, auth="x")).union(
        make_variant(-5, artist="x", auth=None)
    )
    with shuffled_bytes(spark) as sizes:
        compacted = partitions.compact_log(events, str(tmp_path / "log"))
    unique_rows = [(arrival_no, 1) for arrival_no in (-4, -5, *range(1, PLAYS))]
    assert_rows(
        compacted.select("arrival_no", "copies"), [(-1, 2), (-3, 2), *unique_rows]
    )
    assert 0 < sum(sizes) < LOG_BYTES * 1.6
