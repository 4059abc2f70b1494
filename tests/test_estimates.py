"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from playmart.functions.times import DAY_MS
from playmart.reports import estimates
from tests.comparing import group_rows, collect_rows
from tests.samples import MONDAY_MS, at, read_rows


def read_non_null_plays(data_dir: str, *columns: str) -> list[dict]:
    plays = group_rows(read_rows(data_dir, "listen_log"), "page")["NextSong"]
    return [row for row in plays if all(row[name] is not None for name in columns)]


def index_by_first_two_columns(df) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in collect_rows(df)}


def test_artist_listeners_within_error_bounds(spark, any_dir):
    audiences = defaultdict(set)
    for play in read_non_null_plays(any_dir, "ts", "artist", "user_id"):
        for period in ("all", f"{at(play['ts']):%Y-%m}") if play["user_id"] else ():
            audiences[play["artist"], period].add(play["user_id"])
    rows = collect_rows(estimates.approx_artist_listeners(spark, any_dir))
    estimated = {(artist, period): listeners for artist, period, listeners in rows}
    exact = {key: len(users) for key, users in audiences.items()}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_merge_across_months_and_batches(spark):
    def sketch_batch(user_ids: range, ts: int):
        constant_columns = {
            "page": lit("NextSong"),
            "artist": lit("Ola Vex"),
            "ts": lit(ts),
        }
        plays_df = spark.range(user_ids.start, user_ids.stop).selectExpr(
            "string(id) AS user_id"
        )
        return estimates.sketch_artist_audiences(plays_df.withColumns(constant_columns))

    november_df = sketch_batch(range(60_000), MONDAY_MS).union(
        sketch_batch(range(40_000, 80_000), MONDAY_MS)
    )
    sketches_df = november_df.union(
        sketch_batch(range(50_000, 100_000), MONDAY_MS + 30 * DAY_MS)
    )
    assert (
        max(len(sketch) for *_, sketch in collect_rows(sketches_df))
        < 2**estimates.HLL_BITS + 100
    )
    estimated = dict(
        collect_rows(estimates.estimate_artist_audiences(sketches_df).drop("artist"))
    )
    exact = {"2024-11": 80_000, "2024-12": 50_000, "all": 100_000}
    assert estimated == pytest.approx(exact, rel=0.05)


def test_session_quantiles_within_error_bounds(spark, any_dir):
    log_rows = read_rows(any_dir, "listen_log")
    valid_events = (
        row for row in log_rows if None not in (row["session_id"], row["ts"])
    )
    durations = defaultdict(list)
    for events in group_rows(valid_events, "session_id").values():
        timestamps = [row["ts"] for row in events]
        week_start = at(
            min(timestamps) - (min(timestamps) - MONDAY_MS) % (7 * DAY_MS)
        ).date()
        durations[week_start, "paid" in group_rows(events, "level")].append(
            max(timestamps) - min(timestamps)
        )
    estimated = collect_rows(estimates.approx_session_quantiles(spark, any_dir))
    for week_start, is_paid, session_count, *quantiles in estimated:
        exact = durations.pop((week_start, is_paid))
        assert session_count == len(exact)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert value in exact
            assert (
                sum(duration <= value for duration in exact)
                >= (probability - 0.005) * session_count
            )
            assert (
                sum(duration < value for duration in exact)
                <= (probability + 0.005) * session_count
            )
    assert not durations


def test_heavy_hitter_titles_within_error_bounds(spark, any_dir):
    counts_by_month = defaultdict(Counter)
    for play in read_non_null_plays(any_dir, "ts", "song"):
        counts_by_month[at(play["ts"]).date().replace(day=1)][play["song"]] += 1
    estimated = index_by_first_two_columns(
        estimates.approx_heavy_hitter_titles(spark, any_dir)
    )
    for month, title_counts in counts_by_month.items():
        total = title_counts.total()
        for title, count in title_counts.items():
            if (month, title) in estimated:
                assert count >= 0.001 * total
                plays, month_plays = estimated.pop((month, title))
                assert (plays, month_plays) == (
                    pytest.approx(count, abs=0.001 * total),
                    total,
                )
            else:
                assert count < 0.002 * total
    assert not estimated


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 2000
    title = (
        when(bucket < 700, "hit")
        .when(bucket < 704, "just enough")
        .when(bucket < 705, "too few")
    )
    log_df = spark.range(400_000).select(
        lit("NextSong").alias("page"),
        lit(MONDAY_MS).alias("ts"),
        title.otherwise(col("id").cast("string")).alias("song"),
    )
    estimated = dict(
        collect_rows(
            estimates.estimate_heavy_hitter_titles(log_df).select("song", "plays")
        )
    )
    assert estimated == pytest.approx({"hit": 140_000, "just enough": 800}, abs=400)


def test_audience_overlaps_within_error_bounds(spark, any_dir):
    plays_by_artist = group_rows(read_rows(any_dir, "stored_songplays"), "artist_id")
    top_artists = sorted(
        plays_by_artist, key=lambda artist: (-len(plays_by_artist[artist]), artist)
    )[:100]
    audiences = {
        artist: {row["user_id"] for row in plays_by_artist[artist]}
        for artist in sorted(top_artists)
    }
    estimated = index_by_first_two_columns(
        estimates.approx_audience_overlap(spark, any_dir)
    )
    for a, b in combinations(audiences, 2):
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert estimated.pop((a, b)) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
    assert not estimated


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark):
    artist_a_df = spark.range(200_000).selectExpr(
        "'A' AS artist_id", "string(id) AS user_id"
    )
    artist_b_df = spark.range(150_000, 300_000).selectExpr(
        "'B' AS artist_id", "string(id) AS user_id"
    )
    [(*pair, union_size, intersection_size)] = collect_rows(
        estimates.estimate_audience_overlaps(artist_a_df.union(artist_b_df))
    )
    assert pair == ["A", "B"]
    assert (union_size, intersection_size) == pytest.approx(
        (300_000, 50_000), abs=0.05 * 300_000
    )
