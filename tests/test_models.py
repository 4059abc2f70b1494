"""Test that models beat their baselines on held-out days without leaking post-cutoff data."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import islice
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.functions.times import DAY_MS, midnight_ms
from playmart.models import embeddings, forecast, propensity, recommendations, segments
from playmart.models.backtest import DEFAULT_CUTOFF
from playmart.session import shuffle_width
from playmart.sources.tables import read_log
from tests.comparing import assert_rows, group_rows, collect_rows
from tests.samples import at, make_event, read_rows, table

CUTOFF_MS = midnight_ms(DEFAULT_CUTOFF)


def read_user_events(data_dir: str) -> list[dict]:
    log = read_rows(data_dir, "listen_log")
    user_events = (row for row in log if row["user_id"] and row["ts"] is not None)
    return sorted(user_events, key=itemgetter("ts", "arrival_no"))


def read_user_plays(data_dir: str) -> list[dict]:
    return group_rows(read_user_events(data_dir), "page")["NextSong"]


def filter_by_day_range(
    rows: list[dict], start_day: float, end_day: float
) -> list[dict]:
    return [
        row
        for row in rows
        if start_day * DAY_MS <= row["ts"] - CUTOFF_MS < end_day * DAY_MS
    ]


def build_user_libraries(plays: list[dict]) -> dict[str, set]:
    libraries = defaultdict(set)
    for play in plays:
        if None not in (song := (play["artist"], play["song"])):
            libraries[play["user_id"]].add(song)
    return libraries


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def within_cluster_sum_of_squares(
    points: np.ndarray, clusters: list[np.ndarray]
) -> float:
    return sum(
        ((points[cluster] - points[cluster].mean(axis=0)) ** 2).sum()
        for cluster in clusters
    )


def test_churn_model_scores_users_with_recent_plays(spark, any_dir):
    expected = [
        (user, len(recent), not filter_by_day_range(plays, 0, 14))
        for user, plays in group_rows(read_user_plays(any_dir), "user_id").items()
        if (recent := filter_by_day_range(plays, -28, 0))
    ]
    scored = collect_rows(propensity.churn_prediction(spark, any_dir))
    assert_rows([row[:3] for row in scored], expected)
    assert all(0 <= row[3] <= 1 for row in scored)


def test_upgrade_model_scores_recently_active_free_users(spark, any_dir):
    expected = []
    for user, events in group_rows(read_user_events(any_dir), "user_id").items():
        levels = [
            row["level"]
            for row in filter_by_day_range(events, -math.inf, 0)
            if row["level"] is not None
        ]
        if (recent := filter_by_day_range(events, -28, 0)) and levels[-1:] == ["free"]:
            upgraded = "Submit Upgrade" in group_rows(
                filter_by_day_range(events, 0, 14), "page"
            )
            expected.append((user, len(recent), upgraded))
    scored = collect_rows(propensity.upgrade_propensity(spark, any_dir))
    assert_rows([row[:3] for row in scored], expected)
    assert all(0 <= row[3] <= 1 for row in scored)


def test_churn_model_beats_play_count_and_constant_baselines(spark, large_dir):
    scored = propensity.churn_prediction(spark, large_dir)
    _, plays, churned, probability = map(np.array, zip(*collect_rows(scored)))
    metrics = propensity.evaluate_predictions(scored, "churned", -col("recent_plays"))
    assert metrics.auc == pytest.approx(area_under_roc(churned, probability))
    assert metrics.baseline_auc == pytest.approx(area_under_roc(churned, -plays))
    assert metrics.squared_error == pytest.approx(((probability - churned) ** 2).mean())
    assert metrics.auc > metrics.baseline_auc
    assert (
        metrics.squared_error
        < metrics.constant_squared_error
        == pytest.approx(churned.var())
    )


def test_upgrade_model_beats_event_count_baseline_and_approximates_base_rate(
    spark, large_dir
):
    # Pool four backtests because a single cutoff has too few upgrades to compare rankings.
    log, scored = read_log(spark, large_dir), []
    for weeks in range(4):
        cutoff = DEFAULT_CUTOFF - dt.timedelta(weeks=weeks)
        scored += collect_rows(propensity.predict_upgrades(log, cutoff))
    _, events, upgraded, probability = map(np.array, zip(*scored))
    assert upgraded.sum() >= 100
    assert area_under_roc(upgraded, probability) > area_under_roc(upgraded, events)
    assert 1 / 2 < probability.mean() / upgraded.mean() < 2


def test_upgrade_model_beats_baseline_at_cutoffs_not_used_for_feature_selection(
    spark, large_dir
):
    log, auc_gains = read_log(spark, large_dir), []
    for weeks in -1, 0, 1:
        scored = propensity.predict_upgrades(
            log, DEFAULT_CUTOFF + dt.timedelta(weeks=weeks)
        )
        _, events, upgraded, probability = map(np.array, zip(*collect_rows(scored)))
        auc_gains.append(
            area_under_roc(upgraded, probability) - area_under_roc(upgraded, events)
        )
    assert np.mean(auc_gains) > 0


def test_forecasts_cover_regularly_played_artists(spark, any_dir):
    plays = group_rows(read_rows(any_dir, "listen_log"), "page")["NextSong"]
    valid_plays = (play for play in plays if None not in (play["ts"], play["artist"]))
    expected = []
    for artist, artist_plays in group_rows(valid_plays, "artist").items():
        daily_counts = Counter(at(play["ts"]).date() for play in artist_plays)
        if len(filter_by_day_range(artist_plays, -28, 0)) >= 28:
            days = (DEFAULT_CUTOFF + dt.timedelta(offset) for offset in range(7))
            expected += [
                (artist, day, daily_counts[day], daily_counts[day - dt.timedelta(7)])
                for day in days
            ]
    forecasts = collect_rows(forecast.artist_plays_forecast(spark, any_dir))
    assert_rows([row[:4] for row in forecasts], expected)
    assert all(0 <= row[4] < math.inf for row in forecasts)


def test_forecasts_beat_seasonal_naive_baseline(spark, large_dir):
    forecasts = forecast.artist_plays_forecast(spark, large_dir)
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_rows(forecasts)]
    ).T
    errors = {
        "forecast": abs(predicted - actual).sum(),
        "week_before": abs(baseline - actual).sum(),
    }
    assert forecast.absolute_errors(forecasts) == pytest.approx(errors)
    assert errors["forecast"] <= 0.9 * errors["week_before"]


def test_recommends_ten_unplayed_songs_per_user(spark, any_dir):
    libraries = build_user_libraries(
        filter_by_day_range(read_user_plays(any_dir), -math.inf, 0)
    )
    all_songs = set().union(*libraries.values())
    recs_by_user = group_rows(
        sorted(collect_rows(recommendations.song_recommendations(spark, any_dir))), 0
    )
    assert recs_by_user.keys() == libraries.keys()
    for user, rows in recs_by_user.items():
        _, ranks, artists, titles, scores = zip(*rows)
        assert ranks == tuple(range(1, 11))
        assert len(set(zip(artists, titles)) & all_songs - libraries[user]) == 10
        assert scores == tuple(sorted(scores, reverse=True))


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    plays = read_user_plays(large_dir)
    train_libraries = build_user_libraries(filter_by_day_range(plays, -math.inf, 0))
    test_libraries = build_user_libraries(filter_by_day_range(plays, 0, math.inf))
    listener_counts = Counter(
        song for library in train_libraries.values() for song in library
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = 0
    for user, library in train_libraries.items():
        popular_songs = islice(
            (song for song in ranked_songs if song not in library), 10
        )
        baseline_hits += not test_libraries[user].isdisjoint(popular_songs)
    recommended = collect_rows(recommendations.song_recommendations(spark, large_dir))
    users_with_hits = {
        user
        for user, _, artist, song, _ in recommended
        if (artist, song) in test_libraries[user]
    }
    assert len(users_with_hits) >= 1.05 * baseline_hits


def recommend(log, cutoff):
    return recommendations.select_top_candidates(
        recommendations.score_candidates(log, cutoff)
    )


@pytest.mark.parametrize(
    "predict",
    [
        propensity.predict_churn,
        propensity.predict_upgrades,
        forecast.forecast_plays,
        recommend,
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, data_dir, predict):
    log = read_log(spark, data_dir)
    with_future, without_future = (
        predict(df, DEFAULT_CUTOFF).drop("churned", "upgraded", "actual")
        for df in (log, log.filter(col("ts") < CUTOFF_MS))
    )
    assert not without_future.isEmpty()
    assert_rows(with_future, without_future)


def test_assigns_listeners_to_nearest_segment_centroid(spark, any_dir):
    expected = [
        (
            user,
            math.log(len(plays)),
            len({play["artist"] for play in plays} - {None}) / len(plays),
            sum(play["level"] == "paid" for play in plays) / len(plays),
            sum(at(play["ts"]).weekday() >= 5 for play in plays) / len(plays),
        )
        for user, plays in group_rows(read_user_plays(any_dir), "user_id").items()
    ]
    users = sorted(
        collect_rows(segments.listener_segments(spark, any_dir)), key=itemgetter(1, 0)
    )
    assert_rows([row[:5] for row in users], expected)

    features = np.array([row[1:5] for row in users])
    labels = np.array([row[5] for row in users])
    points = features / features.std(axis=0)
    cluster_masks = [labels == label for label in range(5)]
    assert set(labels) == set(range(5))
    centroids = np.array([points[mask].mean(axis=0) for mask in cluster_masks])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    volume_quintiles = np.array_split(np.arange(len(users)), 5)
    assert within_cluster_sum_of_squares(
        points, cluster_masks
    ) <= 0.8 * within_cluster_sum_of_squares(points, volume_quintiles)


def test_cooccurring_songs_have_similar_embeddings(spark):
    rng = np.random.default_rng(9)
    plays = [make_event(session_id=-1, song="alone"), make_event(song=None)]
    for session in range(1, 61):
        for item, song_index in enumerate(rng.integers(8, size=10)):
            title = f"{'ABC'[session % 3]}{song_index}"
            plays.append(
                make_event(session_id=session, item_in_session=item, song=title)
            )
    songs = embeddings.embed_songs(table(spark, "listen_log", plays), dimensions=6)
    norms = {
        title: np.linalg.norm(vector) for _, title, _, vector in collect_rows(songs)
    }
    assert norms.pop("alone") == 0
    assert list(norms.values()) == pytest.approx([1] * 24, abs=1e-5)
    similar_songs = embeddings.find_most_similar_songs(songs, "Ola Vex", "B0", size=7)
    assert_rows(
        similar_songs.select("song"),
        [(f"B{song_index}",) for song_index in range(1, 8)],
    )


def test_embeddings_rank_next_song_above_random_play_in_held_out_sessions(
    spark, large_dir
):
    train_log = read_log(spark, large_dir).filter(col("ts") < CUTOFF_MS)
    vectors = {
        row[:2]: np.array(row[3])
        for row in collect_rows(embeddings.embed_songs(train_log))
    }
    transitions = []
    for plays in group_rows(
        filter_by_day_range(read_user_plays(large_dir), 0, math.inf), "session_id"
    ).values():
        songs = [
            song for song in map(itemgetter("artist", "song"), plays) if song in vectors
        ]
        transitions += [
            (vectors[a], vectors[b]) for a, b in zip(songs, songs[1:]) if a != b
        ]
    current, following = map(np.array, zip(*transitions))
    shuffled = np.random.default_rng(10).permutation(following)
    assert (
        (current * following).sum(axis=1) > (current * shuffled).sum(axis=1)
    ).mean() > 0.65


def test_high_shuffle_partition_count_does_not_inflate_als_block_count(
    spark, monkeypatch
):
    original_fit, fit_calls = embeddings.ALS.fit, []

    def spy_fit(estimator, ratings):
        fit_calls.append((estimator.getNumUserBlocks(), collect_rows(ratings)))
        return original_fit(estimator, ratings)

    monkeypatch.setattr(embeddings.ALS, "fit", spy_fit)
    monkeypatch.setattr(
        embeddings, "shuffle_width", lambda session: 5 * shuffle_width(session)
    )
    plays = [
        make_event(item_in_session=item, song=song) for item, song in enumerate("ABA")
    ]
    embeddings.embed_songs(
        table(spark, "listen_log", plays), dimensions=2, iterations=1
    )
    [(num_blocks, ratings)] = fit_calls
    assert num_blocks == 8
    assert_rows(
        ratings, [(0, 0, math.log(2)), (0, 1, math.log(3)), (1, 0, math.log(3))]
    )
    assert embeddings._block_count(spark, 100 * embeddings.PAIRS_PER_BLOCK) == 100
