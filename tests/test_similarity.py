"""Check that the optimized similarity joins match brute-force all-pairs comparisons."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from playmart.discovery.neighbours import similar_listeners
from playmart.discovery.together import find_related_songs
from playmart.operators.baskets import find_frequent_pairs, with_basket_size
from playmart.operators.nearest import nearest_neighbours
from playmart.operators.similar_sets import find_similar_sets
from playmart.operators.similar_text import edit_distance_join
from playmart.quality.resolution import fuzzy_song_match
from tests.comparing import assert_rows, group_rows, collect_rows
from tests.samples import make_dataframe, read_rows


def brute_force_similar_pairs(
    sets: dict, threshold: float, min_size: int
) -> list[tuple]:
    eligible_ids = sorted(set_id for set_id in sets if len(sets[set_id]) >= min_size)
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    )
    return [pair for pair in scored_pairs if pair[3] >= threshold]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, a + b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def test_similar_listeners(spark, any_dir):
    songs_by_user = defaultdict(set)
    for row in read_rows(any_dir, "listen_log"):
        song = row["artist"], row["song"]
        if row["page"] == "NextSong" and row["user_id"] and None not in song:
            songs_by_user[row["user_id"]].add(song)
    assert_rows(
        similar_listeners(spark, any_dir),
        brute_force_similar_pairs(songs_by_user, 0.5, 10),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_with_element_common_to_all(spark, at_scale, threshold):
    rng = random.Random(5)
    sets = {100: set(range(300)), 101: {0}, 102: {0}}
    for set_id in range(70):
        element_pool = range(1 + set_id % 6 * 7, 11 + set_id % 6 * 7)
        sets[set_id] = {0, *rng.sample(element_pool, rng.randrange(2, 11))}
    members_df = make_dataframe(
        spark, "id int, element int", [(n, e) for n in sets for e in sets[n]]
    )
    expected = brute_force_similar_pairs(sets, threshold, 4)
    assert expected
    assert_rows(find_similar_sets(members_df, ["element"], threshold, 4), expected)


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_frequent_pairs_across_basket_sizes(spark, at_scale, min_baskets):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 9, 1, *[2, 3, 5] * 20]
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    baskets_df = with_basket_size(
        make_dataframe(spark, "basket int, item int", rows), ["basket"]
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_rows(find_frequent_pairs(baskets_df, ["basket"], min_baskets), expected)


def test_fuzzy_song_match_resolves_misspelt_titles(spark, any_dir):
    catalog = read_rows(any_dir, "song_catalog")
    titles_by_artist = defaultdict(set)
    for song_id, artist, title in group_rows(
        catalog, "song_id", "artist_name", "title"
    ):
        if None not in (song_id, artist, title):
            titles_by_artist[artist.strip(" ").lower()].add(
                (title.strip(" ").lower(), song_id)
            )
    plays = group_rows(read_rows(any_dir, "listen_log"), "page")["NextSong"]
    plays_by_song = group_rows(plays, "artist", "song")
    expected = []
    for artist, song in (
        plays_by_song.keys() - group_rows(catalog, "artist_name", "title").keys()
    ):
        if None not in (artist, song):
            candidates, probe = (
                titles_by_artist[artist.strip(" ").lower()],
                song.strip(" ").lower(),
            )
            min_distance, song_id = min(
                ((edits(probe, t), id_) for t, id_ in candidates), default=(3, None)
            )
            if min_distance <= 2:
                expected.append(
                    (
                        artist,
                        song,
                        song_id,
                        min_distance,
                        len(plays_by_song[artist, song]),
                    )
                )
    assert expected
    assert_rows(fuzzy_song_match(spark, any_dir), expected)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, at_scale, max_edits):
    rng = random.Random(7)
    probes, texts = (
        {
            (rng.randrange(2), "".join(rng.choices("ab\U0001f3b5", k=n % 8)))
            for n in range(120)
        }
        for _ in range(2)
    )
    expected = [
        (probe_group, probe, text, edits(probe, text))
        for (probe_group, probe), (text_group, text) in product(probes, texts)
        if probe_group == text_group and edits(probe, text) <= max_edits
    ]
    join_inputs = make_dataframe(spark, "g int, probe string", probes), make_dataframe(
        spark, "g int, text string", texts
    )
    assert_rows(edit_distance_join(*join_inputs, ["g"], max_edits), expected)


def test_nearest_neighbours_handles_dense_clusters_pole_and_antimeridian(
    spark, at_scale
):
    rng = random.Random(8)
    points = [(10.0, 20.0)] * 9 + [(-45.0, 0.0)]
    for (lat, lon), spread in product(
        [(10, 20), (0, 180), (89.7, 0)], [0.00003, 0.01, 0.3]
    ):
        for _ in range(12):
            lat_offset = rng.uniform(-spread, spread)
            lon_offset = rng.uniform(-spread, spread)
            points.append((lat + lat_offset, (lon + lon_offset + 180) % 360 - 180))
    expected = []
    for point_id, point in enumerate(points):
        distances = (
            (haversine_km(point, p), n) for n, p in enumerate(points) if n != point_id
        )
        nearest = sorted(
            (round(km * 1000), other_id, km) for km, other_id in distances if km <= 25
        )[:5]
        expected += [
            (point_id, rank, other_id, km)
            for rank, (_, other_id, km) in enumerate(nearest, 1)
        ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = make_dataframe(spark, "id int, latitude double, longitude double", rows)
    assert_rows(nearest_neighbours(points_df, 5, 25.0), expected)


def test_related_songs_with_two_sessions_sharing_20k_songs(spark):
    plays_df = spark.range(40_000).selectExpr(
        "'7' AS user_id",
        "id % 2 AS session_id",
        "format_string('S%05d', id DIV 2) AS song_id",
    )
    expected = [
        (f"S{song:05}", rank, f"S{related_song:05}", 2, 1.0)
        for song in range(20_000)
        for rank, related_song in enumerate([n for n in range(11) if n != song][:10], 1)
    ]
    assert sorted(collect_rows(find_related_songs(plays_df))) == expected
