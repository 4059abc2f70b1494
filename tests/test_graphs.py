"""Tests for graph algorithms, compared with in-memory Python and NumPy implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest

from playmart.discovery import flow, scenes
from playmart.operators import graphs, walks
from playmart.reports.subscriptions import page_upgrade_probability
from tests.comparing import assert_rows, group_rows, collect_rows
from tests.samples import make_event, make_dataframe, read_rows, table


def count_song_transitions(songplays: list[dict]) -> Counter:
    sorted_plays = sorted(songplays, key=itemgetter("start_time", "songplay_id"))
    return Counter(
        (prev_play["song_id"], next_play["song_id"])
        for (_, session_id), plays in group_rows(
            sorted_plays, "user_id", "session_id"
        ).items()
        for prev_play, next_play in pairwise(plays)
        if session_id is not None and prev_play["song_id"] != next_play["song_id"]
    )


def exact_pagerank(nodes: list, weights: Counter) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.identity(len(nodes)) - 0.85 * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_song_pagerank_is_within_one_percent_of_exact(spark, any_dir):
    songplays = read_rows(any_dir, "stored_songplays")
    expected = exact_pagerank(
        list(group_rows(songplays, "song_id")), count_song_transitions(songplays)
    )
    scores = dict(collect_rows(flow.song_pagerank(spark, any_dir)))
    assert scores == pytest.approx(expected, rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_converges_on_chain_ending_in_cycle(spark):
    weights = Counter([*pairwise(range(12)), (11, 10), (0, 1), (0, 13)])
    nodes_df = make_dataframe(spark, "id int", [(node,) for node in range(15)])
    edges_df = make_dataframe(
        spark,
        "src int, dst int, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    expected = exact_pagerank(list(range(15)), weights)
    assert dict(collect_rows(graphs.pagerank(nodes_df, edges_df))) == pytest.approx(
        expected, rel=0.01
    )


def test_hop_distance_from_most_played_song(spark, any_dir):
    songplays = read_rows(any_dir, "stored_songplays")
    play_counts = Counter(row["song_id"] for row in songplays)
    edges = sorted(
        edge for edge, count in count_song_transitions(songplays).items() if count >= 2
    )
    visited = {min(play_counts, key=lambda song: (-play_counts[song], song)): (0, None)}
    frontier = set(visited)
    while frontier_edges := [
        (src, dst) for src, dst in edges if src in frontier and dst not in visited
    ]:
        for src, dst in frontier_edges:
            visited.setdefault(dst, (visited[src][0] + 1, src))
        frontier = {dst for _, dst in frontier_edges}
    expected = [(song, *visited.get(song, (None, None))) for song in play_counts]
    assert_rows(flow.song_hop_distance(spark, any_dir), expected)


def test_breadth_first_search_has_no_depth_limit(spark):
    edges_df = make_dataframe(
        spark, "src int, dst int", [*pairwise(range(20)), (19, 0), (30, 0)]
    )
    result_df = graphs.breadth_first_search(
        make_dataframe(spark, "id int", [(0,)]), edges_df
    ).select("id", "hops", "via")
    assert_rows(
        result_df, [(0, 0, None), *((node, node, node - 1) for node in range(1, 20))]
    )


def test_connected_components_with_long_chain_and_hub(spark, at_scale):
    chain = random.Random(3).sample(range(100, 180), 80)
    edges = [*pairwise(chain), *((60, leaf) for leaf in range(20, 60)), (7, 7)]
    expected_components = (
        {7: 7, 8: 8} | dict.fromkeys(range(20, 61), 20) | dict.fromkeys(chain, 100)
    )
    nodes_df = make_dataframe(
        spark, "id int", [(node,) for node in expected_components]
    )
    components_df = graphs.connected_components(
        nodes_df, make_dataframe(spark, "src int, dst int", edges)
    )
    assert_rows(components_df, expected_components.items())


def test_page_upgrade_probability_matches_reference(spark, any_dir):
    log_rows = sorted(read_rows(any_dir, "listen_log"), key=itemgetter("arrival_no"))
    versions = group_rows(log_rows, "session_id", "item_in_session")
    latest_events = [
        versions[key][-1] for key in sorted(key for key in versions if None not in key)
    ]
    free_tier_events = [
        row
        for row in latest_events
        if row["level"] == "free" and row["page"] is not None
    ]
    transitions = defaultdict(Counter)
    for visits in group_rows(free_tier_events, "session_id").values():
        for page, next_page in pairwise([*(row["page"] for row in visits), None]):
            transitions[page][next_page] += 1
    probabilities = {}
    for _ in range(5000):
        probabilities = {
            page: sum(n * probabilities.get(dst, 0) for dst, n in counts.items())
            / counts.total()
            for page, counts in transitions.items()
        } | {"Submit Upgrade": 1.0}
    expected = [
        (page, counts.total(), counts[None], probabilities[page])
        for page, counts in transitions.items()
    ]
    assert_rows(page_upgrade_probability(spark, any_dir), expected)


def test_closed_cycles_never_reach_target(spark):
    transitions = [
        ("a", "a", 90),
        ("a", "b", 1),
        ("a", "x", 3),
        ("x", "y", 1),
        ("y", "x", 1),
    ]
    transitions += [("b", "a", 1), ("b", "goal", 5), ("b", None, 4), ("goal", "a", 1)]
    transitions_df = make_dataframe(
        spark, "src string, dst string, weight long", transitions
    )
    probabilities_df = walks.compute_hitting_probability(transitions_df, "goal").filter(
        "chance > 0"
    )
    assert_rows(probabilities_df, [("a", 5 / 39), ("b", 20 / 39)])


def test_hitting_probability_handles_slowly_absorbing_chain(spark):
    transitions = [
        ("a", "b", 10**9),
        ("b", "a", 10**9),
        ("a", "goal", 1),
        ("a", None, 3),
    ]
    transitions_df = make_dataframe(
        spark, "src string, dst string, weight long", transitions
    )
    assert_rows(
        walks.compute_hitting_probability(transitions_df, "goal"),
        [("a", 0.25), ("b", 0.25)],
    )


def test_detects_planted_communities_despite_globally_popular_artist(spark, at_scale):
    rng = random.Random(4)
    plays = [make_event(artist=None), make_event(artist="unheard", user_id="")]
    for user in range(90):
        artists = [f"{'ABC'[user % 3]}{index}" for index in rng.choices(range(6), k=12)]
        artists.append(f"{rng.choice('ABC')}0")
        plays += [
            make_event(user_id=str(user), artist=a, song=str(rng.randrange(4)))
            for a in artists
        ]
        plays += [make_event(user_id=str(user), artist="Hit")] * 7
    artists = scenes.find_artist_communities(table(spark, "listen_log", plays))
    assignments = {row[0]: row[1:] for row in collect_rows(artists)}
    *_, hit_loyalty = assignments.pop("Hit")
    assert len(assignments) == 18
    assert (
        len({(artist[0], community) for artist, (community, *_) in assignments.items()})
        == 3
    )
    assert len({community for community, *_ in assignments.values()}) == 3
    assert hit_loyalty < 0.5 < min(loyalty for *_, loyalty in assignments.values())
