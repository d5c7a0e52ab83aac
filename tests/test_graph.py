"""Compare the graph and market basket algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from millrace.operators import communities, graph, group_choice, suggestions
from millrace.operators.baskets import deduplicate_baskets, find_frequent_pairs
from millrace.operators.communities import find_communities
from millrace.plans import network, network_sql
from tests.support import run_duckdb_query, collect_sorted_rows

EDGE_SCHEMA = "src long, dst long"


def make_graph_with_hubs() -> list[tuple[int, int]]:
    """Build a random follow graph of 60 users, including some sinks, plus three hubs with high in- and out-degree."""
    rng = random.Random(11)
    edges = {(rng.randrange(50), rng.randrange(60)) for _ in range(120)}
    for hub in (-1, -2, -3):
        edges |= {(user, hub) for user in rng.sample(range(-3, 50), 30)}
        edges |= {(hub, user) for user in rng.sample(range(-3, 60), 30)}
    return [(src, dst) for src, dst in edges if src != dst]


def build_adjacency_list(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def compute_shortest_distances(edges, source: int) -> dict[int, int]:
    adjacency = build_adjacency_list(edges)
    distances = {source: 0}
    queue = [source]
    for vertex in queue:
        for neighbor in adjacency[vertex] - distances.keys():
            distances[neighbor] = distances[vertex] + 1
            queue.append(neighbor)
    return distances


def find_connected_components(edges) -> set[frozenset[int]]:
    undirected_edges = [*edges, *[(dst, src) for src, dst in edges]]
    components = set()
    unvisited = {src for src, _ in undirected_edges}
    while unvisited:
        components.add(
            component := frozenset(
                compute_shortest_distances(undirected_edges, min(unvisited))
            )
        )
        unvisited -= component
    return components


def compute_page_rank(edges) -> dict[int, float]:
    adjacency = build_adjacency_list(edges)
    vertices = {vertex for edge in edges for vertex in edge}
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(20):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not adjacency[vertex]
        )
        previous_scores, scores = scores, dict.fromkeys(
            vertices, (0.15 + 0.85 * dangling_mass) / len(vertices)
        )
        for src, dst in edges:
            scores[dst] += 0.85 * previous_scores[src] / len(adjacency[src])
    return scores


def group_vertices_by_label(vertex_labels: list[tuple]) -> set[frozenset[int]]:
    return {
        frozenset(members)
        for members in build_adjacency_list(
            (label, vertex) for vertex, label in vertex_labels
        ).values()
    }


@pytest.fixture
def sample_edges(data) -> list[tuple[int, int]]:
    return collect_sorted_rows(run_duckdb_query(data, network_sql.EDGES))


def test_follower_rank(spark, data, sample_edges):
    assert dict(
        collect_sorted_rows(network.follower_rank(spark, data))
    ) == pytest.approx(compute_page_rank(sample_edges), rel=1e-10)


def test_page_rank_with_salted_hubs(frame, at_scale):
    edges = make_graph_with_hubs()
    assert dict(
        collect_sorted_rows(graph.page_rank(frame(EDGE_SCHEMA, edges)))
    ) == pytest.approx(compute_page_rank(edges), rel=1e-10)


def test_follower_components(spark, data, sample_edges):
    expected = sorted(
        (user, min(component), len(component))
        for component in find_connected_components(sample_edges)
        for user in component
    )
    assert collect_sorted_rows(network.follower_components(spark, data)) == expected


def test_connected_components_with_long_chain_and_star(frame, at_scale):
    edges = [
        *pairwise(random.Random(2).sample(range(600), 600)),
        *[(leaf, -1) for leaf in range(1000, 1300)],
        (-5, -6),
    ]
    assert group_vertices_by_label(
        collect_sorted_rows(graph.connected_components(frame(EDGE_SCHEMA, edges)))
    ) == find_connected_components(edges)


def test_relay_hops(spark, data, sample_edges):
    reversed_edges = [(followee, follower) for follower, followee in sample_edges]
    followers_by_user = build_adjacency_list(reversed_edges)
    source = min(
        followers_by_user, key=lambda user: (-len(followers_by_user[user]), user)
    )
    expected = sorted(
        (user, source, hops)
        for user, hops in compute_shortest_distances(reversed_edges, source).items()
    )
    assert collect_sorted_rows(network.relay_hops(spark, data)) == expected


def test_hop_counts_respect_edge_direction_and_terminate_on_cycles(frame, at_scale):
    edges = [*make_graph_with_hubs(), *pairwise([-1, *range(100, 120), 100]), (200, -1)]
    hops_df = graph.hop_counts(frame(EDGE_SCHEMA, edges), frame("vertex long", [(-1,)]))
    assert dict(collect_sorted_rows(hops_df)) == compute_shortest_distances(edges, -1)


def test_detects_communities_despite_hub_followed_by_all_users(frame):
    rng = random.Random(4)
    planted_communities = [range(start, start + 20) for start in range(0, 160, 20)]
    edges = {
        pair
        for group in planted_communities
        for pair in combinations(group, 2)
        if rng.random() < 0.5
    }
    edges |= {tuple(rng.sample(range(160), 2)) for _ in range(40)} | {
        (user, -1) for user in range(160)
    }
    detected_communities = [
        group - {-1}
        for group in group_vertices_by_label(
            collect_sorted_rows(find_communities(frame(EDGE_SCHEMA, list(edges))))
        )
    ]
    for group in map(set, planted_communities):
        assert (
            max(
                len(group & detected) / len(group | detected)
                for detected in detected_communities
            )
            >= 0.9
        )


def test_every_isolated_pair_is_one_community(spark):
    communities_df = find_communities(
        spark.range(5000).selectExpr("2 * id AS src", "2 * id + 1 AS dst")
    )
    assert group_vertices_by_label(collect_sorted_rows(communities_df)) == {
        frozenset((2 * pair, 2 * pair + 1)) for pair in range(5000)
    }


def test_communities_are_independent_of_block_size_and_hub_threshold(
    frame, monkeypatch
):
    edges_df = frame(EDGE_SCHEMA, [*make_graph_with_hubs(), (100, 101), (200, 200)])
    expected = collect_sorted_rows(find_communities(edges_df, tolerance=0.2))
    monkeypatch.setattr(group_choice, "HUB_DEGREE", 12)
    monkeypatch.setattr(group_choice, "BLOCK_EDGES", 40)
    assert collect_sorted_rows(find_communities(edges_df, tolerance=0.2)) == expected
    assert (len(group_vertices_by_label(expected)), len(expected)) == (37, 65)


def test_later_iterations_do_not_shuffle_edges(spark, monkeypatch):
    jvm_context = spark.sparkContext._jsc.sc()
    original_move = communities._move
    shuffle_write_bytes = []

    def instrumented_move(*args):
        jvm_context.listenerBus().waitUntilEmpty()
        shuffle_write_bytes.append(
            jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()
        )
        return original_move(*args)

    def measure_second_iteration_bytes(edges_per_user: int) -> int:
        shuffle_write_bytes.clear()
        edges_df = spark.range(2000 * edges_per_user).selectExpr(
            "id % 2000 AS src", "pmod(xxhash64(id), 2000) AS dst"
        )
        find_communities(edges_df.distinct().localCheckpoint(), tolerance=1.0)
        return shuffle_write_bytes[2] - shuffle_write_bytes[1]

    monkeypatch.setattr(communities, "_move", instrumented_move)
    assert measure_second_iteration_bytes(
        edges_per_user=300
    ) < 2 * measure_second_iteration_bytes(edges_per_user=30)


def test_follower_communities_have_high_modularity(spark, medium_data):
    sample_edges = collect_sorted_rows(run_duckdb_query(medium_data, network_sql.EDGES))
    rows = collect_sorted_rows(network.follower_communities(spark, medium_data))
    community_by_user = {user: label for user, label, _ in rows}
    volumes = Counter(community_by_user[user] for edge in sample_edges for user in edge)
    internal_edge_fraction = sum(
        community_by_user[src] == community_by_user[dst] for src, dst in sample_edges
    ) / len(sample_edges)
    assert (
        internal_edge_fraction
        - sum((volume / (2 * len(sample_edges))) ** 2 for volume in volumes.values())
        > 0.585
    )
    assert {row[1:] for row in rows} == {
        (min(group), len(group))
        for group in group_vertices_by_label(community_by_user.items())
    }


@pytest.mark.parametrize("max_hubs", [1, 3, 63, 140])
def test_suggestions_are_exact_for_any_hub_limit(frame, monkeypatch, max_hubs):
    monkeypatch.setattr(suggestions, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(suggestions, "TILE_SETS", 16)
    monkeypatch.setattr(suggestions, "TILE_CANDIDATES", 24)
    monkeypatch.setattr(suggestions, "HUB_PATHS", 0)
    monkeypatch.setattr(suggestions, "HUB_FOLLOWEES", 0)
    edges = [
        (src + offset, dst + offset)
        for offset in (0, 100, 200)
        for src, dst in make_graph_with_hubs()
    ]
    expected = []
    followees = build_adjacency_list(edges)
    for user in list(followees):
        path_counts = Counter(
            candidate
            for via in followees[user]
            for candidate in followees[via] - followees[user] - {user}
        )
        top_candidates = sorted(
            path_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:5]
        expected += [
            (user, rank, *entry) for rank, entry in enumerate(top_candidates, start=1)
        ]
    suggestions_df = suggestions.suggest_follows(frame(EDGE_SCHEMA, edges), count=5)
    assert collect_sorted_rows(
        suggestions_df.select("user_id", "place", "candidate", "n_via")
    ) == sorted(expected)


def test_suggestions_via_hub_that_follows_all_users_back(spark):
    edges_df = spark.range(1, 50_001).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (src, dst)"
    )
    counts_df = (
        suggestions.suggest_follows(edges_df, count=2)
        .groupBy("candidate", "n_via")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 1, 49_999), (2, 1, 49_999), (3, 1, 2)]


@pytest.mark.parametrize("tile", [2, 7, 100])
def test_pair_counts_are_exact_for_any_tile_size(frame, tile):
    rng = random.Random(8)
    catalog = [None, *[f"p{number}" for number in range(70)]]
    baskets = [
        rng.choices(catalog, k=size)
        for size in [0, 1, 2, 3, 3, 4, 6] * 6 + [12, 12, 20, 30, 45]
    ]
    baskets += [baskets[3], baskets[-4][::-1], None]
    pair_counts = Counter(
        pair
        for items in baskets
        for pair in combinations(sorted(set(items or ()) - {None}), 2)
    )
    pairs_df = find_frequent_pairs(
        deduplicate_baskets(
            frame("basket long, items array<string>", enumerate(baskets))
        ),
        tile,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_full_catalog_basket_avoids_enumerating_all_pairs(frame):
    baskets = [[f"p{number}" for number in range(200_000)], ["p1", "p2", "other"]]
    pairs_df = find_frequent_pairs(
        deduplicate_baskets(
            frame("basket long, items array<string>", enumerate(baskets))
        )
    )
    assert collect_sorted_rows(pairs_df) == [("p1", "p2", 2)]
