"""Check connected components, node degrees, PageRank and set overlaps against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hitparade.operators.components import connected_groups, smallest_reachable
from hitparade.operators.overlap import count_set_overlaps
from hitparade.operators.pagerank import pagerank
from hitparade.operators.partners import PartnerGraph
from hitparade.plans.networks import artist_centrality
from tests.support import bag, data_dir, run_sql, list_scratch_tables, settings


def generate_random_groups():
    rng = random.Random(0)
    nodes = [f"n{i}" for i in range(80)]
    mixed = [rng.sample(nodes, rng.choice([1, 2, 2, 3, 6])) for _ in range(50)]
    star = [["hub", f"guest{i}"] for i in range(200)]
    chain = [[f"link{i}", f"link{i + 1}"] for i in range(30)]
    cliques = [[f"player{i}" for i in range(start, start + 9)] for start in (0, 4, 7)]
    return mixed + mixed[:5] + star + chain + cliques + [["alone"], ["player5"], []]


def build_adjacency(groups):
    adjacency = defaultdict(set)
    for group in groups:
        for node in group:
            adjacency[node] |= set(group) - {node}
    return adjacency


def exact_pagerank(adjacency, damping=0.85):
    node_index = {node: i for i, node in enumerate(adjacency)}
    n = len(node_index)
    transition_matrix = np.zeros((n, n))
    for node, neighbors in adjacency.items():
        targets = [node_index[target] for target in neighbors or node_index]
        transition_matrix[targets, node_index[node]] = damping / len(targets)
    scores = np.linalg.solve(
        np.eye(n) - transition_matrix, np.full(n, (1 - damping) / n)
    )
    return dict(zip(node_index, scores, strict=True))


def build_graph(table, groups):
    return PartnerGraph.of(table("nodes array<string>", [(group,) for group in groups]))


def test_connected_components_with_edges_across_partitions(spark, table):
    chain = random.Random(0).sample(range(600), 600)
    star = [(1000, leaf) for leaf in range(700, 1000)]
    edges = [*zip(chain, chain[1:]), *star, (700, 1000), (1001, 1001), (1002, None)]
    expected = [(node, 0, 600) for node in chain] + [
        (node, 700, 301) for node in range(700, 1001)
    ]
    expected += [(node, node, 1) for node in (1001, 1002, 1003)]
    nodes = table("node bigint", [row[:1] for row in expected])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        edges = table("a bigint, b bigint", edges)
        assert bag(connected_groups(nodes, edges, share_links=50)) == bag(expected)
    assert bag(smallest_reachable(edges)) == bag(
        row[:2] for row in expected if row[2] > 1
    )


def test_degree_counts_distinct_neighbors(table):
    groups = generate_random_groups()
    degrees = dict(
        build_graph(table, groups).nodes.select("node", "n_partners").collect()
    )
    assert degrees == {
        node: len(neighbors) for node, neighbors in build_adjacency(groups).items()
    }


def test_large_overlapping_groups_avoid_pairwise_expansion(table):
    shared_nodes = [f"singer{i}" for i in range(20_000)]
    graph = build_graph(
        table, [[*shared_nodes, "piano", "harp"], [*shared_nodes, "soloist"]]
    )
    degree_counts = dict(graph.nodes.groupBy("n_partners").count().collect())
    assert degree_counts == {20_002: 20_000, 20_001: 2, 20_000: 1}
    assert graph.outside.count() == 1


def test_half_overlapping_groups_take_linear_space(table):
    nodes = [f"singer{i}" for i in range(30_000)]
    graph = build_graph(
        table, [nodes[:20_000], nodes[10_000:], *([node] for node in nodes[::7])]
    )
    degree_counts = dict(graph.nodes.groupBy("n_partners").count().collect())
    assert degree_counts == {29_999: 10_000, 19_999: 20_000}
    assert (graph.classes.count(), graph.outside.count()) == (3, 1)


def test_overlapping_groups_take_linear_space_when_every_node_has_an_external_edge(
    table,
):
    nodes = [f"singer{i}" for i in range(3000)]
    external_edges = [[node, f"guest of {node}"] for node in nodes]
    graph = build_graph(table, [nodes[:2000], nodes[1000:], *external_edges])
    degree_counts = dict(graph.nodes.groupBy("n_partners").count().collect())
    assert degree_counts == {3000: 1000, 2000: 2000, 1: 3000}
    assert graph.outside.count() == 3000 + 1000


def test_neighbors_are_deduplicated_across_large_and_small_groups(table):
    rng = random.Random(4)
    nodes = [f"singer{i}" for i in range(70)]
    groups = [
        rng.sample(nodes, size) for size in [16, 18, 25, 25, 30, 15] + [2, 3] * 25
    ]
    graph = build_graph(table, groups)
    adjacency = build_adjacency(groups)
    assert dict(graph.nodes.collect()) == {
        node: len(neighbors) for node, neighbors in adjacency.items()
    }
    assert dict(pagerank(graph).collect()) == pytest.approx(
        exact_pagerank(adjacency), rel=1e-3
    )


def test_pagerank_is_within_tolerance(table):
    groups = generate_random_groups()
    scores = dict(pagerank(build_graph(table, groups), tolerance=1e-4).collect())
    assert scores == pytest.approx(exact_pagerank(build_adjacency(groups)), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_artist_centrality_matches_exact_pagerank_on_chart_credits(spark):
    input_dir = data_dir("sf0.01")
    credits = run_sql(
        input_dir, "SELECT DISTINCT artist FROM chart_entries WHERE artist IS NOT NULL"
    )
    artist_lists = (credit.split(",") for credit in credits["artist"].to_pylist())
    groups = [{name.strip(" ") for name in names} - {""} for names in artist_lists]
    tables_before = list_scratch_tables(spark)
    scores = dict(artist_centrality(spark, input_dir).collect())
    assert {
        name.split("-")[0] for name in list_scratch_tables(spark) - tables_before
    } == {"twins", "pagerank"}
    assert scores == pytest.approx(exact_pagerank(build_adjacency(groups)), rel=1e-3)


@pytest.mark.parametrize("tile_sets", [4, 256])
def test_set_overlaps_for_any_tile_size(spark, table, tile_sets):
    rng = random.Random(0)
    names = [f"set{i}" for i in range(14)]
    items = [rng.sample(names, rng.choice([0, 1, 2, 3, 14])) for _ in range(400)] + [
        ["apart"]
    ]
    expected = Counter(pair for sets in items for pair in combinations(sorted(sets), 2))
    overlaps_df = count_set_overlaps(
        table("sets array<string>", [(sets,) for sets in items]), tile_sets
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        assert bag(overlaps_df) == bag((*pair, n) for pair, n in expected.items())
