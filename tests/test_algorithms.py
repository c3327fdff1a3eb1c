"""Tests for graphs that the sample tables lack: long chains, cycles, self-loops and cascades."""

from collections import Counter

import pytest

from logweave.algorithms.components import connected_components
from logweave.algorithms.distances import compute_hop_distances
from logweave.algorithms.k_core import k_core
from logweave.algorithms.page_rank import page_rank
from tests.support import make_df, collect_sorted


def make_edges_df(spark, *pairs):
    return make_df(spark, "src long, dst long", *pairs)


def test_long_chain_is_one_component(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1050)]
    component_ids = dict(
        connected_components(make_edges_df(spark, *chain, *star, (-5, -5))).collect()
    )
    expected_groups = [range(401), range(1000, 1050), [-5]]
    assert component_ids == {
        node: component_ids[group[0]] for group in expected_groups for node in group
    }
    assert all(component_ids[group[0]] in group for group in expected_groups)


@pytest.mark.parametrize("iterations", [0, 1, 5])
def test_page_rank_matches_power_iteration_on_cyclic_graph(spark, iterations):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (4, 4), (4, 0), (5, 3)]
    out_degree, ranks = Counter(src for src, _ in edges), dict.fromkeys(range(6), 1 / 6)
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        )
        contributions = {
            node: sum(ranks[s] / out_degree[s] for s, d in edges if d == node)
            for node in ranks
        }
        ranks = {
            node: 0.15 / 6 + 0.85 * (contributions[node] + dangling_mass / 6)
            for node in ranks
        }
    assert dict(
        page_rank(make_edges_df(spark, *edges), iterations).collect()
    ) == pytest.approx(ranks)


def test_hop_distances_use_shortest_path_in_odd_cycle(spark):
    cycle = [(node, (node + 1) % 7) for node in range(7)]
    distances_df = compute_hop_distances(
        make_edges_df(spark, *cycle, (0, 1), (8, 9)), make_df(spark, "node long", (0,))
    )
    assert [distance for _, distance in collect_sorted(distances_df)] == [
        0,
        1,
        2,
        3,
        3,
        2,
        1,
        None,
        None,
    ]


def test_k_core_iteratively_prunes_tail_and_keeps_core(spark):
    triangle = [(0, 1), (1, 2), (2, 0)]
    tail = [(node, node + 1) for node in range(2, 8)]
    assert collect_sorted(k_core(make_edges_df(spark, *triangle, *tail), 2)) == [
        (0, 2, 2),
        (1, 2, 2),
        (2, 3, 2),
    ]
    assert k_core(make_edges_df(spark, *triangle, *tail), 3).isEmpty()
