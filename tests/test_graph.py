import random

import numpy as np
import pytest

from colophon.operators import components, graph, joins
from colophon.operators.components import connected_components
from colophon.operators.graph import nearest_targets, page_rank
from tests.builders import make_df, collect_sorted_rows

EDGES_SCHEMA = "source int, target int"


@pytest.fixture(autouse=True)
def salt_small_hubs(monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)


@pytest.mark.parametrize("edges_per_chunk", [1, 100])
def test_connected_components_of_long_chain_star_and_pair(
    spark, configure, monkeypatch, edges_per_chunk
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_chunk)
    monkeypatch.setattr(components, "_BATCHES_PER_CHUNK", 1)
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 500) for leaf in range(501, 900)),
        (900, 901),
        (901, 900),
        (902, 902),
    ]
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(500)),
        list(range(500, 900)),
        [900, 901],
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_small_graph_is_contracted_until_no_edges_remain(spark, monkeypatch):
    stored_results = []
    original_store = components.store_as_table
    monkeypatch.setattr(
        components,
        "store_as_table",
        lambda df: stored_results.append(original_store(df)) or stored_results[-1],
    )
    chain_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    nodes, labels = zip(*collect_sorted_rows(connected_components(chain_df)))
    assert list(nodes) == list(range(41)) and len(set(labels)) == 1
    assert stored_results[-1][1] == 0


def test_page_rank_matches_power_iteration(spark):
    rng, num_nodes = random.Random(2), 30
    edges = {
        (source, rng.choice([0, rng.randrange(num_nodes - 1)]))
        for source in range(1, 20)
        for _ in range(3)
    }
    edges = [(source, target) for source, target in edges if source != target]
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranks_df = page_rank(
        spark.range(num_nodes).selectExpr("int(id) AS node"),
        make_df(spark, EDGES_SCHEMA, edges),
        iterations=4,
    )
    assert [
        score for _, score in collect_sorted_rows(ranks_df, "node", "score")
    ] == pytest.approx(expected)


def test_nearest_targets_follows_edge_direction_and_breaks_ties_by_lowest_id(spark):
    cycle = [(3, 2), (4, 3), (5, 4), (3, 5)]
    tie = [(6, 2), (6, 1)]
    shortcut = [(7, 6), (7, 2)]
    edges = [
        *cycle,
        *tie,
        *shortcut,
        (2, 1),
        (1, 8),
        *((leaf, 5) for leaf in range(10, 40)),
    ]
    nearest_df = nearest_targets(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node int", [(1,), (2,), (9,)]),
    )
    assert collect_sorted_rows(nearest_df) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 1, 2),
            (4, 2, 2),
            (5, 3, 2),
            (6, 1, 1),
            (7, 1, 2),
            (9, 0, 9),
        ],
        *((leaf, 4, 2) for leaf in range(10, 40)),
    ]


def test_nearest_targets_materializes_only_frontier_per_hop(spark, monkeypatch):
    stored_results = []
    original_store = graph.store_as_table
    monkeypatch.setattr(
        graph,
        "store_as_table",
        lambda df: stored_results.append(original_store(df)) or stored_results[-1],
    )
    nearest_targets(
        make_df(spark, EDGES_SCHEMA, [(2, 1), (3, 1), (4, 2), (4, 3), (1, 4)]),
        make_df(spark, "node int", [(1,)]),
    )
    assert [count for _, count in stored_results] == [2, 1, 0]


def test_empty_graph(spark):
    edges_df = make_df(spark, EDGES_SCHEMA, [])
    nodes_df = make_df(spark, "node int", [])
    for result_df in (
        connected_components(edges_df),
        page_rank(nodes_df, edges_df, iterations=2),
        nearest_targets(edges_df, nodes_df),
    ):
        assert result_df.isEmpty()
