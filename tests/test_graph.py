"""Tests that compare the graph algorithms with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import make_df, collect_dict
from wiretally.operators import graph
from wiretally.operators.communities import louvain
from wiretally.storage import scratch
from wiretally.storage.scratch import ScratchTable

EDGES_SCHEMA = "src bigint, dst bigint"


def random_edges(seed, nodes, count):
    rng = random.Random(seed)
    return sorted({(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)})


def reference_strong_components(edges):
    """Return the strongly connected components with at least two nodes, via transitive closure."""
    reachable = np.eye(max(map(max, edges)) + 1, dtype=bool)
    reachable[tuple(zip(*edges))] = True
    for k in range(len(reachable)):
        reachable |= np.outer(reachable[:, k], reachable[k])
    return {
        frozenset(np.flatnonzero(row).tolist())
        for row in reachable & reachable.T
        if row.sum() > 1
    }


def collect_components(df, column="component"):
    members = defaultdict(set)
    for node, component_id in collect_dict(df, "node", column).items():
        members[component_id].add(node)
    return {frozenset(nodes) for nodes in members.values() if len(nodes) > 1}


def test_connected_components(spark):
    edges = random_edges(1, nodes=200, count=130)
    components_df = graph.connected_components(make_df(spark, edges, EDGES_SCHEMA))
    assert collect_components(components_df) == reference_strong_components(
        edges + [edge[::-1] for edge in edges]
    )


def test_strongly_connected_components(spark):
    cycle_edges = [
        (100 + 3 * cycle + i, 100 + 3 * cycle + (i + 1) % 3)
        for cycle in range(8)
        for i in range(3)
    ]
    edges = (
        random_edges(2, nodes=100, count=140)
        + cycle_edges
        + list(pairwise(range(100, 124, 3)))
    )
    components_df = graph.strongly_connected_components(
        make_df(spark, edges, EDGES_SCHEMA)
    )
    assert collect_components(components_df) == reference_strong_components(edges)


@pytest.mark.parametrize(
    "find", [graph.connected_components, graph.strongly_connected_components]
)
def test_large_cycle_converges_in_few_iterations(spark, find, monkeypatch):
    written_dfs = []

    class CountingScratchTable(graph.ScratchTable):
        def __init__(self, df, **metrics):
            written_dfs.append(df)
            assert len(written_dfs) < 60
            super().__init__(df, **metrics)

    monkeypatch.setattr(graph, "ScratchTable", CountingScratchTable)
    cycle_df = make_df(spark, list(pairwise([*range(1000), 0])), EDGES_SCHEMA)
    assert collect_components(find(cycle_df)) == {frozenset(range(1000))}


def test_best_paths_updates_label_when_longer_path_has_lower_cost(spark):
    edges = [
        (1, 4, 9),
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 1, 1),
        (6, 1, 1),
        (5, 7, None),
    ]
    seeds_df = make_df(spark, [(1, 0), (1, 5)], "node bigint, label bigint")
    labels_df = graph.best_paths(
        seeds_df,
        make_df(spark, edges, f"{EDGES_SCHEMA}, cost bigint"),
        expr("label + cost"),
    )
    assert collect_dict(labels_df, "node", "label") == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}


def test_pagerank_matches_power_iteration(spark):
    edges = random_edges(3, nodes=30, count=45)
    nodes = {node for edge in edges for node in edge}
    targets = {
        node: [dst for src, dst in edges if src == node] or nodes for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = [
            (dst, scores[src] / len(targets[src]))
            for src in nodes
            for dst in targets[src]
        ]
        scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for dst, contribution in contributions:
            scores[dst] += 0.85 * contribution
    scores_df = graph.pagerank(make_df(spark, edges, EDGES_SCHEMA), iterations=4)
    assert collect_dict(scores_df, "node", "score") == pytest.approx(scores, rel=1e-12)


def test_louvain_separates_cliques_that_share_a_hub(spark, tmp_path, monkeypatch):
    cliques = [frozenset(range(start, start + 8)) for start in range(0, 48, 8)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(node, 99, 4) for node in range(48)] + [(0, 8, 1), (16, 24, 1)]
    live_table_counts = []
    original_init = ScratchTable.__init__

    def count_scratch_tables():
        return len(list(tmp_path.rglob("table-*")))

    def counting_init(*args, **metrics):
        live_table_counts.append(count_scratch_tables())
        original_init(*args, **metrics)

    monkeypatch.setattr(ScratchTable, "__init__", counting_init)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    communities_df = louvain(make_df(spark, edges, f"{EDGES_SCHEMA}, weight bigint"))
    assert count_scratch_tables() == 1 and max(live_table_counts) < min(
        15, len(live_table_counts) / 2
    )
    assert collect_components(communities_df.filter("node != 99"), "community") == set(
        cliques
    )
