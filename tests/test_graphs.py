"""Tests that validate graph algorithms and the additive model against dense-matrix reference implementations."""

import random

import numpy as np
import pytest

from lineworks.operators.frames import create_small_dataframe
from lineworks.operators.graphs import connected_components, shortest_paths
from lineworks.plans.changeovers import query_cheapest_changeover_paths
from lineworks.plans.yields import query_machine_product_effects
from lineworks.specs import render_spec_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples


def shortest_path_costs(edges: dict[tuple, float]) -> dict[tuple, float]:
    """Compute the shortest path cost for each reachable pair of distinct nodes using Floyd-Warshall."""
    nodes = sorted({node for edge in edges for node in edge})
    costs = np.array(
        [[edges.get((source, target), np.inf) for target in nodes] for source in nodes]
    )
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return {
        (nodes[a], nodes[b]): float(costs[a, b])
        for a, b in np.argwhere(np.isfinite(costs))
        if a != b
    }


def assert_shortest_paths(paths: list[tuple], edges: dict[tuple, float]) -> None:
    min_costs = shortest_path_costs(edges)
    assert_same_rows(
        [path[:3] for path in paths],
        [(*pair, cost) for pair, cost in min_costs.items()],
    )
    for source, target, cost, first_hop in paths:
        assert edges[source, first_hop] + (
            0 if first_hop == target else min_costs[first_hop, target]
        ) == pytest.approx(cost)


def test_connected_components_of_long_chains_stars_and_cycles(spark, many_partitions):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:350]
    cycle = nodes[350:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges + edges[:5], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


def test_shortest_paths_prefer_lower_cost_over_fewer_hops(spark, many_partitions):
    rng = random.Random(0)
    edges = {
        (rng.randrange(45), rng.randrange(45)): rng.choice([0.3, 5.0, 9.0])
        for _ in range(30)
    }
    edges |= {(node, node + 1): 0.1 for node in range(40)}
    edges_df = create_small_dataframe(
        spark,
        [(*edge, cost) for edge, cost in edges.items()],
        "source int, target int, cost double",
    )
    assert_shortest_paths(to_tuples(shortest_paths(edges_df)), edges)


@pytest.mark.parametrize("plant", ["small_plant", "awkward_plant"])
def test_cheapest_changeover_paths(spark, request, plant):
    folder = request.getfixturevalue(plant)
    known_products = {
        name.strip(" ")
        for (name,) in to_tuples(
            run_sql(folder, "SELECT product_name FROM dim_product")
        )
        if name
    }
    changeovers = to_tuples(run_sql(folder, render_spec_sql("changeover_matrix")))
    edges = {
        (source, target): mean
        for source, target, *_, mean in changeovers
        if {source, target} <= known_products
    }
    paths = to_tuples(query_cheapest_changeover_paths(spark, folder))
    assert paths and all(
        direct_cost == pytest.approx(edges.get((source, target)))
        for source, target, _, direct_cost, _ in paths
    )
    assert_shortest_paths(
        [
            (source, target, min_cost, first_hop)
            for source, target, min_cost, _, first_hop in paths
        ],
        edges,
    )


@pytest.mark.parametrize("plant", ["medium_plant", "awkward_plant"])
def test_machine_product_effects_match_ridge_regression_solution(spark, request, plant):
    folder = request.getfixturevalue(plant)
    quality_sql = f"""
        SELECT machine, product, sum(goodmadebiscuits) / sum(totalbiscuitsmade) FROM ({render_spec_sql("clean_fact")})
        WHERE machine_product_key IS NOT NULL
          AND totalbiscuitsmade > 0 AND goodmadebiscuits BETWEEN 0 AND totalbiscuitsmade
        GROUP BY ALL
    """
    pairs = to_tuples(run_sql(folder, quality_sql))
    levels = sorted(
        {
            level
            for machine, product, _ in pairs
            for level in [("machine", machine), ("product", product)]
        }
    )
    design = np.array(
        [
            [level in [("machine", m), ("product", p)] for level in levels]
            for m, p, _ in pairs
        ],
        dtype=float,
    )
    quality = np.array([pair[2] for pair in pairs])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(levels)), design.T @ (quality - quality.mean())
    )
    expected = zip(
        levels,
        design.sum(axis=0).astype(int).tolist(),
        (quality.mean() + effects).tolist(),
    )
    assert_same_rows(
        query_machine_product_effects(spark, folder),
        [(*level, *metrics) for level, *metrics in expected],
    )
