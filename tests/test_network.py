"""Test the graph analyses against dense-matrix reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_reference_sql
from tripmart.network import queries
from tripmart.operators.balancing import balance_matrix
from tripmart.operators.communities import find_communities
from tripmart.operators.graphs import pointer_components

pytestmark = pytest.mark.filterwarnings("ignore:invalid value")


@pytest.fixture(params=["odd", "small"])
def folder(request, deliveries):
    return deliveries[request.param]


def build_route_matrix(facts):
    zones = sorted({*facts.pickup_locationid, *facts.dropoff_locationid})
    return pd.crosstab(facts.pickup_locationid, facts.dropoff_locationid).reindex(
        zones, columns=zones, fill_value=0
    )


def test_flow_rank_solves_pagerank_equations(spark, folder):
    routes = build_route_matrix(run_reference_sql("fact_trips", folder).to_pandas())
    num_zones = len(routes)
    transitions = (
        routes.div(routes.sum(axis=1), axis=0).fillna(1 / num_zones).to_numpy()
    )
    expected = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transitions.T, np.full(num_zones, 0.15 / num_zones)
    )
    actual = dict(queries.zone_flow_rank(spark, folder).collect())
    assert actual == pytest.approx(
        dict(zip(routes.index, expected, strict=True)), rel=1e-7
    )


def test_fastest_paths_match_floyd_warshall(spark, folder):
    edges = run_reference_sql("route_travel_times", folder).to_pandas()
    edges = edges.query("trips >= 3 and pickup_locationid != dropoff_locationid")
    direct_times = {
        (edge.pickup_locationid, edge.dropoff_locationid): edge.median_seconds
        for edge in edges.itertuples()
    }
    dist = np.full((max(map(max, direct_times)) + 1,) * 2, np.inf)
    dist[edges.pickup_locationid, edges.dropoff_locationid] = edges.median_seconds
    for via in range(len(dist)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    expected = {
        (start, end): dist[start, end]
        for start, end in np.argwhere(np.isfinite(dist))
        if start != end
    }

    actual = queries.zone_fastest_paths(spark, folder).collect()
    assert {row[:2]: row.fastest_seconds for row in actual} == pytest.approx(expected)
    assert {
        row[:2]: row.direct_seconds for row in actual if row.direct_seconds is not None
    } == direct_times


def test_balanced_matrix_matches_observed_marginals_and_preserves_baseline_structure(
    spark, folder
):
    facts = run_reference_sql("fact_trips", folder).to_pandas()
    facts_2021 = facts[facts.year == 2021]
    observed = pd.crosstab(facts_2021.pickup_locationid, facts_2021.dropoff_locationid)
    baseline = (
        build_route_matrix(facts[facts.year == 2019]).reindex_like(observed).fillna(0)
    )

    actual = queries.route_matrix_balancing(spark, folder).toPandas()
    actual = actual.pivot(index="pickup_locationid", columns="dropoff_locationid")
    np.testing.assert_array_equal(actual.trips_2019, baseline)
    np.testing.assert_array_equal(actual.trips_2021, observed)
    for axis in (0, 1):
        np.testing.assert_allclose(
            actual.expected_trips.sum(axis=axis), observed.sum(axis=axis), rtol=1e-7
        )
    factors = (actual.expected_trips / (baseline + 1)).to_numpy()
    np.testing.assert_allclose(
        factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0]
    )


def test_balancing_converges_with_dominant_route(spark):
    seed, observed = np.random.default_rng(4).integers(1, 10, (2, 6, 6))
    seed[0, 0] = observed[0, 0] = 3000
    rows = [
        (*cell, int(seed[cell]), int(observed[cell])) for cell in np.ndindex(seed.shape)
    ]
    cells_df = spark.createDataFrame(
        rows, "source int, target int, seed bigint, observed bigint"
    )
    fitted = (
        balance_matrix(cells_df, max_steps=120)
        .toPandas()
        .pivot(index="source", columns="target")
        .fitted
    )
    for axis in (0, 1):
        np.testing.assert_allclose(
            fitted.sum(axis=axis), observed.sum(axis=axis), rtol=1e-7
        )


def test_zone_communities_have_locally_optimal_modularity(spark, folder):
    facts = (
        run_reference_sql("fact_trips", folder)
        .to_pandas()
        .query("pickup_locationid != dropoff_locationid")
    )
    routes = build_route_matrix(facts)
    adjacency = (routes + routes.T).to_numpy()
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels[None, :]].sum()

    actual = (
        queries.zone_communities(spark, folder).toPandas().sort_values("locationid")
    )
    assert (
        actual.locationid.tolist() == routes.index.tolist()
        and actual.trip_ends.tolist() == degrees.tolist()
    )
    assert actual.community_id.equals(
        actual.groupby("community_id").locationid.transform("min")
    )

    labels = actual.community_id.to_numpy()
    boroughs = (
        run_reference_sql("dim_zones", folder)
        .to_pandas()
        .set_index("id")
        .borough[routes.index]
        .to_numpy()
    )
    assert compute_modularity(labels) >= compute_modularity(boroughs) - 1e-12
    move_masks = [
        *np.eye(len(labels), dtype=bool),
        *(labels == label for label in set(labels)),
    ]
    candidate_labelings = (
        np.where(mask, label, labels) for mask in move_masks for label in {*labels, -1}
    )
    assert (
        max(map(compute_modularity, candidate_labelings))
        <= compute_modularity(labels) + 0.001
    )


def test_community_detection_improves_on_poor_fallback_labels(spark):
    clique_edges = [(a, b, 5) for a in range(18) for b in range(a) if a // 6 == b // 6]
    bridges_and_self_loop = [(0, 6, 1), (7, 12, 1), (3, 3, 99)]
    edges_df = spark.createDataFrame(
        clique_edges + bridges_and_self_loop, "source int, target int, weight bigint"
    )
    result_df = find_communities(
        edges_df, spark.range(18).selectExpr("int(id) AS node", "id % 2 AS label")
    )
    assert {row.node: row.community for row in result_df.collect()} == {
        node: node // 6 * 6 for node in range(18)
    }


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain_into_cycle = [(1, node, node + 1) for node in range(40)] + [(1, 40, 17)]
    other_pointers = [(1, 50, None), (1, 52, 51), (1, 51, None), (2, 5, None)]
    pointers_df = spark.createDataFrame(
        chain_into_cycle + other_pointers, "year int, node int, target int"
    )
    components = pointer_components(pointers_df, "year").collect()
    actual = {
        (row.year, row.node): (row.component, row.component_size) for row in components
    }
    expected = {(1, 50): (50, 1), (1, 51): (51, 2), (1, 52): (51, 2), (2, 5): (5, 1)}
    assert actual == expected | {(1, node): (0, 41) for node in range(41)}
