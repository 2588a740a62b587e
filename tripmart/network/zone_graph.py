"""Analyses of the zone graph.

Each analysis first aggregates trips to one row per route. The iterative algorithms run on this
edge list, whose size depends only on the number of zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.models.marts import BOROUGH_ROUTE, ROUTE
from tripmart.operators.balancing import balance_matrix
from tripmart.operators.communities import find_communities
from tripmart.operators.graphs import (
    distinct_nodes,
    pagerank,
    pointer_components,
    shortest_paths,
)
from tripmart.operators.ranking import first_per_group
from tripmart.reports.routes import travel_time_quantiles
from tripmart.reports.trends import BASELINE_YEAR, RECOVERY_YEAR
from tripmart.runtime import materialize

_EDGE_COLUMNS = ["source", "target"]


def compute_zone_pagerank(facts: DataFrame) -> DataFrame:
    """Compute trip-weighted PageRank: each zone's share of stops if a taxi usually picks up where it dropped off."""
    return pagerank(_route_counts(facts)).withColumnRenamed("node", "locationid")


def find_fastest_paths(facts: DataFrame, min_edge_trips: int = 3) -> DataFrame:
    """Find all-pairs shortest paths by median travel time, alongside the direct route's time if there is one.

    Only routes with at least ``min_edge_trips`` trips are used as edges.
    """
    edges = materialize(
        travel_time_quantiles(facts.filter("pickup_locationid != dropoff_locationid"))
        .filter(F.col("trips") >= min_edge_trips)
        .select(*ROUTE, "median_seconds")
        .toDF(*_EDGE_COLUMNS, "length")
    )
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("length", "direct_seconds"), _EDGE_COLUMNS, "left"
        )
        .withColumnsRenamed(
            {
                "source": "from_locationid",
                "target": "to_locationid",
                "length": "fastest_seconds",
            }
        )
    )


def find_catchments(facts: DataFrame) -> DataFrame:
    """Find each year's connected components in the graph that links every zone to its most frequent destination."""
    routes = _route_counts(facts, "year")
    top_routes = first_per_group(
        routes.filter("source != target"),
        ["year", "source"],
        [F.desc("weight"), "target"],
    )
    destinations = top_routes.select("year", F.col("source").alias("node"), "target")
    pointers = materialize(
        distinct_nodes(routes, "year").join(destinations, ["year", "node"], "left")
    )
    return pointer_components(pointers, "year").withColumnsRenamed(
        {
            "node": "locationid",
            "target": "main_destination",
            "component": "catchment_id",
            "component_size": "catchment_size",
        }
    )


def find_operating_areas(facts: DataFrame) -> DataFrame:
    """Detect zone communities whose modularity is at least that of grouping by borough."""
    routes = _route_counts(facts, *BOROUGH_ROUTE)
    borough_labels = explode_rows(
        {"node": "source", "label": "pickup_borough"},
        {"node": "target", "label": "dropoff_borough"},
    )
    communities = find_communities(
        routes, fallback=routes.select(borough_labels).distinct()
    )
    return communities.withColumnsRenamed(
        {"node": "locationid", "degree": "trip_ends", "community": "community_id"}
    )


def expected_route_matrix(
    facts: DataFrame, baseline_year: int = BASELINE_YEAR, year: int = RECOVERY_YEAR
) -> DataFrame:
    """Estimate each route's trip count in ``year``, assuming only the zone totals changed since the baseline.

    A large deviation from ``expected_trips`` indicates a route-specific change. Baseline counts use
    add-one smoothing, so routes with no baseline trips can still have a nonzero expected count.
    """
    trip_year = F.col("year")
    routes = materialize(
        facts.filter(trip_year.isin(baseline_year, year))
        .groupBy(*ROUTE)
        .agg(F.count_if(trip_year == baseline_year), F.count_if(trip_year == year))
        .toDF(*_EDGE_COLUMNS, "baseline", "observed")
    )
    # Build the dense origin-destination matrix. The collected array has at most one entry per zone in the lookup.
    active_routes = routes.filter("observed > 0")
    cells = (
        active_routes.select("source")
        .distinct()
        .withColumn("targets", active_routes.agg(F.collect_set("target")).scalar())
        .select("source", F.explode("targets").alias("target"))
        .join(routes, _EDGE_COLUMNS, "left")
        .fillna(0)
        .withColumn("seed", F.col("baseline") + 1)
    )
    return (
        balance_matrix(cells)
        .select(*_EDGE_COLUMNS, "baseline", "observed", "fitted")
        .toDF(*ROUTE, f"trips_{baseline_year}", f"trips_{year}", "expected_trips")
    )


def _route_counts(facts: DataFrame, *group_cols: str) -> DataFrame:
    return materialize(
        facts.groupBy(*group_cols, *ROUTE)
        .count()
        .toDF(*group_cols, *_EDGE_COLUMNS, "weight")
    )
