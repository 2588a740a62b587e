"""Graph queries that run on a delivery folder or a built lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.inputs import load_trip_data
from tripmart.models.marts import BOROUGH_ROUTE, ROUTE, TIMES
from tripmart.network import zone_graph


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank: how often a taxi on a random walk along trip routes visits it."""
    return zone_graph.compute_zone_pagerank(
        load_trip_data(spark, data_dir).facts(*ROUTE)
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between all connected zones, including pairs with no direct trips."""
    return zone_graph.find_fastest_paths(
        load_trip_data(spark, data_dir).reusable_facts(*ROUTE, *TIMES)
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's top destination per year, and the catchment area (connected component) these edges form."""
    return zone_graph.find_catchments(
        load_trip_data(spark, data_dir).facts("year", *ROUTE)
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into operating areas: communities with few trips between them."""
    return zone_graph.find_operating_areas(
        load_trip_data(spark, data_dir).facts(*ROUTE, *BOROUGH_ROUTE)
    )


def route_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's 2021 trip count with the 2019 origin-destination matrix scaled to 2021 zone totals."""
    return zone_graph.expected_route_matrix(
        load_trip_data(spark, data_dir).facts("year", *ROUTE)
    )
