"""Report entry points that run over an input directory or an existing lake.

Listing a report's fact columns enables column pruning, reducing the scan and shuffle when staging input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.inputs import load_trip_data
from tripmart.models.marts import BOROUGH_ROUTE, ROUTE, SERVICE_MONTH, TIMES
from tripmart.models.zones import build_zone_history
from tripmart.reports import fleet, revenue, routes, summaries, surcharges, trends


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide trip counts and fares by month."""
    return trends.monthly_totals(
        load_trip_data(spark, data_dir).facts(
            *SERVICE_MONTH, "fare_amount", "total_amount"
        )
    )


def trend_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the lowest demand and its year-on-year decline."""
    return trends.trough(load_trip_data(spark, data_dir).fare_sums())


def trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-on-year change in trips and fares per service and month."""
    return trends.year_on_year(
        load_trip_data(spark, data_dir).fare_sums(), "service_type"
    )


def trend_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals since 2020 as a fraction of the same month in 2019."""
    return trends.recovery_by_month(load_trip_data(spark, data_dir).fare_sums())


def zone_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's 2021 demand relative to 2019, and when its recovery passed 50%."""
    return trends.recovery_by_zone(
        load_trip_data(spark, data_dir).facts("year", "month", "pickup_locationid")
    )


def daily_trips_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per service, with a seven-day rolling average and month-to-date revenue."""
    return trends.daily_series(
        load_trip_data(spark, data_dir).facts(
            "service_type", "pickup_datetime", "total_amount"
        )
    )


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a service's trip count is an outlier for the weekday and season."""
    return trends.detect_demand_anomalies(
        load_trip_data(spark, data_dir).facts("service_type", "pickup_datetime")
    )


def borough_demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change point in each borough's daily demand, with the levels before and after."""
    return trends.detect_demand_change_points(
        load_trip_data(spark, data_dir).facts("pickup_borough", "pickup_datetime")
    )


def surcharge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods and amounts of each flat charge per service."""
    return surcharges.flat_charge_history(load_trip_data(spark, data_dir).records())


def fare_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-on-year fare change into volume, route mix and price effects."""
    return revenue.fare_bridge(
        load_trip_data(spark, data_dir).facts(
            *SERVICE_MONTH, *BOROUGH_ROUTE, "fare_amount"
        )
    )


def route_intra_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each borough's trips that end in the same borough."""
    return routes.intra_borough_share(
        load_trip_data(spark, data_dir).facts(*BOROUGH_ROUTE)
    )


def route_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank borough routes by average fare, highest first."""
    return routes.fare_ranking(
        load_trip_data(spark, data_dir).facts(*BOROUGH_ROUTE, "fare_amount")
    )


def route_avg_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tips, distance and the share of airport fares per borough route."""
    return routes.tips_by_borough_route(load_trip_data(spark, data_dir).facts())


def route_fare_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down passenger payments by component for each borough route."""
    return routes.payment_composition(load_trip_data(spark, data_dir).facts())


def top_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone routes per service and month, with their rank in the previous month."""
    return routes.busiest_routes(
        load_trip_data(spark, data_dir).facts(*SERVICE_MONTH, *ROUTE)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and upper-quantile travel times per zone route."""
    return routes.travel_time_quantiles(
        load_trip_data(spark, data_dir).reusable_facts(*ROUTE, *TIMES)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the totals for every combination of the dashboard's four filters."""
    data = load_trip_data(spark, data_dir)
    return data.results().replace(
        "dashboard_cube", revenue.build_dashboard_cube(data.facts())
    )


def zone_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's pickup zones by revenue, with their cumulative revenue share."""
    return revenue.zone_concentration(load_trip_data(spark, data_dir).monthly())


def borough_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per borough, using the borough boundaries as of each trip's date."""
    data = load_trip_data(spark, data_dir)
    facts = data.facts(
        "year",
        "month",
        "pickup_locationid",
        "pickup_borough",
        "pickup_datetime",
        "total_amount",
    )
    return revenue.revenue_by_historical_borough(
        facts, build_zone_history(data.zone_editions())
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type mix and card tip rate by month."""
    facts = load_trip_data(spark, data_dir).facts(
        *SERVICE_MONTH, "payment_type", "fare_amount", "tip_amount"
    )
    return revenue.payment_mix(facts)


def service_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's share of pickups per service area and month."""
    data = load_trip_data(spark, data_dir)
    return revenue.service_area_split(data.facts(), data.dimension())


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and average speed for each hour of the week, per borough and year."""
    return fleet.demand_by_hour_of_week(load_trip_data(spark, data_dir).facts())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's net taxi inflow by hour of day."""
    return fleet.net_flow(load_trip_data(spark, data_dir).facts("year", *ROUTE, *TIMES))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips and its timestamp, per service and day."""
    return fleet.daily_peak_concurrency(
        load_trip_data(spark, data_dir).facts("service_type", *TIMES)
    )


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times from a dropoff to the next pickup in the same zone."""
    return fleet.waits_after_dropoff(
        load_trip_data(spark, data_dir).reusable_facts("service_type", *ROUTE, *TIMES)
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that started within five minutes of another on the same route."""
    facts = load_trip_data(spark, data_dir).reusable_facts(
        "year", "month", "pickup_borough", *ROUTE, "pickup_datetime"
    )
    return fleet.ride_sharing_potential(facts)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per raw month, and use them to estimate distinct trips per month, year and service."""
    data = load_trip_data(spark, data_dir)
    sketches = data.results().replace(
        "trip_sketches", summaries.trip_sketches(data.raw_keys())
    )
    return summaries.distinct_trip_estimates(sketches)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per service, month and borough."""
    facts = load_trip_data(spark, data_dir).facts(
        *SERVICE_MONTH, "pickup_borough", "fare_amount"
    )
    return summaries.fare_quantile_estimates(facts)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes in each service's raw records."""
    return summaries.heavy_hitter_routes(load_trip_data(spark, data_dir).raw_keys())


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample stratified by service and month."""
    columns = ("service_type", "id", "year", "month", *BOROUGH_ROUTE, "total_amount")
    return summaries.stratified_sample(
        load_trip_data(spark, data_dir).reusable_facts(*columns)
    )
