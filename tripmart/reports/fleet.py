"""Reports on taxi demand by time and location, and on fleet utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.functions.numbers import is_finite, sum_where
from tripmart.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    date_of,
    from_micros,
    to_micros,
)
from tripmart.models.marts import ROUTE, trip_seconds
from tripmart.operators.timeline import (
    daily_peaks,
    aggregate_wait_times,
    with_neighbour_count,
)


def demand_by_hour_of_week(facts: DataFrame) -> DataFrame:
    """Compute trip share and average speed for each hour of the week, per year and borough. Monday is 1."""
    borough_year = ("year", "pickup_borough")
    has_valid_distance = is_finite("trip_distance") & (F.col("trip_distance") > 0)
    hours_driven = sum_where(trip_seconds(), has_valid_distance) / (HOUR / SECOND)
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(*borough_year))
    return (
        facts.withColumns(
            {
                "weekday": F.weekday("pickup_datetime") + 1,
                "hour": F.hour("pickup_datetime"),
            }
        )
        .groupBy(*borough_year, "weekday", "hour")
        .agg(
            F.count("*").alias("trips"),
            (sum_where("trip_distance", has_valid_distance) / hours_driven).alias(
                "speed_mph"
            ),
        )
        .select(
            *borough_year, "weekday", "hour", "trips", share.alias("share"), "speed_mph"
        )
    )


def net_flow(facts: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per year, zone and hour of day, with a running total from midnight."""
    departure = {
        "locationid": "pickup_locationid",
        "hour": F.hour("pickup_datetime"),
        "arrives": F.lit(False),
    }
    arrival = {
        "locationid": "dropoff_locationid",
        "hour": F.hour("dropoff_datetime"),
        "arrives": F.lit(True),
    }
    cumulative_window = Window.partitionBy("year", "locationid").orderBy("hour")
    return (
        facts.select("year", explode_rows(departure, arrival))
        .groupBy("year", "locationid", "hour")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_inflow", F.col("arrivals") - F.col("departures"))
        .withColumn("running_inflow", F.sum("net_inflow").over(cumulative_window))
    )


def daily_peak_concurrency(facts: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per service and day, a lower bound on fleet size."""
    intervals = facts.withColumns(
        {"start": to_micros("pickup_datetime"), "end": to_micros("dropoff_datetime")}
    )
    return daily_peaks(intervals, ["service_type"]).select(
        "service_type",
        date_of(from_micros("day")).alias("trip_date"),
        F.col("peak").alias("peak_trips"),
        from_micros("peak_at").alias("peak_at"),
    )


def waits_after_dropoff(facts: DataFrame) -> DataFrame:
    """Aggregate wait times from a dropoff to the service's next pickup in that zone, per service, year and zone."""
    pickup = {
        "locationid": "pickup_locationid",
        "instant": to_micros("pickup_datetime"),
        "awaited": F.lit(True),
    }
    dropoff = {
        "locationid": "dropoff_locationid",
        "instant": to_micros("dropoff_datetime"),
        "awaited": F.lit(False),
    }
    events = facts.select("service_type", explode_rows(pickup, dropoff))
    # A fact row's dropoff falls in its file month, so a time slice has the same year as the trips that end in it.
    year = F.year(from_micros("slice"))
    return (
        aggregate_wait_times(events, ["locationid", "service_type"], soon=10 * MINUTE)
        .filter("waiting > 0")
        .groupBy(
            "service_type",
            year.alias("year"),
            F.col("locationid").alias("dropoff_locationid"),
        )
        .agg(
            F.sum("waiting").alias("dropoffs"),
            F.sum("served").alias("followed"),
            F.sum("served_soon").alias("within_10_minutes"),
            F.try_divide(F.sum("total_wait") / SECOND, F.sum("served")).alias(
                "avg_wait_seconds"
            ),
        )
    )


def ride_sharing_potential(facts: DataFrame, max_seconds_apart: int = 300) -> DataFrame:
    """Count trips that start within ``max_seconds_apart`` of another on the same route, per month and borough."""
    group_columns = ("year", "month", "pickup_borough")
    pickups = facts.select(
        *group_columns, *ROUTE, to_micros("pickup_datetime").alias("instant")
    )
    return (
        with_neighbour_count(pickups, ROUTE, max_seconds_apart * SECOND)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("neighbours") > 0).alias("shareable"),
            F.sum("neighbours").alias("partner_links"),
            F.max("neighbours").alias("max_partners"),
        )
    )
