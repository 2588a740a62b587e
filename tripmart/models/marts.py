"""Mart models: the trip fact table, its rejected trips, and the monthly revenue table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import (
    in_file_month,
    month_end,
    month_start,
    seconds_between,
)
from tripmart.models.staging import (
    TRIP_KEY,
    Conformed,
    trip_records_per_service,
    stage_in_month_trips,
    trip_id,
)
from tripmart.operators.combine import union_all
from tripmart.runtime import materialize, partitions_needed, limit_sort_partition_size
from tripmart.services import Service

DIMENSION = "dim_zones"
FACTS = "fact_trips"
MONTHLY = "fact_trips_monthly"

FACT_COLUMNS = (
    "id",
    "year",
    "month",
    "vendorid",
    "service_type",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "rate_code",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "congestion_surcharge",
)

# Groups of fact columns that many reports share.
SERVICE_MONTH = ("service_type", "year", "month")
ROUTE = ("pickup_locationid", "dropoff_locationid")
BOROUGH_ROUTE = ("pickup_borough", "dropoff_borough")
TIMES = ("pickup_datetime", "dropoff_datetime")
TRIP_ENDPOINTS = ("pickup", "dropoff")

# Records that match on these columns describe the same ride. Matching on TRIP_KEY alone does not guarantee that.
JOURNEY_KEY = (*TRIP_KEY, "dropoff_datetime", *ROUTE)

# Maps each revenue column of the monthly table to the fact column it sums.
_MONTHLY_REVENUE = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}
_MONTHLY_MEANS = {
    "avg_montly_passenger_count": "passenger_count",
    "avg_montly_trip_distance": "trip_distance",
}

_ZONE_DERIVED_COLUMNS = {
    f"{endpoint}_{name}" for endpoint in TRIP_ENDPOINTS for name in ("borough", "zone")
}

# Models trained on trips treat distances and fares above these thresholds as meter errors.
_MAX_PLAUSIBLE_MILES = 100
_MAX_PLAUSIBLE_FARE = 500


def trip_facts(
    conformed: Conformed, dimension: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return the staged trips with known zones at both ends, a positive duration and times within their file month.

    The composite key is ``service_type`` and ``id``. Selecting fewer ``columns`` returns the
    same rows while scanning and shuffling less data.
    """
    return facts_of_records(trip_records_per_service(conformed), dimension, columns)


def facts_by_month(conformed: Conformed, dimension: DataFrame) -> DataFrame:
    """Return all :func:`trip_facts`, partitioned so that writing by service and month produces evenly sized files.

    Trips are range-partitioned by pickup time, so a single shuffle both deduplicates them and clusters them by month.
    """
    return facts_of_records(
        trip_records_per_service(conformed), dimension, by_time=True
    )


def reassign_fact_zones(
    facts: DataFrame,
    conformed: Conformed,
    old_dimension: DataFrame,
    dimension: DataFrame,
) -> DataFrame:
    """Incrementally compute :func:`facts_by_month` for a new ``dimension`` from ``facts`` built on ``old_dimension``.

    Deduplication does not depend on the zone dimension, so existing facts are either updated with the new zone
    names or dropped. Only trips with a record in a newly added zone are restaged. Ids must be unique in
    ``old_dimension``.
    """
    updated_facts = with_zones(
        facts.drop(*_ZONE_DERIVED_COLUMNS), dimension, "inner"
    ).select(*FACT_COLUMNS)
    added_ids = materialize(dimension.select("id").subtract(old_dimension.select("id")))
    if added_ids.isEmpty():
        return updated_facts

    def filter_to_added_zones(trips: DataFrame) -> DataFrame:
        joined = trips
        for endpoint in TRIP_ENDPOINTS:
            joined = joined.join(
                added_ids.toDF(f"{endpoint}_added"),
                F.expr(f"{endpoint}_locationid = {endpoint}_added"),
                "left",
            )
        return joined.filter(
            "pickup_added IS NOT NULL OR dropoff_added IS NOT NULL"
        ).select(*trips.columns)

    def filter_to_affected_trips(records: DataFrame) -> DataFrame:
        join_keys = ["pickup_datetime", "vendorid"]
        return records.join(
            materialize(filter_to_added_zones(records).select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )

    new_facts = filter_to_added_zones(
        facts_of_records(
            map(filter_to_affected_trips, trip_records_per_service(conformed)),
            dimension,
        )
    )
    return union_all([updated_facts, new_facts.hint("rebalance", *SERVICE_MONTH)])


def facts_of_records(
    sets: Iterable[DataFrame],
    dimension: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
    *,
    by_time: bool = False,
) -> DataFrame:
    """Build :func:`trip_facts` from DataFrames of trip records. A trip must not appear in more than one of them."""
    trips = stage_trips_with_valid_times(
        sets,
        [name for name in (*columns, *ROUTE) if name not in _ZONE_DERIVED_COLUMNS],
        by_time=by_time,
    )
    return with_zones(trips, dimension, "inner").select(*columns)


def stage_trips_with_valid_times(
    sets: Iterable[DataFrame], columns: Sequence[str], *, by_time: bool = False
) -> DataFrame:
    """Return the staged trips that pass the fact table's time checks, with ``columns``, file month and timestamps.

    Dropoff checks run after deduplication, so a discarded duplicate never replaces a record that fails them.
    """
    trips = stage_in_month_trips(
        sets, list(dict.fromkeys([*columns, "year", "month", *TIMES])), by_time=by_time
    )
    return trips.filter(has_valid_dropoff_time())


def has_valid_dropoff_time() -> Column:
    """Return whether the dropoff is after the pickup and no later than the end of the file month."""
    return _has_positive_duration() & (F.col("dropoff_datetime") <= month_end())


def with_zones(trips: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
    """Join the zone dimension to add the borough and zone name of each pickup and dropoff.

    No join hint is used: Spark broadcasts the dimension if it is smaller than
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits skewed partitions.
    """
    zones = dimension.select("id", "borough", "zone")
    for endpoint in TRIP_ENDPOINTS:
        trips = trips.join(
            zones.toDF(
                f"{endpoint}_locationid", f"{endpoint}_borough", f"{endpoint}_zone"
            ),
            f"{endpoint}_locationid",
            how,
        )
    return trips


def with_rejection_reason(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first fact table check that each staged trip fails, or null if it is valid."""
    # The dimension has no null boroughs, so a null after the left join means the zone was unmatched.
    reason = (
        F.when(F.isnull("pickup_borough"), "unknown_pickup_zone")
        .when(F.isnull("dropoff_borough"), "unknown_dropoff_zone")
        .when(
            F.isnull("pickup_datetime") | F.isnull("dropoff_datetime"), "missing_time"
        )
        .when(~_has_positive_duration(), "non_positive_duration")
        .when(~in_file_month("pickup_datetime"), "pickup_outside_month")
        .when(~in_file_month("dropoff_datetime"), "dropoff_outside_month")
    )
    return with_zones(staged, dimension, "left").select(
        *staged.columns, reason.alias("reason")
    )


def find_invalid_records(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the records that have a vendor but fail a fact table check, including those in the wrong file month.

    For every rejected trip, these include the record that deduplication keeps, so staging only these records
    reproduces all rejected trips. It also yields trips for which a valid duplicate takes precedence in the full
    data; use :func:`exclude_fact_trips` to remove those.
    """
    has_valid_times = (
        F.col("pickup_datetime") >= month_start()
    ) & has_valid_dropoff_time()
    is_valid = (
        F.isnotnull("pickup_borough") & F.isnotnull("dropoff_borough") & has_valid_times
    )
    enriched = with_zones(records.filter("vendorid IS NOT NULL"), dimension, "left")
    return enriched.filter(~is_valid.eqNullSafe(True)).select(*records.columns)


def exclude_fact_trips(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staged trips that are not in ``facts``. Only the join keys of ``facts`` are shuffled."""
    limit_sort_partition_size(facts.sparkSession, partitions_needed(facts))
    # Force a sort-merge join: Spark underestimates projections of wide tables and would broadcast millions of keys.
    return staged.join(
        facts.select(*TRIP_KEY).hint("merge"), list(TRIP_KEY), "left_anti"
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone name, month and service.

    Zones with the same name are grouped together. Dashboards depend on the misspelled ``avg_montly_`` prefix.
    """
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"), "year", "month", "service_type"
    ).agg(
        *(F.sum(column).alias(alias) for alias, column in _MONTHLY_REVENUE.items()),
        F.count("*").alias("total_monthly_trips"),
        *(F.avg(column).alias(alias) for alias, column in _MONTHLY_MEANS.items()),
    )


def compute_partial_revenue(facts: DataFrame, group_col: Column) -> DataFrame:
    """Compute partial sums and counts for :func:`monthly_revenue`, additionally grouped by ``group_col``."""
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        "year",
        "month",
        "service_type",
        group_col,
    ).agg(
        *(
            F.sum(column).alias(column)
            for column in (*_MONTHLY_REVENUE.values(), *_MONTHLY_MEANS.values())
        ),
        *(
            F.count(column).alias(f"with_{column}")
            for column in _MONTHLY_MEANS.values()
        ),
        F.count("*").alias("trips"),
    )


def roll_up_monthly_revenue(partial_sums: DataFrame) -> DataFrame:
    """Roll up :func:`compute_partial_revenue` output into :func:`monthly_revenue`, excluding rows with no trips."""
    grouped = partial_sums.filter("trips > 0").groupBy(
        "revenue_zone", "year", "month", "service_type"
    )
    return grouped.agg(
        *(F.sum(column).alias(alias) for alias, column in _MONTHLY_REVENUE.items()),
        F.sum("trips").alias("total_monthly_trips"),
        *(
            F.try_divide(F.sum(column), F.sum(f"with_{column}")).alias(alias)
            for alias, column in _MONTHLY_MEANS.items()
        ),
    )


def is_service(service: Service) -> Column:
    """Return whether a trip belongs to the given service."""
    return F.col("service_type") == service.name


def trip_seconds() -> Column:
    """Return the wall-clock trip duration in fractional seconds."""
    return seconds_between(*TIMES)


def paid_by_card() -> Column:
    """Return whether a trip was paid by card. Tips are only recorded for card payments."""
    return F.col("payment_type") == "Credit Card"


def at_airport_rate() -> Column:
    """Return whether a trip was charged at one of the airport rates."""
    return F.col("rate_code").isin("JFK", "Newark")


def has_plausible_distance() -> Column:
    """Return whether the metered distance is positive and within the plausible maximum."""
    distance = F.col("trip_distance")
    return (distance > 0) & (distance <= _MAX_PLAUSIBLE_MILES)


def has_plausible_fare() -> Column:
    """Return whether the metered fare is positive and within the plausible maximum."""
    fare = F.col("fare_amount")
    return (fare > 0) & (fare <= _MAX_PLAUSIBLE_FARE)


def _has_positive_duration() -> Column:
    return F.col("dropoff_datetime") > F.col("pickup_datetime")
