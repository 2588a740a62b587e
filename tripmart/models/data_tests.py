"""Data quality tests that run on every build of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.marts import (
    MONTHLY,
    ROUTE,
    SERVICE_MONTH,
    has_valid_dropoff_time,
    is_service,
    with_zones,
)
from tripmart.models.staging import (
    STAGING_ZONES,
    Conformed,
    is_filed_in_pickup_month,
    stage_services,
    staging_name,
    trip_id,
)
from tripmart.models.zones import build_zone_dimension
from tripmart.operators.checks import Check, run_checks
from tripmart.runtime import materialize
from tripmart.services import SERVICES

_NOT_NULL_COLUMNS = ("id", "year", "month")


def _staging_tests(model: str) -> list[Check]:
    return [
        Check(model, "unique", "id", "warn"),
        *(Check(model, "not_null", column, "warn") for column in _NOT_NULL_COLUMNS),
        *(
            Check(model, "relationships", column, "warn", parent=(STAGING_ZONES, "id"))
            for column in ROUTE
        ),
    ]


# Trip-level violations are only warnings. A null monthly revenue total for a zone fails the build.
STAGING_TESTS = tuple(
    check for service in SERVICES for check in _staging_tests(staging_name(service))
)
MART_TESTS = (Check(MONTHLY, "not_null", "revenue_monthly_total_amount", "error"),)
DATA_TESTS = (*STAGING_TESTS, *MART_TESTS)


def data_test_report(
    conformed: Conformed, zones: DataFrame, monthly_revenue: DataFrame | None = None
) -> DataFrame:
    """Run all ``DATA_TESTS``, staging each service once. If omitted, ``monthly_revenue`` is built from staged trips."""
    revenue_columns = (
        ["dropoff_datetime", "total_amount"] if monthly_revenue is None else []
    )
    staged_trips = materialize(
        stage_services(
            conformed,
            ["vendorid", "pickup_datetime", "year", "month", *ROUTE, *revenue_columns],
        )
    )
    if monthly_revenue is None:
        facts = with_zones(
            staged_trips.filter(is_filed_in_pickup_month() & has_valid_dropoff_time()),
            build_zone_dimension(zones),
            "inner",
        )
        revenue = F.sum("total_amount").alias("revenue_monthly_total_amount")
        monthly_revenue = facts.groupBy("pickup_zone", *SERVICE_MONTH).agg(revenue)
    return run_checks(
        DATA_TESTS,
        split_into_staging_models(staged_trips, zones) | {MONTHLY: monthly_revenue},
    )


def split_into_staging_models(
    staged_trips: DataFrame, zones: DataFrame
) -> dict[str, DataFrame]:
    """Add ids to the staged trips, split them by service and return all staging models keyed by name."""
    trips = staged_trips.withColumn("id", trip_id())
    return {
        staging_name(service): trips.filter(is_service(service)) for service in SERVICES
    } | {STAGING_ZONES: zones}
