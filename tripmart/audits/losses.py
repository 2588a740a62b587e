"""Audits of records dropped between the source files and the fact table, and which are recoverable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import or_zero, sum_where
from tripmart.functions.times import in_file_month, month_index, to_month_index
from tripmart.models.marts import (
    ROUTE,
    SERVICE_MONTH,
    TIMES,
    has_valid_dropoff_time,
    with_rejection_reason,
    with_zones,
)
from tripmart.models.staging import Conformed, all_records, stage_services
from tripmart.operators.checks import Check, failing_rows
from tripmart.runtime import materialize

_VALIDATION_COLUMNS = ("id", "year", "month", *ROUTE, *TIMES, "total_amount")


def find_rejected_trips(conformed: Conformed, zone_dim: DataFrame) -> DataFrame:
    """Return staged trips excluded from the fact table, with all columns and the rejection ``reason``."""
    return with_rejection_reason(stage_services(conformed), zone_dim).filter(
        "reason IS NOT NULL"
    )


def find_misfiled_trips(conformed: Conformed, zone_dim: DataFrame) -> DataFrame:
    """Return trips rejected only for starting or ending outside their file month, reassigned to their pickup month.

    Pickups before the service's first file month or after its last are excluded, as they indicate
    a clock reset rather than late-arriving data.
    """
    pickup_month = to_month_index("pickup_datetime")
    file_month = month_index()
    month_ranges = (
        all_records(conformed)
        .groupBy("service_type")
        .agg(
            F.min(file_month).alias("first_month"),
            F.max(file_month).alias("last_month"),
        )
    )
    cause = (
        F.when(pickup_month < file_month, "late")
        .when(pickup_month > file_month, "early")
        .otherwise("crosses_month_end")
    )
    return (
        with_rejection_reason(stage_services(conformed, _VALIDATION_COLUMNS), zone_dim)
        .filter(F.col("reason").isin("pickup_outside_month", "dropoff_outside_month"))
        .join(
            F.broadcast(month_ranges), "service_type"
        )  # Safe to broadcast: one row per service.
        .filter(pickup_month.between(F.col("first_month"), F.col("last_month")))
        .select(
            "service_type",
            "id",
            F.year("pickup_datetime").alias("year"),
            F.month("pickup_datetime").alias("month"),
            F.col("year").alias("file_year"),
            F.col("month").alias("file_month"),
            cause.alias("cause"),
            *TIMES,
            "total_amount",
        )
    )


def find_journeys_without_vendor(records: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Return otherwise valid journeys that staging drops because all their ``records`` have a null vendor.

    Journeys are keyed by service, timestamps and zones, and take the maximum reported total. Those also
    reported with a vendor are excluded, so the result can be added to the facts without double counting.
    """
    join_keys = ["service_type", *ROUTE, *TIMES]
    vendorless = records.filter(
        F.isnull("vendorid")
        & in_file_month("pickup_datetime")
        & has_valid_dropoff_time()
    )
    candidates = materialize(
        with_zones(vendorless, zone_dim, "inner")
        .groupBy(*SERVICE_MONTH, *ROUTE, *TIMES)
        .agg(
            F.count("*").alias("records"),
            F.max("total_amount").cast("double").alias("total_amount"),
        )
    )
    # The semi join avoids shuffling all records if the candidates are small enough to broadcast.
    with_vendor = (
        records.filter("vendorid IS NOT NULL")
        .select(*join_keys)
        .distinct()
        .join(candidates, join_keys, "left_semi")
    )
    return candidates.join(with_vendor, join_keys, "left_anti").select(
        *candidates.columns
    )


def reconcile_row_counts(conformed: Conformed, zone_dim: DataFrame) -> DataFrame:
    """Break down raw row counts into null-vendor, duplicate, rejected and fact rows, per service and file month."""
    raw_counts = (
        all_records(conformed)
        .groupBy(*SERVICE_MONTH)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.isnull("vendorid")).alias("no_vendor"),
            F.sum("total_amount").alias("raw_total"),
        )
    )
    validation_counts = (
        with_rejection_reason(stage_services(conformed, _VALIDATION_COLUMNS), zone_dim)
        .groupBy(*SERVICE_MONTH)
        .agg(
            F.count("reason").alias("rejected"),
            F.count_if(F.isnull("reason")).alias("fact_rows"),
            sum_where("total_amount", F.isnull("reason")).alias("fact_total"),
        )
    )
    rejected = or_zero("rejected")
    fact_rows = or_zero("fact_rows")
    return raw_counts.join(validation_counts, list(SERVICE_MONTH), "left").select(
        *SERVICE_MONTH,
        "raw_rows",
        "no_vendor",
        (F.col("raw_rows") - F.col("no_vendor") - rejected - fact_rows).alias(
            "duplicates"
        ),
        rejected.alias("rejected"),
        fact_rows.alias("fact_rows"),
        "raw_total",
        "fact_total",
    )


def find_orphan_locations(conformed: Conformed, zones: DataFrame) -> DataFrame:
    """Return staged trip endpoints whose location id is not in the zone lookup, as counted by the relationship tests."""
    staged = stage_services(conformed, ["id", "year", "month", *ROUTE])
    endpoints = staged.unpivot(
        [*SERVICE_MONTH, "id"], ROUTE, "column_name", "locationid"
    )
    relationship_check = Check(
        "ends", "relationships", "locationid", "warn", parent=("zones", "id")
    )
    orphans = failing_rows(relationship_check, {"ends": endpoints, "zones": zones})
    return orphans.select(
        "service_type", "id", "column_name", "locationid", "year", "month"
    )
