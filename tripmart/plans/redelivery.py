"""Handle redelivered data: detect changes, overwrite month partitions, or upsert by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import is_any_of
from tripmart.functions.numbers import HALF_A_CENT, finite_sum, or_zero, sum_where
from tripmart.functions.times import day_key
from tripmart.models.marts import (
    BOROUGH_ROUTE,
    ROUTE,
    SERVICE_MONTH,
    stage_trips_with_valid_times,
    trip_facts,
    with_zones,
)
from tripmart.models.staging import (
    STAGED_COLUMNS,
    Conformed,
    trip_records_per_service,
    stage_trips,
    trip_id,
)
from tripmart.models.zones import (
    get_latest_snapshot,
    merge_snapshot,
    build_zone_dimension,
)
from tripmart.operators.combine import differing_fields, union_all, union_tagged
from tripmart.plans.conforming import month_totals
from tripmart.plans.progress import current_sources
from tripmart.plans.publishing import register_sources
from tripmart.plans.updating import update_marts
from tripmart.runtime import materialize
from tripmart.services import Service
from tripmart.sources.lake import MERGED_ZONES, DataLake
from tripmart.sources.monthly import MONTH_COLUMNS, MonthlyStore
from tripmart.sources.partitions import collect_partitions
from tripmart.sources.warehouse import Warehouse


def detect_trip_changes(
    current: DataFrame, redelivered: DataFrame, service: Service
) -> DataFrame:
    """Return the trips that were ``inserted``, ``deleted`` or ``updated`` in the redelivered months.

    Both inputs are conformed records. Source files do not flag corrections, so the two versions are
    staged separately, then compared on the key that staging has already partitioned them by.
    """
    key_columns = ["vendorid", "pickup_datetime"]
    value_columns = sorted(set(STAGED_COLUMNS) - {"id", *key_columns})
    versions = {
        "old": current.filter(_build_month_predicate(redelivered)),
        "new": redelivered,
    }
    staged = (
        stage_trips(records, service, [*key_columns, *value_columns]).select(
            *key_columns, F.struct(*value_columns).alias(version)
        )
        for version, records in versions.items()
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    return (
        union_all(staged, fill_missing=True)
        .groupBy(*key_columns)
        .agg(
            *(F.first(version, ignorenulls=True).alias(version) for version in versions)
        )
        .filter(~F.equal_null("old", "new"))
        .select(
            trip_id().alias("id"),
            change_type.alias("change"),
            F.when(
                change_type == "updated",
                F.array_join(differing_fields(value_columns), ","),
            ).alias("changed_columns"),
            F.col("old.total_amount").alias("old_total_amount"),
            F.col("new.total_amount").alias("new_total_amount"),
        )
    )


def compute_restatements(
    current: DataFrame, redelivered: DataFrame, service: Service, zone_dim: DataFrame
) -> DataFrame:
    """Return the monthly table rows whose trip count or revenue the redelivered months would change.

    Both inputs are conformed records, and only the redelivered months are staged. Use the result to
    notify downstream consumers before a metric is restated. Only finite totals are summed.
    """
    versions = {
        "before": current.filter(_build_month_predicate(redelivered)),
        "after": redelivered,
    }
    columns = ("year", "month", "pickup_zone", "total_amount")
    facts = {
        name: trip_facts({service: records}, zone_dim, columns)
        for name, records in versions.items()
    }
    version = F.col("version")
    total_amount = F.col("total_amount")
    amount_change = F.col("amount_after") - F.col("amount_before")
    return (
        union_tagged("version", facts)
        .groupBy("year", "month", F.col("pickup_zone").alias("revenue_zone"))
        .agg(
            *(F.count_if(version == name).alias(f"trips_{name}") for name in versions),
            *(
                finite_sum(F.when(version == name, total_amount)).alias(
                    f"amount_{name}"
                )
                for name in versions
            ),
        )
        .filter(
            (F.col("trips_before") != F.col("trips_after"))
            | (F.abs(amount_change) > HALF_A_CENT)
        )
    )


def replace_months(store: MonthlyStore, redelivered: DataFrame) -> DataFrame:
    """Overwrite each month partition present in the conformed ``redelivered`` records.

    Returns the ``action`` taken and the row counts before and after for every month in the store.
    """
    counts_before = materialize(
        store.row_counts().withColumnRenamed("row_count", "rows_before")
    )
    is_redelivered = _build_month_predicate(redelivered)
    store.write(redelivered)

    action = (
        F.when(~is_redelivered, "untouched")
        .when(F.isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    return (
        month_totals(store)
        .join(counts_before, list(MONTH_COLUMNS), "left")
        .select(
            *MONTH_COLUMNS,
            action.alias("action"),
            or_zero("rows_before").alias("rows_before"),
            F.col("row_count").alias("rows_after"),
            "total_amount",
        )
    )


def upsert_trips(warehouse: Warehouse, service: Service, conformed: DataFrame) -> None:
    """Stage conformed records and upsert them by id into the service's trip table. No rows are deleted.

    The table is partitioned by pickup day, which is part of the id. A trip therefore keeps its partition
    even if redelivered in another month's file, and a misfiled record rewrites only one daily partition.
    """
    staged = stage_trips(conformed, service, by_time=True).withColumn(
        "pickup_day", day_key("pickup_datetime")
    )
    warehouse.merge(
        merged_table_name(service),
        staged,
        key=["id"],
        partition_by=["pickup_day"],
        arranged=True,
    )


def merged_table_name(service: Service) -> str:
    """Return the name of the table maintained by :func:`upsert_trips`."""
    return f"{service.slug}_trips_merged"


def read_merged_trips(warehouse: Warehouse, service: Service) -> DataFrame:
    """Read the staged trips maintained by :func:`upsert_trips`."""
    return warehouse.read(merged_table_name(service)).drop("pickup_day")


def upsert_zones(lake: DataLake, raw_snapshots: DataFrame) -> DataFrame:
    """Upsert the latest raw lookup snapshot into the current zones, and report each id's ``action``.

    Later builds read the result until a new full lookup is landed. If the snapshot changes no
    zones, nothing is written, so no rebuild is triggered.
    """
    merged = materialize(
        merge_snapshot(
            lake.spark.read.parquet(lake.zones_in_use()),
            get_latest_snapshot(raw_snapshots),
        )
    )
    if not merged.filter(F.col("action").isin("inserted", "updated")).isEmpty():
        lake.warehouse.replace(
            MERGED_ZONES,
            merged.drop("action").coalesce(1),
            built_from=lake.lookup_note(),
        )
    return merged


def apply_edition(lake: DataLake, raw_snapshots: DataFrame) -> None:
    """Upsert the latest lookup snapshot into the zones and refresh the three marts."""
    upsert_zones(lake, raw_snapshots)
    register_sources(lake)
    update_marts(lake.warehouse, current_sources(lake))
    lake.warehouse.register_all()


def compute_snapshot_impact(
    conformed: Conformed, zones: DataFrame, raw_snapshots: DataFrame
) -> DataFrame:
    """Compute how merging the latest snapshot into ``zones`` would affect the facts, per service and month.

    Trips are ``dropped`` or ``admitted`` when their pickup or dropoff zone loses or gains a known borough.
    Retained trips are ``renamed`` if they map to a different monthly table row and ``moved`` if their
    borough pair changes. Trips are pre-aggregated by route before joining either version of the lookup.
    """
    routes = (
        stage_trips_with_valid_times(
            trip_records_per_service(conformed),
            ["service_type", *ROUTE, "total_amount"],
        )
        .groupBy(*SERVICE_MONTH, *ROUTE)
        .agg(F.count("*").alias("trips"), finite_sum("total_amount").alias("amount"))
    )
    has_both_zones = F.isnotnull("pickup_borough") & F.isnotnull("dropoff_borough")
    zone_attrs = F.when(
        has_both_zones,
        F.struct("pickup_zone", F.struct(*BOROUGH_ROUTE).alias("boroughs")),
    )
    for version, lookup in {
        "old": zones,
        "new": merge_snapshot(zones, get_latest_snapshot(raw_snapshots)),
    }.items():
        routes = with_zones(routes, build_zone_dimension(lookup), "left").select(
            *routes.columns, zone_attrs.alias(version)
        )

    was_fact = F.isnotnull("old")
    is_fact = F.isnotnull("new")
    is_dropped = was_fact & ~is_fact
    is_admitted = is_fact & ~was_fact
    is_renamed = (
        was_fact & is_fact & ~F.equal_null("old.pickup_zone", "new.pickup_zone")
    )
    is_moved = F.col("old.boroughs") != F.col("new.boroughs")
    outcomes = {
        "fact": was_fact,
        "dropped": is_dropped,
        "admitted": is_admitted,
        "renamed": is_renamed,
        "moved": is_moved,
    }
    return routes.groupBy(*SERVICE_MONTH).agg(
        *(
            or_zero(sum_where("trips", condition)).alias(f"{name}_trips")
            for name, condition in outcomes.items()
        ),
        (
            or_zero(sum_where("amount", is_admitted))
            - or_zero(sum_where("amount", is_dropped))
        ).alias("amount_change"),
    )


def _build_month_predicate(records: DataFrame) -> Column:
    return is_any_of(MONTH_COLUMNS, collect_partitions(records, MONTH_COLUMNS))
