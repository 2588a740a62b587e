"""Publish the conformed layer as catalog tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart import files
from tripmart.functions.times import date_of
from tripmart.models.conform import (
    align_to_schema_exprs,
    common_schema,
    conformed_ddl,
    union_layouts,
)
from tripmart.models.marts import SERVICE_MONTH
from tripmart.models.staging import Conformed, all_records
from tripmart.operators.combine import with_tag, union_all
from tripmart.runtime import (
    run_concurrently,
    partitions_needed,
    ensure_min_shuffle_partitions,
    enable_concurrent_writers,
)
from tripmart.services import SERVICES, Service
from tripmart.sources.lake import DataLake
from tripmart.sources.monthly import MONTH_COLUMNS, MonthlyStore, MonthlyFileGroup
from tripmart.sources.warehouse import Warehouse
from tripmart.sources.zone_csv import ZONE_SCHEMA

ZONE_SOURCE = "zones_external"


def read_conformed(store: MonthlyStore, service: Service) -> DataFrame:
    """Read all conformed months of a service into one DataFrame, merging their schemas."""
    source_dfs = store.read_layouts()
    return (
        union_layouts(source_dfs, service)
        if source_dfs
        else store.read(conformed_ddl(service))
    )


def register_trip_source(lake: DataLake, service: Service) -> None:
    """Create or replace ``<service>_trips_external`` over all conformed month partitions.

    This is normally a table. If months have conflicting types for an unknown column, it is instead
    a view that unions one table per schema and casts that column to string.
    """
    store = lake.conformed(service)
    warehouse = lake.warehouse
    table_name = _trip_source_name(service)
    files.make_folder(lake.spark, store.path)
    file_groups = store.parts()
    merged_schema = common_schema([group.schema for group in file_groups], service)
    groups_by_schema = defaultdict(list)
    for group in file_groups:
        groups_by_schema[_with_stored_types(group.schema, merged_schema)].append(group)
    if set(groups_by_schema) <= {merged_schema}:
        warehouse.register(table_name, store.path, merged_schema.toDDL(), MONTH_COLUMNS)
        return

    queries = []
    select_list = ", ".join(align_to_schema_exprs(merged_schema.names, merged_schema))
    for index, (schema, matching_groups) in enumerate(
        groups_by_schema.items(), start=1
    ):
        warehouse.register(
            f"{table_name}_{index}", store.path, schema.toDDL(), MONTH_COLUMNS
        )
        queries.append(
            f"SELECT {select_list} FROM {warehouse.qualified(f'{table_name}_{index}')} WHERE {_build_parts_predicate(matching_groups)}"
        )
    warehouse.register_view(table_name, " UNION ALL ".join(queries))


def register_sources(lake: DataLake) -> None:
    """Create or replace the source tables of both services, and ``zones_external``."""
    lake.warehouse.register(ZONE_SOURCE, lake.zones_in_use(), ZONE_SCHEMA)
    run_concurrently(
        lake.spark, lambda service: register_trip_source(lake, service), SERVICES
    )


def read_trip_sources(warehouse: Warehouse) -> Conformed:
    """Read the registered source table of each service."""
    return {
        service: warehouse.table(_trip_source_name(service)) for service in SERVICES
    }


def summarize_sources(conformed: Conformed) -> DataFrame:
    """Return control totals per service and month for reconciliation against the source files."""
    return (
        all_records(conformed)
        .groupBy(*SERVICE_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            F.count("vendorid").alias("with_vendor"),
            F.count("pickup_datetime").alias("with_pickup"),
            *(
                F.sum(name).alias(name)
                for name in ("passenger_count", "total_amount", "congestion_surcharge")
            ),
        )
    )


def publish_by_pickup_date(lake: DataLake) -> DataFrame:
    """Register the sources and copy each service into ``<service>_trips``, partitioned by ``pickup_date``.

    The sources store late-arriving records under their file month; in the published tables, a query
    for one day scans a single partition. Returns the published totals per service and date.
    """
    register_sources(lake)
    sources = read_trip_sources(lake.warehouse)
    # Scale partitions with data volume: each task gets fewer dates, until it can write them all without a sort.
    ensure_min_shuffle_partitions(
        lake.spark, max(map(partitions_needed, sources.values()))
    )
    enable_concurrent_writers(lake.spark)

    def publish_service(service: Service) -> DataFrame:
        trips_df = sources[service].withColumn("pickup_date", date_of(service.pickup))
        published_df = lake.warehouse.replace(
            f"{service.slug}_trips", trips_df, ["pickup_date"]
        )
        return with_tag(
            published_df.select("pickup_date", *MONTH_COLUMNS, "total_amount"),
            "service_type",
            service.name,
        )

    return (
        union_all(run_concurrently(lake.spark, publish_service, SERVICES))
        .groupBy("service_type", "pickup_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*MONTH_COLUMNS).alias("file_months"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def _trip_source_name(service: Service) -> str:
    return f"{service.slug}_trips_external"


def _with_stored_types(
    stored_schema: StructType, merged_schema: StructType
) -> StructType:
    types_by_name = {
        field.name.lower(): field.dataType for field in (*merged_schema, *stored_schema)
    }
    return StructType(
        [StructField(name, types_by_name[name.lower()]) for name in merged_schema.names]
    )


def _build_parts_predicate(file_groups: Sequence[MonthlyFileGroup]) -> str:
    """Build a SQL predicate that matches the files in ``file_groups`` and prunes all others from the scan."""
    patterns = (
        re.escape(group.path[group.path.rindex("/year=") :]).replace(r"\*", ".*")
        for group in file_groups
    )
    return f"_metadata.file_path RLIKE r'({'|'.join(patterns)})(/|$)'"
