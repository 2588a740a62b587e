"""End-to-end jobs over an input directory, each run in its own scratch lake.

The jobs for zone lookup snapshots and data test failures also accept an existing lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.inputs import (
    HISTORY_TABLES,
    TRIP_TABLES,
    ParquetDelivery,
    StoredLake,
    main_table,
    load_trip_data,
)
from tripmart.models.marts import TRIP_ENDPOINTS, FACTS, MONTHLY, ROUTE
from tripmart.models.staging import TARGETS, build_staging_models
from tripmart.plans import (
    building,
    conforming,
    landing,
    publishing,
    redelivery,
    testing,
    updating,
)
from tripmart.plans.progress import current_sources
from tripmart.runtime import run_concurrently
from tripmart.services import SERVICES, YELLOW, Service
from tripmart.sources.lake import DataLake
from tripmart.sources.monthly import MONTH_COLUMNS, Month, MonthlyStore
from tripmart.sources.partitions import collect_partitions

# Default month range for backfills.
FIRST_MONTH = Month(2019, 1)
LAST_MONTH = Month(2021, 12)

_ZONE_TABLE = "taxi_zones"
_MAIN_TABLES = tuple(main_table(service) for service in SERVICES)


def land_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both services by month and the zone lookup as CSV, then return row counts of the landed data."""
    return landing.raw_inventory(
        _create_raw_lake(ParquetDelivery(spark, data_dir), *_MAIN_TABLES, _ZONE_TABLE)
    )


def conform_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and conform the yellow trips, and return the stored records."""
    return _land_and_conform(ParquetDelivery(spark, data_dir), "yellow_trips")


def conform_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and conform the green trips, and return the stored records."""
    return _land_and_conform(ParquetDelivery(spark, data_dir), "green_trips")


def conform_text_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and conform the legacy yellow trips, whose schema is all strings and lacks two columns."""
    return _land_and_conform(ParquetDelivery(spark, data_dir), "yellow_trips_text")


def conform_retyped_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and conform the newer green trips, whose schema has different types and a free-text column."""
    return _land_and_conform(ParquetDelivery(spark, data_dir), "green_trips_retyped")


def conform_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the zone lookup as CSV, conform it, and return the stored zones."""
    lake = _create_raw_lake(ParquetDelivery(spark, data_dir), _ZONE_TABLE)
    conforming.conform_zone_file(spark, lake.raw_zones, lake.conformed_zones)
    return spark.read.parquet(lake.conformed_zones)


def union_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all schema versions into one table per service, and return the monthly control totals."""
    delivery = ParquetDelivery(spark, data_dir)
    lake = DataLake.scratch(spark)

    def land_table(table: str) -> MonthlyStore:
        store = MonthlyStore(spark, f"{lake.root}/raw/{table}")
        store.write(delivery.raw(table))
        return store

    def build_service_source(service: Service) -> None:
        stores = run_concurrently(spark, land_table, HISTORY_TABLES[service])
        conforming.conform_stores(stores, lake.conformed(service), service)
        publishing.register_trip_source(lake, service)

    run_concurrently(spark, build_service_source, SERVICES)
    return publishing.summarize_sources(publishing.read_trip_sources(lake.warehouse))


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    start_month: Month = FIRST_MONTH,
    end_month: Month = LAST_MONTH,
) -> DataFrame:
    """Land both services, backfill a range of months, and report each month as loaded or missing."""
    return conforming.backfill(
        _create_raw_lake(ParquetDelivery(spark, data_dir), *_MAIN_TABLES),
        start_month,
        end_month,
    )


def publish_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conformed records by pickup date, and return a summary per service and date."""
    return publishing.publish_by_pickup_date(
        _create_conformed_lake(ParquetDelivery(spark, data_dir))
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the three marts, and return their control totals even if data tests fail."""
    lake = _create_registered_lake(ParquetDelivery(spark, data_dir))
    building.build_and_test(lake, strict=False)
    return building.summarize_marts(lake.warehouse)


def build_dev_and_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test prod, then dev from ten-row samples, and return the counts for each target's models."""
    lake = _create_registered_lake(ParquetDelivery(spark, data_dir))
    for target in TARGETS:
        building.build_and_test(lake, strict=False, target=target)
    return building.summarize_targets(lake)


def store_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows that fail each data test, and list them by test and key."""
    data = load_trip_data(spark, data_dir)
    warehouse = data.results()
    models = build_staging_models(data.conformed_services(), data.zones())
    testing.store_failures(warehouse, models | {MONTHLY: data.monthly()})
    return testing.read_all_failures(warehouse)


def raw_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all inputs, run the full pipeline, and return the stored monthly table even if data tests fail."""
    lake = _create_raw_lake(
        ParquetDelivery(spark, data_dir), *_MAIN_TABLES, _ZONE_TABLE
    )
    updating.run_end_to_end(lake, strict=False)
    return lake.warehouse.read(MONTHLY)


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trips inserted, deleted or updated in the reissued months."""
    return redelivery.detect_trip_changes(
        *_load_reissued_months(ParquetDelivery(spark, data_dir)), YELLOW
    )


def reissue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table metrics that would change if the reissued yellow months were loaded."""
    delivery = ParquetDelivery(spark, data_dir)
    return redelivery.compute_restatements(
        *_load_reissued_months(delivery), YELLOW, delivery.dimension()
    )


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yellow trips, overwrite the reissued months, and report the action taken for each month."""
    delivery = ParquetDelivery(spark, data_dir)
    store = DataLake.scratch(spark).conformed(YELLOW)
    store.write(delivery.conformed("yellow_trips"))
    return redelivery.replace_months(store, delivery.conformed("yellow_trips_reissued"))


def upsert_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged yellow trips, upsert the reissued trips by id, and return the merged table."""
    delivery = ParquetDelivery(spark, data_dir)
    warehouse = DataLake.scratch(spark).warehouse
    for table in ("yellow_trips", "yellow_trips_reissued"):
        redelivery.upsert_trips(warehouse, YELLOW, delivery.conformed(table))
    return redelivery.read_merged_trips(warehouse, YELLOW)


def refresh_marts_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact tables, overwrite only the reissued months, and return the monthly table."""
    delivery = ParquetDelivery(spark, data_dir)
    warehouse = DataLake.scratch(spark).warehouse
    zone_dim = delivery.dimension()
    building.store_facts(warehouse, delivery.conformed_services(), zone_dim)
    building.refresh_facts(
        warehouse, YELLOW, delivery.conformed("yellow_trips_reissued"), zone_dim
    )
    return warehouse.read(MONTHLY)


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows per month that the latest lookup snapshot would drop, add, rename or reassign."""
    data = load_trip_data(spark, data_dir)
    return redelivery.compute_snapshot_impact(
        data.conformed_services(), data.zones(), data.zone_editions()
    )


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest lookup snapshot into the stored zones, and report the action taken for each zone."""
    data = load_trip_data(spark, data_dir)
    lake = (
        data.lake
        if isinstance(data, StoredLake)
        else _create_conformed_lake(data, [_ZONE_TABLE])
    )
    return redelivery.upsert_zones(lake, data.zone_editions())


def apply_lookup_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest lookup snapshot to the stored marts, and return each fact row's zones and boroughs."""
    data = load_trip_data(spark, data_dir)
    lake = data.lake if isinstance(data, StoredLake) else _create_lake_with_marts(data)
    redelivery.apply_edition(lake, data.zone_editions())
    zone_columns = (
        f"{endpoint}_{name}"
        for endpoint in TRIP_ENDPOINTS
        for name in ("borough", "zone")
    )
    return lake.warehouse.read(FACTS).select(
        "service_type", "id", "year", "month", *ROUTE, *zone_columns, "total_amount"
    )


def _load_reissued_months(delivery: ParquetDelivery) -> tuple[DataFrame, DataFrame]:
    """Return the original and new conformed yellow records for the reissued months."""
    reissued = delivery.conformed("yellow_trips_reissued")
    months = [Month(*month) for month in collect_partitions(reissued, MONTH_COLUMNS)]
    return delivery.conformed("yellow_trips", months), reissued


def _create_raw_lake(delivery: ParquetDelivery, *tables: str) -> DataLake:
    """Create a scratch lake with the given tables in its raw layer."""
    lake = DataLake.scratch(delivery.spark)

    def land_table(table: str) -> None:
        if table == _ZONE_TABLE:
            landing.land_zones(lake, delivery.table(table))
        else:
            landing.land_trips(lake, TRIP_TABLES[table], delivery.table(table))

    run_concurrently(lake.spark, land_table, tables)
    return lake


def _land_and_conform(delivery: ParquetDelivery, table: str) -> DataFrame:
    lake = _create_raw_lake(delivery, table)
    service = TRIP_TABLES[table]
    conforming.conform_stores([lake.raw(service)], lake.conformed(service), service)
    return lake.conformed(service).read(delivery.conformed(table).schema)


def _create_conformed_lake(
    delivery: ParquetDelivery, tables: Sequence[str] = (*_MAIN_TABLES, _ZONE_TABLE)
) -> DataLake:
    """Create a scratch lake with ``tables`` in its conformed layer (default: the main trip tables and zones)."""
    lake = DataLake.scratch(delivery.spark)

    def conform_table(table: str) -> None:
        if table == _ZONE_TABLE:
            conforming.write_zones(delivery.zones(), lake.conformed_zones)
        else:
            lake.conformed(TRIP_TABLES[table]).write(delivery.conformed(table))

    run_concurrently(lake.spark, conform_table, tables)
    return lake


def _create_registered_lake(delivery: ParquetDelivery) -> DataLake:
    lake = _create_conformed_lake(delivery)
    publishing.register_sources(lake)
    return lake


def _create_lake_with_marts(delivery: ParquetDelivery) -> DataLake:
    lake = _create_registered_lake(delivery)
    updating.update_marts(lake.warehouse, current_sources(lake))
    return lake
