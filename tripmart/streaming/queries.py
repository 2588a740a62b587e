"""Queries that run the streaming jobs over all available files in a delivery, each in its own scratch lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.inputs import HISTORY_TABLES, ParquetDelivery, main_table
from tripmart.plans.publishing import read_conformed
from tripmart.services import SERVICES, YELLOW, Service
from tripmart.sources.lake import DataLake
from tripmart.streaming import monitors, trips
from tripmart.streaming.feeds import read_record_stream, read_file_path_stream


def stream_conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the yellow trip stream into monthly partitions and return the stored records."""
    lake = DataLake.scratch(spark)
    stream_df = read_record_stream(
        spark, YELLOW, ParquetDelivery(spark, data_dir).path(main_table(YELLOW))
    )
    store = lake.conformed(YELLOW)
    trips.start_conforming(
        stream_df, YELLOW, store.path, f"{lake.root}/_stream"
    ).awaitTermination()
    return read_conformed(store, YELLOW)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streams of both services and return one record per trip."""
    warehouse = DataLake.scratch(spark).warehouse
    trips.start_deduplication(
        _stream_file_arrivals(ParquetDelivery(spark, data_dir)), warehouse
    ).awaitTermination()
    return trips.distinct_trips(warehouse)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue table, built incrementally from the streams."""
    delivery = ParquetDelivery(spark, data_dir)
    warehouse = DataLake.scratch(spark).warehouse
    trips.start_monthly_revenue(
        _stream_file_arrivals(delivery), delivery.dimension(), warehouse
    ).awaitTermination()
    return warehouse.read(trips.LIVE_MONTHLY)


def stream_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monthly revenue table, built from one stream covering every schema version of each service."""
    delivery = ParquetDelivery(spark, data_dir)
    warehouse = DataLake.scratch(spark).warehouse
    folders = {
        service: delivery.path(f"{{{','.join(tables)}}}")
        for service, tables in HISTORY_TABLES.items()
    }
    trips.start_monthly_revenue(
        read_file_path_stream(spark, folders), delivery.dimension(), warehouse
    ).awaitTermination()
    return warehouse.read(trips.LIVE_MONTHLY)


def stream_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup counts and revenue per borough in sliding one-hour windows."""
    delivery = ParquetDelivery(spark, data_dir)
    warehouse = DataLake.scratch(spark).warehouse
    monitors.start_borough_demand(
        _stream_file_arrivals(delivery), delivery.dimension(), warehouse
    ).awaitTermination()
    return monitors.borough_demand(warehouse)


def stream_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's sessions of yellow pickups with no gap over 30 minutes."""
    warehouse = DataLake.scratch(spark).warehouse
    monitors.start_pickup_slots(
        _stream_file_arrivals(ParquetDelivery(spark, data_dir), [YELLOW]), warehouse
    ).awaitTermination()
    return monitors.get_busy_periods(warehouse)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of invalid records per service, file month and vendor."""
    delivery = ParquetDelivery(spark, data_dir)
    warehouse = DataLake.scratch(spark).warehouse
    monitors.start_quality_counters(
        _stream_file_arrivals(delivery), delivery.dimension(), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.QUALITY_COUNTERS)


def _stream_file_arrivals(
    delivery: ParquetDelivery, services: Sequence[Service] = SERVICES
) -> DataFrame:
    return read_file_path_stream(
        delivery.spark,
        {service: delivery.path(main_table(service)) for service in services},
    )
