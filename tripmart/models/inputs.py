"""Input sources for the named queries: a folder of delivered tables, or a data lake populated by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import files
from tripmart.models.conform import conform_trips, conformed_ddl, normalize_raw_types
from tripmart.models.marts import (
    DIMENSION,
    FACT_COLUMNS,
    FACTS,
    MONTHLY,
    SERVICE_MONTH,
    monthly_revenue,
    trip_facts,
)
from tripmart.models.staging import (
    STAGED_COLUMNS,
    Conformed,
    all_records,
    stage_services,
)
from tripmart.models.zones import conform_lookup, build_zone_dimension
from tripmart.operators.combine import with_tag, union_all
from tripmart.runtime import materialize
from tripmart.services import GREEN, SERVICES, YELLOW, Service
from tripmart.sources.lake import DataLake
from tripmart.sources.monthly import Month, file_date_in_months, with_file_month
from tripmart.sources.warehouse import Warehouse
from tripmart.sources.zone_csv import SNAPSHOT_SCHEMA

# Maps each trip table that a delivery may contain to its service.
TRIP_TABLES = {
    "yellow_trips": YELLOW,
    "yellow_trips_text": YELLOW,
    "yellow_trips_reissued": YELLOW,
    "green_trips": GREEN,
    "green_trips_retyped": GREEN,
}

# The tables that make up each service's full history, across all schema versions.
HISTORY_TABLES = {
    YELLOW: ("yellow_trips", "yellow_trips_text"),
    GREEN: ("green_trips", "green_trips_retyped"),
}


def main_table(service: Service) -> str:
    """Return the name of the table that holds a service's regular monthly data."""
    return f"{service.slug}_trips"


def load_trip_data(spark: SparkSession, data_dir: str) -> TripData:
    """Return a :class:`StoredLake` if ``data_dir`` has conformed zones, otherwise a :class:`ParquetDelivery`."""
    is_lake = files.exists(spark, DataLake(spark, data_dir).conformed_zones)
    return StoredLake(spark, data_dir) if is_lake else ParquetDelivery(spark, data_dir)


class RawLayout(NamedTuple):
    """Complete months of raw records that share a schema, with the ``year`` and ``month`` of each source file."""

    source: str
    service: Service
    records: DataFrame


@dataclass(frozen=True)
class TripData(ABC):
    """Base class that provides raw records, conformed records, zones and the models derived from them."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def raw_layouts(self) -> list[RawLayout]:
        """Return the raw source data for :meth:`conformed_services`, grouped by schema."""

    @abstractmethod
    def conformed_service(self, service: Service) -> DataFrame:
        """Return the conformed records of a service."""

    @abstractmethod
    def zones(self) -> DataFrame:
        """Return the conformed zone lookup."""

    @abstractmethod
    def zone_editions(self) -> DataFrame:
        """Return the dated snapshots of the zone lookup as raw text lines."""

    @abstractmethod
    def results(self) -> Warehouse:
        """Return the warehouse where queries write their output tables."""

    def raw_history(self) -> list[RawLayout]:
        """Return all available raw months, across all schema versions."""
        return self.raw_layouts()

    def raw_keys(self) -> DataFrame:
        """Return each raw record's service, file month, vendor, ``pickup_datetime`` and location ids, as delivered."""

        def select_keys(service: Service, raw_df: DataFrame) -> DataFrame:
            key_cols = normalize_raw_types(
                raw_df.schema,
                service,
                ["vendorid", service.pickup, "pulocationid", "dolocationid"],
            )
            keys_df = raw_df.select("year", "month", *key_cols).withColumnRenamed(
                service.pickup, "pickup_datetime"
            )
            return with_tag(keys_df, "service_type", service.name)

        return union_all(
            select_keys(layout.service, layout.records) for layout in self.raw_layouts()
        )

    def conformed_services(self) -> Conformed:
        """Return the conformed records, keyed by service."""
        return {service: self.conformed_service(service) for service in SERVICES}

    def records(self) -> DataFrame:
        """Return the conformed records of both services with common column names, including duplicates."""
        return all_records(self.conformed_services())

    def file_months(self) -> DataFrame:
        """Return the ``service_type``, ``year`` and ``month`` of each delivered file."""
        return self.records().select(*SERVICE_MONTH).distinct()

    def staged(self, *columns: str) -> DataFrame:
        """Return the staged trips of both services with ``service_type`` and the given columns (all by default)."""
        return stage_services(self.conformed_services(), columns or STAGED_COLUMNS)

    def dimension(self) -> DataFrame:
        """Return the zone dimension."""
        return build_zone_dimension(self.zones())

    def facts(self, *columns: str) -> DataFrame:
        """Return the trip facts with the given columns (all by default)."""
        return trip_facts(
            self.conformed_services(), self.dimension(), columns or FACT_COLUMNS
        )

    def reusable_facts(self, *columns: str) -> DataFrame:
        """Return materialized :meth:`facts`, so that repeated scans do not recompute staging."""
        return materialize(self.facts(*columns))

    def monthly(self) -> DataFrame:
        """Return the monthly revenue table."""
        return self.stored_monthly() or monthly_revenue(self.facts())

    def fare_sums(self) -> DataFrame:
        """Return rows whose ``trips`` and ``fare_amount`` sum to the totals for each service and month."""
        return self.facts(*SERVICE_MONTH, "fare_amount").withColumn("trips", F.lit(1))

    def stored_monthly(self) -> DataFrame | None:
        """Return the stored monthly revenue table, or ``None`` if no build has written it."""
        return None


class ParquetDelivery(TripData):
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``.

    Trip tables contain raw records from many monthly files, each tagged with its source ``file_date``.
    ``taxi_zones`` is the current zone lookup, and ``zone_csv_lines`` contains its snapshots as text. The
    folder is never modified: results are written to a new lake in the shared scratch folder.
    """

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a table as delivered."""
        return self.spark.read.parquet(self.path(table))

    def raw(self, table: str) -> DataFrame:
        """Read a trip table and add the ``year`` and ``month`` of each record's source file."""
        return with_file_month(self.table(table))

    def conformed(self, table: str, months: Sequence[Month] | None = None) -> DataFrame:
        """Return the conformed records of a trip table, optionally filtered to the given file months."""
        raw_df = self.raw(table)
        return conform_trips(
            raw_df if months is None else raw_df.filter(file_date_in_months(months)),
            TRIP_TABLES[table],
        )

    def raw_layouts(self) -> list[RawLayout]:
        return [self._layout(main_table(service)) for service in SERVICES]

    def raw_history(self) -> list[RawLayout]:
        return [
            self._layout(table)
            for tables in HISTORY_TABLES.values()
            for table in tables
        ]

    def conformed_service(self, service: Service) -> DataFrame:
        return self.conformed(main_table(service))

    def zones(self) -> DataFrame:
        return conform_lookup(self.table("taxi_zones"))

    def zone_editions(self) -> DataFrame:
        return self.table("zone_csv_lines")

    def results(self) -> Warehouse:
        return DataLake.scratch(self.spark).warehouse

    def _layout(self, table: str) -> RawLayout:
        return RawLayout(table, TRIP_TABLES[table], self.raw(table))


class StoredLake(TripData):
    """A data lake with prebuilt marts. Marts are read from its warehouse, and results are written there too."""

    @property
    def lake(self) -> DataLake:
        """The underlying data lake, which gives access to each storage layer."""
        return DataLake(self.spark, self.folder)

    def raw_layouts(self) -> list[RawLayout]:
        return [
            RawLayout(service.dataset, service, raw_df)
            for service in SERVICES
            for raw_df in self.lake.raw(service).read_layouts()
        ]

    def conformed_service(self, service: Service) -> DataFrame:
        return self.lake.conformed(service).read(conformed_ddl(service))

    def file_months(self) -> DataFrame:
        months = [
            (service.name, *month)
            for service in SERVICES
            for month in self.lake.conformed(service).months()
        ]
        return self.spark.createDataFrame(
            months, "service_type string, year int, month int"
        )

    def zones(self) -> DataFrame:
        return self.spark.read.parquet(self.lake.zones_in_use())

    def zone_editions(self) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.lake.zone_editions)

    def results(self) -> Warehouse:
        return self.lake.warehouse

    def dimension(self) -> DataFrame:
        return self.lake.warehouse.read(DIMENSION)

    def facts(self, *columns: str) -> DataFrame:
        return self.lake.warehouse.read(FACTS).select(*(columns or FACT_COLUMNS))

    def reusable_facts(self, *columns: str) -> DataFrame:
        return self.facts(*columns)

    def fare_sums(self) -> DataFrame:
        fare_exprs = (
            "total_monthly_trips AS trips",
            "revenue_monthly_fare AS fare_amount",
        )
        return self.stored_monthly().selectExpr(*SERVICE_MONTH, *fare_exprs)

    def stored_monthly(self) -> DataFrame:
        return self.lake.warehouse.read(MONTHLY)
