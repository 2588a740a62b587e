"""Model queries that run on a delivery folder or, except for the three marts, on a built lake.

Models materialized as tables are written to the warehouse and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.models.data_tests import data_test_report
from tripmart.models.inputs import ParquetDelivery, load_trip_data
from tripmart.models.marts import (
    DIMENSION,
    FACTS,
    MONTHLY,
    SERVICE_MONTH,
    facts_by_month,
)
from tripmart.models.staging import register_staging_views, stage_trips
from tripmart.models.zones import build_zone_history
from tripmart.operators.combine import union_tagged
from tripmart.services import GREEN, YELLOW
from tripmart.sources.zone_csv import parse_zone_lines


def staging_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trips in the common schema, with one row and id per vendor and pickup time."""
    return stage_trips(
        load_trip_data(spark, data_dir).conformed_service(YELLOW), YELLOW
    )


def staging_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green trips in the common schema, with one row and id per vendor and pickup time."""
    return stage_trips(load_trip_data(spark, data_dir).conformed_service(GREEN), GREEN)


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both services' staged trips, each tagged with its service."""
    return load_trip_data(spark, data_dir).staged()


def dev_staging_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ten-row development views of the staging models and return the ids in each."""
    data = load_trip_data(spark, data_dir)
    views = register_staging_views(
        data.conformed_services(), data.zones(), target="dev"
    )
    sample_ids = union_tagged(
        "model",
        {name: spark.table(name).select(F.col("id").cast("string")) for name in views},
    )
    row_no = F.row_number().over(Window.partitionBy("model").orderBy("id"))
    return sample_ids.select("model", row_no.alias("row_no"), "id")


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension, which lists the valid pickup and dropoff zones."""
    delivery = ParquetDelivery(spark, data_dir)
    return delivery.results().replace(DIMENSION, delivery.dimension())


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per valid trip of either service, with its pickup and dropoff zones."""
    delivery = ParquetDelivery(spark, data_dir)
    facts = facts_by_month(delivery.conformed_services(), delivery.dimension())
    return delivery.results().replace(FACTS, facts, SERVICE_MONTH, arranged=True)


def fact_trips_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue table: trip facts aggregated by pickup zone name, month and service."""
    delivery = ParquetDelivery(spark, data_dir)
    return delivery.results().replace(MONTHLY, delivery.monthly())


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests and return their results. Failures are reported rather than raised."""
    data = load_trip_data(spark, data_dir)
    return data_test_report(
        data.conformed_services(), data.zones(), data.stored_monthly()
    )


def parse_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of every zone lookup snapshot into its four fields."""
    return parse_zone_lines(load_trip_data(spark, data_dir).zone_editions())


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone history table: each version of a zone's attributes with its validity period."""
    data = load_trip_data(spark, data_dir)
    return data.results().replace(
        "zone_history", build_zone_history(data.zone_editions())
    )
