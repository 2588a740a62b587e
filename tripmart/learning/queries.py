"""Query entry points that run the models on a raw data directory or a built data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning import anomalies, boroughs, clusters, demand, prices, trip_models
from tripmart.models.inputs import load_trip_data
from tripmart.models.marts import SERVICE_MONTH, stage_trips_with_valid_times
from tripmart.models.staging import trip_records_per_service
from tripmart.runtime import materialize


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective tariff of standard-rate trips per service and year."""
    return prices.fit_effective_tariff(load_trip_data(spark, data_dir).facts())


def airport_tip_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tip premium on airport trips, controlling for distance."""
    return prices.estimate_airport_tip_premium(load_trip_data(spark, data_dir).facts())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for the holdout trips at the end of each month."""
    return trip_models.predict_durations(
        load_trip_data(spark, data_dir).reusable_facts(
            *trip_models.DURATION_INPUT_COLUMNS
        )
    )


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip probability and actual outcome for the holdout card trips at the end of each month."""
    return trip_models.predict_tipping(
        load_trip_data(spark, data_dir).reusable_facts(
            *trip_models.TIPPING_INPUT_COLUMNS
        )
    )


def unknown_zone_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing borough for trips excluded from the fact table only because one zone is unknown."""
    data = load_trip_data(spark, data_dir)
    trips = stage_trips_with_valid_times(
        trip_records_per_service(data.conformed_services()), boroughs.INPUTS
    ).select(*boroughs.INPUTS)
    return boroughs.impute_boroughs(materialize(trips), data.dimension())


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return clusters.cluster_daily_profiles(
        load_trip_data(spark, data_dir).facts("pickup_locationid", "pickup_datetime")
    )


def borough_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each borough's daily demand forecast against actuals for the last four weeks."""
    return demand.backtest_daily_forecast(
        load_trip_data(spark, data_dir).facts("pickup_borough", "pickup_datetime")
    )


def lost_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost trips and fares per zone from March to December 2020, with 95% intervals."""
    data = load_trip_data(spark, data_dir)
    return demand.estimate_lost_demand(
        data.facts(*SERVICE_MONTH, "pickup_locationid", "fare_amount"),
        data.file_months(),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score and contributing signals, to help detect meter faults and overcharging."""
    return anomalies.score_trips(
        load_trip_data(spark, data_dir).reusable_facts(*anomalies.INPUT_COLUMNS)
    )
