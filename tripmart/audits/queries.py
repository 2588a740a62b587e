"""Audit queries that run against a delivery directory or a built data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.audits import amounts, late_filing, losses, outages, raw_files, repeats
from tripmart.models.inputs import load_trip_data
from tripmart.models.marts import JOURNEY_KEY, ROUTE, SERVICE_MONTH, TIMES
from tripmart.models.staging import TRIP_KEY


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and unexpected types in each raw file."""
    return raw_files.run_audit_by_source(
        raw_files.layout_drift, load_trip_data(spark, data_dir).raw_history()
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values lost or truncated when cast to the conformed schema, per source table, month and column."""
    return raw_files.run_audit_by_source(
        raw_files.cast_losses, load_trip_data(spark, data_dir).raw_history()
    )


def late_record_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records by the lag between their pickup month and the file month."""
    return raw_files.run_audit_by_service(
        raw_files.filing_lags, load_trip_data(spark, data_dir).raw_layouts()
    )


def outstanding_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each month's records are still expected in undelivered files."""
    return late_filing.outstanding_records(load_trip_data(spark, data_dir).records())


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw codes in each file that have no mapping and are labelled Unknown."""
    return raw_files.run_audit_by_service(
        raw_files.undefined_codes, load_trip_data(spark, data_dir).raw_layouts()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column in each raw file."""
    return raw_files.run_audit_by_service(
        raw_files.measure_profile, load_trip_data(spark, data_dir).raw_layouts()
    )


def file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monthly files are missing and which have days with no pickups."""
    return outages.monthly_coverage(load_trip_data(spark, data_dir).records())


def vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest gaps between pickups, per service and vendor."""
    return outages.find_longest_pickup_gaps(
        load_trip_data(spark, data_dir).facts(*TRIP_KEY)
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips excluded from the fact table to a quarantine table, and return them with the rejection reason."""
    data = load_trip_data(spark, data_dir)
    rejected = losses.find_rejected_trips(data.conformed_services(), data.dimension())
    quarantined = data.results().replace("rejected_trips", rejected)
    return quarantined.select(
        "service_type", "id", "year", "month", *ROUTE, *TIMES, "reason"
    )


def recover_out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips that fail only the file month check, partitioned by service and pickup month, and return them."""
    data = load_trip_data(spark, data_dir)
    recovered = losses.find_misfiled_trips(data.conformed_services(), data.dimension())
    return data.results().replace("recovered_trips", recovered, SERVICE_MONTH)


def vendorless_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid journeys excluded from the facts because all their records have a null vendor."""
    data = load_trip_data(spark, data_dir)
    return losses.find_journeys_without_vendor(data.records(), data.dimension())


def month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row count and revenue with the fact table."""
    data = load_trip_data(spark, data_dir)
    return losses.reconcile_row_counts(data.conformed_services(), data.dimension())


def orphan_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips whose pickup or dropoff location id is not in the zone lookup."""
    data = load_trip_data(spark, data_dir)
    return losses.find_orphan_locations(data.conformed_services(), data.zones())


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (vendor, pickup time) keys with the number of distinct journeys for each."""
    return repeats.find_duplicate_keys(load_trip_data(spark, data_dir).records())


def collapsed_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid journeys dropped when staging deduplicates on vendor and pickup time."""
    data = load_trip_data(spark, data_dir)
    return repeats.find_journeys_lost_to_dedup(data.records(), data.dimension())


def cross_service_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip ids that appear in the facts of both services."""
    return repeats.find_id_collisions(
        load_trip_data(spark, data_dir).facts(
            *TRIP_KEY, "year", "month", *ROUTE, "total_amount"
        )
    )


def resent_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate facts within a minute of each other, which deduplication in staging misses."""
    facts = load_trip_data(spark, data_dir).reusable_facts(
        *repeats.RESEND_MATCH_COLUMNS, "pickup_datetime"
    )
    return repeats.find_resent_groups(facts)


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips whose charges do not sum to their total."""
    return amounts.find_total_mismatches(load_trip_data(spark, data_dir).staged())


def total_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which charges each vendor's meters omit from the total or double count."""
    return amounts.summarize_mismatch_causes(load_trip_data(spark, data_dir).staged())


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reversed amount with its number of matching charges."""
    return amounts.reversals(load_trip_data(spark, data_dir).records())


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of reversed charges."""
    data = load_trip_data(spark, data_dir)
    facts = data.facts(*JOURNEY_KEY, "year", "month", "total_amount")
    return amounts.revenue_net_of_reversals(facts, data.records())


def airport_rate_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor's meters charge an airport rate for a trip with no airport pickup or dropoff."""
    data = load_trip_data(spark, data_dir)
    facts = data.facts(
        "service_type", "year", "vendorid", *ROUTE, "rate_code", "fare_amount"
    )
    return amounts.airport_rates_by_vendor(facts, data.dimension())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return amounts.find_fare_outliers(
        load_trip_data(spark, data_dir).reusable_facts(*TRIP_KEY, *ROUTE, "fare_amount")
    )


def distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of trip distances."""
    return amounts.monthly_distance_drift(
        load_trip_data(spark, data_dir).facts(*SERVICE_MONTH, "trip_distance")
    )
