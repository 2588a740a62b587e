"""Streaming jobs that maintain the conformed monthly partitions, distinct trips and monthly revenue table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import files
from tripmart.functions.columns import is_any_of
from tripmart.functions.times import day_key, month_key
from tripmart.models.conform import conform_trips
from tripmart.models.marts import (
    SERVICE_MONTH,
    facts_of_records,
    roll_up_monthly_revenue,
    compute_partial_revenue,
)
from tripmart.models.staging import (
    CHARGES,
    TRIP_KEY,
    all_records,
    is_filed_in_pickup_month,
    trip_id,
)
from tripmart.operators.combine import union_all, without_key_in
from tripmart.operators.ranking import first_per_group
from tripmart.runtime import enable_concurrent_writers
from tripmart.services import Service
from tripmart.sources.monthly import MONTH_COLUMNS, MonthlyStore
from tripmart.sources.partitions import Partition, collect_partitions
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.feeds import Batch, start_foreach_batch, create_stream_writer

DISTINCT_TRIPS = "distinct_trips"
LIVE_MONTHLY = "fact_trips_monthly_live"
CANDIDATES = "live_trip_records"
LIVE_DAILY = "live_daily_revenue"

_DAY = "pickup_day"
_SERVICE_DAY = ("service_type", _DAY)
_TRIP_COLUMNS = (
    "service_type",
    "id",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "total_amount",
)


def start_conforming(
    stream_df: DataFrame,
    service: Service,
    destination: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append conformed records to monthly partitions. The file sink's metadata log ensures exactly-once output."""
    store = MonthlyStore(stream_df.sparkSession, destination)
    if store.months() and not store.is_streamed():
        raise FileExistsError(
            f"{destination} holds months from batch jobs, which the stream's log would hide."
        )
    if store.is_streamed() and not files.exists(store.spark, checkpoint):
        raise FileExistsError(
            f"{destination} was written under another checkpoint, so Spark would skip new batches."
        )
    enable_concurrent_writers(store.spark)
    conformed = conform_trips(stream_df, service)
    return (
        create_stream_writer(conformed, checkpoint, every)
        .format("parquet")
        .partitionBy(*MONTH_COLUMNS)
        .start(destination)
    )


def start_deduplication(
    arrivals: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each trip to the ``distinct_trips`` table when its first record arrives.

    Duplicates can arrive arbitrarily late, so keys can never expire. To avoid an unbounded state
    store, each micro-batch is deduplicated against the target table, reading only the keys for
    the pickup days present in that batch.
    """
    return start_foreach_batch(
        arrivals, warehouse, DISTINCT_TRIPS, partial(append_new_trips, warehouse), every
    )


def append_new_trips(warehouse: Warehouse, raw: Batch, batch: int) -> None:
    """Append one record per trip not written by an earlier batch. IDs are long, so they are added after all shuffles."""
    records = (
        _records(raw)
        .filter("vendorid IS NOT NULL")
        .withColumn("pickup_month", month_key("pickup_datetime"))
    )
    trips = first_per_group(
        records,
        TRIP_KEY,
        [F.asc_nulls_last("dropoff_datetime"), F.desc("total_amount")],
    )
    if warehouse.state(DISTINCT_TRIPS):
        affected_days = collect_partitions(records, _SERVICE_DAY)
        month_filter = F.col("pickup_month").isin(
            {day // 100 for _, day in affected_days}
        )
        existing_trips = warehouse.read(DISTINCT_TRIPS).filter(
            month_filter & _in_service_days(affected_days) & (F.col("batch") < batch)
        )
        trips = without_key_in(trips, existing_trips, TRIP_KEY)
    trips = trips.hint("rebalance", "pickup_month").withColumn("id", trip_id())
    _write_batch(
        warehouse,
        DISTINCT_TRIPS,
        trips.select(*_TRIP_COLUMNS, _DAY, "pickup_month"),
        ["pickup_month"],
        batch,
    )


def distinct_trips(warehouse: Warehouse) -> DataFrame:
    """Return the trips written so far by :func:`start_deduplication`."""
    return warehouse.read(DISTINCT_TRIPS).select(*_TRIP_COLUMNS)


def start_monthly_revenue(
    arrivals: DataFrame,
    dimension: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``fact_trips_monthly_live`` to match a full recompute over all records received.

    A late record can replace the one selected for its trip and reduce revenue, which a running sum
    cannot handle. Candidate fact records and aggregates per pickup day are therefore stored. Each
    micro-batch restages the affected days, then rolls up their months from the daily aggregates.
    """
    process_batch = partial(update_monthly_revenue, warehouse, dimension)
    return start_foreach_batch(arrivals, warehouse, LIVE_MONTHLY, process_batch, every)


def update_monthly_revenue(
    warehouse: Warehouse, dimension: DataFrame, raw: Batch, batch: int
) -> None:
    """Store the batch's records filed in their pickup month and recompute the affected daily and monthly revenue."""
    # Source files are already split by month, so writing the monthly partitions needs no shuffle.
    _write_batch(
        warehouse,
        CANDIDATES,
        _records(raw).filter(is_filed_in_pickup_month()),
        SERVICE_MONTH,
        batch,
    )
    candidates = warehouse.read(CANDIDATES)
    affected_days_df = (
        candidates.filter(F.col("batch") == batch)
        .select(*SERVICE_MONTH, _DAY)
        .distinct()
    )
    affected_days = collect_partitions(affected_days_df, _SERVICE_DAY)
    affected_months = {
        (service_type, *divmod(day // 100, 100)) for service_type, day in affected_days
    }
    month_filter = is_any_of(SERVICE_MONTH, affected_months)

    facts = facts_of_records(
        [candidates.filter(month_filter & _in_service_days(affected_days))], dimension
    )
    daily_revenue = compute_partial_revenue(
        facts, day_key("pickup_datetime").alias(_DAY)
    )
    # Add a placeholder row with null aggregates per day, so a day with no remaining trips is still overwritten.
    warehouse.merge(
        LIVE_DAILY,
        union_all([daily_revenue, affected_days_df], fill_missing=True),
        _SERVICE_DAY,
        ["service_type", "year"],
    )
    monthly_revenue = roll_up_monthly_revenue(
        warehouse.read(LIVE_DAILY).filter(month_filter)
    )
    warehouse.replace_partitions(
        LIVE_MONTHLY, monthly_revenue, SERVICE_MONTH, affected_months
    )


def compact_batches(warehouse: Warehouse) -> None:
    """Compact each month's batch partitions into one. The streams must be stopped.

    The latest batch keeps its own partition because it may still be replayed.
    """
    for table in sorted({DISTINCT_TRIPS, CANDIDATES}.intersection(warehouse.names())):
        df = warehouse.read(table)
        partition_columns = warehouse.state(table).partition_by
        compacted_batch_id = df.agg(F.max("batch") - 1).scalar()
        compacted_df = df.withColumn("batch", F.greatest("batch", compacted_batch_id))
        sorted_df = compacted_df.repartitionByRange(
            *partition_columns, _DAY, *TRIP_KEY
        ).sortWithinPartitions(*partition_columns, _DAY)
        warehouse.replace(table, sorted_df, partition_columns, arranged=True)


def _records(raw: Batch) -> DataFrame:
    """Return conformed records with their pickup day. Column types do not depend on the services in the batch."""
    records = all_records(
        {service: conform_trips(df, service) for service, df in raw.items()}
    )
    charge_casts = {name: F.col(name).cast("float") for name in CHARGES}
    return records.withColumns(charge_casts | {_DAY: day_key("pickup_datetime")})


def _in_service_days(service_days: Sequence[Partition]) -> Column:
    """Build a filter for the given (service, day) pairs. The extra ``isin`` on day enables predicate pushdown."""
    return F.col(_DAY).isin({day for _, day in service_days}) & is_any_of(
        _SERVICE_DAY, service_days
    )


def _write_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    month_columns: Sequence[str],
    batch: int,
) -> None:
    """Write the batch to its own partition within each month, so a replay overwrites it idempotently.

    Files are sorted by day so that scans filtering on day can skip unrelated row groups and pages.
    """
    sorted_df = rows.withColumn(
        "batch", F.lit(batch).cast("bigint")
    ).sortWithinPartitions(*month_columns, "batch", _DAY)
    warehouse.replace_partitions(
        table, sorted_df, [*month_columns, "batch"], arranged=True
    )
