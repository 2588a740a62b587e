"""Conform raw trip and zone files, either one month at a time or as a backfill."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import files
from tripmart.functions.numbers import or_zero
from tripmart.models.conform import conform_layouts, conform_trips
from tripmart.models.zones import conform_lookup
from tripmart.operators.combine import union_tagged
from tripmart.plans.landing import require_landed
from tripmart.plans.steps import BYTES_PER_STEP, batch_by_size
from tripmart.runtime import run_concurrently
from tripmart.services import SERVICES, Service
from tripmart.sources.fingerprints import (
    compute_path_fingerprint,
    has_fingerprint_marker,
    write_fingerprint_marker,
    summarize_monthly_files,
)
from tripmart.sources.lake import ZONE_DATASET, DataLake
from tripmart.sources.monthly import MONTH_COLUMNS, Month, MonthlyStore, with_file_month
from tripmart.sources.zone_csv import read_zone_csv

_log = logging.getLogger(__name__)


def conform_month(
    spark: SparkSession,
    service: Service,
    source: str,
    destination: str,
    file_date: date,
) -> None:
    """Conform the monthly Parquet file ``source`` into its partition under ``destination``.

    Only that partition is overwritten. If the source is missing, the job fails before writing anything.
    """
    conformed_df = conform_trips(
        with_file_month(spark.read.parquet(source), file_date), service
    )
    MonthlyStore(spark, destination).write(
        conformed_df, expected=[Month(file_date.year, file_date.month)]
    )


def conform_stores(
    sources: Sequence[MonthlyStore],
    destination: MonthlyStore,
    service: Service,
    months: Collection[Month] | None = None,
) -> None:
    """Conform the raw stores, optionally limited to ``months``. Months present in several stores are unioned.

    Only months with the same schemas are written together, so a month's output never depends on other months.
    """
    source_file_groups = [(source, source.parts(months)) for source in sources]
    schemas_by_month = defaultdict(list)
    for group in (
        group for _, file_groups in source_file_groups for group in file_groups
    ):
        schemas_by_month[group.month].append(group.schema)
    months_by_schemas = defaultdict(list)
    for month, schemas in schemas_by_month.items():
        months_by_schemas[tuple(schemas)].append(month)

    for batch_months in months_by_schemas.values():
        raw_dfs = [
            df
            for source, file_groups in source_file_groups
            for df in source.read_parts(
                g for g in file_groups if g.month in batch_months
            )
        ]
        destination.write(conform_layouts(raw_dfs, service), expected=batch_months)


def conform_zone_file(spark: SparkSession, source: str, destination: str) -> None:
    """Overwrite ``destination`` with the deduplicated rows of the zone lookup CSV ``source``."""
    write_zones(conform_lookup(read_zone_csv(spark, source)), destination)


def write_zones(zones_df: DataFrame, destination: str) -> None:
    """Write the zone lookup as a single file, sorted by id with nulls first.

    One file is enough because the lookup does not grow with trip volume. An overwrite clears the whole
    directory, so a destination containing anything other than a previous lookup is rejected.
    """
    if not _is_safe_to_overwrite(zones_df.sparkSession, destination):
        raise FileExistsError(
            f"{destination} holds other data than a conformed lookup."
        )
    zones_df.coalesce(1).sortWithinPartitions("id").write.mode("overwrite").parquet(
        destination
    )


def conform_pending_trips(
    lake: DataLake,
    service: Service,
    months: Collection[Month] | None = None,
    bytes_per_step: int = BYTES_PER_STEP,
) -> None:
    """Conform raw months that are new, changed or partially processed, optionally limited to ``months``.

    Progress is recorded after each batch, so an interruption loses at most ``bytes_per_step`` or one month of work.
    """
    require_landed(lake, service.dataset)
    raw_store = lake.raw(service)
    conformed_store = lake.conformed(service)
    raw_listings = {
        month: listing
        for month, listing in summarize_monthly_files(raw_store).items()
        if months is None or month in months
    }
    pending_sizes = {
        month: size
        for month, (fingerprint, size, _) in raw_listings.items()
        if not has_fingerprint_marker(
            lake.spark, conformed_store.folder_of(month), fingerprint
        )
    }
    for batch in batch_by_size(pending_sizes, bytes_per_step):
        _log.info(
            "Conforming %d months of %s, from %s on",
            len(batch),
            service.dataset,
            batch[0].folder,
        )
        conform_stores([raw_store], conformed_store, service, batch)
        for month in batch:
            write_fingerprint_marker(
                lake.spark,
                conformed_store.folder_of(month),
                raw_listings[month].fingerprint,
            )


def conform_pending_zones(lake: DataLake) -> None:
    """Conform the raw zone lookup unless the output is already up to date."""
    require_landed(lake, ZONE_DATASET)
    fingerprint = compute_path_fingerprint(lake.spark, lake.raw_zones)
    if not has_fingerprint_marker(lake.spark, lake.conformed_zones, fingerprint):
        conform_zone_file(lake.spark, lake.raw_zones, lake.conformed_zones)
        write_fingerprint_marker(lake.spark, lake.conformed_zones, fingerprint)


def backfill(
    lake: DataLake,
    start_month: Month,
    end_month: Month,
    bytes_per_step: int = BYTES_PER_STEP,
) -> DataFrame:
    """Backfill both services from ``start_month`` through ``end_month``, and return each month's stored totals.

    A month that was never delivered is reported with ``status`` ``missing`` and does not block other months.
    """
    months = start_month.through(end_month)
    run_concurrently(
        lake.spark,
        lambda service: conform_pending_trips(lake, service, months, bytes_per_step),
        SERVICES,
    )

    month_index = F.col("id")
    calendar_df = lake.spark.range(
        start_month.number, end_month.number + 1, numPartitions=1
    ).select(
        F.explode(F.lit([service.name for service in SERVICES])).alias("service_type"),
        F.floor(month_index / 12).cast("int").alias("year"),
        (month_index % 12 + 1).cast("int").alias("month"),
    )
    totals_df = union_tagged(
        "service_type",
        {service.name: month_totals(lake.conformed(service)) for service in SERVICES},
    )
    return calendar_df.join(totals_df, calendar_df.columns, "left").select(
        *calendar_df.columns,
        F.when(F.isnull("row_count"), "missing").otherwise("loaded").alias("status"),
        or_zero("row_count").alias("row_count"),
        "total_amount",
    )


def month_totals(conformed_store: MonthlyStore) -> DataFrame:
    """Return the ``row_count`` and ``total_amount`` of each non-empty conformed month."""
    amounts_df = conformed_store.read("total_amount float, year int, month int")
    return amounts_df.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("row_count"), F.sum("total_amount").alias("total_amount")
    )


def _is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    visible_entries = files.find(spark, path, "[^_.]*")
    return (
        not files.is_file(spark, path)
        and len(visible_entries) <= 1
        and visible_entries == files.find(spark, path, "part-*.parquet")
    )
