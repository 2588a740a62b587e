"""Ingest source data unchanged into the raw layer, so that everything downstream can be rebuilt from it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import files
from tripmart.operators.combine import union_tagged
from tripmart.runtime import run_concurrently
from tripmart.services import SERVICES, Service
from tripmart.sources.fingerprints import (
    compute_path_fingerprint,
    has_fingerprint_marker,
    write_fingerprint_marker,
)
from tripmart.sources.lake import ZONE_DATASET, DataLake
from tripmart.sources.monthly import Month, list_monthly_files, with_file_month
from tripmart.sources.partitions import overwrite_partitions
from tripmart.sources.zone_csv import read_zone_csv, write_zone_csv

_LANDED_STATUS = "landed"


class IncompleteInputError(RuntimeError):
    """A job was started before its inputs were completely written."""


def land_trips(
    lake: DataLake, service: Service, trips_df: DataFrame, file_date: date | None = None
) -> None:
    """Write raw records partitioned by file month, overwriting any existing data for those months.

    If ``file_date`` is given, all records go to that month; otherwise they need a ``file_date`` column.
    """
    expected_months = [Month(file_date.year, file_date.month)] if file_date else []
    with _track_landing_status(lake, service.dataset):
        lake.raw(service).write(with_file_month(trips_df, file_date), expected_months)


def land_monthly_files(
    lake: DataLake, service: Service, source_dir: str
) -> list[Month]:
    """Land new and changed files named ``<service>_tripdata_YYYY-MM.parquet``, and return their months.

    Each file is read separately, so schemas may differ between months. Files that have already been
    landed are skipped, so ``source_dir`` may contain the full history.
    """
    paths = list_monthly_files(lake.spark, source_dir, service)
    raw_store = lake.raw(service)

    def land_month(month: Month) -> Month | None:
        fingerprint = compute_path_fingerprint(lake.spark, paths[month])
        if has_fingerprint_marker(lake.spark, raw_store.folder_of(month), fingerprint):
            return None
        raw_store.write(
            with_file_month(lake.spark.read.parquet(paths[month]), month.first_day),
            expected=[month],
        )
        write_fingerprint_marker(lake.spark, raw_store.folder_of(month), fingerprint)
        return month

    if not paths:
        return []
    with _track_landing_status(lake, service.dataset):
        return sorted(filter(None, run_concurrently(lake.spark, land_month, paths)))


def land_zones(lake: DataLake, lookup_df: DataFrame) -> None:
    """Write the zone lookup as CSV with a header, overwriting the previous one."""
    with _track_landing_status(lake, ZONE_DATASET):
        write_zone_csv(lookup_df, lake.raw_zones)


def land_zone_snapshot(
    lake: DataLake, lines_df: DataFrame, effective_date: date
) -> None:
    """Store a lookup file's lines as a snapshot valid from ``effective_date``. The active lookup is unchanged."""
    overwrite_partitions(
        lines_df.withColumn("edition_date", F.lit(effective_date)),
        lake.zone_editions,
        ["edition_date"],
    )


def require_landed(lake: DataLake, dataset: str) -> None:
    """Raise if the dataset's landing job is still running or was interrupted."""
    status_path = _status_file(lake, dataset)
    if (
        files.exists(lake.spark, status_path)
        and files.read_text(lake.spark, status_path) != _LANDED_STATUS
    ):
        raise IncompleteInputError(f"The last landing of {dataset} has not finished.")


def raw_inventory(lake: DataLake) -> DataFrame:
    """Read the raw layer and return the ``row_count`` per ``dataset`` and ``file_month``."""
    file_month = F.format_string("%04d-%02d", "year", "month").alias("file_month")
    counts_by_dataset = {
        service.dataset: lake.raw(service).row_counts().select(file_month, "row_count")
        for service in SERVICES
    }
    lookup_df = read_zone_csv(lake.spark, lake.raw_zones)
    counts_by_dataset[ZONE_DATASET] = lookup_df.agg(
        F.lit(None).alias("file_month"), F.count("*").alias("row_count")
    )
    return union_tagged("dataset", counts_by_dataset)


@contextmanager
def _track_landing_status(lake: DataLake, dataset: str) -> Iterator[None]:
    files.write_text(lake.spark, _status_file(lake, dataset), "landing")
    yield
    files.write_text(lake.spark, _status_file(lake, dataset), _LANDED_STATUS)


def _status_file(lake: DataLake, dataset: str) -> str:
    return f"{lake.root}/raw/_status/{dataset}"
