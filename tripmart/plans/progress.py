"""Fingerprint the marts' source files and detect stale month partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from tripmart.runtime import run_concurrently
from tripmart.services import SERVICES
from tripmart.sources.fingerprints import (
    compute_path_fingerprint,
    summarize_monthly_files,
)
from tripmart.sources.lake import DataLake
from tripmart.sources.partitions import Partition
from tripmart.sources.warehouse import Warehouse


class SourceState(NamedTuple):
    """Fingerprints and sizes of the source files.

    ``zones`` is the zone lookup's fingerprint. For each month, ``marks`` holds the combined fingerprint
    of its files and the zones, and ``sizes`` holds its size in bytes.
    """

    zones: str
    marks: dict[str, str]
    sizes: dict[str, int]

    def marks_under(self, zones_fingerprint: str) -> dict[str, str]:
        """Return ``marks`` with the zone component of each fingerprint replaced by ``zones_fingerprint``."""
        return {
            month: fingerprint.removesuffix(self.zones) + zones_fingerprint
            for month, fingerprint in self.marks.items()
        }


def current_sources(lake: DataLake) -> SourceState:
    """Return the current state of the conformed months and the active zone lookup by listing their files."""
    zones_fingerprint = compute_path_fingerprint(lake.spark, lake.zones_in_use())
    listings_per_service = run_concurrently(
        lake.spark,
        lambda service: summarize_monthly_files(lake.conformed(service)),
        SERVICES,
    )
    listings = {
        month_name((service.name, *month)): listing
        for service, monthly_listings in zip(
            SERVICES, listings_per_service, strict=True
        )
        for month, listing in monthly_listings.items()
    }
    fingerprints = {
        month: f"{listing.fingerprint}/{zones_fingerprint}"
        for month, listing in listings.items()
    }
    return SourceState(
        zones_fingerprint,
        fingerprints,
        {month: listing.size for month, listing in listings.items()},
    )


def month_name(partition: Partition) -> str:
    """Format a partition as the key used in table lineage metadata, such as ``Yellow/2020/04``."""
    service_type, year, month = partition
    return f"{service_type}/{year}/{month:02}"


def month_partitions(names: Iterable[str]) -> list[Partition]:
    """Parse :func:`month_name` keys into (service, year, month) partitions."""
    return [
        (service_type, int(year), int(month))
        for service_type, year, month in (name.split("/") for name in names)
    ]


def find_stale_months(
    warehouse: Warehouse, table: str, fingerprints: Mapping[str, str]
) -> list[str]:
    """Return the months that were added or removed, or whose records or zones changed, since the table was built."""
    stored_fingerprints = warehouse.built_from(table)
    return sorted(
        month
        for month in {*stored_fingerprints, *fingerprints}
        if stored_fingerprints.get(month) != fingerprints.get(month)
    )
