"""Incremental pipeline from the raw layer to tested marts.

Each stage records the input files its output was built from, so the same call handles the initial
build, recovery after a failure, and the monthly run that processes only the new month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.models.marts import (
    DIMENSION,
    FACTS,
    MONTHLY,
    SERVICE_MONTH,
    reassign_fact_zones,
)
from tripmart.operators.checks import raise_on_error
from tripmart.plans.building import write_dimension, write_facts, write_monthly
from tripmart.plans.conforming import conform_pending_trips, conform_pending_zones
from tripmart.plans.progress import (
    SourceState,
    current_sources,
    month_partitions,
    find_stale_months,
)
from tripmart.plans.publishing import ZONE_SOURCE, register_sources, read_trip_sources
from tripmart.plans.steps import BYTES_PER_STEP, batch_by_size
from tripmart.plans.testing import (
    TEST_RESULTS,
    update_staging_counts,
    write_test_report,
)
from tripmart.runtime import run_concurrently
from tripmart.services import SERVICES
from tripmart.sources.lake import DataLake
from tripmart.sources.warehouse import Warehouse


def run_end_to_end(
    lake: DataLake, strict: bool = True, bytes_per_step: int = BYTES_PER_STEP
) -> DataFrame:
    """Conform, register, build and test any stale data, and return the data test report.

    Months are processed in batches of up to ``bytes_per_step`` of input, and an oversized month gets its
    own batch. This bounds both the shuffle size and the work lost on failure without affecting the
    results. If ``strict``, a test with status ``error`` raises ``DataTestError``.
    """
    conform_pending_zones(lake)
    run_concurrently(
        lake.spark,
        lambda service: conform_pending_trips(
            lake, service, bytes_per_step=bytes_per_step
        ),
        SERVICES,
    )
    register_sources(lake)
    warehouse = lake.warehouse
    sources = current_sources(lake)
    update_marts(warehouse, sources, bytes_per_step)
    update_staging_counts(warehouse, sources, bytes_per_step)
    if not warehouse.is_built_from(TEST_RESULTS, sources.marks):
        write_test_report(warehouse, sources.marks)

    warehouse.register_all()
    report = warehouse.read(TEST_RESULTS)
    if strict:
        raise_on_error(report)
    return report


def update_marts(
    warehouse: Warehouse, sources: SourceState, bytes_per_step: int = BYTES_PER_STEP
) -> None:
    """Incrementally refresh the three marts from the registered sources."""
    if not warehouse.is_built_from(DIMENSION, {ZONE_SOURCE: sources.zones}):
        _update_zones(warehouse, sources)
    if not warehouse.is_built_from(FACTS, sources.marks):
        _update_facts(warehouse, sources, bytes_per_step)
    if not warehouse.is_built_from(MONTHLY, sources.marks):
        write_monthly(
            warehouse,
            month_partitions(find_stale_months(warehouse, MONTHLY, sources.marks)),
            sources.marks,
        )


def _update_zones(warehouse: Warehouse, sources: SourceState) -> None:
    """Overwrite the zone dimension and, if no other input has changed, reassign the stored facts' zones.

    A failure between the two writes leaves the facts stale, so they are rebuilt from the source records.
    """
    old_zone_fingerprint = warehouse.built_from(DIMENSION).get(ZONE_SOURCE)
    trips_unchanged = old_zone_fingerprint and warehouse.is_built_from(
        FACTS, sources.marks_under(old_zone_fingerprint)
    )
    old_zone_dim = warehouse.read(DIMENSION) if trips_unchanged else None
    write_dimension(warehouse, sources.zones)
    if (
        old_zone_dim is not None
        and old_zone_dim.groupBy("id")
        .count()
        .filter("id IS NOT NULL AND count > 1")
        .isEmpty()
    ):
        facts = reassign_fact_zones(
            warehouse.read(FACTS),
            read_trip_sources(warehouse),
            old_zone_dim,
            warehouse.read(DIMENSION),
        )
        warehouse.replace(FACTS, facts, SERVICE_MONTH, sources.marks, arranged=True)


def _update_facts(warehouse: Warehouse, sources: SourceState, max_bytes: int) -> None:
    """Rewrite the stale months in batches, recording the table's input fingerprints after each batch."""
    conformed = read_trip_sources(warehouse)
    zone_dim = warehouse.read(DIMENSION)
    stale_sizes = {
        month: sources.sizes.get(month, 0)
        for month in find_stale_months(warehouse, FACTS, sources.marks)
    }
    # If there are no months, run one empty batch to create the table.
    for batch in batch_by_size(stale_sizes, max_bytes) if stale_sizes else [[]]:
        unchanged_inputs = {
            month: fingerprint
            for month, fingerprint in warehouse.built_from(FACTS).items()
            if month not in batch
        }
        batch_inputs = {
            month: sources.marks[month] for month in batch if month in sources.marks
        }
        write_facts(
            warehouse,
            conformed,
            zone_dim,
            month_partitions(batch),
            unchanged_inputs | batch_inputs,
        )
