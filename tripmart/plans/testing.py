"""Run the data tests incrementally over a lake and store the failing rows.

All records of a trip share a pickup month, so staging test failures are counted per pickup month,
and a new file requires restaging only the pickup months it contains. The records for a pickup month
come from that month's file and from a small side table of misfiled records.

The initial count runs after a build, which has already written most staged trips to the fact table.
The tests reuse those rows and stage only the trips excluded from the fact table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import is_any_of
from tripmart.functions.times import month_key
from tripmart.models.data_tests import (
    DATA_TESTS,
    MART_TESTS,
    STAGING_TESTS,
    split_into_staging_models,
)
from tripmart.models.marts import (
    DIMENSION,
    FACTS,
    MONTHLY,
    ROUTE,
    SERVICE_MONTH,
    is_service,
    find_invalid_records,
    exclude_fact_trips,
)
from tripmart.models.staging import (
    all_records,
    is_filed_in_pickup_month,
    stage_records,
    staging_name,
)
from tripmart.operators.checks import (
    Check,
    count_failures,
    label_failing_rows,
    build_check_report,
)
from tripmart.operators.combine import union_all
from tripmart.plans.progress import (
    SourceState,
    month_name,
    month_partitions,
    find_stale_months,
)
from tripmart.plans.publishing import ZONE_SOURCE, read_trip_sources
from tripmart.plans.steps import BYTES_PER_STEP, batch_by_size
from tripmart.runtime import run_concurrently, materialize, temporarily
from tripmart.services import SERVICES
from tripmart.sources.partitions import Partition, collect_partitions
from tripmart.sources.warehouse import Warehouse

TEST_RESULTS = "data_test_results"
TEST_COUNTS = "data_test_counts"
MISFILED = "misfiled_records"

_PICKUP_MONTH = ("service_type", "pickup_month")


def update_staging_counts(
    warehouse: Warehouse, sources: SourceState, bytes_per_step: int = BYTES_PER_STEP
) -> None:
    """Refresh the stored failure counts per pickup month from the registered sources."""
    if all(
        warehouse.is_built_from(table, sources.marks)
        for table in (TEST_COUNTS, MISFILED)
    ):
        return
    records = all_records(read_trip_sources(warehouse)).withColumn(
        "pickup_month", month_key("pickup_datetime")
    )
    is_misfiled = F.isnotnull("vendorid") & ~is_filed_in_pickup_month().eqNullSafe(True)
    misfiled, facts = records.filter(is_misfiled), None

    # If a previous run failed between the two table writes, fall back to a full recompute.
    if warehouse.is_built_from(
        TEST_COUNTS, warehouse.built_from(MISFILED)
    ) and warehouse.state(MISFILED):
        stale_months = month_partitions(
            find_stale_months(warehouse, MISFILED, sources.marks)
        )
        is_stale = is_any_of(SERVICE_MONTH, stale_months)
        stored_misfiled = warehouse.read(MISFILED)
        new_misfiled = materialize(misfiled.filter(is_stale))
        affected_months = _pickup_months(
            stale_months, new_misfiled.unionByName(stored_misfiled.filter(is_stale))
        )
        invalid_records = new_misfiled.unionByName(stored_misfiled.filter(~is_stale))
        counts = [
            warehouse.read(TEST_COUNTS).filter(
                ~is_any_of(_PICKUP_MONTH, affected_months)
            )
        ]
    else:
        stale_months = None
        counts = []
        facts = _reusable_facts(warehouse, sources)
        invalid_records = materialize(
            misfiled
            if facts is None
            else _union_invalid_records(records, warehouse.read(DIMENSION))
        )
        new_misfiled = invalid_records.filter(is_misfiled)
        affected_months = _pickup_months(month_partitions(sources.marks), new_misfiled)

    sizes = {
        month: sources.sizes.get(month_name(_file_month(month)), 0)
        for month in affected_months
    }
    for batch in batch_by_size(sizes, bytes_per_step) if sizes else [[]]:
        in_batch = is_any_of(_PICKUP_MONTH, batch)
        if facts is None:
            correctly_filed = records.filter(
                is_filed_in_pickup_month()
                & is_any_of(SERVICE_MONTH, map(_file_month, batch))
            )
            counts.append(
                _count_staging_failures(
                    warehouse,
                    correctly_filed.unionByName(invalid_records.filter(in_batch)),
                )
            )
        else:
            counts.append(
                _count_staging_failures(
                    warehouse, invalid_records.filter(in_batch), facts.filter(in_batch)
                )
            )

    warehouse.replace(
        TEST_COUNTS, union_all(counts).coalesce(1), built_from=sources.marks
    )
    if stale_months is None:
        warehouse.replace(MISFILED, new_misfiled, SERVICE_MONTH, sources.marks)
    else:
        warehouse.replace_partitions(
            MISFILED, new_misfiled, SERVICE_MONTH, stale_months, sources.marks
        )


def write_test_report(
    warehouse: Warehouse, fingerprints: Mapping[str, str] | None = None
) -> DataFrame:
    """Write the report for all data tests, using the stored staging counts and monthly table."""
    mart_counts = count_failures(MART_TESTS, {MONTHLY: warehouse.read(MONTHLY)})
    counts = warehouse.read(TEST_COUNTS).select(*mart_counts.columns).union(mart_counts)
    return warehouse.replace(
        TEST_RESULTS, build_check_report(DATA_TESTS, counts), built_from=fingerprints
    )


def store_failures(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    model_names: Collection[str] = (),
) -> None:
    """Overwrite ``<model>_failures`` with each test's failing rows, for ``model_names`` or all tested models.

    For ``unique`` tests, the rows are the duplicate values with their count in ``copies``.
    """

    def write_model_failures(model: str) -> None:
        checks = [check for check in DATA_TESTS if check.model == model]
        warehouse.replace(
            _failure_table_name(model), label_failing_rows(checks, models)
        )

    run_concurrently(
        warehouse.spark,
        write_model_failures,
        model_names or {check.model for check in DATA_TESTS},
    )


def read_failures(warehouse: Warehouse, check: Check) -> DataFrame:
    """Read the rows that failed ``check`` in the last run of :func:`store_failures`."""
    matches_check = (F.col("test") == check.test) & (
        F.col("column_name") == check.column
    )
    failures = warehouse.read(_failure_table_name(check.model)).filter(matches_check)
    return (
        failures.select(check.column, "copies")
        if check.test == "unique"
        else failures.drop(*check.description, "copies")
    )


def read_all_failures(warehouse: Warehouse) -> DataFrame:
    """Return the union of all stored failures, each with its test and row key."""
    location_id = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in ROUTE)
    )
    staging_failures = (
        warehouse.read(_failure_table_name(staging_name(service))).withColumns(
            {"service_type": F.lit(service.name), "locationid": location_id}
        )
        for service in SERVICES
    )
    return union_all(
        [*staging_failures, warehouse.read(_failure_table_name(MONTHLY))],
        fill_missing=True,
    ).select(
        "model",
        "test",
        "column_name",
        "severity",
        "service_type",
        "id",
        "revenue_zone",
        "year",
        "month",
        "locationid",
    )


def _reusable_facts(warehouse: Warehouse, sources: SourceState) -> DataFrame | None:
    """Return the stored facts with their pickup month, or ``None`` if they are stale or may contain duplicates."""
    expected_inputs = {DIMENSION: {ZONE_SOURCE: sources.zones}, FACTS: sources.marks}
    if not all(
        warehouse.is_built_from(table, fingerprints)
        for table, fingerprints in expected_inputs.items()
    ):
        return None
    duplicate_zones = (
        warehouse.read(DIMENSION)
        .groupBy("id")
        .count()
        .filter("id IS NOT NULL AND count > 1")
    )
    if not duplicate_zones.isEmpty():
        return None
    return warehouse.read(FACTS).withColumn(
        "pickup_month", F.col("year") * 100 + F.col("month")
    )


def _union_invalid_records(records: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Union each service's invalid records, filtering per scan so that valid records never reach the union."""
    return union_all(
        find_invalid_records(records.filter(is_service(service)), zone_dim)
        for service in SERVICES
    )


def _count_staging_failures(
    warehouse: Warehouse, records: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Count staging test failures across the trips in ``records`` and the already staged ``facts``."""
    trips = stage_records(
        [records], ["vendorid", "pickup_datetime", "year", "month", *ROUTE]
    )
    with temporarily(
        trips if facts is None else exclude_fact_trips(trips, facts)
    ) as staged:
        trips_with_month = staged.withColumn(
            "pickup_month", month_key("pickup_datetime")
        )
        if facts is not None:
            trips_with_month = trips_with_month.unionByName(
                facts.select(*trips_with_month.columns)
            )
        models = split_into_staging_models(
            trips_with_month, warehouse.table(ZONE_SOURCE)
        )
        return materialize(count_failures(STAGING_TESTS, models, _PICKUP_MONTH))


def _pickup_months(file_months: list[Partition], misfiled: DataFrame) -> set[Partition]:
    file_month_keys = {
        (service_type, year * 100 + month) for service_type, year, month in file_months
    }
    return file_month_keys.union(collect_partitions(misfiled, _PICKUP_MONTH))


def _file_month(pickup_month: Partition) -> Partition:
    service_type, year_month = pickup_month
    return service_type, *divmod(year_month, 100)


def _failure_table_name(model: str) -> str:
    return f"{model}_failures"
