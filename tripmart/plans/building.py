"""Build, refresh and test the marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import is_any_of
from tripmart.functions.numbers import or_zero
from tripmart.models.data_tests import DATA_TESTS
from tripmart.models.marts import (
    DIMENSION,
    FACTS,
    MONTHLY,
    SERVICE_MONTH,
    facts_by_month,
    facts_of_records,
    monthly_revenue,
    trip_facts,
)
from tripmart.models.staging import (
    STAGED_COLUMNS,
    STAGING_ZONES,
    Conformed,
    build_staging_models,
    staging_name,
)
from tripmart.models.zones import build_zone_dimension
from tripmart.operators.checks import raise_on_error, run_checks, worst_status
from tripmart.operators.combine import with_tag, union_tagged
from tripmart.plans.progress import SourceState, current_sources, month_name
from tripmart.plans.publishing import ZONE_SOURCE, read_trip_sources
from tripmart.plans.testing import (
    TEST_RESULTS,
    update_staging_counts,
    write_test_report,
)
from tripmart.services import SERVICES, Service
from tripmart.sources.lake import DataLake
from tripmart.sources.monthly import MONTH_COLUMNS
from tripmart.sources.partitions import Partition, collect_partitions
from tripmart.sources.warehouse import Warehouse

# (service, year, month) partitions. None selects all partitions.
type Months = Sequence[Partition] | None
# Lineage metadata stored with a table, identifying the inputs it was built from.
type Inputs = Mapping[str, str] | None

_MARTS = (DIMENSION, FACTS, MONTHLY)

_log = logging.getLogger(__name__)


def build_and_test(
    lake: DataLake, strict: bool = True, target: str = "prod"
) -> DataFrame:
    """Rebuild a target's three marts from the registered sources, then run :func:`check_marts`.

    The ``dev`` target builds from a ten-row sample of each staging model and leaves production tables unchanged.
    """
    warehouse = lake.tables_of(target)
    source_state = None
    if target == "dev":
        _build_from_samples(lake.warehouse, warehouse)
    else:
        source_state = current_sources(lake)
        write_dimension(warehouse, source_state.zones)
        store_facts(
            warehouse,
            read_trip_sources(warehouse),
            warehouse.read(DIMENSION),
            source_state.marks,
        )
    return check_marts(lake, strict, target, source_state)


def check_marts(
    lake: DataLake,
    strict: bool = True,
    target: str = "prod",
    source_state: SourceState | None = None,
) -> DataFrame:
    """Run all data tests on a target's models, then store and return the report.

    If ``strict``, raise ``DataTestError`` afterwards when any test has status ``error``. Warnings never raise.
    Pass ``source_state`` if it is already available to avoid listing every file again.
    """
    warehouse = lake.tables_of(target)
    if target == "dev":
        report_df = warehouse.replace(
            TEST_RESULTS, run_checks(DATA_TESTS, load_models(lake, target))
        )
    else:
        source_state = source_state or current_sources(lake)
        update_staging_counts(warehouse, source_state)
        is_current = warehouse.is_built_from(MONTHLY, source_state.marks)
        report_df = write_test_report(
            warehouse, source_state.marks if is_current else None
        )
    if strict:
        raise_on_error(report_df)
    return report_df


def load_models(
    lake: DataLake, target: str = "prod", columns: Sequence[str] = STAGED_COLUMNS
) -> dict[str, DataFrame]:
    """Load the three staging models and three marts of an already built target, keyed by name.

    Staged trips are not materialized in production. They are computed on read with the given ``columns``.
    """
    warehouse = lake.tables_of(target)
    if target == "dev":
        staging_models = {
            name: warehouse.read(name)
            for name in (*map(staging_name, SERVICES), STAGING_ZONES)
        }
    else:
        staging_models = build_staging_models(
            read_trip_sources(warehouse), warehouse.table(ZONE_SOURCE), columns=columns
        )
    return staging_models | {name: warehouse.read(name) for name in _MARTS}


def store_facts(
    warehouse: Warehouse,
    conformed: Conformed,
    dimension: DataFrame,
    inputs: Inputs = None,
) -> None:
    """Overwrite the fact table, then rebuild the monthly table from the stored facts."""
    write_facts(warehouse, conformed, dimension, inputs=inputs)
    write_monthly(warehouse, inputs=inputs)


def refresh_facts(
    warehouse: Warehouse,
    service: Service,
    redelivered_df: DataFrame,
    dimension: DataFrame,
) -> None:
    """Overwrite only the partitions of the fact and monthly tables that ``redelivered_df`` replaces.

    Each month's facts depend only on that month's records, so the result matches a full rebuild.
    """
    months = [
        (service.name, *month)
        for month in collect_partitions(redelivered_df, MONTH_COLUMNS)
    ]
    refreshed_inputs = dict.fromkeys(map(month_name, months), "redelivered")
    write_facts(
        warehouse,
        {service: redelivered_df},
        dimension,
        months,
        {**warehouse.built_from(FACTS), **refreshed_inputs},
    )
    write_monthly(
        warehouse, months, {**warehouse.built_from(MONTHLY), **refreshed_inputs}
    )


def write_dimension(warehouse: Warehouse, fingerprint: str) -> None:
    """Rebuild the zone dimension from the registered zones and record their ``fingerprint``."""
    warehouse.replace(
        DIMENSION,
        build_zone_dimension(warehouse.table(ZONE_SOURCE)),
        built_from={ZONE_SOURCE: fingerprint},
    )


def write_facts(
    warehouse: Warehouse,
    conformed: Conformed,
    dimension: DataFrame,
    months: Months = None,
    inputs: Inputs = None,
) -> None:
    """Overwrite the fact table, or only the partitions in ``months``."""
    if months is not None:
        conformed = {
            service: df.filter(
                is_any_of(
                    MONTH_COLUMNS,
                    [month for name, *month in months if name == service.name],
                )
            )
            for service, df in conformed.items()
        }
    # With one month per service, each task already holds a single month, so there is no need to compute time ranges.
    is_one_month_per_service = months is not None and len(
        {service_type for service_type, *_ in months}
    ) == len(months)
    facts_df = (
        trip_facts(conformed, dimension)
        if is_one_month_per_service
        else facts_by_month(conformed, dimension)
    )
    _write_months(warehouse, FACTS, facts_df, months, inputs)


def write_monthly(
    warehouse: Warehouse, months: Months = None, inputs: Inputs = None
) -> None:
    """Rebuild the monthly table, or only the partitions in ``months``, from the stored facts."""
    monthly_df = monthly_revenue(warehouse.read(FACTS)).hint(
        "rebalance", *SERVICE_MONTH
    )
    _write_months(warehouse, MONTHLY, monthly_df, months, inputs)


def summarize_marts(warehouse: Warehouse) -> DataFrame:
    """Return each stored mart's row count, trips and revenue, with the worst status of the latest test run."""

    def compute_totals(name: str, trips: Column, amount: Column) -> DataFrame:
        return (
            warehouse.read(name)
            .agg(F.count("*"), trips, amount)
            .toDF("row_count", "trips", "total_amount")
        )

    totals_by_mart = {
        DIMENSION: compute_totals(DIMENSION, F.lit(None), F.lit(None)),
        FACTS: compute_totals(FACTS, F.count("*"), F.sum("total_amount")),
        MONTHLY: compute_totals(
            MONTHLY,
            or_zero(F.sum("total_monthly_trips")),
            F.sum("revenue_monthly_total_amount"),
        ),
    }
    status = worst_status(warehouse.read(TEST_RESULTS))
    return union_tagged("table_name", totals_by_mart).withColumn(
        "test_status", F.lit(status)
    )


def summarize_targets(lake: DataLake) -> DataFrame:
    """Return each model's row count in both targets, its ids in ``dev``, and each target's worst test status."""

    def summarize_target(target: str, **extra_aggs: Column) -> DataFrame:
        status = F.lit(worst_status(lake.tables_of(target).read(TEST_RESULTS)))
        agg_exprs = [
            expr.alias(f"{target}_{name}")
            for name, expr in dict(rows=F.count("*"), **extra_aggs).items()
        ]
        models = load_models(lake, target, ["id"])
        models[MONTHLY] = models[MONTHLY].withColumn("id", F.lit(None))
        summary_df = union_tagged(
            "model", {name: df.agg(*agg_exprs) for name, df in models.items()}
        )
        return summary_df.withColumn(f"{target}_status", status)

    ids = F.nullif(
        F.array_join(F.sort_array(F.collect_list(F.col("id").cast("string"))), ","),
        F.lit(""),
    )
    return summarize_target("prod").join(summarize_target("dev", ids=ids), "model")


def _build_from_samples(prod_warehouse: Warehouse, dev_warehouse: Warehouse) -> None:
    """Build the dev marts, materializing the samples first so views, marts and tests see the same ten rows."""
    staging_models = build_staging_models(
        read_trip_sources(prod_warehouse), prod_warehouse.table(ZONE_SOURCE), "dev"
    )
    samples = {
        name: dev_warehouse.replace(name, df) for name, df in staging_models.items()
    }
    for name, df in samples.items():
        df.createOrReplaceTempView(name)
    dimension = dev_warehouse.replace(
        DIMENSION, build_zone_dimension(samples[STAGING_ZONES])
    )
    trip_dfs = [
        with_tag(samples[staging_name(service)], "service_type", service.name)
        for service in SERVICES
    ]
    dev_warehouse.replace(FACTS, facts_of_records(trip_dfs, dimension), SERVICE_MONTH)
    write_monthly(dev_warehouse)


def _write_months(
    warehouse: Warehouse, name: str, rows: DataFrame, months: Months, inputs: Inputs
) -> None:
    if months is None:
        _log.info("Building all of %s", name)
        warehouse.replace(name, rows, SERVICE_MONTH, inputs, arranged=True)
    else:
        _log.info("Building %d months of %s", len(months), name)
        rows = rows.filter(
            is_any_of(SERVICE_MONTH, months)
        )  # Pushed down to the scan, which prunes all other months.
        warehouse.replace_partitions(
            name, rows, SERVICE_MONTH, months, inputs, arranged=True
        )
