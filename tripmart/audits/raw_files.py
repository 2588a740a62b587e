"""Data quality audits of the raw records, before conforming masks their issues.

Each audit takes raw records with the ``year`` and ``month`` of their source file, and scans them once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.casts import has_fraction
from tripmart.functions.columns import as_struct, is_any_of, quoted
from tripmart.functions.numbers import is_finite, or_zero, sum_where
from tripmart.functions.times import month_index, to_month_index
from tripmart.models.conform import FILE_COLUMNS, cast_to_target_types
from tripmart.models.inputs import RawLayout
from tripmart.models.staging import CHARGES
from tripmart.operators.combine import with_tag, union_all
from tripmart.services import CODE_LABELS, Service
from tripmart.sources.monthly import MONTH_COLUMNS

Audit = Callable[[DataFrame, Service], DataFrame]

_MEASURES = ("passenger_count", "trip_distance", *CHARGES, "total_amount")


def run_audit_by_service(audit: Audit, layouts: Iterable[RawLayout]) -> DataFrame:
    """Run an audit on each raw layout and union the results, with ``service_type`` as the first column."""
    return union_all(
        with_tag(audit(records, service), "service_type", service.name)
        for _, service, records in layouts
    )


def run_audit_by_source(audit: Audit, layouts: Iterable[RawLayout]) -> DataFrame:
    """Run an audit on each raw layout and union the results, with ``source_table`` as the first column."""
    return union_all(
        with_tag(audit(records, service), "source_table", source)
        for source, service, records in layouts
    )


def layout_drift(raw: DataFrame, service: Service) -> DataFrame:
    """Report schema drift per month: columns ``missing``, ``added`` or ``retyped`` versus the expected schema.

    ``filled_values`` counts the non-null values affected. Columns that match the service's schema are not read.
    """
    expected_types = {field.name: field.usual_type for field in service.fields}
    actual_fields = {
        column.name.lower(): column
        for column in raw.schema
        if column.name.lower() not in FILE_COLUMNS
    }

    def build_column_metrics(name: str) -> dict[str, Column]:
        actual_type = (
            actual_fields[name].dataType.simpleString()
            if name in actual_fields
            else None
        )
        is_added_or_retyped = actual_type not in (None, expected_types.get(name))
        return {
            "column_name": F.lit(name),
            "usual_type": F.lit(expected_types.get(name)),
            "found_type": F.lit(actual_type),
            "filled_values": (
                F.count(quoted(actual_fields[name].name))
                if is_added_or_retyped
                else F.lit(0)
            ),
        }

    drift = (
        F.when(F.isnull("found_type"), "missing")
        .when(F.isnull("usual_type"), "added")
        .otherwise("retyped")
    )
    return (
        _aggregate_by_month(
            raw, [build_column_metrics(name) for name in expected_types | actual_fields]
        )
        .filter(~F.equal_null("usual_type", "found_type"))
        .withColumns(
            {"filled_values": F.col("filled_values").cast("bigint"), "drift": drift}
        )
    )


def cast_losses(raw: DataFrame, service: Service) -> DataFrame:
    """Count the values that conforming casts to null or truncates to an integer, per month and column."""
    cast_columns = cast_to_target_types(raw.schema, service)
    target_types = {
        field.name: field.target_type
        for field in service.fields
        if field.target_type != "string"
    }
    column_metrics = []
    for column in raw.schema:
        name = column.name.lower()
        if name in target_types:
            raw_col = F.col(quoted(column.name))
            cast_col = cast_columns[name]
            is_truncated = (
                has_fraction(raw_col, column.dataType)
                if target_types[name] == "int"
                else F.lit(False)
            )
            column_metrics.append(
                {
                    "column_name": F.lit(column.name),
                    "lost_values": F.count(raw_col) - F.count(cast_col),
                    "cut_values": F.count(F.when(is_truncated, cast_col)),
                }
            )
    return _aggregate_by_month(raw, column_metrics).filter(
        "lost_values > 0 OR cut_values > 0"
    )


def filing_lags(raw: DataFrame, service: Service) -> DataFrame:
    """Count each file month's records by the lag, in months, from the pickup to the file month.

    ``held_records`` counts store-and-forward records, which were buffered in the vehicle and may legitimately be late.
    """
    cast_columns = cast_to_target_types(
        raw.schema, service, [service.pickup, "store_and_fwd_flag"]
    )
    lag = month_index() - to_month_index(cast_columns[service.pickup])
    return raw.groupBy(*MONTH_COLUMNS, lag.alias("lag_months")).agg(
        F.count("*").alias("records"),
        F.count_if(cast_columns["store_and_fwd_flag"] == "Y").alias("held_records"),
    )


def undefined_codes(raw: DataFrame, service: Service) -> DataFrame:
    """Report codes with no label (including null) and their share of the file, per month and coded column."""
    code_columns = cast_to_target_types(raw.schema, service, CODE_LABELS)
    defined_codes = [
        (name, code) for name in code_columns for code in CODE_LABELS[name]
    ]
    file_record_count = F.sum("records").over(
        Window.partitionBy(*MONTH_COLUMNS, "column_name")
    )
    return (
        raw.select(*MONTH_COLUMNS, *code_columns.values())
        .toDF(*MONTH_COLUMNS, *code_columns)
        .unpivot(MONTH_COLUMNS, list(code_columns), "column_name", "code")
        .groupBy(*MONTH_COLUMNS, "column_name", "code")
        .agg(F.count("*").alias("records"))
        .withColumn("share", F.col("records") / file_record_count)
        .filter(~is_any_of(["column_name", "code"], defined_codes))
    )


def measure_profile(raw: DataFrame, service: Service) -> DataFrame:
    """Profile each numeric column per month: null and invalid counts, exact distinct count, range and mean.

    A column missing from the files counts as null. All statistics come from one value frequency table,
    which stays small because amounts are in whole cents.
    """
    measure_names = [field.name for field in service.fields if field.name in _MEASURES]
    raw_columns = set(map(str.lower, raw.columns))
    values = F.array(
        *(
            (F.col(name) if name in raw_columns else F.lit(None)).try_cast("double")
            for name in measure_names
        )
    )
    value, frequency = F.col("value"), F.col("copies")
    finite = is_finite(value)
    return (
        raw.select(*MONTH_COLUMNS, F.posexplode(values).alias("position", "value"))
        .groupBy(*MONTH_COLUMNS, "position", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy(
            *MONTH_COLUMNS, F.get(F.lit(measure_names), "position").alias("column_name")
        )
        .agg(
            F.sum(frequency).alias("records"),
            or_zero(sum_where(frequency, value.isNull())).alias("null_values"),
            or_zero(sum_where(frequency, ~finite)).alias("non_finite_values"),
            or_zero(sum_where(frequency, finite & (value < 0))).alias(
                "negative_values"
            ),
            F.count_if(finite).alias("distinct_values"),
            F.min(F.when(finite, value)).alias("min_value"),
            F.max(F.when(finite, value)).alias("max_value"),
            (sum_where(value * frequency, finite) / sum_where(frequency, finite)).alias(
                "mean_value"
            ),
        )
    )


def _aggregate_by_month(
    raw: DataFrame, column_metrics: list[dict[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single scan, returning one row per month and ``column_metrics`` entry."""
    monthly_metrics = raw.groupBy(*MONTH_COLUMNS).agg(
        F.array(*map(as_struct, column_metrics)).alias("findings")
    )
    return monthly_metrics.select(*MONTH_COLUMNS, F.inline("findings"))
