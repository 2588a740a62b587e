"""Conform trip files to a single schema, handling month-to-month drift in columns and types."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from tripmart.functions.casts import cast_value, label
from tripmart.functions.columns import quoted
from tripmart.functions.numbers import or_zero
from tripmart.operators.combine import union_all
from tripmart.services import CODE_LABELS, UNKNOWN, Service

# Charges for which a missing value means that nothing was charged.
_ZERO_IF_MISSING = ("ehail_fee", "improvement_surcharge", "congestion_surcharge")

# Metadata columns that identify the source file and are not part of the record itself.
FILE_COLUMNS = ("file_date", "year", "month")


def conformed_types(service: Service) -> dict[str, str]:
    """Return an ordered mapping of a service's known conformed columns to their types."""
    types = {
        field.name: "string" if field.name in CODE_LABELS else field.target_type
        for field in service.fields
    }
    del types["ratecodeid"]
    return types | {"year": "int", "month": "int", "rate_code": "string"}


def conformed_ddl(service: Service) -> str:
    """Return :func:`conformed_types` as a DDL schema string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in conformed_types(service).items()
    )


def cast_to_target_types(
    schema: StructType, service: Service, names: Iterable[str] | None = None
) -> dict[str, Column]:
    """Build expressions that cast a service's fields, or those in ``names``, from ``schema`` to their target types.

    Source columns are matched case-insensitively. Fields missing from the schema are null.
    """
    source_fields = {field.name.lower(): field for field in schema}
    target_types = {field.name: field.target_type for field in service.fields}

    def cast_field(name: str) -> Column:
        if name not in source_fields:
            return cast_value(F.lit(None), NullType(), target_types[name])
        return cast_value(
            F.col(quoted(source_fields[name].name)),
            source_fields[name].dataType,
            target_types[name],
        )

    return {
        name: cast_field(name)
        for name in (target_types if names is None else names)
        if name in target_types
    }


def normalize_raw_types(
    schema: StructType, service: Service, names: Iterable[str]
) -> list[Column]:
    """Return raw fields in their usual source types, casting only those whose type differs."""
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    expected_types = {field.name: field.usual_type for field in service.fields}
    return [
        (
            F.col(name)
            if source_types.get(name) == expected_types[name]
            else value.cast(expected_types[name]).alias(name)
        )
        for name, value in cast_to_target_types(schema, service, names).items()
    ]


def conform_trips(raw_df: DataFrame, service: Service) -> DataFrame:
    """Cast raw records to the service's types, map codes to labels and fill missing values that have a default.

    ``raw_df`` must have the ``year`` and ``month`` of its source files. No rows are dropped, and extra columns
    are passed through unchanged after the known ones. Also supports streaming DataFrames.
    """
    return raw_df.select(
        *_conformed_columns(raw_df.sparkSession, raw_df.schema, service)
    )


def conform_layouts(raw_dfs: Sequence[DataFrame], service: Service) -> DataFrame:
    """Conform raw DataFrames with different schemas and union them using their :func:`common_schema`."""
    return union_layouts([conform_trips(df, service) for df in raw_dfs], service)


def union_layouts(conformed_dfs: Sequence[DataFrame], service: Service) -> DataFrame:
    """Union conformed DataFrames with different extra columns using their :func:`common_schema`."""
    merged_schema = common_schema([df.schema for df in conformed_dfs], service)
    return union_all(
        df.selectExpr(*align_to_schema_exprs(df.columns, merged_schema))
        for df in conformed_dfs
    )


def common_schema(schemas: Sequence[StructType], service: Service) -> StructType:
    """Merge schemas: the service's known columns, then all extra columns, widened to string on type conflicts."""
    base_schema = StructType.fromDDL(conformed_ddl(service))
    extra_fields: dict[str, StructField] = {}
    for field in (
        field
        for schema in schemas
        for field in schema
        if field.name.lower() not in base_schema.names
    ):
        merged_field = extra_fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if merged_field.dataType.simpleString() != field.dataType.simpleString():
            merged_field.dataType = StringType()
    return StructType([*base_schema, *extra_fields.values()])


def align_to_schema_exprs(columns: Iterable[str], schema: StructType) -> list[str]:
    """Build SQL expressions that align ``columns`` to ``schema``, filling missing columns with null."""
    source_columns = {name.lower(): quoted(name) for name in columns}
    return [
        f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]


@lru_cache
def _conformed_columns(
    spark: SparkSession, schema: StructType, service: Service
) -> tuple[Column, ...]:
    """Build the projection for one source schema. Cached per session, as it is large and there are few schemas."""
    column_exprs = {
        name: _normalize_value(name, value)
        for name, value in cast_to_target_types(schema, service).items()
    }
    column_exprs |= {
        "year": F.col("year"),
        "month": F.col("month"),
        "rate_code": column_exprs["ratecodeid"],
    }
    extra_columns = [
        F.col(quoted(name))
        for name in schema.names
        if name.lower() not in {*column_exprs, *FILE_COLUMNS}
    ]
    return (
        *(column_exprs[name].alias(name) for name in conformed_types(service)),
        *extra_columns,
    )


def _normalize_value(name: str, value: Column) -> Column:
    if name in CODE_LABELS:
        return label(value, CODE_LABELS[name], UNKNOWN)
    if name in _ZERO_IF_MISSING:
        return or_zero(F.when(~F.isnan(value), value)).cast("float")
    if name == "store_and_fwd_flag":
        return F.coalesce(value, F.lit(UNKNOWN))
    return value
