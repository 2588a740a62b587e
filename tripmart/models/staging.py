"""Staging models that map both services to a common schema and deduplicate to one row per trip.

Source records have no id, so a trip is identified by vendor and pickup time. Deduplication is
deterministic: it prefers a record whose pickup is in its file month, then the earliest dropoff,
then the highest values of the ``_TIE_BREAKERS`` columns, in order.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName
from tripmart.functions.times import in_file_month, month_end, month_start
from tripmart.models.conform import conformed_types
from tripmart.operators.combine import union_all, semi_join_null_safe
from tripmart.operators.ranking import (
    first_per_group_hash_partitioned,
    first_per_group_range_partitioned,
)
from tripmart.services import Service

Conformed = Mapping[Service, DataFrame]

STAGED_COLUMNS = (
    "id",
    "vendorid",
    "year",
    "month",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "rate_code",
    "passenger_count",
    "trip_distance",
    "store_and_fwd_flag",
    "trip_type",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "start_of_month",
    "end_of_month",
)

# The amounts that make up a trip's total.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Pickup time comes first because Spark sorts fastest when the leading sort key resolves most comparisons.
TRIP_KEY = ("pickup_datetime", "vendorid", "service_type")

# Placeholder for a null pickup time in the surrogate key.
_SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# The staged columns in alphabetical order, with year and month in place of end_of_month.
_TIE_BREAKERS = (
    "airport_fee",
    "congestion_surcharge",
    "dropoff_locationid",
    "ehail_fee",
    "year",
    "month",
    "extra",
    "fare_amount",
    "improvement_surcharge",
    "mta_tax",
    "passenger_count",
    "payment_type",
    "pickup_locationid",
    "rate_code",
    "store_and_fwd_flag",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_distance",
    "trip_type",
)

# Columns that vary from trip to trip. Shuffle data compresses better when the low-cardinality columns are adjacent.
_HIGH_CARDINALITY_COLUMNS = {
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_locationid",
    "dropoff_locationid",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
}

STAGING_ZONES = "staging_zones"
TARGETS = ("prod", "dev")
DEVELOPMENT_ROWS = 10


def trip_id() -> Column:
    """Return the MD5 surrogate key of ``vendorid`` and ``pickup_datetime``, which is unique only within a service.

    The hash is long and incompressible, so jobs that need it for only a few rows carry the two source columns instead.
    """
    pickup = F.coalesce(
        F.col("pickup_datetime").cast("string"), F.lit(_SURROGATE_KEY_NULL)
    )
    return F.md5(F.concat_ws("-", "vendorid", pickup))


def to_trip_records(conformed: DataFrame, service: Service) -> DataFrame:
    """Map a service's conformed records to the common column names and tag them with ``service_type``."""
    column_mapping = {
        service.pickup: "pickup_datetime",
        service.dropoff: "dropoff_datetime",
        "pulocationid": "pickup_locationid",
        "dolocationid": "dropoff_locationid",
    }
    source_cols = list(conformed_types(service))
    constants = {"service_type": service.name, **service.implied}
    return conformed.select(*source_cols, *map(F.lit, constants.values())).toDF(
        *(column_mapping.get(name, name) for name in source_cols), *constants
    )


def trip_records_per_service(conformed: Conformed) -> list[DataFrame]:
    """Apply :func:`to_trip_records` to each service."""
    return [to_trip_records(df, service) for service, df in conformed.items()]


def all_records(conformed: Conformed) -> DataFrame:
    """Union the :func:`to_trip_records` output of all services."""
    return union_all(trip_records_per_service(conformed))


def stage_trips(
    conformed: DataFrame,
    service: Service,
    columns: Sequence[str] = STAGED_COLUMNS,
    *,
    by_time: bool = False,
) -> DataFrame:
    """Deduplicate a service's records across all months to one row per trip, dropping those with a null vendor.

    Selecting fewer ``columns`` returns the same rows while scanning and shuffling less data. With ``by_time``,
    the output is range-partitioned by pickup time, ready to be written by day or month.
    """
    return stage_services({service: conformed}, columns, by_time=by_time).drop(
        "service_type"
    )


def stage_services(
    conformed: Conformed,
    columns: Sequence[str] = STAGED_COLUMNS,
    *,
    by_time: bool = False,
) -> DataFrame:
    """Stage all services as in :func:`stage_trips`, with ``service_type`` as the first column."""
    return stage_records(trip_records_per_service(conformed), columns, by_time=by_time)


def stage_records(
    dfs: Iterable[DataFrame], columns: Sequence[str], *, by_time: bool = False
) -> DataFrame:
    """Stage trip records as in :func:`stage_services`. A trip must not appear in more than one of ``dfs``."""
    candidates = [df.filter("vendorid IS NOT NULL") for df in dfs]
    in_month_first = [F.desc(in_file_month("pickup_datetime"))]
    return _deduplicate_records(
        candidates, TRIP_KEY, in_month_first, ["service_type", *columns], by_time
    )


def is_filed_in_pickup_month() -> Column:
    """Return whether a trip record has a vendor and a pickup time within its file month."""
    return F.isnotnull("vendorid") & in_file_month("pickup_datetime")


def stage_in_month_trips(
    dfs: Iterable[DataFrame], columns: Sequence[str], *, by_time: bool = False
) -> DataFrame:
    """Return exactly the staged trips whose pickup time is within their file month.

    A trip must not appear in more than one of ``dfs``. In-month records take precedence in deduplication,
    and all in-month records of a trip share a file month. Each month can therefore be staged independently,
    and filters on year or month are pushed down to the scan.
    """
    is_in_month = is_filed_in_pickup_month()
    return _deduplicate_records(
        [df.filter(is_in_month) for df in dfs],
        (*TRIP_KEY, "year", "month"),
        [],
        columns,
        by_time,
    )


def build_staging_models(
    conformed: Conformed,
    zones: DataFrame,
    target: str = "prod",
    columns: Sequence[str] = STAGED_COLUMNS,
) -> dict[str, DataFrame]:
    """Build the three staging models, keyed by name. ``columns`` applies to the trip models only.

    The ``dev`` target limits each model to ten arbitrary rows, enough to try out downstream models. The
    ``prod`` target returns all rows.
    """
    if target not in TARGETS:
        raise ValueError(f"The target must be 'dev' or 'prod', not {target!r}.")
    if target == "dev":
        conformed = {
            service: _filter_to_earliest_trips(df, service)
            for service, df in conformed.items()
        }
    models = {
        staging_name(service): stage_trips(df, service, columns)
        for service, df in conformed.items()
    }
    models[STAGING_ZONES] = zones
    return {
        name: df.limit(DEVELOPMENT_ROWS) if target == "dev" else df
        for name, df in models.items()
    }


def register_staging_views(
    conformed: Conformed, zones: DataFrame, target: str = "prod"
) -> dict[str, DataFrame]:
    """Register the models from :func:`build_staging_models` as temporary views and return them by name."""
    views = build_staging_models(conformed, zones, target)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def staging_name(service: Service) -> str:
    """Return the name of a service's staging model."""
    return f"staging_{service.slug}_trips"


def _filter_to_earliest_trips(conformed: DataFrame, service: Service) -> DataFrame:
    """Return all records of the earliest trips, from any file month, for the dev sample. Only keys are shuffled."""
    join_keys = [service.pickup, "vendorid"]
    trips = conformed.filter("vendorid IS NOT NULL").select(*join_keys).distinct()
    return semi_join_null_safe(
        conformed, trips.orderBy(*join_keys).limit(DEVELOPMENT_ROWS), join_keys
    )


def _deduplicate_records(
    dfs: Iterable[DataFrame],
    keys: Sequence[str],
    priority_order: Sequence[Column],
    columns: Sequence[str],
    by_time: bool,
) -> DataFrame:
    """Keep the top-ranked record per key. Each DataFrame is ranked separately to avoid shuffling constant columns."""
    tie_breakers = [
        F.desc(name) for name in _required_tie_breakers(columns) if name not in keys
    ]
    order_by = [*priority_order, F.asc_nulls_last("dropoff_datetime"), *tie_breakers]
    if set(columns) <= {"id", *keys}:
        order_by = keys  # Duplicates are identical in these columns, so all other columns can be pruned.

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.select(
            *sorted(df.columns, key=lambda name: name in _HIGH_CARDINALITY_COLUMNS)
        )
        if by_time:
            return first_per_group_range_partitioned(
                df, keys, order_by, ["pickup_datetime", "vendorid"]
            )
        # Spark drops the constant service_type from the window's keys, so partitioning by it would add a shuffle.
        return first_per_group_hash_partitioned(
            df, keys, order_by, [name for name in keys if name != "service_type"]
        )

    return union_all(map(deduplicate, dfs)).select(*map(_staged_column, columns))


def _required_tie_breakers(columns: Collection[str]) -> Sequence[str]:
    """Return the tie-breakers up to the last required column. Later ones cannot change the selected values."""
    required_cols = {"month", *columns}
    last_index = max(
        index for index, name in enumerate(_TIE_BREAKERS) if name in required_cols
    )
    return _TIE_BREAKERS[: last_index + 1]


def _staged_column(name: str) -> ColumnOrName:
    """Return a staged column's expression. Deriving and upcasting after deduplication reduces shuffle size."""
    derived_cols = {
        "id": trip_id,
        "start_of_month": month_start,
        "end_of_month": month_end,
    }
    if name in derived_cols:
        return derived_cols[name]().alias(name)
    return (
        F.col(name).cast("double")
        if name in (*CHARGES, "total_amount", "trip_distance")
        else name
    )
