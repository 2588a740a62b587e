"""Running aggregates over the raw streams: demand, busy periods and data quality.

Each micro-batch is pre-aggregated and then merged into a table with one row per time bucket
and zone, borough or vendor. No state is held in memory between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import (
    MINUTE,
    from_micros,
    in_file_month,
    month_key,
    to_micros,
)
from tripmart.models.marts import SERVICE_MONTH
from tripmart.operators.combine import union_tagged
from tripmart.operators.sessions import aggregate_slots, with_session_start
from tripmart.services import Service
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.feeds import Batch, start_running_totals

BOROUGH_DEMAND = "borough_demand"
PICKUP_SLOTS = "pickup_slots"
QUALITY_COUNTERS = "quality_counters"

# Maximum gap between consecutive pickups in the same busy period.
_BUSY_PERIOD_MAX_GAP = 30 * MINUTE


def start_borough_demand(
    arrivals: DataFrame,
    dimension: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain pickup counts and revenue per borough in one-hour windows that slide every 30 minutes."""

    def aggregate_demand(batch: Batch) -> DataFrame:
        return (
            _union_raw_records(batch)
            .join(dimension, F.col("pulocationid") == F.col("id"))
            .groupBy("borough", F.window("pickup", "1 hour", "30 minutes"))
            .agg(
                F.count("*").alias("pickups"),
                F.sum("total_amount").alias("total_amount"),
            )
            .select(
                "borough",
                F.col("window.start").alias("window_start"),
                "pickups",
                "total_amount",
            )
            .withColumn("month", month_key("window_start"))
        )

    merge_funcs = {"pickups": F.sum, "total_amount": F.sum}
    return start_running_totals(
        arrivals,
        warehouse,
        BOROUGH_DEMAND,
        aggregate_demand,
        merge_funcs,
        ["month"],
        every,
    )


def borough_demand(warehouse: Warehouse) -> DataFrame:
    """Read the windowed aggregates written so far by :func:`start_borough_demand`."""
    return warehouse.read(BOROUGH_DEMAND).drop("month")


def start_pickup_slots(
    arrivals: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the first pickup, last pickup and count per zone and 30-minute slot, for :func:`get_busy_periods`.

    A session window would process an entire zone in one task and, without a watermark, emit every session
    in every micro-batch. Slots avoid skew from busy zones, and a late record updates only one slot.
    """

    def aggregate_pickups(batch: Batch) -> DataFrame:
        pickups_df = (
            _union_raw_records(batch)
            .select("pulocationid", to_micros("pickup").alias("instant"))
            .dropna()
        )
        return aggregate_slots(
            pickups_df, ["pulocationid"], _BUSY_PERIOD_MAX_GAP
        ).withColumn("month", month_key(from_micros("slot")))

    merge_funcs = {"first_instant": F.min, "last_instant": F.max, "events": F.sum}
    return start_running_totals(
        arrivals,
        warehouse,
        PICKUP_SLOTS,
        aggregate_pickups,
        merge_funcs,
        ["month"],
        every,
    )


def get_busy_periods(warehouse: Warehouse) -> DataFrame:
    """Return each zone's sessions of two or more pickups with no gap over 30 minutes, as of the last micro-batch."""
    return (
        with_session_start(
            warehouse.read(PICKUP_SLOTS), ["pulocationid"], _BUSY_PERIOD_MAX_GAP
        )
        .groupBy("pulocationid", from_micros("session_start").alias("first_pickup"))
        .agg(
            from_micros(F.max("last_instant")).alias("last_pickup"),
            F.sum("events").alias("pickups"),
        )
        .filter("pickups >= 2")
    )


def start_quality_counters(
    arrivals: DataFrame,
    dimension: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``quality_counters``: violation counts for each fact table rule, per vendor and file month."""
    metrics = {
        "records": F.count("*"),
        "bad_duration": F.count("*") - F.count_if(F.col("dropoff") > F.col("pickup")),
        "outside_month": F.count_if(
            ~in_file_month("pickup") | ~in_file_month("dropoff")
        ),
        "unknown_zone": F.count_if(
            F.isnull("known_pulocationid") | F.isnull("known_dolocationid")
        ),
    }

    def count_violations(batch: Batch) -> DataFrame:
        records_df = _union_raw_records(batch)
        for location_col in ("pulocationid", "dolocationid"):
            zone_ids_df = dimension.select("id").toDF(f"known_{location_col}")
            records_df = records_df.join(
                zone_ids_df,
                F.col(location_col) == F.col(f"known_{location_col}"),
                "left",
            )
        return records_df.groupBy(*SERVICE_MONTH, "vendorid").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )

    return start_running_totals(
        arrivals,
        warehouse,
        QUALITY_COUNTERS,
        count_violations,
        dict.fromkeys(metrics, F.sum),
        ["year"],
        every,
    )


def _union_raw_records(batch: Batch) -> DataFrame:
    common_cols = (
        "year",
        "month",
        "vendorid",
        "pulocationid",
        "dolocationid",
        "total_amount",
    )

    def select_common_columns(service: Service) -> DataFrame:
        return (
            batch[service]
            .select(service.pickup, service.dropoff, *common_cols)
            .toDF("pickup", "dropoff", *common_cols)
        )

    return union_tagged(
        "service_type",
        {service.name: select_common_columns(service) for service in batch},
    )
