"""Completeness estimates for recent months, accounting for late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import or_zero, sum_where
from tripmart.functions.times import month_index, to_month_index
from tripmart.runtime import materialize


def outstanding_records(records: DataFrame) -> DataFrame:
    """Count on-time and late records, and estimate outstanding ones, per service and pickup month.

    Every month from a service's first file to its last has a row; pickups outside that range come from
    clock resets. For each lag, with no upper limit, the ratio of late to on-time records is computed from
    months whose later file has arrived. That rate is applied wherever the later file is pending or was
    never delivered. If a month's own file is ``missing``, its estimate also includes the mean on-time
    count of the nearest delivered months before and after it.
    """
    record_counts = materialize(
        records.select(
            "service_type",
            month_index().alias("file"),
            to_month_index("pickup_datetime").alias("pickup"),
        )
        .groupBy("service_type", "file", "pickup")
        .count()
    )
    first_month = F.array_min("files")
    last_month = F.array_max("files")
    pickup, lag, on_time, arrived = map(F.col, ("pickup", "lag", "punctual", "arrived"))
    month_window = Window.partitionBy("service_type", "pickup")
    lag_window = Window.partitionBy("service_type", "lag")
    ffill, bfill = (
        F.last(on_time, ignorenulls=True).over(lag_window.orderBy(order))
        for order in (pickup, pickup.desc())
    )
    is_observed = on_time.isNotNull() & arrived.isNotNull()
    rate = F.try_divide(
        sum_where(arrived, is_observed).over(lag_window),
        sum_where(on_time, is_observed).over(lag_window),
    )
    return (
        record_counts.groupBy("service_type")
        .agg(F.collect_set("file").alias("files"))
        .withColumn("pickup", F.explode(F.sequence(first_month, last_month)))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), last_month - first_month)))
        .withColumn("file", pickup + lag)
        .join(record_counts, ["service_type", "file", "pickup"], "left")
        .withColumn(
            "arrived",
            F.when(F.array_contains("files", F.col("file")), or_zero("count")),
        )
        .withColumn("punctual", sum_where(arrived, lag == 0).over(month_window))
        .withColumn("expected", (ffill + bfill) / 2 * rate)
        .groupBy(
            "service_type",
            F.floor(pickup / 12).cast("int").alias("year"),
            (pickup % 12 + 1).alias("month"),
        )
        .agg(
            or_zero(F.max(on_time)).alias("punctual_records"),
            or_zero(sum_where(arrived, lag > 0)).alias("late_records"),
            or_zero(sum_where("expected", arrived.isNull())).alias(
                "outstanding_records"
            ),
            F.when(F.count(on_time) > 0, "delivered")
            .otherwise("missing")
            .alias("status"),
        )
    )
