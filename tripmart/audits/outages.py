"""Audits of data gaps: periods with no pickups from a vendor, and days missing from a monthly file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import or_zero, relative_change
from tripmart.functions.times import (
    SECOND,
    first_day_of_month,
    from_micros,
    month_index,
    to_month_index,
    to_micros,
)
from tripmart.models.marts import SERVICE_MONTH
from tripmart.operators.timeline import longest_gaps

_VENDOR_KEY = ("service_type", "vendorid")


def find_longest_pickup_gaps(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each vendor's ``top_n`` longest gaps between pickups, which reveal outages and missing files."""
    pickups = facts.select(*_VENDOR_KEY, to_micros("pickup_datetime").alias("instant"))
    return longest_gaps(pickups, _VENDOR_KEY, top_n).select(
        *_VENDOR_KEY,
        F.col("place").alias("silence_rank"),
        from_micros("gap_start").alias("silent_from"),
        from_micros("gap_end").alias("silent_until"),
        ((F.col("gap_end") - F.col("gap_start")) / SECOND).alias("seconds"),
    )


def monthly_coverage(records: DataFrame) -> DataFrame:
    """Report whether each month's file covers all of its days, from a service's first file to its last.

    A truncated file loads without error and shows up only in ``empty_days`` and ``volume_change``,
    the relative change in records per day from the previous month.
    """
    pickup_day = F.when(
        to_month_index("pickup_datetime") == month_index(), F.day("pickup_datetime")
    )
    service_window = Window.partitionBy("service_type").orderBy("first_day")
    delivered = (
        records.groupBy(*SERVICE_MONTH, pickup_day.alias("day"))
        .agg(F.count("*").alias("records"))
        .groupBy("service_type", first_day_of_month().alias("first_day"))
        .agg(F.sum("records").alias("records"), F.collect_set("day").alias("busy_days"))
    )
    range_end = F.coalesce(
        F.date_sub(F.lead("first_day").over(service_window), 1), "first_day"
    )
    months = F.explode(
        F.sequence("first_day", "until", F.make_ym_interval(months=F.lit(1)))
    )
    calendar = delivered.withColumn("until", range_end).select(
        "service_type", months.alias("first_day")
    )

    days_in_month = F.day(F.last_day("first_day"))
    empty_days = F.array_except(
        F.sequence(F.lit(1), days_in_month), F.coalesce("busy_days", F.array())
    )
    records_per_day = or_zero("records") / days_in_month
    status = (
        F.when(F.isnull("records"), "missing")
        .when(F.size(empty_days) > 0, "gaps")
        .otherwise("complete")
    )
    return calendar.join(delivered, ["service_type", "first_day"], "left").select(
        "service_type",
        F.year("first_day").alias("year"),
        F.month("first_day").alias("month"),
        status.alias("status"),
        or_zero("records").alias("records"),
        F.size(empty_days).alias("empty_days"),
        F.date_add("first_day", F.array_min(empty_days) - 1).alias("first_empty_day"),
        relative_change(
            records_per_day, F.lag(records_per_day).over(service_window)
        ).alias("volume_change"),
    )
