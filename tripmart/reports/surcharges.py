"""Flat charge history, inferred from trip records because the source provides no tariff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.functions.numbers import is_finite
from tripmart.functions.times import first_day_of_month
from tripmart.models.marts import SERVICE_MONTH
from tripmart.operators.history import merge_unchanged_periods

_FLAT_CHARGES = (
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def flat_charge_history(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Infer validity periods, in file months, for the modal ``amount`` of each service and flat ``charge``.

    The mode is the most frequent positive amount (the lowest on ties) and must cover at least ``min_share``
    of the month's records. ``share`` is the fraction of a period's records with that amount. A revenue increase
    at the start of a period should not be mistaken for higher demand. A missing file does not end a period.
    """
    keys = ["service_type", "charge"]
    unpivoted = explode_rows(
        *(
            {"charge": F.lit(name), "amount": F.col(name).cast("float")}
            for name in _FLAT_CHARGES
        )
    )
    amount = F.col("amount")
    mode_sort_key = F.when(
        is_finite(amount) & (amount > 0), F.struct("records", -amount)
    )
    monthly_modes = (
        records.groupBy(*SERVICE_MONTH, *_FLAT_CHARGES)
        .count()
        .select(
            "service_type", first_day_of_month().alias("valid_from"), "count", unpivoted
        )
        .groupBy(*keys, "valid_from", "amount")
        .agg(F.sum("count").alias("records"))
        .groupBy(*keys, "valid_from")
        .agg(
            F.max_by(amount, mode_sort_key).alias("amount"),
            F.max_by("records", mode_sort_key).alias("charged"),
            F.sum("records").alias("records"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")),
        )
    )
    active_charges = monthly_modes.filter(
        F.col("charged") / F.col("records") >= min_share
    )
    return merge_unchanged_periods(
        active_charges,
        keys,
        ["amount"],
        (F.sum("charged") / F.sum("records")).alias("share"),
    )
