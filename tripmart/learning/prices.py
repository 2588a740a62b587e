"""Linear regression models for fares and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import avg_where, is_finite
from tripmart.models.marts import (
    at_airport_rate,
    has_plausible_distance,
    has_plausible_fare,
    paid_by_card,
    trip_seconds,
)
from tripmart.operators.regression import fit_linear_regression

_SHORTEST_MINUTES, _LONGEST_MINUTES = 1, 180


def fit_effective_tariff(facts: DataFrame) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate of standard-rate trips by service and year.

    Trips with an implausible distance, fare or duration are excluded as meter faults that would bias the fit.
    """
    valid_trips = facts.withColumn("minutes", trip_seconds() / 60).filter(
        (F.col("rate_code") == "Standard Rate")
        & has_plausible_distance()
        & has_plausible_fare()
        & F.col("minutes").between(_SHORTEST_MINUTES, _LONGEST_MINUTES)
    )
    fits = fit_linear_regression(
        valid_trips, ["service_type", "year"], "fare_amount", "trip_distance", "minutes"
    )
    return fits.withColumnsRenamed(
        {
            "observations": "trips",
            "intercept": "base_fare",
            "first_slope": "per_mile",
            "second_slope": "per_minute",
        }
    )


def estimate_airport_tip_premium(facts: DataFrame) -> DataFrame:
    """Estimate the additional card tip on airport trips per service, controlling for distance.

    ``raw_gap`` is the unadjusted difference in mean tips. The part not explained by the premium is due to distance.
    """
    tip = F.col("tip_amount")
    is_airport = at_airport_rate()
    card_trips = facts.filter(
        paid_by_card() & is_finite(tip) & (tip >= 0) & has_plausible_distance()
    )
    card_trips = card_trips.withColumn("airport", is_airport.cast("int"))
    extra_aggs = {
        "airport_trips": F.count_if(is_airport),
        "raw_gap": avg_where(tip, is_airport) - avg_where(tip, ~is_airport),
    }
    return (
        fit_linear_regression(
            card_trips,
            ["service_type"],
            "tip_amount",
            "trip_distance",
            "airport",
            extra_aggs,
        )
        .withColumnsRenamed(
            {
                "observations": "trips",
                "first_slope": "per_mile",
                "second_slope": "airport_premium",
            }
        )
        .select(
            "service_type",
            "trips",
            "airport_trips",
            "intercept",
            "per_mile",
            "airport_premium",
            "raw_gap",
        )
    )
