"""Audits of trip charges and distances."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import as_struct
from tripmart.functions.numbers import (
    HALF_A_CENT,
    added,
    array_sum,
    finite_sum,
    is_finite,
    or_zero,
)
from tripmart.functions.times import first_day_of_month, month_index
from tripmart.models.marts import (
    TRIP_ENDPOINTS,
    JOURNEY_KEY,
    ROUTE,
    SERVICE_MONTH,
    TIMES,
    at_airport_rate,
)
from tripmart.models.staging import CHARGES, trip_id
from tripmart.operators.ranking import exact_quantiles, previous_step_value
from tripmart.runtime import materialize

_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
_DISTANCE_EDGES_MILES = (0, 1, 2, 5, 10)
_AIRPORT_SERVICE_ZONE = "Airports"


def find_total_mismatches(staged: DataFrame) -> DataFrame:
    """Return staged trips whose ``total_amount`` differs from their summed ``charges`` by more than half a cent."""
    return _filter_mismatched_totals(staged).select(
        "service_type", "id", "vendorid", "year", "month", "total_amount", "charges"
    )


def summarize_mismatch_causes(staged: DataFrame) -> DataFrame:
    """Summarize :func:`find_total_mismatches` by vendor and ``cause``: a ``charge`` that was ``left_out`` or ``doubled``.

    A cause concentrated at one vendor indicates a bug in its software. If several charges match the
    difference, it is attributed to the first in ``CHARGES``. If none match, the cause is ``unexplained``.
    """
    excess = F.col("excess")
    candidate_charges = [
        F.when(
            F.abs(F.abs(excess) - F.abs(name)) <= HALF_A_CENT,
            as_struct({"name": F.lit(name), "amount": name}),
        )
        for name in CHARGES
    ]
    direction = excess * F.col("culprit.amount")
    cause = (
        F.when(direction < 0, "left_out")
        .when(direction > 0, "doubled")
        .otherwise("unexplained")
    )
    return (
        _filter_mismatched_totals(staged)
        .withColumn("culprit", F.coalesce(*candidate_charges))
        .groupBy(
            "service_type",
            "vendorid",
            cause.alias("cause"),
            F.col("culprit.name").alias("charge"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum(excess).alias("excess_amount"),
            F.min(first_day_of_month()).alias("first_month"),
            F.max(first_day_of_month()).alias("last_month"),
        )
    )


def _filter_mismatched_totals(staged: DataFrame) -> DataFrame:
    return (
        staged.withColumn("charges", added(map(or_zero, CHARGES)))
        .withColumn("excess", F.col("total_amount") - F.col("charges"))
        .filter(is_finite("excess") & (F.abs("excess") > HALF_A_CENT))
    )


def reversals(records: DataFrame) -> DataFrame:
    """Match reversals (negative totals) to charges with the same journey and amount.

    ``unmatched`` counts reversals with no remaining charge, which indicates a duplicate refund
    or an unreported charge. Counting both kinds per journey avoids a self-join.
    """
    total = F.col("total_amount")
    return (
        records.filter(is_finite(total))
        .groupBy(
            "service_type", "vendorid", *TIMES, *ROUTE, F.abs(total).alias("amount")
        )
        .agg(
            F.count_if(total < 0).alias("reversals"),
            F.count_if(total > 0).alias("charges"),
        )
        .filter("reversals > 0")
        .withColumn(
            "unmatched", F.greatest(F.col("reversals") - F.col("charges"), F.lit(0))
        )
        .withColumnsRenamed(
            {"pickup_locationid": "pulocationid", "dropoff_locationid": "dolocationid"}
        )
    )


def revenue_net_of_reversals(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Compute gross, reversed and net revenue from the facts, per service and month.

    A reversal shares its trip's key, so deduplication in staging keeps only one of the two, usually
    the charge. The marts therefore count refunded amounts as revenue. Only finite totals are summed.
    """
    total = F.col("total_amount")
    refunds = (
        records.filter(is_finite(total) & (total < 0))
        .select(*JOURNEY_KEY, (-total).cast("double").alias("total_amount"))
        .distinct()
        .withColumn("refund", total)
    )
    return (
        facts.join(materialize(refunds), [*JOURNEY_KEY, "total_amount"], "left")
        .groupBy(*SERVICE_MONTH)
        .agg(
            F.count("*").alias("trips"),
            F.count("refund").alias("reversed_trips"),
            finite_sum(total).alias("gross_amount"),
            or_zero(F.sum("refund")).alias("reversed_amount"),
        )
        .withColumn("net_amount", F.col("gross_amount") - F.col("reversed_amount"))
    )


def airport_rates_by_vendor(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Count airport-rate trips, and those with no airport pickup or dropoff, per service, year and vendor.

    An airport rate on a non-airport trip is a meter entry error, and usually an overcharge.
    """
    airports = zone_dim.filter(F.col("service_zone") == _AIRPORT_SERVICE_ZONE).select(
        "id"
    )
    trips = facts.filter(at_airport_rate())
    for endpoint in TRIP_ENDPOINTS:
        airport_col = f"{endpoint}_airport"
        trips = trips.join(
            airports.toDF(airport_col),
            F.col(f"{endpoint}_locationid") == F.col(airport_col),
            "left",
        )
    is_non_airport = F.isnull("pickup_airport") & F.isnull("dropoff_airport")
    return trips.groupBy("service_type", "year", "vendorid").agg(
        F.count("*").alias("airport_rate_trips"),
        F.count_if(is_non_airport).alias("town_trips"),
        (F.count_if(is_non_airport) / F.count("*")).alias("town_share"),
        finite_sum(F.when(is_non_airport, F.col("fare_amount"))).alias(
            "town_fare_amount"
        ),
    )


def find_fare_outliers(
    facts: DataFrame, min_route_trips: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` interquartile ranges outside their route's exact quartiles."""
    fare, q1, q3 = map(F.col, ("fare_amount", "q1", "q3"))
    fares = facts.filter(is_finite(fare))
    quartiles = exact_quantiles(fares, ROUTE, "fare_amount", _QUARTILES).filter(
        F.col("group_size") >= min_route_trips
    )
    return (
        fares.join(materialize(quartiles), list(ROUTE))
        .filter(
            ~fare.between(
                q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
            )
        )
        .select("service_type", trip_id().alias("id"), *ROUTE, fare, *_QUARTILES)
    )


def monthly_distance_drift(facts: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of trip distances between consecutive calendar months.

    A spike suggests a change in the meters or source files rather than in travel patterns. Add-one
    smoothing keeps the index finite when a bin is empty.
    """
    miles = F.nanvl("trip_distance", F.lit(None))
    edges = _DISTANCE_EDGES_MILES
    bins = [
        miles.isNull(),
        miles <= edges[0],
        *((miles > low) & (miles <= high) for low, high in pairwise(edges)),
        miles > edges[-1],
    ]
    shares = F.array(
        *((F.count_if(in_bin) + 1) / (F.count("*") + len(bins)) for in_bin in bins)
    )
    psi_terms = F.zip_with(
        "shares", "earlier_shares", lambda curr, prev: (curr - prev) * F.ln(curr / prev)
    )
    return (
        facts.groupBy(*SERVICE_MONTH)
        .agg(F.count("*").alias("trips"), shares.alias("shares"))
        .withColumn(
            "earlier_shares",
            previous_step_value("shares", ["service_type"], month_index()),
        )
        .select(*SERVICE_MONTH, "trips", array_sum(psi_terms).alias("drift"))
    )
