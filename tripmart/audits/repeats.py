"""Audits of vendor and pickup time as the deduplication key: key collisions and missed duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import SECOND, from_micros, to_micros
from tripmart.models.marts import (
    JOURNEY_KEY,
    ROUTE,
    TIMES,
    has_valid_dropoff_time,
    facts_of_records,
    is_service,
    with_zones,
)
from tripmart.models.staging import TRIP_KEY, is_filed_in_pickup_month, trip_id
from tripmart.operators.combine import semi_join_null_safe
from tripmart.operators.sessions import time_slot, aggregate_slots, with_session_start
from tripmart.operators.timeline import with_neighbour_count
from tripmart.runtime import materialize
from tripmart.services import GREEN, YELLOW, Service

# Columns that stay the same when a record is resent.
RESEND_MATCH_COLUMNS = (
    "service_type",
    "vendorid",
    *ROUTE,
    "trip_distance",
    "total_amount",
)


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return the trip keys shared by multiple records. ``journeys`` above 1 means that staging drops real trips."""
    return (
        _filter_duplicate_key_records(records.filter("vendorid IS NOT NULL"))
        .groupBy("service_type", "vendorid", "pickup_datetime")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.struct("dropoff_datetime", *ROUTE)).alias("journeys"),
            F.count_distinct("year", "month").alias("file_months"),
        )
    )


def find_journeys_lost_to_dedup(records: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Return valid journeys missing from the facts only because of deduplication on vendor and pickup time.

    Two taxis from the same vendor can start in the same second. Records with different dropoff times
    or zones are treated as distinct journeys, each with its maximum reported total.
    """
    duplicate_key_records = materialize(
        _filter_duplicate_key_records(records.filter(is_filed_in_pickup_month()))
    )
    journeys = (
        with_zones(
            duplicate_key_records.filter(has_valid_dropoff_time()), zone_dim, "inner"
        )
        .groupBy(*JOURNEY_KEY, "year", "month")
        .agg(F.max("total_amount").cast("double").alias("total_amount"))
    )
    deduplicated_facts = facts_of_records(
        [duplicate_key_records], zone_dim, JOURNEY_KEY
    )
    return journeys.join(deduplicated_facts, list(JOURNEY_KEY), "left_anti").select(
        "service_type",
        trip_id().alias("id"),
        "year",
        "month",
        *ROUTE,
        *TIMES,
        "total_amount",
    )


def find_id_collisions(facts: DataFrame) -> DataFrame:
    """Return the ids shared by a yellow and a green trip, which would fan out a join on ``id`` alone."""
    # Staging has already partitioned each service by these keys, so the join adds no shuffle.
    join_keys = ["pickup_datetime", "vendorid", "year", "month"]

    def select_service_trips(service: Service) -> DataFrame:
        return facts.filter(is_service(service)).select(
            *join_keys,
            F.col("total_amount").alias(f"{service.slug}_total_amount"),
            F.struct(*ROUTE).alias(f"{service.slug}_route"),
        )

    return (
        select_service_trips(YELLOW)
        .join(select_service_trips(GREEN), join_keys)
        .select(
            trip_id().alias("id"),
            "vendorid",
            "pickup_datetime",
            "yellow_total_amount",
            "green_total_amount",
            (F.col("yellow_route") == F.col("green_route")).alias("same_route"),
        )
    )


def find_resent_groups(facts: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Group near-duplicate facts: the same trip resent with slightly shifted timestamps.

    Returns each member with its group's ``first_id`` and ``group_size``. Groups are sessionized
    from time slots, so that a skewed match key is never sorted in a single task.
    """
    gap_micros = max_gap_seconds * SECOND
    # Leave the id out of the shuffle and recompute it for the few trips that have a neighbour.
    candidates = facts.dropna(subset=["trip_distance", "total_amount"]).select(
        *RESEND_MATCH_COLUMNS, to_micros("pickup_datetime").alias("instant")
    )
    near_duplicates = materialize(
        with_neighbour_count(candidates, RESEND_MATCH_COLUMNS, gap_micros).filter(
            "neighbours > 0"
        )
    )

    slot_key = [*RESEND_MATCH_COLUMNS, "slot"]
    group_size = F.sum("events").over(
        Window.partitionBy(*RESEND_MATCH_COLUMNS, "session_start")
    )
    groups = materialize(
        with_session_start(
            aggregate_slots(near_duplicates, RESEND_MATCH_COLUMNS, gap_micros),
            RESEND_MATCH_COLUMNS,
            gap_micros,
        )
        .withColumn("pickup_datetime", from_micros("session_start"))
        .select(*slot_key, trip_id().alias("first_id"), group_size.alias("group_size"))
    )
    return (
        near_duplicates.withColumns(
            {"slot": time_slot(gap_micros), "pickup_datetime": from_micros("instant")}
        )
        .join(groups, slot_key)
        .select("service_type", trip_id().alias("id"), "first_id", "group_size")
    )


def _filter_duplicate_key_records(records: DataFrame) -> DataFrame:
    """Return the few records with a duplicate trip key. Only the keys are aggregated, to keep the shuffle small."""
    duplicate_keys = (
        records.groupBy(*TRIP_KEY).count().filter("count > 1").select(*TRIP_KEY)
    )
    return semi_join_null_safe(records, materialize(duplicate_keys), TRIP_KEY)
