"""Zone models: the conformed lookup, the zone dimension, and change tracking across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.casts import to_int
from tripmart.functions.columns import quoted
from tripmart.operators.combine import compare
from tripmart.operators.history import merge_unchanged_periods
from tripmart.operators.ranking import first_per_group
from tripmart.services import UNKNOWN
from tripmart.sources.zone_csv import ZONE_ATTRIBUTES, parse_zone_lines


def conform_lookup(lookup: DataFrame) -> DataFrame:
    """Return the distinct conformed rows of a lookup whose first four columns are id, borough, zone and service zone.

    Empty strings and ids that do not fit in an int become null. All other strings are left unchanged.
    """
    id_field, *text_fields = lookup.schema.fields[:4]
    columns = [
        to_int(F.col(quoted(id_field.name)), id_field.dataType),
        *(F.nullif(quoted(field.name), F.lit("")) for field in text_fields),
    ]
    return lookup.select(*columns).toDF("id", *ZONE_ATTRIBUTES).distinct()


def build_zone_dimension(zones: DataFrame) -> DataFrame:
    """Return the conformed zones with a known borough, replacing ``Boro`` with ``Green`` in ``service_zone``."""
    service_zone = F.replace("service_zone", F.lit("Boro"), F.lit("Green"))
    return zones.filter(F.col("borough") != UNKNOWN).withColumn(
        "service_zone", service_zone
    )


def get_latest_snapshot(lines: DataFrame) -> DataFrame:
    """Return the latest zone snapshot in the raw lookup lines, with one row per id."""
    latest_date = lines.agg(F.max("edition_date")).scalar()
    return _deduplicate_snapshots(
        lines.filter(F.col("edition_date") == latest_date)
    ).drop("edition_date")


def merge_snapshot(zones: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot into the zones and record the outcome for each id in ``action``.

    Zones missing from the snapshot are retained as ``kept``, because older trips still reference them.
    """
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.size("differing") > 0, "updated")
        .otherwise("unchanged")
    )
    merged = F.coalesce("new", "old")
    return compare(zones.filter("id IS NOT NULL"), snapshot, "id").select(
        "id",
        *(merged[name].alias(name) for name in ZONE_ATTRIBUTES),
        action.alias("action"),
    )


def build_zone_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 zone dimension, with one row per run of consecutive snapshots in which a zone is unchanged.

    ``valid_to`` is exclusive, and null for the current version. A zone missing from a
    snapshot is not valid during that snapshot's period.
    """
    # There is one row per snapshot, so this unpartitioned window is tiny.
    next_snapshot_date = F.lead("edition_date").over(Window.orderBy("edition_date"))
    periods = (
        lines.select("edition_date")
        .distinct()
        .withColumn("valid_to", next_snapshot_date)
    )
    versions = (
        _deduplicate_snapshots(lines)
        .join(periods, "edition_date")
        .withColumnRenamed("edition_date", "valid_from")
    )
    return merge_unchanged_periods(versions, ["id"], ZONE_ATTRIBUTES)


def _deduplicate_snapshots(lines: DataFrame) -> DataFrame:
    """Return one row per snapshot and id, keeping the last line when an id is duplicated."""
    parsed = parse_zone_lines(lines).filter("id IS NOT NULL")
    return first_per_group(parsed, ["edition_date", "id"], [F.desc("line_no")]).drop(
        "line_no"
    )
