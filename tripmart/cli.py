"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.catalog import discover_queries
from tripmart.models.conform import conform_trips
from tripmart.models.data_tests import DATA_TESTS
from tripmart.models.inputs import StoredLake
from tripmart.models.staging import TARGETS, register_staging_views
from tripmart.models.zones import build_zone_dimension
from tripmart.operators.checks import DataTestError, raise_on_error
from tripmart.plans import (
    building,
    compacting,
    conforming,
    landing,
    publishing,
    redelivery,
    testing,
    updating,
)
from tripmart.runtime import create_spark_session
from tripmart.services import SERVICES
from tripmart.sources.lake import DataLake
from tripmart.sources.monthly import Month, MonthlyStore, with_file_month
from tripmart.sources.zone_csv import read_zone_lines, read_zone_text
from tripmart.streaming import monitors, trips
from tripmart.streaming.feeds import read_record_stream, read_file_path_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_SERVICES = {service.slug: service for service in SERVICES}
_TESTS = {check.name: check for check in DATA_TESTS}
_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "distinct-trips": trips.start_deduplication,
    "pickup-slots": monitors.start_pickup_slots,
}
_STREAMS_WITH_ZONES = {
    "monthly-revenue": trips.start_monthly_revenue,
    "borough-demand": monitors.start_borough_demand,
    "quality-counters": monitors.start_quality_counters,
}

# Argument definitions shared by all commands.
_ARGUMENTS = {
    "lake": {"help": "root folder of the lake"},
    "service": {"choices": _SERVICES},
    "source": {"help": "file or folder to read"},
    "destination": {"help": "folder to write"},
    "store": {"help": "folder of a service's conformed months"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "file_date": {
        "type": date.fromisoformat,
        "help": "any day of the file's month, YYYY-MM-DD",
    },
    "edition_date": {
        "type": date.fromisoformat,
        "help": "day from which the edition applies, YYYY-MM-DD",
    },
    "first": {"type": Month.parse, "help": "first month, YYYY-MM"},
    "last": {"type": Month.parse, "help": "last month, YYYY-MM"},
    "job": {"choices": [*_STREAMS, *_STREAMS_WITH_ZONES]},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a query shown by the list command",
    },
    "test": {
        "choices": _TESTS,
        "metavar": "test",
        "help": "<test>_<model>_<column>, as in a row of the test report",
    },
    "folder": {"help": "delivery folder, or root of a built lake"},
    "statement": {"help": "a Spark SQL statement"},
    "--file-date": {
        "type": date.fromisoformat,
        "help": "month of all records, if they have no file_date column",
    },
    "--yellow": {"help": "folder in which yellow files arrive"},
    "--green": {"help": "folder in which green files arrive"},
    "--every": {
        "help": "keep looking for files at an interval such as '5 minutes' (default: stop when caught up)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files to take in at once (default: limited by their size)",
    },
    "--layout-of": {
        "help": "a Parquet file with the columns and types to expect (default: the usual ones)"
    },
    "--target": {
        "choices": TARGETS,
        "default": "prod",
        "help": "dev works on ten rows of each staging model",
    },
    "--output": {
        "help": "new Parquet folder for the whole result (default: show its first rows)"
    },
}
_TRIGGER_ARGUMENTS = ("--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a data test of severity ``error`` fails."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        result = arguments.run(create_spark_session(arguments.master), arguments)
    except DataTestError as error:
        print(f"Data tests failed: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _write_or_show(result, arguments.output)
    return 0


def _register_command(
    name: str, arguments: Sequence[str]
) -> Callable[[Command], Command]:
    """Register a function as a command with the given ``_ARGUMENTS`` entries. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("land", ["lake", "service", "source", "--file-date"])
def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Load Parquet records into the raw layer, overwriting their month partitions."""
    records = spark.read.parquet(arguments.source)
    landing.land_trips(
        _get_lake(spark, arguments),
        _SERVICES[arguments.service],
        records,
        arguments.file_date,
    )


@_register_command("land-files", ["lake", "source"])
def _land_files(spark: SparkSession, arguments: Arguments) -> None:
    """Load new <service>_tripdata_YYYY-MM.parquet files from a folder into the raw layer."""
    for service in SERVICES:
        months = landing.land_monthly_files(
            _get_lake(spark, arguments), service, arguments.source
        )
        print(f"{service.name}: landed {len(months)} months")


@_register_command("land-zones", ["lake", "source"])
def _land_zones(spark: SparkSession, arguments: Arguments) -> None:
    """Load the zone lookup CSV into the raw layer."""
    landing.land_zones(
        _get_lake(spark, arguments), read_zone_text(spark, arguments.source)
    )


@_register_command("land-edition", ["lake", "source", "edition_date"])
def _land_edition(spark: SparkSession, arguments: Arguments) -> None:
    """Store a zone lookup CSV as a dated snapshot for the zone history queries."""
    lines = read_zone_lines(spark, arguments.source)
    landing.land_zone_snapshot(
        _get_lake(spark, arguments), lines, arguments.edition_date
    )


@_register_command("compare", ["lake", "service", "source", "--file-date", "--output"])
def _compare(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the trips that a republished file inserts, deletes or updates, without loading it."""
    service = _SERVICES[arguments.service]
    current_trips = publishing.read_conformed(
        _get_lake(spark, arguments).conformed(service), service
    )
    return redelivery.detect_trip_changes(
        current_trips, _read_and_conform_source(spark, arguments), service
    )


@_register_command("upsert", ["lake", "service", "source", "--file-date"])
def _upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert a file by trip id into <service>_trips_merged, which is initialized from the lake's staged trips."""
    lake = _get_lake(spark, arguments)
    service = _SERVICES[arguments.service]
    if not lake.warehouse.state(redelivery.merged_table_name(service)):
        redelivery.upsert_trips(
            lake.warehouse,
            service,
            publishing.read_conformed(lake.conformed(service), service),
        )
    redelivery.upsert_trips(
        lake.warehouse, service, _read_and_conform_source(spark, arguments)
    )


@_register_command("conform-month", ["service", "source", "destination", "file_date"])
def _conform_month(spark: SparkSession, arguments: Arguments) -> None:
    """Conform one raw file into its month partition."""
    service = _SERVICES[arguments.service]
    conforming.conform_month(
        spark, service, arguments.source, arguments.destination, arguments.file_date
    )


@_register_command("conform-zones", ["source", "destination"])
def _conform_zones(spark: SparkSession, arguments: Arguments) -> None:
    """Conform the zone lookup CSV into one sorted Parquet file."""
    conforming.conform_zone_file(spark, arguments.source, arguments.destination)


@_register_command("backfill", ["lake", "first", "last", "--output"])
def _backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Conform the pending months in a range, and report the missing ones."""
    report = conforming.backfill(
        _get_lake(spark, arguments), arguments.first, arguments.last
    )
    return report.orderBy("service_type", "year", "month")


@_register_command("publish", ["lake", "--output"])
def _publish(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy the conformed records into tables partitioned by pickup date."""
    return publishing.publish_by_pickup_date(_get_lake(spark, arguments)).orderBy(
        "service_type", "pickup_date"
    )


@_register_command("compact", ["service", "store", "--output"])
def _compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compact the conformed month partitions that consist of many small files."""
    report = compacting.compact_months(
        MonthlyStore(spark, arguments.store), _SERVICES[arguments.service]
    )
    return report.orderBy("year", "month")


@_register_command("build", ["lake", "--target"])
def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the marts from the conformed layer, and test them."""
    _check_test_report(
        building.build_and_test(
            _get_registered_lake(spark, arguments),
            strict=False,
            target=arguments.target,
        )
    )


@_register_command("test", ["lake", "--target"])
def _test(spark: SparkSession, arguments: Arguments) -> None:
    """Run the data tests."""
    _check_test_report(
        building.check_marts(
            _get_registered_lake(spark, arguments),
            strict=False,
            target=arguments.target,
        )
    )


@_register_command("failures", ["lake", "test", "--target", "--output"])
def _failures(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store the rows that fail a model's data tests, and list the failures for one test."""
    lake = _get_registered_lake(spark, arguments)
    check = _TESTS[arguments.test]
    warehouse = lake.tables_of(arguments.target)
    testing.store_failures(
        warehouse, building.load_models(lake, arguments.target), [check.model]
    )
    return testing.read_failures(warehouse, check)


@_register_command("run", ["lake"])
def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run all pending pipeline steps, from the raw layer to tested marts."""
    _check_test_report(
        updating.run_end_to_end(_get_lake(spark, arguments), strict=False)
    )


@_register_command("apply-edition", ["lake"])
def _apply_edition(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the latest landed snapshot into the zones, and refresh the marts."""
    redelivery.apply_edition(
        _get_lake(spark, arguments), StoredLake(spark, arguments.lake).zone_editions()
    )


@_register_command(
    "stream-conform",
    [
        "service",
        "source",
        "destination",
        "checkpoint",
        *_TRIGGER_ARGUMENTS,
        "--layout-of",
    ],
)
def _stream_conform(spark: SparkSession, arguments: Arguments) -> None:
    """Conform files as they arrive in a folder, and append them to month partitions."""
    service = _SERVICES[arguments.service]
    schema = (
        spark.read.parquet(arguments.layout_of).schema if arguments.layout_of else None
    )
    record_stream = read_record_stream(
        spark, service, arguments.source, arguments.files_per_batch, schema
    )
    query = trips.start_conforming(
        record_stream,
        service,
        arguments.destination,
        arguments.checkpoint,
        arguments.every,
    )
    query.awaitTermination()


@_register_command(
    "stream", ["lake", "job", "--yellow", "--green", *_TRIGGER_ARGUMENTS]
)
def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Update a table incrementally as files arrive in the services' folders."""
    folders = {
        service: folder
        for service in SERVICES
        if (folder := vars(arguments)[service.slug])
    }
    if not folders:
        raise SystemExit("Give --yellow, --green or both.")
    lake = _get_lake(spark, arguments)
    path_stream = read_file_path_stream(spark, folders, arguments.files_per_batch)
    if arguments.job in _STREAMS:
        query = _STREAMS[arguments.job](path_stream, lake.warehouse, arguments.every)
    else:
        conforming.conform_pending_zones(lake)
        zone_dim = build_zone_dimension(spark.read.parquet(lake.zones_in_use()))
        query = _STREAMS_WITH_ZONES[arguments.job](
            path_stream, zone_dim, lake.warehouse, arguments.every
        )
    query.awaitTermination()


@_register_command("compact-streams", ["lake"])
def _compact_streams(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small micro-batch folders left by stopped streams."""
    trips.compact_batches(_get_lake(spark, arguments).warehouse)


@_register_command("query", ["name", "folder", "--output"])
def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named query."""
    return discover_queries()[arguments.name](spark, arguments.folder)


@_register_command("sql", ["lake", "statement", "--target", "--output"])
def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run SQL over the lake's sources, staging views and tables."""
    warehouse = _get_registered_lake(spark, arguments).warehouse
    warehouse.register_all()
    zones = warehouse.table(publishing.ZONE_SOURCE)
    register_staging_views(
        publishing.read_trip_sources(warehouse), zones, arguments.target
    )
    spark.catalog.setCurrentDatabase(warehouse.database)
    return spark.sql(arguments.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Jobs and queries over monthly taxi trip files."
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--database",
        default=DataLake.database,
        help="catalog database of the lake's tables",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_lake(spark: SparkSession, arguments: Arguments) -> DataLake:
    return DataLake(spark, arguments.lake, arguments.database)


def _get_registered_lake(spark: SparkSession, arguments: Arguments) -> DataLake:
    lake = _get_lake(spark, arguments)
    publishing.register_sources(lake)
    return lake


def _read_and_conform_source(spark: SparkSession, arguments: Arguments) -> DataFrame:
    records = with_file_month(spark.read.parquet(arguments.source), arguments.file_date)
    return conform_trips(records, _SERVICES[arguments.service])


def _check_test_report(report: DataFrame) -> None:
    _write_or_show(report.orderBy("model", "test", "column_name"))
    raise_on_error(report)


def _write_or_show(result: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
