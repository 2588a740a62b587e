"""File stream sources and helpers for starting the streaming queries that consume them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, StructType

from tripmart import files
from tripmart.models.conform import normalize_raw_types
from tripmart.operators.combine import union_all, union_tagged
from tripmart.services import SERVICES, Service
from tripmart.sources.layouts import LISTING_SCHEMA, escape_glob_path, read_file_schemas
from tripmart.sources.monthly import FILE_MONTH_PATTERN, with_file_month
from tripmart.sources.warehouse import Warehouse

# One micro-batch of raw records per service, in the declared schema plus the source file's year and month.
Batch = Mapping[Service, DataFrame]

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
_BYTES_PER_BATCH = 256 * 2**30
# By default, Spark skips files whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def read_record_stream(
    spark: SparkSession,
    service: Service,
    path: str,
    files_per_batch: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream raw records from a directory or file, adding the source file's ``year`` and ``month``.

    Both come from the ``file_date`` column, falling back to the file name. File types must match the
    service's raw schema, or ``schema`` if given. When the types change, restart the job with the new schema.
    """
    if schema and not _has_file_date(schema):
        schema = StructType(list(schema)).add("file_date", DateType())
    raw_df = (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema or service.raw_schema)
        .parquet(_to_stream_source_path(spark, path))
    )
    return with_file_month(
        raw_df.withColumn("file_date", _file_date_expr(raw_df.schema))
    )


def read_file_path_stream(
    spark: SparkSession,
    folders: Mapping[Service, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``service_type`` and ``path`` of each new file, for use with :func:`start_foreach_batch`.

    No files are opened, so the stream is unaffected by schema drift.
    """

    def read_paths(folder: str) -> DataFrame:
        reader = (
            _create_stream_reader(spark, files_per_batch)
            .format("binaryFile")
            .schema(LISTING_SCHEMA)
        )
        return reader.load(_to_stream_source_path(spark, folder)).select("path")

    return union_tagged(
        "service_type",
        {service.name: read_paths(folder) for service, folder in folders.items()},
    )


def create_stream_writer(
    df: DataFrame, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer triggered at ``trigger_interval`` (e.g. ``"5 minutes"``), or with ``availableNow`` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def start_foreach_batch(
    arrivals: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[Batch, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's records to ``write_batch``, checkpointing in the table directory."""

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        paths = defaultdict(list)
        for service_type, path in paths_df.collect():
            paths[service_type].append(path)
        batch_services = (service for service in SERVICES if service.name in paths)
        if batch := {
            service: _read_raw_files(warehouse.spark, service, paths[service.name])
            for service in batch_services
        }:
            write_batch(batch, batch_id)

    return (
        create_stream_writer(
            arrivals, f"{warehouse.root}/{table}/_stream", trigger_interval
        )
        .foreachBatch(process_batch)
        .start()
    )


def start_running_totals(
    arrivals: DataFrame,
    warehouse: Warehouse,
    table: str,
    aggregate_batch: Callable[[Batch], DataFrame],
    merge_funcs: Mapping[str, Callable[[str], Column]],
    partition_by: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Maintain running totals by merging the output of ``aggregate_batch`` into a table using ``merge_funcs``.

    Columns not in ``merge_funcs`` form the merge key. Only affected partitions are rewritten. The table
    state records the last batch ID, so a replayed micro-batch is not double counted.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in merge_funcs.items()]

    def merge_batch(batch: Batch, batch_id: int) -> None:
        aggregated_df = aggregate_batch(batch)
        key = [name for name in aggregated_df.columns if name not in merge_funcs]
        warehouse.merge(
            table,
            aggregated_df,
            key,
            partition_by,
            agg_exprs,
            built_from={"batch": str(batch_id)},
        )

    return start_foreach_batch(
        arrivals, warehouse, table, merge_batch, trigger_interval
    )


def _read_raw_files(
    spark: SparkSession, service: Service, paths: Sequence[str]
) -> DataFrame:
    """Read files with one scan per distinct schema and normalize them to the service's declared schema."""
    paths_by_schema = defaultdict(list)
    for path, schema in read_file_schemas(spark, paths).items():
        paths_by_schema[schema].append(escape_glob_path(path))
    declared_cols = [field.name for field in service.fields]
    return with_file_month(
        union_all(
            spark.read.schema(schema)
            .parquet(*file_paths)
            .select(
                _file_date_expr(schema),
                *normalize_raw_types(schema, service, declared_cols),
            )
            for schema, file_paths in paths_by_schema.items()
        )
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit)


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, because the file stream source rejects plain file paths."""
    if not files.is_file(spark, path):
        return path
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return f"{parent}/{{{name}}}"


def _has_file_date(schema: StructType) -> bool:
    return "file_date" in map(str.lower, schema.names)


def _file_date_expr(schema: StructType) -> Column:
    file_name = F.col("_metadata.file_name")
    date_from_column = (
        F.col("file_date").try_cast("date") if _has_file_date(schema) else F.lit(None)
    )
    date_from_name = F.regexp_extract(file_name, FILE_MONTH_PATTERN, 1).try_cast("date")
    return F.coalesce(
        date_from_column,
        date_from_name,
        F.raise_error(F.concat(F.lit("No file month for "), file_name)),
    ).alias("file_date")
