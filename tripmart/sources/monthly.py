"""Trip record storage in Parquet, partitioned by file month."""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.functions.columns import quoted
from tripmart.services import Service
from tripmart.sources.layouts import LISTING_SCHEMA, read_file_schemas
from tripmart.sources.partitions import overwrite_partitions, format_partition_path

MONTH_COLUMNS = ("year", "month")

# Monthly files are published with names such as yellow_tripdata_2020-04.parquet.
FILE_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})\.parquet$"

# Files from the same Spark write share a schema and have the write's UUID in their names.
_WRITE_ID_PATTERN = r"^part-[0-9]+-([0-9a-f-]{36}).*"


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string."""
        first_day = datetime.strptime(text, "%Y-%m")
        return cls(first_day.year, first_day.month)

    @classmethod
    def of_folder(cls, path: str) -> Month:
        """Parse the month from a path that starts with ``year=<year>/month=<month>``."""
        return cls(*map(int, re.match(r"year=(-?\d+)/month=(\d+)", path).groups()))

    @property
    def first_day(self) -> date:
        """The first day of the month."""
        return date(self.year, self.month, 1)

    @property
    def folder(self) -> str:
        """The month's partition path, relative to the store root."""
        return format_partition_path(MONTH_COLUMNS, self)

    @property
    def number(self) -> int:
        """A sequential index in which consecutive months differ by 1."""
        return self.year * 12 + self.month - 1

    def through(self, end: Month) -> list[Month]:
        """Return all months from this one to ``end``, inclusive."""
        return [
            Month(index // 12, index % 12 + 1)
            for index in range(self.number, end.number + 1)
        ]


class MonthlyFileGroup(NamedTuple):
    """Files in one month that share a schema. ``path`` is the partition directory or a glob within it."""

    month: Month
    schema: StructType
    path: str


def file_date_in_months(months: Sequence[Month]) -> Column:
    """Build a predicate for ``file_date`` falling in ``months``, using ranges to allow Parquet predicate pushdown."""
    if len(months) > 1:
        return file_date_in_months(months[: len(months) // 2]) | file_date_in_months(
            months[len(months) // 2 :]
        )
    if not months:
        return F.lit(False)
    return F.col("file_date").between(
        F.lit(months[0].first_day), F.last_day(F.lit(months[0].first_day))
    )


def list_monthly_files(
    spark: SparkSession, folder: str, service: Service
) -> dict[Month, str]:
    """Map each month to its file path, for files in ``folder`` named after the service and a month."""
    matches = (
        re.search(FILE_MONTH_PATTERN, name)
        for name in files.find(spark, folder, f"{service.dataset}_*")
    )
    return {
        Month.parse(match[1]): f"{folder}/{match.string}" for match in matches if match
    }


def with_file_month(df: DataFrame, file_date: date | None = None) -> DataFrame:
    """Add the ``year`` and ``month`` of each record's source file, regardless of pickup time.

    Uses the ``file_date`` argument if given, otherwise the ``file_date`` column.
    """
    if file_date:
        return df.withColumns(
            {"year": F.lit(file_date.year), "month": F.lit(file_date.month)}
        )
    return df.withColumns({"year": F.year("file_date"), "month": F.month("file_date")})


@dataclass(frozen=True)
class MonthlyStore:
    """The months of one service, as ``<path>/year=2020/month=4/*.parquet``."""

    spark: SparkSession
    path: str

    def months(self) -> list[Month]:
        """List the months that have a partition directory."""
        return sorted(
            map(Month.of_folder, files.find(self.spark, self.path, "year=*/month=*"))
        )

    def folder_of(self, month: Month) -> str:
        """Return the partition path for a month."""
        return f"{self.path}/{month.folder}"

    def is_streamed(self) -> bool:
        """Return whether this is a streaming file sink, where Spark only reads files listed in the metadata log."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def write(self, df: DataFrame, expected: Iterable[Month] = ()) -> None:
        """Overwrite only the months present in ``df``, and truncate any ``expected`` month with no rows.

        No shuffle is needed: the input is already grouped by month, and a large month is written
        with the same parallelism it was read with.
        """
        if self.is_streamed():
            raise FileExistsError(
                f"{self.path} belongs to a stream, whose log would hide these months."
            )
        overwrite_partitions(df, self.path, MONTH_COLUMNS, expected)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all months with ``schema``. Columns missing from a month are read as null."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(quoted, schema.names))
        )

    def listing(self) -> DataFrame:
        """List each data file's ``path``, ``length``, ``modificationTime``, ``year`` and ``month``."""
        if not self.months():
            return self.spark.createDataFrame(
                [], f"{LISTING_SCHEMA}, year int, month int"
            )
        partition_cols = {
            name: F.regexp_extract("path", rf".*/{name}=(-?\d+)/", 1).cast("int")
            for name in MONTH_COLUMNS
        }
        return (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .withColumns(partition_cols)
        )

    def parts(self, months: Collection[Month] | None = None) -> list[MonthlyFileGroup]:
        """List the file groups for ``months`` (default: all), reading one Parquet footer per Spark write."""
        pattern = F.regexp_replace(
            F.substring_index("path", "/", -1), _WRITE_ID_PATTERN, "part-*-$1*"
        ).alias("pattern")
        write_rows = (
            self.listing().groupBy(*MONTH_COLUMNS, pattern).agg(F.min("path")).collect()
        )
        writes = [
            (Month(year, month), *rest) for year, month, *rest in sorted(write_rows)
        ]
        writes = [write for write in writes if months is None or write[0] in months]
        sample_paths = {
            pattern if "*" in pattern else path: path for _, pattern, path in writes
        }
        schemas = read_file_schemas(self.spark, sample_paths.values())

        groups_by_month = defaultdict(list)
        for month, pattern, path in writes:
            schema = schemas[sample_paths.get(pattern, path)]
            groups_by_month[month].append(
                MonthlyFileGroup(month, schema, f"{posixpath.dirname(path)}/{pattern}")
            )
        is_streamed = self.is_streamed()
        for month, groups in groups_by_month.items():
            if not is_streamed and all(
                group.schema == groups[0].schema for group in groups
            ):
                groups_by_month[month] = [
                    groups[0]._replace(path=posixpath.dirname(groups[0].path))
                ]
        return [group for groups in groups_by_month.values() for group in groups]

    def read_parts(self, file_groups: Iterable[MonthlyFileGroup]) -> list[DataFrame]:
        """Read each file group with its own schema, returning one DataFrame per distinct schema.

        Spark cannot read files with conflicting types in a single scan. Scanning months that share a
        schema together makes the plan grow with the number of schemas rather than the number of months.
        """
        paths_by_schema = defaultdict(list)
        for group in file_groups:
            paths_by_schema[group.schema].append(group.path)
        return [
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]

    def read_layouts(self) -> list[DataFrame]:
        """Read all months, returning one DataFrame per distinct schema."""
        return self.read_parts(self.parts())

    def row_counts(self) -> DataFrame:
        """Return ``year``, ``month`` and ``row_count`` for each non-empty month, using only Parquet footers."""
        return (
            self.read("year int, month int")
            .groupBy(*MONTH_COLUMNS)
            .agg(F.count("*").alias("row_count"))
        )
