"""Zone lookup CSV I/O. Columns are mapped by position, because header names change between editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ZONE_SCHEMA = "id int, borough string, zone string, service_zone string"
SNAPSHOT_SCHEMA = "edition_date date, line_no bigint, line_text string"

# RFC 4180 quoting: quotes are escaped by doubling and backslashes are literal. Whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def write_zone_csv(lookup_df: DataFrame, path: str) -> None:
    """Write the lookup unchanged as CSV with a header, overwriting any existing output."""
    lookup_df.write.options(header=True, **_CSV_OPTIONS).mode("overwrite").csv(path)


def read_zone_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file with all columns as strings, using the column names from its header."""
    return spark.read.options(header=True, multiLine=True, **_CSV_OPTIONS).csv(path)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file or directory. Rows with an unparseable ID are kept with a null ``id``."""
    options = {"header": True, "multiLine": True, "mode": "PERMISSIVE", **_CSV_OPTIONS}
    return spark.read.schema(ZONE_SCHEMA).options(**options).csv(path)


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single small lookup file as ``line_no`` (1-based) and ``line_text`` (without the line ending)."""
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    numbered_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(lines).alias("position", "line_text")
    )
    return numbered_df.select(
        (F.col("position") + 1).cast("bigint").alias("line_no"), "line_text"
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lookup snapshots stored as ``edition_date``, ``line_no`` and ``line_text``.

    Headers and blank lines are skipped. Every other line produces a row, even if malformed: missing
    fields and unparseable IDs become null, and extra fields are ignored.
    """
    # Avoid from_csv, which fails the job when a line exceeds the parser's column limit.
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    raw_id = F.get("fields", 0)
    return (
        lines_df.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))
        .withColumn("fields", F.transform(fields, _unquote_field))
        .select(
            "edition_date",
            "line_no",
            F.when(raw_id.rlike(_INTEGER_PATTERN), raw_id.try_cast("int")).alias("id"),
            *(
                F.get("fields", position).alias(name)
                for position, name in enumerate(ZONE_ATTRIBUTES, start=1)
            ),
        )
    )


def _unquote_field(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes. Empty fields become null."""
    unquoted = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field), F.lit("")
    )
