"""Convert web pages to deduplicated WARC records and index the resulting archives."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import encode_utf8
from tripmart.runtime import materialize

# WARC extension header that stores the page ID.
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's base-32 digits and the RFC 4648 base32 alphabet.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Build a chunk table with one WARC record per input row, using only ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes
    the response record, and the others become revisit records that refer to it. Rows tied for that ID are all
    responses, and null IDs sort lowest. Null ``html`` becomes an empty payload, and a null ``url`` becomes
    ``about:blank``. Record IDs are derived from row contents, so duplicate rows produce duplicate records.
    """
    payloads = (
        pages.select("page_id", "url", encode_utf8("html").alias("payload"))
        .withColumns({"sha1": F.sha1("payload"), "size": F.length("payload")})
        .withColumn(
            "record_id", _uuid3_urn(F.to_json(F.struct("page_id", "url", "sha1")))
        )
    )
    duplicate_payloads = materialize(
        payloads.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("response"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    is_revisit = F.isnotnull("response") & ~F.col("page_id").eqNullSafe(
        F.col("response.page_id")
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("response.record_id")),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header).cast("bigint") + stored_bytes,
    }
    header_map = F.create_map(
        *(
            part
            for name, value in headers.items()
            for part in (F.lit(name), value.cast("string"))
        )
    )
    chunk_offsets = F.sequence(
        F.lit(0), F.greatest(stored_bytes - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    return (
        payloads.join(duplicate_payloads, "sha1", "left")
        .select("*", F.posexplode(chunk_offsets).alias("chunk_no", "start"))
        .select(
            "record_id",
            "chunk_no",
            header_map.alias("headers"),
            F.when(F.col("chunk_no") == 0, http_header.cast("binary")).alias(
                "http_head"
            ),
            F.when(
                ~is_revisit, F.substring("payload", F.col("start") + 1, chunk_bytes)
            ).alias("data"),
        )
    )


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record in chunks read from archives.

    ``payload_bytes`` and ``payload_digest`` are the values computed at read time. A revisit takes them from
    the response it ``refers_to``, and they are null if that response is missing from ``chunks``.
    """
    records = materialize(
        chunks.filter(
            F.col("is_last") & F.col("record_type").isin("response", "revisit")
        ).select(
            "record_id",
            F.try_element_at("headers", F.lit("WARC-Refers-To")).alias("target"),
            F.try_element_at("headers", F.lit(PAGE_ID_HEADER))
            .try_cast("bigint")
            .alias("page_id"),
            F.struct("payload_bytes", "payload_digest", "intact").alias("own"),
            "record_type",
        )
    )
    responses = materialize(
        records.filter("record_type = 'response'")
        .select("record_id", "page_id", "own")
        .distinct()
    )
    payload = F.when(F.col("record_type") == "revisit", F.col("revisited")).otherwise(
        F.col("own")
    )
    # Responses have a null target, so use their record ID as the join key to avoid skew.
    keyed_records = records.withColumn("target", F.coalesce("target", "record_id"))
    return keyed_records.join(
        responses.toDF("target", "refers_to", "revisited"), "target", "left"
    ).select(
        "page_id",
        payload["payload_bytes"].alias("payload_bytes"),
        payload["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("refers_to")).alias(
            "refers_to"
        ),
        payload["intact"].alias("intact"),
    )


def _uuid3_urn(name: Column) -> Column:
    """Return a version 3 UUID for ``name``, formatted as a WARC record ID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, ten digits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
