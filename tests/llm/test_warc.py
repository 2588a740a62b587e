"""Tests for writing pages to WARC files and reading them back in chunks. All pages and archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import to_multiset, generate_text
from tripmart.llm import warc
from tripmart.llm.crawls import PAGE_ID_HEADER, build_page_chunks, build_page_index
from tripmart.llm.warc import read_chunks, write_archives

LONG_TEXT = generate_text(random.Random(1), 30_000, "fr")
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (5, "http://b.example/", "<p>same</p>"),
    (5, "http://b.example/", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (
        2,
        "http://c.example/\r\nWARC-Type: metadata",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (3, "http://d.example/é", None),
    (4, "", ""),
    (6, "http://e.example/", LONG_TEXT),
    (7, "http://f.example/", LONG_TEXT),
    (8, "http://g.example/", "x" * 8192),
]


def sha1_base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_pages_df(spark, pages=PAGES):
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS size", "2 AS sha1", "3 AS record_id")


def make_archive_paths_df(spark, *paths):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    )


def make_warc_record(block, *headers):
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, {1: 5, None: 5, 3: 4, 6: 7}), (12, {6: 7})]
)
def test_deduplicates_payloads_keeping_highest_page_id(
    spark, tmp_path, min_bytes, revisits
):
    archives_df = write_archives(
        build_page_chunks(make_pages_df(spark), min_revisit_bytes=min_bytes),
        str(tmp_path / "a b"),
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisits else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha1_base32(payload),
                record_type,
                revisits.get(page_id),
                True,
            )
        )
    assert to_multiset(build_page_index(read_chunks(archives_df))) == to_multiset(
        expected
    )

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        archive_bytes.count(LONG_TEXT.encode()) == 1
        and b"\r\nWARC-Type: metadata" not in archive_bytes
    )


def test_rechunking_preserves_payloads_and_running_digests(spark, tmp_path):
    original_df = write_archives(
        build_page_chunks(make_pages_df(spark), chunk_bytes=1001),
        str(tmp_path / "first"),
        file_bytes=1,
    )
    assert original_df.count() == len(PAGES)
    rewritten_df = write_archives(
        read_chunks(original_df, 5000), str(tmp_path / "second")
    )

    payloads = {}
    for chunk in (
        read_chunks(rewritten_df, 4096).filter("record_type = 'response'").collect()
    ):
        page_id = int(chunk.headers[PAGE_ID_HEADER])
        payloads[page_id] = prefix = (
            payloads.get(page_id, b"")[: 4096 * chunk.chunk_no] + chunk.data
        )
        assert len(chunk.data) <= 4096 and chunk.intact == (chunk.is_last or None)
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(prefix),
            sha1_base32(prefix),
        )
    assert payloads == {
        page_id: html.encode()
        for page_id, _, html in PAGES
        if page_id in (2, 4, 5, 7, 8)
    }


def test_reads_large_record_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    path.write_bytes(
        gzip.compress(make_warc_record(bytes(64 << 20), "WARC-Type: resource"), 1)
    )
    tracemalloc.start()
    sizes = [row["payload_bytes"] for row in warc._read_archive(str(path), 1 << 20)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 64 << 20 and peak_bytes < 8 << 20


def test_reads_uncompressed_third_party_warc_and_flags_digest_mismatch(spark, tmp_path):
    folded_header_record = make_warc_record(
        b"software: none", "warc-type: warcinfo", "Note: one", " two", "Note: three"
    )
    # The digest deliberately does not match the payload.
    corrupt_record = make_warc_record(
        b"abd",
        "WARC-Type: resource",
        f"WARC-Payload-Digest: sha1:{sha1_base32(b'abc')}",
    )
    path = tmp_path / "plain.warc"
    path.write_bytes(folded_header_record + corrupt_record)
    info, resource = read_chunks(
        make_archive_paths_df(spark, path, path, None)
    ).collect()
    assert (info.record_type, info.headers["Note"], info.intact) == (
        "warcinfo",
        "one two, three",
        None,
    )
    assert (resource.data, resource.intact) == (b"abd", False)


@pytest.mark.parametrize(
    "content",
    [make_warc_record(b"0123456789")[:-8], b"<html>"],
    ids=["cut short", "no archive"],
)
def test_malformed_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(PythonException, match="broken.warc is not a whole WARC file"):
        read_chunks(make_archive_paths_df(spark, tmp_path / "broken.warc")).collect()


def test_write_rejects_record_with_missing_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="do not add up"):
        write_archives(
            build_page_chunks(make_pages_df(spark), chunk_bytes=1000).filter(
                "chunk_no != 3"
            ),
            str(tmp_path),
        )


def test_empty_input_writes_no_files(spark, tmp_path):
    archives_df = write_archives(
        build_page_chunks(make_pages_df(spark, [])), str(tmp_path)
    )
    assert build_page_index(read_chunks(archives_df)).collect() == [] and not list(
        tmp_path.iterdir()
    )
