"""Read and write WARC archives as a table of chunks, so that no task has to hold a whole record in memory.

A record's rows share a ``record_id`` and are numbered by ``chunk_no`` from 0. Each row has the record's
``headers`` and part of its payload in ``data``; the first also has the ``http_head`` that precedes the
payload. Files are streamed through ``pyarrow.fs``, so they must be on a filesystem it supports.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart import files
from tripmart.runtime import materialize

_END_OF_LINE = b"\r\n"
_END_OF_RECORD = 2 * _END_OF_LINE
_MAX_HEAD_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 2000
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "chunk_no": pa.int32(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "intact": pa.bool_(),
    }
)


class _Chunk(NamedTuple):
    record_id: str
    chunk_no: int
    headers: list[tuple[str, str | None]]
    http_head: bytes | None
    data: bytes | None


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write records as gzip members of new files, and return a manifest of ``path``, ``records`` and ``bytes``.

    A record's chunks must be contiguous and ordered, as they are after reading archives or chunking pages.
    After a shuffle, partition by ``record_id`` and sort by ``record_id`` and ``chunk_no``. The job fails if the
    chunks do not add up to the record's Content-Length. Null headers are omitted, and null data is treated as
    empty. The writer rolls over to a new file in ``output_dir`` after the record that reaches ``file_bytes``.

    A retried task writes new files. Only files in the returned manifest are part of the result.
    """
    output_dir = files.qualify_path(chunks.sparkSession, output_dir)
    files.make_folder(chunks.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_chunks = (chunk for batch in batches for chunk in _iter_chunks(batch))
        first_chunk = next(remaining_chunks, None)
        while first_chunk:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            filesystem, fs_path = _resolve_filesystem(path)
            with filesystem.open_output_stream(
                fs_path, compression=None, buffer_size=1 << 20
            ) as archive:
                while first_chunk and (not record_count or archive.tell() < file_bytes):
                    compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
                    archive.writelines(
                        map(
                            compressor.compress,
                            _serialize_record(first_chunk, remaining_chunks),
                        )
                    )
                    archive.write(compressor.flush())
                    first_chunk, record_count = (
                        next(remaining_chunks, None),
                        record_count + 1,
                    )
                file_size = archive.tell()
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [file_size]}
            )

    return materialize(
        chunks.select(*_Chunk._fields).mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        )
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Stream the plain or gzipped files at ``path`` as chunks of at most ``chunk_bytes``, one task per file.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are cumulative, so they cover the full payload on the
    ``is_last`` chunk. On that chunk, ``intact`` indicates whether the digest matches the declared SHA-1; it is
    null for revisit records and records that declare none. An empty payload produces one empty chunk.
    Null and duplicate paths are skipped. A truncated or non-WARC file fails the job with an error naming it.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs at least one byte.")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            row for path in paths for row in _read_archive(path, chunk_bytes)
        )

    paths = materialize(archives.select("path").dropna().distinct())
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[_Chunk]:
    headers = batch["headers"]
    fields = list(
        zip(
            headers.keys.to_numpy(zero_copy_only=False),
            headers.items.to_numpy(zero_copy_only=False),
        )
    )
    offsets = headers.offsets.to_numpy()
    rows = zip(
        *(batch[name] for name in ("record_id", "chunk_no", "http_head", "data"))
    )
    for start, end, (record_id, chunk_no, http_head, data) in zip(
        offsets, offsets[1:], rows
    ):
        yield _Chunk(
            record_id.as_py(),
            chunk_no.as_py(),
            fields[start:end],
            http_head.as_py(),
            data.as_py(),
        )


def _serialize_record(
    first_chunk: _Chunk, remaining_chunks: Iterator[_Chunk]
) -> Iterator[bytes]:
    """Yield the bytes of one record, consuming chunks until its Content-Length is reached."""
    fields = [(name, value) for name, value in first_chunk.headers if value is not None]
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A").encode()
        for name, value in fields
    )
    yield _END_OF_LINE.join([b"WARC/1.1", *lines, b"", first_chunk.http_head or b""])

    remaining_bytes = int(_index_headers_by_name(fields)["content-length"]) - len(
        first_chunk.http_head or b""
    )
    for chunk_no in count():
        chunk = next(remaining_chunks, None) if chunk_no else first_chunk
        if (
            not chunk
            or chunk[:2] != (first_chunk.record_id, chunk_no)
            or len(chunk.data or b"") > remaining_bytes
        ):
            raise ValueError(
                f"The chunks of {first_chunk.record_id} are out of order or do not add up to its length."
            )
        yield chunk.data or b""
        remaining_bytes -= len(chunk.data or b"")
        if not remaining_bytes:
            break
    yield _END_OF_RECORD


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, fs_path = _resolve_filesystem(path)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(fs_path), 1 << 16
        ) as stream:
            while line := stream.readline(_MAX_HEAD_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        row | {"path": path}
                        for row in _read_record(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError(
                        "a record does not start with the format's version"
                    )
    except (KeyError, OSError, ValueError) as error:
        raise ValueError(f"{path} is not a whole WARC file: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_head(stream, _MAX_HEAD_BYTES))
    header_lookup = _index_headers_by_name(headers.items())
    record = {
        "record_id": header_lookup.get("warc-record-id"),
        "record_type": header_lookup.get("warc-type"),
        "headers": headers,
    }
    content_length = int(header_lookup["content-length"])
    is_http = (
        header_lookup.get("content-type", "").lower().startswith("application/http")
    )
    http_head = (
        _read_head(stream, min(content_length, _MAX_HEAD_BYTES)) if is_http else b""
    )
    algorithm, _, expected_digest = (
        header_lookup.get("warc-payload-digest", "").upper().partition(":")
    )
    can_verify = algorithm == "SHA1" and record["record_type"] != "revisit"

    hasher = hashlib.sha1()
    bytes_read = 0
    payload_size = content_length - len(http_head)
    for chunk_no in range(max(1, -(-payload_size // chunk_bytes))):
        data = stream.read(read_size := min(chunk_bytes, payload_size - bytes_read))
        if len(data) != read_size:
            raise ValueError("a record is cut short")
        hasher.update(data)
        bytes_read += read_size
        digest = base64.b32encode(hasher.digest()).decode()
        yield record | {
            "chunk_no": chunk_no,
            "http_head": None if chunk_no else http_head,
            "data": data,
            "is_last": bytes_read == payload_size,
            "payload_bytes": bytes_read,
            "payload_digest": digest,
            "intact": (
                expected_digest in (digest, hasher.hexdigest().upper())
                if can_verify and bytes_read == payload_size
                else None
            ),
        }


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, stopping after at most ``max_bytes`` bytes."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (_END_OF_LINE, b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse a header block, unfolding continuation lines and joining the values of repeated headers with commas."""
    headers: dict[str, str] = {}
    for line in (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    return headers


def _index_headers_by_name(fields: Iterable[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in fields}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["data"])
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
