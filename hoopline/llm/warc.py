"""Read and write WARC 1.1 archives as a chunked record table with one row per record ID and chunk number.

Payloads are streamed in chunks and their SHA-1 is updated incrementally, so memory use is limited to a few chunks
regardless of record size. Each record is a separate gzip member, and each file is handled by a single task.
Files are opened through ``pyarrow.fs``, so any filesystem accessible to both PyArrow and Spark is supported.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.columns import aliased_exprs, require_columns
from hoopline.llm.expressions import sql_string
from hoopline.llm.row_streams import map_rows
from hoopline.operators.skew import repartition_for_compute
from hoopline.sources.workspace import stage

CHUNK_BYTES = 256 * 1024
MAX_FILE_BYTES = 1_000_000_000

RECORD_COLUMNS = (
    "record_id",
    "record_type",
    "target_uri",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "fields",
)

CHUNK_SCHEMA = """
    path string, record_id string, record_type string, target_uri string, refers_to string,
    chunk_no long, is_last boolean, data binary, bytes_so_far long, digest_so_far string, fields map<string, string>"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 1 << 20
_GZIP_LEVEL = 1
_GZIP_WBITS = 31


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    *,
    content_type: str = "application/octet-stream",
    date: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write response and revisit records to new files in ``output_dir``; return ``path``, ``records`` and ``bytes``.

    ``records`` must have ``RECORD_COLUMNS`` and unique IDs; ``fields`` maps additional header names to values.
    ``chunks`` must have ``record_id``, ``chunk_no`` and ``data``. Chunks are deduplicated, and those of revisit or
    unknown records are ignored. The job fails if a payload does not match its record's length and digest.

    Each file is renamed to its final path only once complete, and a retried task overwrites its earlier output.
    """
    require_columns(records, RECORD_COLUMNS, "records")
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    header = aliased_exprs(
        chunk_no="-1L",
        data=_record_header_sql(content_type, timestamp),
        has_payload="record_type != 'revisit'",
    )
    df = records.select("record_id", *header, "payload_bytes", "payload_digest")
    df = df.unionByName(
        chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    sorted_df = df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    prefix = f"{output_dir}/{uuid.uuid4().hex[:12]}"
    schema = "path string, records long, bytes long"
    return stage(
        map_rows(
            sorted_df, lambda rows: _write_files(rows, prefix, max_file_bytes), schema
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``input_dir``, recursively."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path")


def read_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, *, with_data: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives at ``files.path`` into rows of ``CHUNK_SCHEMA``.

    The payload is a record's content block, excluding any HTTP header. ``bytes_so_far`` and ``digest_so_far`` are its
    cumulative length and base32 SHA-1, including the current chunk. Every record has a final chunk, possibly empty,
    that also holds all header ``fields`` keyed by lowercase name. A truncated or malformed file fails the job with
    an error that includes its path.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk needs at least one byte")

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path in map(itemgetter("path"), rows):
            try:
                with _open_archive(path) as stream:
                    for chunk in parse_records(stream, chunk_bytes):
                        yield chunk | {
                            "path": path,
                            "data": chunk["data"] if with_data else None,
                        }
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is not a whole WARC file: {error}") from error

    return map_rows(
        repartition_for_compute(files.select("path")), read_partition, CHUNK_SCHEMA
    )


def parse_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of an uncompressed archive, reading at most one chunk ahead."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        pairs = (
            line.decode(errors="replace").partition(":")
            for line in _read_header_lines(stream, _MAX_HEADER_BYTES)
        )
        fields = {
            name.strip().lower(): value.strip() for name, colon, value in pairs if colon
        }
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining_bytes -= sum(
                map(
                    len,
                    _read_header_lines(stream, min(remaining_bytes, _MAX_HEADER_BYTES)),
                )
            )
        yield from _read_payload_chunks(stream, fields, remaining_bytes, chunk_bytes)


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most ``limit`` bytes."""
    while limit and (line := stream.readline(limit)):
        limit = limit - len(line) if line.strip() else 0
        yield line


def _read_payload_chunks(
    stream: BinaryIO, fields: dict[str, str], size: int, chunk_bytes: int
) -> Iterator[dict]:
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError(f"record {record['record_id']} is cut short")
        digest.update(data)
        progress = {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "bytes_so_far": end,
            "digest_so_far": _base32(digest),
        }
        yield {
            **record,
            **progress,
            "data": data,
            "fields": fields if end == size else None,
        }


def _record_header_sql(content_type: str, timestamp: str) -> str:
    """Build SQL for a record's WARC and HTTP headers, omitting null fields and replacing CR/LF in fields with spaces."""
    http_prefix = sql_string(
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: "
    )
    http_header = f"concat({http_prefix}, payload_bytes, '\\r\\n\\r\\n')"
    standard_fields = f"""map(
        'WARC-Type', record_type, 'WARC-Record-ID', record_id, 'WARC-Date', '{timestamp}', 'WARC-Target-URI', target_uri,
        'WARC-Payload-Digest', concat('sha1:', payload_digest), 'WARC-Refers-To', refers_to,
        'WARC-Profile', if(record_type = 'revisit', '{_REVISIT_PROFILE}', NULL),
        'Content-Type', 'application/http; msgtype=response',
        'Content-Length', string(octet_length({http_header}) + if(record_type = 'revisit', 0, payload_bytes)))"""
    entries = f"concat(map_entries({standard_fields}), coalesce(map_entries(fields), array()))"
    sanitized_field = (
        r"replace(replace(concat(it.key, ': ', it.value), '\r', ' '), '\n', ' ')"
    )
    lines = rf"transform({entries}, it -> concat({sanitized_field}, '\r\n'))"
    return f"binary(concat('WARC/1.1\\r\\n', array_join({lines}, ''), '\\r\\n', {http_header}))"


def _write_files(
    rows: Iterator[dict], prefix: str, max_file_bytes: int
) -> Iterator[dict]:
    records = (record for _, record in groupby(rows, itemgetter("record_id")))
    for file_index, first_record in enumerate(records):
        path = (
            f"{prefix}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        )
        record_count = 0
        with _open_atomic_writer(path) as stream:
            for record in chain([first_record], records):
                record_count += _write_record(stream, record)
                if (size := stream.tell()) >= max_file_bytes:
                    break
        yield {"path": path, "records": record_count, "bytes": size}


def _write_record(stream: BinaryIO, rows: Iterator[dict]) -> bool:
    """Write a record's header and payload chunks as one gzip member. Return False if there is no header row."""
    header = next(rows)
    if header["chunk_no"] >= 0:
        return False
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    size = 0
    stream.write(compressor.compress(header["data"]))
    if header["has_payload"]:
        for _, duplicates in groupby(rows, itemgetter("chunk_no")):
            data = next(duplicates)["data"] or b""
            digest.update(data)
            size += len(data)
            stream.write(compressor.compress(data))
        if (size, _base32(digest)) != (
            header["payload_bytes"],
            header["payload_digest"],
        ):
            raise ValueError(
                f"the chunks of record {header['record_id']} do not match its length and digest"
            )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
    return True


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    # Spark returns unescaped URIs, whereas Arrow expects them percent-encoded.
    return (
        FileSystem.from_uri(quote(location, ":/@"))
        if urlsplit(location).scheme
        else (LocalFileSystem(), location)
    )


@contextmanager
def _open_archive(location: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(location)
    with io.BufferedReader(fs.open_input_file(path), 1 << 20) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(location)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/_{filename}.{TaskContext.get().taskAttemptId()}.open"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
