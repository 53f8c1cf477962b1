"""Tests for WARC round trips and chunked streaming with bounded memory. The records are synthetic."""

import base64
import gzip
import hashlib
import re
import tracemalloc
from collections import Counter

import pytest

from hoopline.llm import jobs
from hoopline.llm.page_archive import archive_pages, read_inventory
from hoopline.llm.warc import list_archives, parse_records, read_chunks, write_archives
from hoopline.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = """record_id string, record_type string, target_uri string, refers_to string, payload_bytes long,
    payload_digest string, fields map<string, string>"""


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block, record_type="resource"):
    return (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def expected_inventory(pages, min_revisit_bytes=0):
    page_id_by_payload, row_counts = {}, Counter()
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        is_revisit = payload in page_id_by_payload and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", page_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        row_counts[
            page_id, len(payload), digest(payload), *type_and_reference, True
        ] += 1
    return row_counts


def test_archive_job_round_trips_all_pages(spark, data_dir):
    pages = [tuple(row.values()) for row in read_table_rows(data_dir, "pages")]
    assert Counter(
        map(tuple, jobs.archive_pages(spark, data_dir).collect())
    ) == expected_inventory(pages)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "é" * 300_000,
        "x" * 4096,
    ]
    pages = [
        (page_id, "http://a.example/\r\nWARC-Type: revisit", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        (None, None, texts[-2]),
        (-5, None, texts[-1]),
        (0, "", "other"),
        *[(20, "u", "same")] * 3,
        pages[-2],
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, PAGE_SCHEMA),
        "payload",
        "sha1",
        "record_id",
    )
    archive_dir = str(tmp_path / "my archives 100%")

    archive_pages(
        pages_df, archive_dir, min_revisit_bytes=min_revisit_bytes, chunk_bytes=1024
    )

    inventory_df = read_inventory(list_archives(spark, archive_dir), chunk_bytes=999)
    assert Counter(map(tuple, inventory_df.collect())) == expected_inventory(
        pages, min_revisit_bytes
    )


def test_heavily_duplicated_payload_is_stored_once(spark, tmp_path, small_groups):
    pages = [*[(1, "u", "flood")] * 500, (2, "v", "other")]
    inventory_df = read_inventory(
        archive_pages(create_small_dataframe(spark, pages, PAGE_SCHEMA), str(tmp_path))
    )
    assert Counter(map(tuple, inventory_df.collect())) == expected_inventory(pages)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert read_inventory(
        archive_pages(create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_files_roll_over_and_record_framing_follows_warc_spec(spark, tmp_path):
    record_rows = [
        (
            f"<urn:x:{n}>",
            "response",
            "http://a.example/",
            None,
            4,
            digest(b"abcd"),
            None,
        )
        for n in range(3)
    ]
    chunk_rows = [
        (f"<urn:x:{n}>", chunk_no, data)
        for n in range(4)
        for chunk_no, data in ((1, b"cd"), (0, b"ab"), (1, b"cd"))
    ]
    records_df = create_small_dataframe(spark, record_rows, RECORD_SCHEMA)
    chunks_df = create_small_dataframe(spark, chunk_rows, "a string, b long, c binary")
    chunks_df = chunks_df.toDF("record_id", "chunk_no", "data")

    files = (
        write_archives(records_df, chunks_df, str(tmp_path), max_file_bytes=1)
        .filter("records > 0")
        .collect()
    )

    assert len(files) == 3
    for file in files:
        with gzip.open(file.path) as stream:
            header, block = stream.read().split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and re.search(
            rb"WARC-Date: \d{4}-\d\d-\d\dT[\d:]{8}Z", header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\nabcd\r\n\r\n")
    with pytest.raises(Exception, match="do not match its length and digest"):
        write_archives(
            records_df, chunks_df.filter("chunk_no = 0"), str(tmp_path / "broken")
        )
    assert not list(tmp_path.glob("broken/*.warc.gz"))


def test_read_chunks_returns_running_digests_and_reports_truncated_files(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record(b"", "warcinfo") + make_warc_record(b"0123456789")
    )
    chunks_df = read_chunks(list_archives(spark, str(tmp_path)), 4)
    assert list(
        map(
            tuple,
            chunks_df.select("chunk_no", "data", "digest_so_far", "is_last").collect(),
        )
    ) == [
        (0, b"", digest(b""), True),
        (0, b"0123", digest(b"0123"), False),
        (1, b"4567", digest(b"01234567"), False),
        (2, b"89", digest(b"0123456789"), True),
    ]
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"0123456789")[:-8])
    )
    with pytest.raises(Exception, match="cut.warc.gz is not a whole WARC file"):
        read_chunks(list_archives(spark, str(tmp_path))).collect()


def test_parses_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record(bytes(40_000_000)), 1)
    )
    tracemalloc.start()
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        bytes_read = max(
            chunk["bytes_so_far"] for chunk in parse_records(stream, 100_000)
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 40_000_000 and peak_bytes < 2_000_000
