"""Write web pages to WARC archives with payload deduplication, and read an inventory of those archives.

The record that stores each payload is chosen by a partial aggregation over digests only. Payloads are shuffled
once, by record id, so pages with identical content spread across all tasks. Heavily duplicated rows (hot keys)
are deduplicated first.

Every row of ``pages`` becomes a record, including duplicates. Null html becomes an empty payload, a null url is
written as ``about:blank``, and null ids sort last. Other columns are ignored, and empty input writes no files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.columns import with_sql_columns, aliased_exprs, require_columns
from hoopline.llm.expressions import with_columns_evaluated_once
from hoopline.llm.warc import CHUNK_BYTES, read_chunks, write_archives
from hoopline.operators.skew import find_hot_keys, join_lookup
from hoopline.sources.workspace import stage

PAGE_ID_FIELD = "Page-ID"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to archives in ``output_dir`` and return a DataFrame of the files.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
    response record and the rest become revisit records referring to it. Smaller payloads are always responses.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    payloads = pages.select(
        "page_id", "url", *aliased_exprs(payload="binary(coalesce(html, ''))")
    )
    hashed = with_columns_evaluated_once(
        payloads, sha1="sha1(payload)", payload_bytes="bigint(length(payload))"
    )
    hashed = with_sql_columns(
        hashed, content_id=_record_id("to_json(struct(page_id, url, sha1))")
    )
    page_metadata = stage(
        with_sql_columns(hashed.drop("payload"), row_no="monotonically_increasing_id()")
    )
    records = stage(_plan_records(page_metadata, min_revisit_bytes))
    chunks = _split_into_chunks(hashed, chunk_bytes)
    if hot_keys := find_hot_keys(page_metadata, ["content_id"]):
        regular_chunks, hot_chunks = hot_keys.split(chunks)
        chunks = regular_chunks.unionByName(
            hot_chunks.dropDuplicates(["content_id", "chunk_no"])
        )
    if min_revisit_bytes:
        # Only with a size threshold can a duplicate row also be a response, which needs the chunks under its own id.
        duplicate_responses = records.filter(
            "record_type = 'response' AND record_id != content_id"
        )
        small_chunks = chunks.filter(
            f"payload_bytes < {min_revisit_bytes}"
        ).dropDuplicates(["content_id", "chunk_no"])
        copied_chunks = join_lookup(
            duplicate_responses.select("record_id", "content_id"),
            small_chunks.drop("record_id"),
            ["content_id"],
            "inner",
        )
        chunks = chunks.unionByName(copied_chunks)
    return write_archives(
        records, chunks, output_dir, content_type="text/html; charset=utf-8"
    )


def read_inventory(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each page.

    Length and digest are computed from the bytes read back. A revisit takes them from its response record, whose
    page id is given in ``refers_to``. ``intact`` is true if the computed digest matches the declared one.
    """
    last_chunks = read_chunks(files, chunk_bytes, with_data=False).filter(
        "is_last AND record_type IN ('response', 'revisit')"
    )
    page_id_sql = f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS long)"
    header_columns = aliased_exprs(
        page_id=page_id_sql, declared="fields['warc-payload-digest']"
    )
    records = stage(
        last_chunks.select(
            "record_id",
            "record_type",
            "refers_to",
            "bytes_so_far",
            "digest_so_far",
            *header_columns,
        )
    )
    responses = records.filter("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "bytes_so_far", "digest_so_far"
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "bytes_so_far", "digest_so_far"
    )
    resolved = responses.unionByName(
        join_lookup(revisits, response_lookup, ["refers_to"]), allowMissingColumns=True
    )
    return resolved.selectExpr(
        "page_id",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "record_type",
        "original AS refers_to",
        "declared <=> concat('sha1:', digest_so_far) AS intact",
    )


def _plan_records(page_metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the records to write. The first of any duplicate rows uses ``content_id``, the chunk join key, as its id."""
    first_row_sql = "min(struct(page_id IS NULL, page_id, content_id, row_no))"
    keyed = with_sql_columns(
        page_metadata,
        rivals=f"if(payload_bytes >= {min_revisit_bytes}, sha1, content_id)",
    )
    with_first_row = join_lookup(
        keyed,
        keyed.groupBy("rivals").agg(*aliased_exprs(winner=first_row_sql)),
        ["rivals"],
    )
    is_revisit = f"row_no != winner.row_no AND payload_bytes >= {min_revisit_bytes}"
    return with_first_row.select(
        "content_id",
        "payload_bytes",
        *aliased_exprs(
            record_id=f"if(row_no = winner.row_no, content_id, {_record_id('concat(content_id, row_no)')})",
            record_type=f"if({is_revisit}, 'revisit', 'response')",
            refers_to=f"if({is_revisit}, winner.content_id, NULL)",
            target_uri="coalesce(url, 'about:blank')",
            payload_digest=_base32("sha1"),
            fields=f"map('{PAGE_ID_FIELD}', string(page_id))",
        ),
    )


def _split_into_chunks(hashed: DataFrame, chunk_bytes: int) -> DataFrame:
    offsets_sql = f"sequence(1, int(greatest(payload_bytes, 1)), {chunk_bytes})"
    # Bind the payload to a lambda argument, which unlike a binary column is not copied on every read.
    chunks_sql = f"transform(array(payload), whole -> transform({offsets_sql}, start -> substr(whole, start, {chunk_bytes})))[0]"
    keys = ["content_id AS record_id", "content_id", "payload_bytes"]
    return hashed.selectExpr(*keys, f"posexplode({chunks_sql}) AS (chunk_no, data)")


def _record_id(name: str) -> str:
    """Return SQL for a name-based UUID in WARC header format."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return f"regexp_replace(md5({name}), '{pattern}', '{replacement}')"


def _base32(sha1: str) -> str:
    """Return SQL that converts a 40-digit hex digest to RFC 4648 base32, 40 bits at a time."""
    parts = ", ".join(
        f"lpad(conv(substr({sha1}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate(concat({parts}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"
