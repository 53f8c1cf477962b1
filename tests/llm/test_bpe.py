"""Tests that token IDs and decoded text match the ``tokenizers`` library."""

import hashlib
import os
import struct
import sys

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoopline.llm import bpe, jobs
from hoopline.llm.bpe import Codec, Tokenizer
from hoopline.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import column


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return Codec(**tokenizer.tables.value)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            ["'s", "'LL", "  ", "\n\n", "\x1c", "\x85", "aaa", "<|endoftext|>", "<|"]
        )
    )
)
def test_arbitrary_text_matches_reference_and_round_trips(codec, library, parts):
    text = "".join(parts)
    assert (
        codec.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )
    assert codec.decode(codec.encode(text)) == text


def test_encoding_matches_reference_across_unicode_planes(codec, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 17),
        *range(0xE000, sys.maxunicode, 53),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        codec.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_cache_eviction_does_not_change_token_ids(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED_PIECES", 20)
    small_cache_codec = Codec(**tokenizer.tables.value)
    text = generate_prose(2, 2000)
    assert (
        small_cache_codec.encode(text).tolist() == library.encode(text).ids
        and len(small_cache_codec._pieces) <= 20
    )


def test_handles_edge_case_rows_and_very_long_pieces(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 50_000 + "x",
        generate_prose(1, 50_000),
        "same",
        "same",
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(9), 8]), "token_ids", "trip"
    )
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert column(tokenizer.round_trip(df), "token_ids", "doc_id") == expected
    decoded = df.withColumn("text", tokenizer.decode(tokenizer.encode(F.col("text"))))
    assert column(decoded, "text", "doc_id") == [text or "" for text in texts]
    assert tokenizer.round_trip(df.limit(0)).isEmpty()


def test_decoding_edge_case_ids_matches_reference(spark, tokenizer, library):
    rows = [None, [], [50256, 0], [8582], [158, 40, 224], [99_999, 40], [None, 40, -1]]
    decoded = create_small_dataframe(spark, zip(rows), "ids array<int>").select(
        tokenizer.decode(F.col("ids")).alias("text")
    )
    assert column(decoded, "text") == [
        "",
        *(library.decode(ids, skip_special_tokens=False) for ids in rows[1:-1]),
        "I",
    ]


def test_job_digests_match_reference(spark, small_dir, library):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (packed, decoded)),
            )
        )
    assert (
        sorted(map(tuple, jobs.tokenize_documents(spark, small_dir).collect()))
        == expected
    )


def test_rejects_unsupported_vocabulary(spark):
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Tokenizer.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
