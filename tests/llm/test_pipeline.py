"""End-to-end tests for the corpus pipeline. The email address and card number are synthetic."""

import hashlib

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    long_text = generate_prose(1, 30_000)
    pii_text = f"{generate_prose(3)} Mail x@y.example about 4111 1111 1111 1111."
    texts = [
        long_text,
        f"{long_text} More.",
        generate_prose(2),
        generate_prose(2),
        generate_prose(2),
        pii_text,
        generate_prose(4),
        generate_prose(5).upper(),
        *EDGE_CASE_TEXTS,
    ]
    ids = [0, 1, 2, 2, 3, 4, None, *range(10, 17)]
    sources = ["web", "web", *["books"] * 4, *[None] * 8]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, ids, sources),
        "kept",
        "fingerprint",
        "spans",
        "copies",
        "token_ids",
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")

    token_rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        stage_df.orderBy("doc_id").collect() for stage_df in stage_dfs
    )
    assert [row.doc_id for row in filtered] == [None, 0, 1, 2, 2, 3, 4]
    assert [row.doc_id for row in deduplicated] == [None, 0, 2, 4]
    assert [row.text for row in redacted] == [
        generate_prose(4),
        long_text,
        generate_prose(2),
        f"{generate_prose(3)} Mail [EMAIL] about [CARD].",
    ]
    assert all(row.n_chars == len(row.text) and row.spans == "mine" for row in redacted)
    assert [row.doc_id for row in mixed if row.source != "web"] == [None] * 3 + [
        2
    ] * 3 + [4] * 3
    digests = [hashlib.sha256(row.text.encode()).hexdigest() for row in mixed]
    assert sorted(row.decoded_sha256 for row in token_rows) == sorted(digests)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in token_rows)


def test_empty_corpus_returns_empty_table(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
