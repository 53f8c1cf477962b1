"""Tests for PII detection: rule-based spans match a regex reference, and weak supervision finds the rest.

All names, addresses, numbers and credentials here are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from hoopline.llm import jobs
from hoopline.llm.pii import estimate_reliabilities, find_spans, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_native_plan,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_certain_spans_match_regex_reference_on_random_text(spark):
    rng = random.Random(1)
    fragments = [*"a_@..0 -(😀\n", "b.c", "1.2", "00", "256", "+1", "4111111111111111"]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "999.1.2.3.4.5.6.7", *random_texts]
    spans_per_doc = column(find_spans(make_documents(spark, texts)), "spans", "doc_id")
    assert [
        [span[:3] for span in spans if span.certain] for spans in spans_per_doc
    ] == list(map(plain_spans, texts))
    assert {
        span.kind for spans in spans_per_doc for span in spans
    } >= REFERENCE_PII_RULES.keys()


def test_pii_job_has_native_plan_and_correct_digests(spark, data_dir):
    result_df = jobs.find_personal_data(spark, data_dir)
    assert has_native_plan(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for document in read_table_rows(data_dir, "documents"):
        row, spans = rows_by_id[document["doc_id"]], plain_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", document["text"])


def test_context_and_gazetteers_resolve_ambiguous_matches(spark):
    redactions = {
        "Dear Zorblat Quux, meet Maria Vantongeren.": "Dear [NAME], meet [NAME].",
        "They live at 12 Old Mill Road, apt 4.": "They live at [ADDRESS], apt 4.",
        "Call 212-555-0147 or (212) 555-0148.": "Call [LOCAL_PHONE] or [LOCAL_PHONE].",
        "SSN: 321-54-9876": "SSN: [NATIONAL_ID]",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
        "\ufeff😀 +1 (212) 555-0147\ufeff and x@y.example é": "\ufeff😀 [PHONE]\ufeff and [EMAIL] é",
        "4111111111111111@10.0.0.1 overlap": "[EMAIL] overlap",
    }
    clean_texts = [
        "The Apache License and the John Doe Foundation in New Harbour.",
        "Order 212-555-0147, invoice 321-54-9876, or 4111111111111112, at 999.1.1.1.",
        "Fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.",
        generate_prose(1),
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact(make_documents(spark, [*redactions, *clean_texts]))
    assert column(redacted_df, "text", "doc_id") == [
        *redactions.values(),
        *clean_texts,
    ] and has_native_plan(redacted_df)


def test_em_recovers_labeler_reliabilities():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.7, 0.95, 0.6, 0.85])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.8)
    )
    reliabilities, _ = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_redact_handles_pathological_text_duplicates_and_extra_columns(spark):
    long_runs = ["a" * 500_000, "7" * 200_000, "1 " * 100_000, "+1" + "(" * 100_000]

    def make_df(many_spans_text, long_span_text):
        df = make_documents(
            spark,
            [many_spans_text, many_spans_text, long_span_text, *long_runs],
            [1, 1, None, 2, 3, 4, 5],
        ).drop("n_chars")
        return with_conflicting_columns(
            df, "spans", "candidates", "reach", "email_found"
        )

    input_df = make_df("é x@y.example " * 10_000, "x@y" + ".z" * 100_000)
    assert_same_rows(redact(input_df), make_df("é [EMAIL] " * 10_000, "[EMAIL]"))
    assert (
        redact(input_df.limit(0)).isEmpty() and find_spans(input_df.limit(0)).isEmpty()
    )
