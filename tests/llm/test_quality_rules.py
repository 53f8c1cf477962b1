"""Tests that ledger counts match a Python reference and that policies and ablations use the failure bitmask."""

import random
from collections import Counter

import pytest

from hoopline.llm import jobs
from hoopline.llm.quality_rules import (
    BALANCED_POLICY,
    MINIMAL_POLICY,
    RULES,
    STRICT_POLICY,
    Policy,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    drop_rejected,
    rule_mask,
)
from hoopline.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_native_plan,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, column

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices("ab#  \n\r", k=length)) for length in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \nx\n \nx\r\n",
        *random_texts,
        generate_prose(1, 300_000),
    ]
    ledger_df = (
        build_ledger(make_documents(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert list(map(tuple, ledger_df.collect())) == list(map(counted, texts))


def test_ledger_job_matches_reference_counts_and_quality_labels(spark, data_dir):
    ledger_df = jobs.quality_ledger(spark, data_dir)
    assert has_native_plan(ledger_df)
    rows_by_id = {row.doc_id: row for row in ledger_df.collect()}
    for document in read_table_rows(data_dir, "documents"):
        row, expected = rows_by_id[document["doc_id"]], counted(document["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
    for label in read_table_rows(data_dir, "labels"):
        assert rows_by_id[label["doc_id"]].kept == (
            label["quality"] == 1 and not rows_by_id[label["doc_id"]].base_failed
        )


def test_each_rule_sets_its_own_bit(spark):
    clean_text = generate_prose(2)
    lines = clean_text.split("\n")
    # Synthetic variants of a clean text, each corrupted to fail exactly one rule.
    failing_text_by_rule = {
        "too_short": generate_prose(2, 49),
        "repeated_phrases": f"{clean_text} {clean_text}".replace("\n", " "),
        "symbol_heavy": clean_text.replace(" ", "# "),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(
            f"{word} {index}00." for index, word in enumerate(clean_text.split())
        ),
        "odd_word_length": clean_text.replace(" ", "abcdefgh "),
        "duplicate_lines": "\nYes.\n".join(lines),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "trailing_ellipses": clean_text.replace(".", "..."),
        "no_sentences": clean_text.replace(".", ""),
    }
    ledger_df = build_ledger(
        make_documents(spark, [generate_prose(2, 50), *failing_text_by_rule.values()])
    )
    assert column(ledger_df, "failure_bits", "doc_id") == [
        0,
        *(rule_mask([rule]) for rule in RULES),
    ]


def test_policies_and_ablations_are_computed_from_failure_bits(spark):
    failures = [
        [],
        ["too_short"],
        ["shouting"],
        ["bullet_list"],
        ["bullet_list", "no_sentences"],
        list(RULES),
    ]
    rows = [
        (doc_id, 10**doc_id, rule_mask(failed_rules))
        for doc_id, failed_rules in enumerate(failures)
    ]
    ledger_df = create_small_dataframe(
        spark, rows, "doc_id long, n_words long, failure_bits long"
    )
    kept_ids = [
        column(apply_policy(ledger_df, policy).filter("kept"), "doc_id")
        for policy in (MINIMAL_POLICY, BALANCED_POLICY, STRICT_POLICY)
    ]
    assert kept_ids == [[0, 2, 3, 4], [0, 3], [0]]

    report = {
        row.rule: tuple(row)[2:]
        for row in compute_rule_ablations(ledger_df, [BALANCED_POLICY]).collect()
    }
    assert report["shouting"] == (
        2,
        2,
        1,
        100,
        rule_mask(RULES),
        rule_mask(["shouting"]),
    )
    assert report["no_sentences"] == (
        2,
        2,
        1,
        10_000,
        rule_mask(RULES),
        rule_mask(["bullet_list", "no_sentences"]),
    )
    with pytest.raises(ValueError, match="unknown quality rules: rhymes"):
        apply_policy(ledger_df, Policy("draft", ("rhymes",)))


def test_filtering_preserves_duplicates_null_ids_and_extra_columns(spark):
    texts = [generate_prose(3), generate_prose(3), generate_prose(4), None, "short"]
    ids = [1, 1, None, 2, 3]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, ids), "n_words", "failure_bits", "WORDS", "kept"
    )
    assert_same_rows(drop_rejected(documents_df), documents_df.filter("n_chars > 100"))
    assert (
        drop_rejected(documents_df.limit(0)).isEmpty()
        and compute_rule_ablations(build_ledger(documents_df.limit(0))).isEmpty()
    )


def test_filtering_tokenizes_once_without_shuffle(spark, small_dir):
    filtered_df = drop_rejected(spark.read.parquet(f"{small_dir}/documents.parquet"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1 and "Exchange" not in plan
