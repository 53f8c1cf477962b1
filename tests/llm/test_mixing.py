"""Tests that source targets match hand-computed and SQL references, and that sampling approximates them."""

from collections import Counter
from dataclasses import replace

import pytest

from hoopline.llm import jobs
from hoopline.llm.jobs_sql import SOURCE_TARGETS_SQL
from hoopline.llm.mixing import MixSettings, build_mix_plan, mix_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, column, run_sql


def test_job_targets_match_reference_sql(spark, data_dir):
    mixed = jobs.mix_sources(spark, data_dir)
    assert_same_rows(
        mixed.select("doc_id", "size", "source_size", "target"),
        run_sql(data_dir, SOURCE_TARGETS_SQL),
    )
    assert mixed.where("taken > 3 * size OR taken % size != 0").isEmpty()


def test_excess_budget_is_redistributed_and_copies_match_sampling_rates(spark):
    sources = ["B"] * 100 + ["a"] * 300 + ["é"] * 3000 + [None] * 600
    df = make_documents(spark, ["two words"] * len(sources), sources=sources)
    plan = build_mix_plan(df, jobs.DEFAULT_MIX).toPandas().fillna("")
    # "B" reaches its cap first, then the null source, then "a". "é" gets the rest of the 8,000-word budget.
    assert dict(zip(plan.source, plan.target)) == {
        "B": 600,
        "a": 1800,
        "é": 2000,
        "": 3600,
    }
    assert set(plan.copies[plan.source != "é"]) == {3}
    assert plan.copies[plan.source == "é"].mean() == pytest.approx(1 / 3, abs=0.03)

    output_counts = Counter(
        column(mix_documents(df.repartition(5), jobs.DEFAULT_MIX), "doc_id")
    )
    assert output_counts == Counter(dict(zip(plan.doc_id, plan.copies)))


def test_small_sources_approximate_targets_without_length_bias(spark):
    texts = ["word " * (10 + i * 37 % 300) for i in range(1500)]
    df = make_documents(spark, texts, sources=[f"source {i % 30}" for i in range(1500)])
    settings = MixSettings((1,), share=0.4)
    multi_trial_plan, single_trial_plan = (
        build_mix_plan(df, variant).toPandas()
        for variant in (settings, replace(settings, trials=1))
    )

    def max_relative_error(plan):
        target_ratios = (
            (plan["size"] * plan.copies / plan.target).groupby(plan.source).sum()
        )
        return (target_ratios - 1).abs().max()

    assert (
        max_relative_error(multi_trial_plan)
        < 0.05
        < 0.2
        < max_relative_error(single_trial_plan)
    )
    assert multi_trial_plan.groupby(
        multi_trial_plan["size"] > 160
    ).copies.mean().tolist() == pytest.approx([0.4, 0.4], abs=0.05)


def test_handles_edge_case_rows_and_named_weights(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        "same",
        "same",
        "",
        "unlisted",
    ]
    sources = [None] * 7 + ["it's ${a}"] * 2 + ["blank", "other"]
    df = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(6), 7, 7, 8, 9], sources),
        "size",
        "rate",
        "copies",
    )
    settings = MixSettings(
        {None: 1, "it's ${a}": 1, "blank": 1}, share=10, max_epochs=2
    )

    assert column(build_mix_plan(df, settings), "size", "doc_id") == [
        len(split_on_whitespace(text)) for text in texts
    ]
    expected_docs = df.where("doc_id IS NULL OR doc_id < 8")
    assert_same_rows(mix_documents(df, settings), expected_docs.union(expected_docs))
    assert mix_documents(df.limit(0), jobs.DEFAULT_MIX).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixSettings((1, -1))
