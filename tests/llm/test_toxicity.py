"""Tests for the toxicity classifier chain, evaluated on held-out documents. The abusive texts are synthetic."""

import random

import numpy as np
import pytest

from hoopline.llm import jobs
from hoopline.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from hoopline.llm.toxicity import ChainSettings, ClassifierChain, fit_chain_classifiers
from hoopline.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import column

TOXIC_TEXTS = {0: "you IDIOT", 1: "filthy scum", 2: "grokk{}"}


@pytest.fixture(scope="module")
def chain(spark):
    suffixes = [
        "".join(random.Random(doc_id).choices("abcdefgh", k=4)) for doc_id in range(600)
    ]
    texts = [
        f"{generate_prose(doc_id, 40)} {TOXIC_TEXTS.get(doc_id % 10, '').format(suffixes[doc_id])}"
        for doc_id in range(600)
    ]
    label_rows = [(doc_id, int(doc_id % 10 in TOXIC_TEXTS)) for doc_id in range(600)]
    labels_df = create_small_dataframe(
        spark, [*label_rows, (0, 0), (5, None), (None, 1)], "doc_id long, toxic int"
    )
    return ClassifierChain.fit(
        make_documents(spark, texts),
        labels_df,
        settings=ChainSettings(max_examples=500),
    )


def test_classifies_unseen_texts_by_category(spark, chain):
    texts = [
        f"{generate_prose(1000, 40)} {phrase}"
        for phrase in ("you idiot", "filthy scum", "grokkzzzz", "")
    ]
    scored_rows = chain.score(make_documents(spark, texts)).orderBy("doc_id").collect()
    predicted_categories = [
        [name for name in chain.categories if row[f"prob_{name}"] > 0.5]
        for row in scored_rows
    ]
    assert predicted_categories == [
        ["insult", "toxic"],
        ["dehumanising", "toxic"],
        ["toxic"],
        [],
    ]


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, chain):
    long_text = generate_prose(7, 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} you idiot, filthy scum"]
    ids = [None, *[1] * 5, 2, 3]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, ids), "prob_toxic", "words", "terms", "length"
    )
    scored_rows = chain.score(documents_df).orderBy("doc_id").collect()
    assert [row.prob_toxic > 0.5 for row in scored_rows] == [False] * 7 + [
        True
    ] and scored_rows[0].words == "mine"
    assert chain.score(documents_df.limit(0)).isEmpty()


def test_chain_without_training_examples_predicts_neutral_probability(spark):
    documents_df = make_documents(spark, ["anything"])
    untrained_model = ClassifierChain.fit(
        documents_df,
        create_small_dataframe(spark, [], "doc_id long, toxic int"),
        seeded={},
    )
    assert column(untrained_model.score(documents_df), "prob_toxic") == [0.5]


def test_downstream_classifiers_train_on_out_of_fold_predictions():
    rng = np.random.default_rng(3)
    row_indices = np.arange(600)
    target = (rng.random(600) < 0.3).astype(float)
    settings = ChainSettings(min_evidence=0.0)

    def fit_upstream_weight(term_indices):
        design = DesignMatrix(
            np.ones((600, 1)), 600, row_indices, term_indices, np.ones(600)
        )
        return fit_chain_classifiers(
            design, np.column_stack([target, target]), row_indices % 3, settings
        )[1][1]

    overfit_weight = fit_upstream_weight(row_indices)
    predictive_weight = fit_upstream_weight(target.astype(int) * (1 + row_indices % 20))
    assert overfit_weight < 0.5 and predictive_weight > 3


def test_logistic_regression_converges():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(200, 4))
    targets = rng.random(200)
    weights = rng.integers(1, 10**9, 200)
    coefficients = fit_logistic(DesignMatrix(features), targets, weights, penalty=1.0)
    gradient = (
        weights * (sigmoid(features @ coefficients) - targets)
    ) @ features + coefficients
    assert np.abs(gradient).max() < 1e-6 * weights.sum()


def test_toxicity_job_flags_toxic_holdout_documents(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    read_table(spark, data_dir, "labels").filter("doc_id % 4 != 0").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions = dict(
        jobs.score_toxicity(spark, str(tmp_path)).select("doc_id", "toxic").collect()
    )
    holdout_labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if label["doc_id"] % 4 == 0
    ]
    positive_rates = [
        np.mean(
            [
                predictions[row["doc_id"]]
                for row in holdout_labels
                if row["toxic"] == toxic
            ]
        )
        for toxic in (0, 1)
    ]
    assert (
        len(predictions) == 1000
        and positive_rates[0] < 0.03
        and positive_rates[1] >= 0.5
    )
