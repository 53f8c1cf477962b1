"""Tests that boosted trees learn feature interactions and the quality classifier predicts held-out labels."""

import numpy as np
import pytest

from hoopline.llm import jobs
from hoopline.llm.histogram_trees import BoostingSettings, FlatTrees
from hoopline.llm.quality_classifier import QualityClassifier, with_statistics
from hoopline.llm.sampling import IS_HOLDOUT_SQL, bounded_sample
from hoopline.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column


def test_flat_trees_learn_xor_and_match_reference_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    trees = FlatTrees.fit(
        rows[:3000], labels[:3000], BoostingSettings(trees=30, depth=3)
    )
    assert ((trees.probabilities(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.98

    def predict_by_traversal(row):
        margin = trees.base_margin
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert trees.probabilities(rows[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:50]]
    )


def test_predicts_holdout_labels_without_leakage(spark, data_dir, tmp_path):
    scored_table = jobs.score_quality(spark, data_dir).toArrow()
    rows_by_id = {row["doc_id"]: row for row in scored_table.to_pylist()}
    holdout_labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]]["predicted"] == label["quality"]
                for label in holdout_labels
            ]
        )
        > 0.95
    )

    flipped_labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"quality ^ int({IS_HOLDOUT_SQL}) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(jobs.score_quality(spark, str(tmp_path)), scored_table)


def test_classifier_handles_edge_case_rows_and_missing_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        generate_prose(2),
        generate_prose(2),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(7), 6]),
        "score",
        "statistics",
        "terms",
        "n_words",
    )
    features_df = with_statistics(documents_df).cache()
    labels_df = create_small_dataframe(
        spark,
        [(None, 1), (0, None), (1, 0), (6, 1), (6, 0)],
        "doc_id long, quality int",
    )

    scored_rows = (
        QualityClassifier.fit(features_df, labels_df, max_examples=2)
        .score(features_df)
        .collect()
    )
    assert len(scored_rows) == len(texts) and all(
        0 < row.score < 0.5 and row.n_words == "mine" for row in scored_rows
    )
    untrained_model = QualityClassifier.fit(features_df, labels_df.limit(0))
    assert set(column(untrained_model.score(features_df), "score")) == {0.5}
    assert untrained_model.score(with_statistics(documents_df.limit(0))).isEmpty()


def test_sample_is_bounded_and_partition_invariant(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 300)
        for num_partitions in (1, 7)
    )
    assert first_df.count() == 300
    assert_same_rows(first_df, second_df)
