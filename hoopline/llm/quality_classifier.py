"""Supervised quality scoring with histogram-based gradient-boosted trees over document-level text statistics.

Spark computes a short feature vector for each text. The trees are fitted on a bounded sample of labelled
vectors and then serialized to the tasks as a few flat arrays.

Null or blank texts have all-zero features and are scored normally. Texts are never truncated.
Every input row gets one score, including duplicates and rows with null ids. Empty input gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import with_sql_columns, require_columns
from hoopline.llm.expressions import (
    count_matches,
    restore_columns,
    stash_columns,
    sql_array,
)
from hoopline.llm.histogram_trees import BoostingSettings, FlatTrees
from hoopline.llm.quality_rules import with_text_metrics
from hoopline.llm.sampling import bounded_sample
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import stage

MAX_EXAMPLES = 100_000

_EXTRA_METRICS = {
    "n_non_letters": count_matches("text", r"[^a-zA-Z\s\p{L}]"),
    "n_full_stops": "octet_length(text) - octet_length(replace(text, '.'))",
    "n_commas": "octet_length(text) - octet_length(replace(text, ','))",
    "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
    "n_distinct_words": "size(array_distinct(words))",
}

# Each statistic is a ratio, given as (numerator, denominator).
STATISTICS = {
    "words": ("n_words", "1"),
    "lines": ("n_lines", "1"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "shouted_words": ("n_shouted_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "ellipsis_lines": ("n_ellipsis_lines", "n_lines"),
    "finished_lines": ("n_finished_lines", "n_lines"),
    "non_letters": ("n_non_letters", "word_chars"),
    "full_stops": ("n_full_stops", "n_words"),
    "commas": ("n_commas", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``statistics`` feature vector, ordered as in ``STATISTICS`` and computed only from ``text``."""
    metrics = with_text_metrics(stash_columns(documents, "text"), **_EXTRA_METRICS)
    ratios = sql_array(
        f"coalesce({numerator}, 0) / greatest({denominator}, 1)"
        for numerator, denominator in STATISTICS.values()
    )
    return restore_columns(with_sql_columns(metrics, statistics=ratios), "statistics")


@dataclass(frozen=True)
class QualityClassifier:
    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityClassifier:
        """Train a model to predict ``labels.quality`` from the ``statistics`` of at most ``max_examples`` documents.

        Labels with a null id or value are ignored, and conflicting labels for the same id are averaged.
        With no training examples, every document scores 0.5.
        """
        require_columns(labels, ["doc_id", "quality"], "labels")
        mean_labels = (
            labels.groupBy("doc_id")
            .agg(F.expr("avg(double(quality)) AS quality"))
            .dropna()
        )
        examples = stage(
            join_lookup(
                features.select("doc_id", "statistics"),
                mean_labels,
                ["doc_id"],
                "inner",
            ).distinct()
        )
        sample = (
            bounded_sample(examples, "xxhash64(doc_id, statistics)", max_examples)
            .toArrow()
            .sort_by("doc_id")
        )
        return cls(
            FlatTrees.fit(
                _to_feature_matrix(sample["statistics"]),
                sample["quality"].to_numpy(),
                settings,
            )
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add or replace ``score``, the predicted probability of label 1 given the document's ``statistics``."""
        trees = self.trees

        @F.arrow_udf("double")
        def predict_quality(statistics: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(_to_feature_matrix(statistics)))

        return features.withColumn("score", predict_quality("statistics"))


def _to_feature_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(statistics).to_numpy().reshape(-1, len(STATISTICS))
