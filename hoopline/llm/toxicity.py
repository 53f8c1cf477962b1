"""Multi-label toxicity scoring with a classifier chain, where each linear model uses earlier predictions as features.

Training on in-sample predictions would give them far too much weight, so each classifier is trained on
out-of-fold predictions from the earlier ones. Spark samples the training examples, counts terms and selects
the discriminative ones; only that small matrix is collected. Scoring reads the full text and needs no shuffle.

Null or blank texts have no terms and get the models' baseline probabilities. Every input row is scored once,
including duplicates and rows with null ids. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    quoted,
    require_columns,
)
from hoopline.llm.expressions import (
    extract_matches,
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
    sql_array,
    sql_string,
)
from hoopline.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from hoopline.llm.sampling import bounded_sample
from hoopline.operators.skew import broadcast_if_small
from hoopline.sources.workspace import stage

# Keywords used to assign categories to documents labelled toxic when the labels do not provide them.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "imbecile",
        "fool",
        "dumb",
        "clown",
        "loser",
        "jerk",
    ),
    "dehumanising": (
        "trash",
        "garbage",
        "scum",
        "filth",
        "vermin",
        "parasite",
        "subhuman",
    ),
    "contempt": (
        "pathetic",
        "worthless",
        "useless",
        "disgusting",
        "despicable",
        "vile",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle"),
}

# A term is a whole word, marked by a trailing space, or a prefix of 3 to 8 characters that matches inflected forms.
_TERMS_SQL = """
    flatten(transform(words, word -> transform(
        sequence(2, least(greatest(length(word), 2), 8)),
        letters -> if(letters = 2, concat(word, ' '), substr(word, 1, letters)))))"""

# MinHash over word trigrams. Exact duplicates and most near-duplicates have the same value.
_MINHASH_SQL = "coalesce(array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))), 0)"


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_terms: Maximum vocabulary size.
        max_cells: Maximum number of non-zero entries in the training matrix. The vocabulary is truncated to fit.
        min_evidence: Minimum z-score of a term's over-representation in a category for it to be used.
        folds: Number of folds for the out-of-fold predictions.
        penalty: L2 regularization strength.
    """

    max_examples: int = 40_000
    max_terms: int = 4096
    max_cells: int = 1_000_000
    min_evidence: float = 2.0
    folds: int = 3
    penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, with coefficients for the intercept, text length, earlier categories and terms."""

    categories: tuple[str, ...]
    vocabulary: tuple[str, ...]
    links: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_columns: Sequence[str] = ("toxic",),
        seeded: Mapping[str, Sequence[str]] = SEED_WORDS,
        settings: ChainSettings = ChainSettings(),
    ) -> ClassifierChain:
        """Fit classifiers for the ``seeded`` categories, then for ``label_columns`` (0/1 columns of ``labels``).

        A document is in a seeded category if it has any positive label and contains one of the category's seed
        words. Label rows with nulls are ignored, conflicting labels for an id resolve to 1, and duplicate texts
        count once. With no training examples, every probability is 0.5.
        """
        require_columns(documents, ["doc_id", "text"], "documents")
        require_columns(labels, ["doc_id", *label_columns], "labels")
        categories = (*seeded, *label_columns)
        examples = stage(
            _build_training_examples(documents, labels, label_columns, seeded, settings)
        )
        examples = bounded_sample(
            examples, "family", settings.max_examples, settings.seed
        )
        vocabulary = _select_discriminative_terms(
            examples, range(len(seeded), len(categories)), settings
        )
        table = (
            _with_features(examples, vocabulary)
            .drop("words")
            .toArrow()
            .sort_by("family")
        )
        design = _build_design_matrix(
            table["terms"].combine_chunks(),
            table["length"].combine_chunks(),
            vocabulary,
        )
        targets = (
            pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(categories))
        )
        fold_ids = table["family"].to_numpy() % settings.folds
        return cls(
            categories,
            vocabulary,
            fit_chain_classifiers(design, targets, fold_ids, settings),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``prob_<category>`` for each category, replacing existing columns with the same names."""
        vocabulary = self.vocabulary
        classifiers = self.links

        @F.arrow_udf("array<double>")
        def predict_probabilities(terms: pa.Array, length: pa.Array) -> pa.Array:
            design = _build_design_matrix(terms, length, vocabulary)
            for coefficients in classifiers:
                design = _append_prediction_feature(
                    design, sigmoid(design.times(coefficients))
                )
            probabilities = design.dense[:, -len(classifiers) :]
            return pa.ListArray.from_arrays(
                np.arange(0, probabilities.size + 1, len(classifiers)),
                probabilities.ravel(),
            )

        tokenized = with_columns_evaluated_once(
            stash_columns(documents, "text"),
            words=f"array_distinct({_extract_words('text')})",
        )
        scored = _with_features(tokenized, vocabulary).withColumn(
            "verdicts", predict_probabilities("terms", "length")
        )
        probability_exprs = {
            f"prob_{name}": f"verdicts[{index}]"
            for index, name in enumerate(self.categories)
        }
        return restore_columns(
            with_sql_columns(scored, probability_exprs), *probability_exprs
        )


def fit_chain_classifiers(
    design: DesignMatrix,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, ...]:
    """Fit one classifier per column of ``targets``, using earlier classifiers' out-of-fold predictions as features."""
    classifiers = []
    for target in targets.T:
        classifiers.append(
            _fit_binary_classifier(design, target, np.ones(len(target)), settings)
        )
        if len(classifiers) < targets.shape[1]:
            oof_predictions = np.zeros(len(target))
            for fold in range(settings.folds):
                is_holdout = fold_ids == fold
                oof_predictions[is_holdout] = sigmoid(
                    design.times(
                        _fit_binary_classifier(
                            design, target, 1.0 - is_holdout, settings
                        )
                    )
                )[is_holdout]
            design = _append_prediction_feature(design, oof_predictions)
    return tuple(classifiers)


def _fit_binary_classifier(
    design: DesignMatrix,
    target: np.ndarray,
    weights: np.ndarray,
    settings: ChainSettings,
) -> np.ndarray:
    """Fit on rows with weight 1. Feature selection uses the same rows to avoid leakage from the held-out fold."""
    doc_freq, positive_freq = (
        np.bincount(design.columns, row_weights[design.rows], design.width)
        for row_weights in (weights, weights * target)
    )
    term_mask = (
        _term_z_score(positive_freq, doc_freq, weights @ target / max(weights.sum(), 1))
        >= settings.min_evidence
    )
    entry_mask = term_mask[design.columns]
    filtered_design = replace(
        design,
        rows=design.rows[entry_mask],
        columns=design.columns[entry_mask],
        values=design.values[entry_mask],
    )
    return fit_logistic(filtered_design, target, weights, settings.penalty)


def _term_z_score(
    positive_freq: np.ndarray | Column, doc_freq: np.ndarray | Column, rate: float
) -> np.ndarray | Column:
    """Return the z-score of a term's positive count against the null hypothesis that it quadruples the odds.

    Common words that only correlate with a language or topic stay below this baseline regardless of frequency.
    """
    expected_rate = 4 * rate / (1 + 3 * rate)
    return (positive_freq - doc_freq * expected_rate - 1) / (
        doc_freq * expected_rate * (1 - expected_rate) + 1
    ) ** 0.5


def _extract_words(text: str) -> str:
    return extract_matches(f"lower({text})", r"[\p{L}\p{N}]+")


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    seeded: Mapping[str, Sequence[str]],
    settings: ChainSettings,
) -> DataFrame:
    """Return sampled examples deduplicated by MinHash (``family``), with their distinct ``words`` and ``targets``."""
    labels_sql = sql_array(f"max(int({quoted(name)}))" for name in label_columns)
    doc_labels = (
        labels.dropna(subset=["doc_id", *label_columns])
        .groupBy("doc_id")
        .agg(*aliased_exprs(given=labels_sql))
    )
    sample = bounded_sample(doc_labels, "doc_id", settings.max_examples, settings.seed)
    labelled_texts = documents.select("doc_id", "text").join(
        broadcast_if_small(sample, settings.max_examples), "doc_id"
    )
    seed_labels_sql = sql_array(
        f"array_max(given) * int(exists(words, word -> word IN ({', '.join(map(sql_string, seed_words))})))"
        for seed_words in seeded.values()
    )
    examples = with_columns_evaluated_once(
        labelled_texts, words=_extract_words("text")
    ).select(
        *aliased_exprs(
            family=_MINHASH_SQL,
            example=f"struct(concat({seed_labels_sql}, given) AS targets, array_distinct(words) AS words)",
        )
    )
    return (
        examples.groupBy("family")
        .agg(*aliased_exprs(example="max(example)"))
        .select("family", "example.*")
    )


def _select_discriminative_terms(
    examples: DataFrame, label_indices: range, settings: ChainSettings
) -> tuple[str, ...]:
    """Select the terms most over-represented in any labelled category. Seeded categories are subsets of these."""
    targets = [F.col("targets")[index] for index in label_indices]
    doc_freq = F.count("*")
    positive_rates = examples.agg(*map(F.avg, targets)).first()
    z_scores = [
        _term_z_score(F.sum(target), doc_freq, rate or 0.0)
        for target, rate in zip(targets, positive_rates)
    ]
    terms = examples.selectExpr(
        "targets", f"explode(array_distinct({_TERMS_SQL})) AS term"
    )
    ranked = terms.groupBy("term").agg(
        F.array_max(F.array(*z_scores)).alias("evidence"), doc_freq.alias("seen")
    )
    ranked = ranked.filter(F.col("evidence") >= settings.min_evidence / 2).orderBy(
        F.desc("evidence"), "term"
    )
    top_terms = ranked.take(settings.max_terms)
    cumulative_entries = accumulate(row.seen for row in top_terms)
    return tuple(
        row.term
        for row, entry_count in zip(top_terms, cumulative_entries)
        if entry_count <= settings.max_cells
    )


def _with_features(tokenized: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add the ``terms`` and ``length`` feature columns, computed from each text's distinct ``words``."""
    vocabulary_sql = ", ".join(map(sql_string, vocabulary)) or "NULL"
    return with_columns_evaluated_once(
        tokenized,
        terms=f"filter({_TERMS_SQL}, term -> term IN ({vocabulary_sql}))",
        length="size(words)",
    )


def _build_design_matrix(
    terms: pa.Array, length: pa.Array, vocabulary: Sequence[str]
) -> DesignMatrix:
    """Build a matrix with an intercept, log-scaled length and the square root of each term's distinct word count."""
    width = max(len(vocabulary), 1)
    rows = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())
    columns = pc.index_in(terms.flatten(), pa.array(vocabulary, pa.string())).to_numpy()
    flat_indices, counts = np.unique(rows * width + columns, return_counts=True)
    dense = np.column_stack([np.ones(len(terms)), np.log1p(length.to_numpy() / 100)])
    return DesignMatrix(dense, width, *np.divmod(flat_indices, width), np.sqrt(counts))


def _append_prediction_feature(
    design: DesignMatrix, probabilities: np.ndarray
) -> DesignMatrix:
    return replace(design, dense=np.column_stack([design.dense, probabilities]))
