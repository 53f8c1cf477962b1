"""Detect and redact PII in pure Spark SQL using weak supervision, without labelled spans.

Patterns extract candidate spans, and a regex, a gazetteer and two context labelers vote on each (``pii_labelers``).
Spark counts each combination of votes across the corpus, giving at most 11,664 counts. Expectation-maximisation
estimates each labeler's reliability from these, and its posteriors are used to train a logistic span classifier.
The classifier is inlined into the query plan as a literal expression. No text is shuffled.

Span offsets are 0-based code points, end exclusive. Null or empty text has no spans, and text is never truncated.
Rows are processed independently, including duplicates and null ids, and empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hoopline.functions.columns import with_sql_columns, sql_double
from hoopline.llm.expressions import (
    extract_matches,
    with_columns_evaluated_once,
    restore_columns,
    prefix_scan,
    stash_columns,
    sql_array,
    sql_string,
)
from hoopline.llm.logistic import DesignMatrix, fit_logistic, logit, sigmoid
from hoopline.llm.pii_labelers import KINDS, LABELERS, SPAN_FEATURES, PiiKind
from hoopline.sources.workspace import stage

THRESHOLD = 0.7

# Prior reliability of each of the ``LABELERS``, and the strength of that prior as a number of votes.
_PRIOR_RELIABILITY = np.array([0.95, 0.8, 0.9, 0.85])
_PRIOR_PSEUDOCOUNT = 20
_RELIABILITY_RANGE = (0.51, 0.999)
_MAX_EM_STEPS = 500
_L2_PENALTY = 0.01
_CONTEXT_CHARS = 48


def with_candidates(documents: DataFrame) -> DataFrame:
    """Add a ``candidates`` array sorted by ``start`` and ``kind``, with ``end``, ``certain`` and ``signals``.

    ``kind`` is an index into ``KINDS``. ``signals`` holds the ``LABELERS`` votes followed by the ``SPAN_FEATURES``.
    """
    # Offsets are cumulative lengths of the matches and the gaps between them. The gaps also provide the context.
    match_exprs, gap_exprs, end_exprs = {}, {}, {}
    for kind in KINDS:
        name = kind.name
        match_exprs[f"{name}_found"] = extract_matches("text", kind.pattern)
        gap_exprs[f"{name}_gaps"] = (
            f"if(size({name}_found) > 0, split(text, {sql_string(kind.pattern)}), array())"
        )
        segment_lengths = f"transform({name}_found, (span, i) -> length({name}_gaps[i]) + length(span))"
        end_exprs[f"{name}_ends"] = prefix_scan(segment_lengths, "{} + {}")
    with_offsets = with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_columns_evaluated_once(stash_columns(documents, "text"), match_exprs),
            gap_exprs,
        ),
        end_exprs,
    )
    candidates_sql = ", ".join(
        _labelled_candidates_sql(kind_index, kind)
        for kind_index, kind in enumerate(KINDS)
    )
    return restore_columns(
        with_columns_evaluated_once(
            with_offsets, candidates=f"sort_array(concat({candidates_sql}))"
        ),
        "candidates",
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Per-kind labeler reliability estimates and logistic coefficients (an intercept, then one per signal)."""

    reliabilities: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> SpanClassifier:
        """Fit on the ``candidates`` of all rows. A kind with no candidates keeps the prior reliabilities."""
        signal_counts = (
            candidates_df.selectExpr("inline(candidates)")
            .groupBy("kind", "signals")
            .count()
            .collect()
        )
        # Add a positive and a negative single-vote example per labeler, so votes unseen in this corpus get a weight.
        synthetic_votes = np.eye(len(LABELERS), len(LABELERS) + len(SPAN_FEATURES))
        fitted = []
        for kind_index in range(len(KINDS)):
            observed = sorted(
                (row["signals"], row["count"])
                for row in signal_counts
                if row["kind"] == kind_index
            )
            signals = np.array(
                [
                    *synthetic_votes,
                    *-synthetic_votes,
                    *(signals for signals, _ in observed),
                ]
            )
            counts = np.array(
                [1.0] * 2 * len(LABELERS) + [count for _, count in observed]
            )
            votes = signals[:, : len(LABELERS)]
            reliabilities, posteriors = estimate_reliabilities(votes, counts)
            design = DesignMatrix(np.column_stack([np.ones(len(signals)), signals]))
            fitted.append(
                (
                    reliabilities,
                    fit_logistic(
                        design, posteriors, counts * votes.any(axis=1), _L2_PENALTY
                    ),
                )
            )
        return cls(*map(np.stack, zip(*fitted)))

    def with_spans(
        self, candidates_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Convert ``candidates`` to ``spans`` with ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

        Candidates flagged ``certain`` are always kept. Others need a positive vote and a probability of at least
        ``threshold``, and are dropped if fully contained in an earlier span.
        """
        weights = sql_array(
            sql_array(map(sql_double, row)) for row in self.coefficients
        )
        products = f"zip_with(array_prepend(it.signals, 1), {weights}[it.kind], (signal, weight) -> signal * weight)"
        probability = f"1 / (1 + exp(-aggregate({products}, 0D, (margin, product) -> margin + product)))"
        kind_names = sql_array(sql_string(kind.name) for kind in KINDS)
        eligible = f"filter(candidates, it -> it.certain OR array_contains(slice(it.signals, 1, {len(LABELERS)}), 1))"
        scored = f"""transform({eligible}, it -> struct(
            {kind_names}[it.kind] AS kind, it.start AS start, it.end AS end, it.certain AS certain,
            {probability} AS probability))"""
        accepted = f"filter({scored}, it -> it.certain OR it.probability >= {sql_double(threshold)})"
        accepted_df = with_columns_evaluated_once(
            with_columns_evaluated_once(
                stash_columns(candidates_df, "candidates"), accepted=accepted
            ),
            reach=_running_max_end("accepted"),
        )
        spans = "filter(accepted, (it, i) -> it.certain OR it.end > coalesce(get(reach, i - 1), 0))"
        return restore_columns(
            with_columns_evaluated_once(accepted_df, spans=spans), "spans"
        ).drop("candidates")


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and the posterior probability that each ``votes`` row is PII.

    Assumes that labelers make independent errors and are better than chance, so agreement indicates accuracy.
    """
    reliabilities = _PRIOR_RELIABILITY
    vote_counts = counts @ np.abs(votes)
    for _ in range(_MAX_EM_STEPS):
        posteriors = sigmoid(votes @ logit(reliabilities))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + _PRIOR_PSEUDOCOUNT * _PRIOR_RELIABILITY) / (
            vote_counts + _PRIOR_PSEUDOCOUNT
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-6:
            break
    return reliabilities, sigmoid(votes @ logit(reliabilities))


def find_spans(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Fit a classifier on ``documents`` and return ``doc_id`` and ``spans`` for each, scanning the text once."""
    candidates_df = stage(with_candidates(documents).select("doc_id", "candidates"))
    return SpanClassifier.fit(candidates_df).with_spans(candidates_df, threshold)


def redact(
    documents: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. If no ``classifier`` is given, one is fitted on
    ``documents``. Text without spans, including null, is unchanged, as are all other columns regardless of name.
    """
    candidates_df = with_candidates(stash_columns(documents, "text"))
    spans_df = (classifier or SpanClassifier.fit(candidates_df)).with_spans(
        candidates_df, threshold
    )

    def substring_sql(start: str, end: str) -> str:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    previous_end = "coalesce(get(reach, i - 1), 0)"
    redacted_segment = (
        f"concat({substring_sql(previous_end, 'it.start')}, '[', upper(it.kind), ']')"
    )
    redacted_prefix = f"array_join(transform(spans, (it, i) -> if(it.start < {previous_end}, '', {redacted_segment})), '')"
    suffix = substring_sql("element_at(reach, -1)", "length(text)")
    # UTF-32 is fixed-width, so offset lookups are O(1). In UTF-8, each would scan from the start of the text.
    redacted_text = f"transform(array(encode(make_valid_utf8(text), 'UTF-32')), wide -> concat({redacted_prefix}, {suffix}))[0]"
    return restore_columns(
        with_sql_columns(
            with_columns_evaluated_once(spans_df, reach=_running_max_end("spans")),
            text=f"if(size(spans) = 0, text, {redacted_text})",
        ),
        "text",
    )


def _labelled_candidates_sql(kind_index: int, kind: PiiKind) -> str:
    """Return SQL for the plausible matches of one PII kind, with their labeler votes and span features."""
    name = kind.name
    with_context = f"""transform({name}_found, (span, i) -> struct(
        span, {name}_ends[i] AS end,
        right({name}_gaps[i], {_CONTEXT_CHARS}) AS before, left({name}_gaps[i + 1], {_CONTEXT_CHARS}) AS after))"""
    votes = [getattr(kind, labeler) for labeler in LABELERS]
    signals = sql_array(
        [*votes, *(f"int({feature})" for feature in SPAN_FEATURES.values())]
    )
    return f"""transform(filter({with_context}, it -> {kind.plausible}), it -> struct(
        it.end - length(it.span) AS start, {kind_index} AS kind, it.end AS end, {kind.certain} AS certain,
        {signals} AS signals))"""


def _running_max_end(spans: str) -> str:
    """Return SQL for the running maximum of the spans' end offsets, including the current span."""
    return prefix_scan(f"{spans}.end", "greatest({}, {})")
