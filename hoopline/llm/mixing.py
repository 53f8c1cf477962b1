"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are aggregated per source to derive its target size and sampling rate. Each document is emitted
``floor(rate)`` times, plus once more with probability equal to the fractional part of the rate. The random draw
is a hash of the seed, id and text, so it is deterministic across reruns and retries.

Sampling variance alone can make a source of fifty documents miss its target by a third, so each source tries
several seeds and uses the one whose total is closest. This leaves a document's sampling probability unchanged,
unless it makes up a large part of its source.

Only the per-source totals are shuffled. They are staged, so Spark broadcasts them if their measured size is small
and otherwise splits the partitions of a skewed source.

Null sources are grouped as one source. Null or blank text has size 0, and a source of size 0 gets no copies.
Duplicate rows are all counted and share one draw. Text is never truncated, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopline.functions.columns import with_sql_columns, aliased_exprs, sql_double
from hoopline.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    restore_columns,
    stash_columns,
    sql_array,
    sql_string,
    deterministic_uniform,
)
from hoopline.operators.sequences import HistorySpec, with_history
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import stage


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0, or a sequence of weights
            cycled over the sources in code point order, nulls last.
        share: Size of the mix, as a multiple of the input's total word count.
        max_epochs: Cap on each target, as a multiple of its source's size. Any excess is redistributed by weight.
        trials: Number of seeds to try per source. With 1, all draws are independent.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    trials: int = 32

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )
        if self.trials < 1:
            raise ValueError("a mix needs at least one trial")


def build_mix_plan(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the sampling plan for a mix. The text is scanned once and is not included in the output.

    Each document gets a row with ``doc_id``, ``source``, ``size``, its source's ``source_size``, ``target`` and
    ``rate``, and its number of ``copies``.
    """
    sizes = stage(
        _compute_document_sizes(documents).select("doc_id", "source", "size", "ticket")
    )
    return _with_copy_counts(sizes, sizes, settings).drop("ticket", "trial")


def mix_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Emit each document as many times as ``build_mix_plan`` specifies, preserving all columns regardless of name."""
    sized = _compute_document_sizes(documents)
    with_copies = _with_copy_counts(
        sized, stage(sized.select("source", "size", "ticket")), settings
    )
    return restore_columns(
        with_sql_columns(with_copies, copy="explode(array_repeat(0, copies))")
    )


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    stashed = stash_columns(documents, "doc_id", "source", "text")
    return with_sql_columns(
        stashed,
        size=count_matches("text", WORD_PATTERN),
        ticket="xxhash64(doc_id, text)",
    ).drop("text")


def _with_copy_counts(
    df: DataFrame, sizes: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``copies`` to ``df``, using a per-source plan computed from the staged ``sizes``."""
    plan = _with_best_trial(_compute_sampling_rates(sizes, settings), sizes, settings)
    return with_sql_columns(
        join_lookup(df, plan, ["source"], match_nulls=True),
        copies=_copy_count_sql(settings, "trial"),
    )


def _copy_count_sql(settings: MixSettings, trial: str) -> str:
    return f"(int(floor(rate)) + int({deterministic_uniform(settings.seed, trial, 'ticket')} < rate - floor(rate)))"


def _with_best_trial(
    rates: DataFrame, sizes: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the first ``trial`` that brings each source closest to its target. All trials are aggregated in one pass."""
    errors_sql = sql_array(
        f"abs(sum(size * {_copy_count_sql(settings, str(trial))}) - target)"
        for trial in range(settings.trials)
    )
    trial_errors = (
        join_lookup(sizes, rates, ["source"], match_nulls=True)
        .groupBy(*rates.columns)
        .agg(*aliased_exprs(misses=errors_sql))
    )
    return stage(
        with_sql_columns(
            trial_errors, trial="int(array_position(misses, array_min(misses)) - 1)"
        ).drop("misses")
    )


def _compute_sampling_rates(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    sources = _with_source_weights(
        stage(sizes.groupBy("source").agg(*aliased_exprs(source_size="sum(size)"))),
        settings.weights,
    )
    sources = stage(
        with_sql_columns(
            sources, ceiling=f"double(source_size) * {settings.max_epochs}"
        )
    )
    targets = with_sql_columns(
        sources,
        target=f"least(ceiling, weight * {sql_double(_solve_words_per_weight(sources, settings))})",
    )
    rate_sql = f"least(target / greatest(source_size, 1), {settings.max_epochs})"
    return stage(
        targets.select("source", "source_size", "target", *aliased_exprs(rate=rate_sql))
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = " ".join(
            f"WHEN source <=> {'NULL' if name is None else sql_string(name)} THEN {sql_double(weight)}"
            for name, weight in weights.items()
        )
        return with_sql_columns(sources, weight=f"CASE {cases} ELSE 0D END")
    keyed = with_sql_columns(
        sources, listed="source_size >= 0", unnamed="source IS NULL"
    )
    ranked = with_history(
        keyed, ["listed"], ["unnamed", "source"], HistorySpec(position="place")
    )
    return with_sql_columns(
        ranked, weight=f"{sql_array(map(sql_double, weights))}[place % {len(weights)}]"
    )


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Compute the words allocated per unit of weight by water-filling, capping each source at its ``ceiling``.

    Each iteration caps at least one more source and collects only one row of aggregates to the driver.
    """
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"ceiling <= weight * {sql_double(words_per_weight)}"
        capped_count, remaining_words, remaining_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{sql_double(settings.share)} * sum(source_size) - sum(if({is_capped}, ceiling, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if capped_count <= prev_capped_count or not remaining_weight:
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight
        prev_capped_count = capped_count
