"""Rule-based quality filtering that scans each text once and evaluates policies on a bitmask of failed rules.

The ledger table holds each document's metrics and failure bitmask. Persist it to evaluate new policies or
ablations without rescanning the text. Everything runs in Spark SQL, and the text is never shuffled.

Null or blank texts have all-zero metrics and fail ``too_short``. Texts are never truncated.
Rows are evaluated independently, including duplicates and rows with null ids. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopline.functions.columns import with_sql_columns, aliased_exprs, require_columns
from hoopline.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    extract_matches,
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
    sql_array,
    sql_string,
)

# Failure condition for each rule. Append only: a rule's position is its bit index in stored ledgers.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_shouted_words > 30 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "no_sentences": "100 * n_finished_lines < 10 * n_lines",
}


def rule_mask(names: Sequence[str]) -> int:
    unknown = set(names) - RULES.keys()
    if unknown:
        raise ValueError(f"unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in names)


@dataclass(frozen=True)
class Policy:
    """Filtering policy that rejects documents failing any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, bitmask_sql: str = "failure_bits") -> str:
        fatal_mask = rule_mask(self.fatal)
        minor_mask = rule_mask(self.minor)
        return f"(({bitmask_sql} & {fatal_mask}L) = 0 AND bit_count({bitmask_sql} & {minor_mask}L) <= {self.tolerated})"


MINIMAL_POLICY = Policy("1-minimal", fatal=("too_short", "repeated_phrases"))
BALANCED_POLICY = Policy(
    "2-balanced",
    fatal=(*MINIMAL_POLICY.fatal, "symbol_heavy", "shouting"),
    minor=(
        "few_letters",
        "odd_word_length",
        "duplicate_lines",
        "bullet_list",
        "trailing_ellipses",
        "no_sentences",
    ),
)
STRICT_POLICY = Policy("3-strict", fatal=tuple(RULES))
POLICIES = (MINIMAL_POLICY, BALANCED_POLICY, STRICT_POLICY)


def _count_matching_lines(pattern: str) -> str:
    return f"size(filter(lines, line -> line RLIKE {sql_string(pattern)}))"


# Sorting makes identical word trigrams adjacent. First sort packed longs (hash in the high bits, position in
# the low bits), then sort by the actual words only for the few trigrams that share a hash.
_SORTED_TRIGRAM_HASHES_SQL = """
    sort_array(transform(
        slice(words, 3, size(words)), (third, i) -> shiftleft(bigint(hash(words[i], words[i + 1], third)), 32) | i))"""

_SORTED_TRIGRAMS_SQL = """
    sort_array(transform(
        transform(
            filter(hashes, (this, i) -> (this ^ get(hashes, i - 1)) >> 32 = 0 OR (this ^ get(hashes, i + 1)) >> 32 = 0),
            this -> int(this & 4294967295)),
        start -> struct(array_join(slice(words, start + 1, 3), ' ') AS phrase, start)))"""

_REPEATED_TRIGRAM_WORD_COUNT_SQL = """
    size(array_distinct(flatten(transform(
        filter(windows, (this, i) -> this.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)),
        this -> array(this.start, this.start + 1, this.start + 2)))))"""

TEXT_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": count_matches("text", "[#*$%&|<>]"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _REPEATED_TRIGRAM_WORD_COUNT_SQL,
    "n_lines": "size(lines)",
    "n_shouted_words": count_matches("text", r"\p{Lu}{2}\S*"),
    "n_letterless_words": count_matches("concat(' ', text)", r"\s[^\s\p{L}]++(?!\S)"),
    "n_bullet_lines": _count_matching_lines(r"\A\s*+[-*•‣◦▪]"),
    "n_ellipsis_lines": _count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+\z"),
    "n_finished_lines": _count_matching_lines(r"[.!?\"”»。！？]\s*+\z"),
}


def with_text_metrics(documents: DataFrame, **extra_metrics: str) -> DataFrame:
    """Add the ``TEXT_METRICS`` columns computed from ``text``, replacing existing columns with the same names.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.
    ``extra_metrics`` are additional counts, given as SQL expressions over ``text``, ``words`` and ``lines``.
    """
    tokenized = with_columns_evaluated_once(
        stash_columns(documents, "text"),
        words=extract_matches("text", WORD_PATTERN),
        lines=f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {sql_string(WORD_PATTERN)})",
    )
    metric_exprs = {
        name: f"bigint({sql})" for name, sql in (TEXT_METRICS | extra_metrics).items()
    }
    trigrams = with_columns_evaluated_once(
        with_columns_evaluated_once(tokenized, hashes=_SORTED_TRIGRAM_HASHES_SQL),
        windows=_SORTED_TRIGRAMS_SQL,
    )
    return restore_columns(
        with_columns_evaluated_once(trigrams, metric_exprs), *metric_exprs
    )


def build_ledger(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, text metrics and ``failure_bits``, a bitmask of the ``RULES`` it fails."""
    require_columns(documents, ["doc_id", "text"], "documents")
    return _with_failure_bits(documents.select("doc_id", "text")).drop("text")


def apply_policy(ledger: DataFrame, policy: Policy = BALANCED_POLICY) -> DataFrame:
    """Add a boolean ``kept`` column and a ``policy`` column with the version of the policy applied."""
    return with_sql_columns(
        ledger, kept=policy.keeps(), policy=sql_string(policy.version)
    )


def drop_rejected(documents: DataFrame, policy: Policy = BALANCED_POLICY) -> DataFrame:
    """Return the documents that pass the policy, preserving all input columns regardless of their names."""
    return restore_columns(
        _with_failure_bits(stash_columns(documents, "text")).filter(policy.keeps())
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy, using counts pre-aggregated by failure bitmask.

    ``failing`` counts documents that fail the rule. ``regained`` and ``regained_words`` count the additional
    documents and words kept if only that rule is disabled. ``ever_with`` and ``always_with`` are the bitwise
    OR and AND of the failing documents' bitmasks, or null if no document fails.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        *aliased_exprs(documents="count(*)", words="sum(n_words)")
    )
    ablations_sql = sql_array(
        f"struct({sql_string(policy.version)} AS policy, '{rule}' AS rule, bit_get(failure_bits, {bit}) = 1 AS fails, "
        f"{policy.keeps()} AS kept, {policy.keeps(f'(failure_bits & ~{1 << bit}L)')} AS kept_if_waived)"
        for policy in policies
        for bit, rule in enumerate(RULES)
    )
    agg_exprs = aliased_exprs(
        kept="sum(if(kept, documents, 0))",
        failing="sum(if(fails, documents, 0))",
        regained="sum(if(kept_if_waived AND NOT kept, documents, 0))",
        regained_words="sum(if(kept_if_waived AND NOT kept, words, 0))",
        ever_with="bit_or(if(fails, failure_bits, NULL))",
        always_with="bit_and(if(fails, failure_bits, NULL))",
    )
    return (
        bitmask_counts.selectExpr("*", f"inline({ablations_sql})")
        .groupBy("policy", "rule")
        .agg(*agg_exprs)
    )


def _with_failure_bits(documents: DataFrame) -> DataFrame:
    bitmask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return with_sql_columns(with_text_metrics(documents), failure_bits=bitmask_sql)
