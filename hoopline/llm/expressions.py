"""SQL expression helpers for row-level transformations that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import aliased_exprs, quoted, require_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STASH_PREFIX = "_aside_"


def sql_string(value: str) -> str:
    """Quote a string as a SQL literal. ``${`` is escaped because Spark would substitute ``${name}``."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def extract_matches(text: str, pattern: str) -> str:
    """Build SQL that extracts all leftmost, non-overlapping matches. Null text is treated as empty."""
    return f"regexp_extract_all(coalesce({text}, ''), {sql_string(pattern)}, 0)"


def count_matches(text: str, pattern: str) -> str:
    return f"bigint(size({extract_matches(text, pattern)}))"


def deterministic_uniform(seed: int, *keys: str) -> str:
    """Build SQL for a pseudorandom number in [0, 1), hashed from the seed and keys so it is stable across retries."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11) / {2**53}D)"


def prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan over an array of non-negative integers.

    ``combine_template`` is a binary operation with a ``{}`` placeholder for each operand. Appending to an
    array copies it, which would make the scan quadratic, so this uses stride doubling in O(n log n) steps.
    """
    strides = f"transform(sequence(0, int(log2(greatest(size({values}), 1)))), power -> shiftleft(1, power))"
    step = combine_template.format("total", "coalesce(get(totals, slot - stride), 0)")
    return f"aggregate({strides}, {values}, (totals, stride) -> transform(totals, (total, slot) -> {step}))"


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark may inline a column's expression into every filter and lambda that references it, re-evaluating it
    for each array element. It never inlines through a generator, so a single-row generator acts as a barrier.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*aliased_exprs(expressions, **named_exprs))))
    )


def stash_columns(documents: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``required_columns`` plus a copy of every column, prefixed to avoid collisions with intermediate columns."""
    require_columns(documents, required_columns, "documents")
    return documents.select(
        *aliased_exprs(
            {_STASH_PREFIX + name: quoted(name) for name in documents.columns}
        ),
        *required_columns,
    )


def restore_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the stashed columns and add ``result_columns``, which replace stashed columns of the same name."""
    source_columns = [
        *(name for name in df.columns if name.startswith(_STASH_PREFIX)),
        *result_columns,
    ]
    source_by_name = {
        name.removeprefix(_STASH_PREFIX).lower(): name for name in source_columns
    }
    return df.select(
        *aliased_exprs(
            {
                name.removeprefix(_STASH_PREFIX): quoted(name)
                for name in source_by_name.values()
            }
        )
    )
