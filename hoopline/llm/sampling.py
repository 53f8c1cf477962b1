"""Bounded sampling for model training, and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.expressions import deterministic_uniform

IS_HOLDOUT_SQL = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

_OVERSAMPLE_FACTOR = 1.2


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, independent of row order and partitioning.

    Rows are prefiltered to slightly more than ``max_rows`` so the final limit only sorts that subset.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    uniform_hash = F.expr(deterministic_uniform(seed, key))
    return (
        df.filter(uniform_hash < _OVERSAMPLE_FACTOR * max_rows / row_count)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
