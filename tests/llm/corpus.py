"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE\xa0İ \x1c\x00 \u2028 😀 確認中\n\n\ufeffend",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts of at least 50 words pass every quality rule."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel no pi dor".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    rows = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    return create_small_dataframe(
        spark,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary columns or require quoting in SQL."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "_aside_text", "a.b `c`"))
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def has_native_plan(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|InArrow|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )
