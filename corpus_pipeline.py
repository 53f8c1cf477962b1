"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet in the shared directory
and read by the next stage, so losing an executor recomputes at most part of one stage. All stages but the last
preserve their input columns. See each operator for its handling of nulls, duplicates and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.columns import with_sql_columns
from hoopline.llm import jobs, mixing, pii, quality_rules, simhash
from hoopline.sources.tables import read_table, repartition_small_input, write_table
from hoopline.sources.workspace import resolve_output_dir


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality_rules.drop_rejected(repartition_small_input(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash over three-word shingles, with a maximum Hamming distance of 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = pii.redact(repartition_small_input(docs))
    return (
        with_sql_columns(redacted, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Duplicated documents keep their id."""
    return mixing.mix_documents(docs, jobs.DEFAULT_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and round-trip digests."""
    return (
        jobs.load_tokenizer(spark)
        .round_trip(repartition_small_input(docs))
        .drop("text")
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output under its name in ``output_dir``."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = write_table(
            stage_fn(spark, docs, sf_dir), f"{base_dir}/{name}", replace=True
        )
    return docs
