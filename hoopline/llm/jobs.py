"""Jobs that apply each operator to a full table in a data directory, using production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.llm import chat, mixing, page_archive, pii, quality_rules, simhash
from hoopline.llm.bpe import Tokenizer
from hoopline.llm.neighbours import VectorIndex
from hoopline.llm.quality_classifier import QualityClassifier, with_statistics
from hoopline.llm.sampling import IS_HOLDOUT_SQL
from hoopline.llm.toxicity import ClassifierChain
from hoopline.sources.tables import read_table, repartition_small_input
from hoopline.sources.workspace import resolve_output_dir, stage

VOCABULARY_FILE = "byte_bpe_50k.json"
DEFAULT_MIX = mixing.MixSettings(weights=(5, 2, 1), share=1.0, max_epochs=3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and per-category probabilities."""
    documents = _documents(spark, data_dir).select("doc_id", "text")
    scored_df = ClassifierChain.fit(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    category_columns = [
        name
        for name in scored_df.columns
        if name not in ("doc_id", "text", "prob_toxic")
    ]
    return scored_df.select(
        "doc_id",
        *aliased_exprs(score="prob_toxic", toxic=f"prob_toxic > {TOXICITY_THRESHOLD}"),
        *category_columns,
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and return an inventory read back from those files."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    return page_archive.read_inventory(
        page_archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits, and results under the minimal and current policies."""
    ledger = quality_rules.build_ledger(_documents(spark, data_dir))
    evaluated_df = with_sql_columns(
        quality_rules.apply_policy(ledger),
        base_failed=f"NOT {quality_rules.MINIMAL_POLICY.keeps()}",
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_columns,
        *(name for name in evaluated_df.columns if name not in leading_columns),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words that disabling the rule would recover."""
    return quality_rules.compute_rule_ablations(
        quality_rules.build_ledger(_documents(spark, data_dir))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_documents(spark, data_dir))
    return with_sql_columns(
        groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. Labels for 20% of the ids are held out for evaluation."""
    features_df = stage(
        with_statistics(_documents(spark, data_dir)).select("doc_id", "statistics")
    )
    classifier = QualityClassifier.fit(
        features_df,
        read_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT_SQL}"),
    )
    output_columns = aliased_exprs(
        held_out=IS_HOLDOUT_SQL,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD}D)",
    )
    return classifier.score(features_df).select("doc_id", *output_columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours for every fiftieth vector id, excluding the query vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mix_plan = mixing.build_mix_plan(_documents(spark, data_dir), DEFAULT_MIX)
    sampled_words = aliased_exprs(taken="size * copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *sampled_words,
        "source",
        "rate",
        "copies",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the ``certain`` PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, it -> concat(it.kind, ':', it.start, ':', it.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, it -> it.certain AND it.kind = '{kind}')))"
        for kind in ("email", "ip", "card", "phone")
    }
    digest = f"sha2({format_spans('filter(spans, it -> it.certain)')}, 256)"
    spans_df = pii.find_spans(_documents(spark, data_dir))
    return spans_df.select(
        "doc_id",
        *aliased_exprs(counts, base_sha256=digest, spans=format_spans("spans")),
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = _documents(spark, data_dir).select("doc_id", "text")
    return (
        load_tokenizer(spark, tokenizer_dir)
        .round_trip(documents, keep_ids=False)
        .drop("text")
    )


def verify_chat_packing(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations into prefix trees, unpack them, and return each conversation's sizes and digests."""
    tokenizer = load_tokenizer(
        conversations.sparkSession, tokenizer_dir, *chat.CONTROL_TOKENS
    )
    packs = chat.pack_conversations(conversations, tokenizer)
    return chat.digest_conversations(chat.unpack_conversations(packs, tokenizer))


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None, *special_tokens: str
) -> Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Tokenizer.load(spark, Path(vocab_dir, VOCABULARY_FILE), special_tokens)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))
