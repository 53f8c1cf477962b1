"""SimHash near-duplicate detection: groups are connected components of fingerprints within a small Hamming distance.

Fingerprints are deduplicated before the search, so any number of exact duplicates adds only one row to it, and
document pairs are never materialized. See ``vantage_trees`` for the search.

Null and blank texts have fingerprint 0 and are matched normally. Texts are never truncated. Duplicate
rows and rows with null ids are included. Empty input gives an empty result.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopline.functions.columns import with_sql_columns, aliased_exprs, require_columns
from hoopline.llm.components import find_connected_components
from hoopline.llm.expressions import restore_columns, stash_columns
from hoopline.llm.vantage_trees import find_spanning_edges
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_ROW_KEY_SQL = "concat_ws(':', hex(xxhash64(text)), string(doc_id))"


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a signed long: the bits set in more than half of the text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lowercased. A shorter text is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest non-null id, if any)."""
    fingerprints = _compute_fingerprints(documents, shingle_words)
    component_ids = _select_group_representatives(fingerprints, max_distance).select(
        "fingerprint", *aliased_exprs(component_id="leader.doc_id")
    )
    return join_lookup(
        fingerprints.select("doc_id", "fingerprint"), component_ids, ["fingerprint"]
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all input columns regardless of their names.

    Keeps the row with the smallest id, with nulls last. Ties on both id and text are broken arbitrarily.
    """
    representatives = _select_group_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    keys_to_keep = representatives.filter("fingerprint = root").select("leader.row_key")
    keyed = with_sql_columns(
        stash_columns(documents, "doc_id", "text"), row_key=_ROW_KEY_SQL
    ).drop("doc_id", "text")
    # Duplicates are reduced map-side before the only shuffle of the text, and the join reuses that partitioning.
    return restore_columns(
        keyed.dropDuplicates(["row_key"]).join(keys_to_keep, "row_key", "semi")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    require_columns(documents, ["doc_id", "text"], "documents")
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return stage(
        documents.select(
            "doc_id", fingerprint_col, *aliased_exprs(row_key=_ROW_KEY_SQL)
        )
    )


def _select_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's ``root`` fingerprint and representative row (``leader``)."""
    representative_exprs = aliased_exprs(
        leader="min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))"
    )
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(*representative_exprs)
    )
    roots = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = with_sql_columns(
        distinct_fingerprints.join(roots, "fingerprint", "left"),
        root="coalesce(root, fingerprint)",
    )
    return join_lookup(
        components.drop("leader"),
        components.groupBy("root").agg(*aliased_exprs(leader="min(leader)")),
        ["root"],
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only affect ASCII characters, as the shingle definition requires.
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)),
        ">u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
