"""Approximate nearest neighbour search by cosine similarity, using randomly rotated one-bit quantisation.

Implements Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector's residual from the centroid is randomly rotated and
quantised to its sign bits. With a few correction scalars, those bits give an unbiased estimate of any inner
product and an error bound. Only vectors whose upper bound reaches the best exact scores so far are reranked at
full precision.

Every query block is cogrouped with every index shard. Both have a fixed size limit and are partitioned
independently of vector content, so duplicate vectors cause no skew. Each shard emits at most ``k`` rows per query.

Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
Shorter vectors are zero-padded. Other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import with_sql_columns, aliased_exprs, require_columns
from hoopline.llm.sampling import bounded_sample
from hoopline.operators.skew import repartition_for_compute, get_shuffle_partitions
from hoopline.sources.workspace import stage

_VALID_VECTOR_SQL = """
    vec_id IS NOT NULL
    AND forall(embedding, value -> abs(value) < double('inf')) AND exists(embedding, value -> value != 0)"""

_MIN_SHARD_ROWS = 1024
_INITIAL_CANDIDATE_FACTOR = 4

# Estimates are summed in tiles small enough to fit in the CPU cache.
_QUERY_BATCH_SIZE = 32
_CODE_BATCH_SIZE = 1024

# Lookup table from a code byte to the eight signs it encodes.
_BYTE_SIGN_TABLE = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
)


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for vector quantisation and search.

    Attributes:
        min_bits: Minimum code length in bits. Above this, codes have one bit per dimension.
        confidence: Width of the error bounds in standard deviations. Wider bounds improve recall but rerank more.
        max_components: Limit on the vector components that a task holds per shard and per query block.
        max_sample_rows: Maximum number of rows sampled to compute the centroid.
    """

    min_bits: int = 128
    confidence: float = 2.5
    max_components: int = 1 << 22
    max_sample_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Quantiser:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, settings: IndexSettings) -> Quantiser:
        """Compute the centroid of a sample of unit vectors and generate a random rotation for byte-aligned codes."""
        dimension = sample.shape[1]
        num_bits = 8 * math.ceil(max(dimension, settings.min_bits) / 8)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(settings.seed).standard_normal((num_bits, dimension))
        )
        return cls(sample.sum(axis=0) / max(len(sample), 1), rotation)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's packed sign bits, ``scale`` and ``shift`` bias corrections, and error ``spread``."""
        residuals = unit_vectors - self.centre
        num_bits = len(self.rotation)
        rotated = residuals @ self.rotation.T
        squared_norms = (residuals**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        spread = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        code = np.packbits(rotated > 0, axis=1)
        return {
            "code": code,
            "scale": scale,
            "shift": residuals @ self.centre,
            "spread": spread,
        }

    def estimate(
        self, encoded: dict[str, np.ndarray], unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each unit vector's estimated cosine similarities to the encoded vectors, with standard errors."""
        for start in range(0, len(unit_vectors), _QUERY_BATCH_SIZE):
            batch = unit_vectors[start : start + _QUERY_BATCH_SIZE]
            residuals = batch - self.centre
            for query, residual, sign_products in zip(
                batch,
                residuals,
                _compute_sign_dot_products(
                    encoded["code"], self.rotation @ residuals.T
                ),
            ):
                estimates = (
                    encoded["scale"] * sign_products
                    + encoded["shift"]
                    + self.centre @ query
                )
                yield estimates, encoded["spread"] * np.linalg.norm(residual)


@dataclass(frozen=True)
class VectorIndex:
    """A staged table of all valid vectors with their codes, correction factors and shard assignments."""

    rows: DataFrame
    shards: int
    quantiser: Quantiser
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Build an index from ``vec_id`` and ``embedding``. Duplicate rows are kept as separate candidates."""
        valid_vectors = _filter_valid_vectors(vectors)
        row_count, dimension = valid_vectors.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        sample = (
            bounded_sample(
                valid_vectors, "vec_id", settings.max_sample_rows, settings.seed
            )
            .toArrow()
            .sort_by("vec_id")
        )
        quantiser = Quantiser.fit(
            _to_unit_vectors(sample["embedding"], dimension), settings
        )
        parallelism = min(
            get_shuffle_partitions(vectors.sparkSession), row_count // _MIN_SHARD_ROWS
        )
        num_shards = max(
            math.ceil(row_count * dimension / settings.max_components), parallelism, 1
        )

        @F.arrow_udf("code binary, scale double, shift double, spread double")
        def encode(embeddings: pa.Array) -> pa.Array:
            encoded = quantiser.encode(_to_unit_vectors(embeddings, dimension))
            encoded["code"] = pa.array(map(bytes, encoded["code"]), pa.binary())
            return pa.record_batch(encoded).to_struct_array()

        encoded = valid_vectors.withColumn("coded", encode("embedding")).select(
            "vec_id", "embedding", "coded.*"
        )
        rows = stage(
            with_sql_columns(
                encoded, shard=f"int(monotonically_increasing_id() % {num_shards})"
            )
        )
        return cls(rows, num_shards, quantiser, settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        A query never matches its own id, and ties are broken by the smaller id. Queries are deduplicated by id,
        keeping the smallest vector.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        quantiser = self.quantiser
        settings = self.settings
        queries = stage(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(*aliased_exprs(embedding="min(embedding)"))
        )
        num_blocks = max(
            math.ceil(
                queries.count() * len(quantiser.centre) / settings.max_components
            ),
            1,
        )
        query_side = with_sql_columns(
            queries, block=f"int(pmod(xxhash64(vec_id), {num_blocks}))"
        )
        query_side = with_sql_columns(
            query_side, shard=f"explode(sequence(0, {self.shards - 1}))"
        )
        index_side = with_sql_columns(
            self.rows, block=f"explode(sequence(0, {num_blocks - 1}))"
        )

        def find_nearest(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, quantiser, k, settings.confidence)

        query_side, index_side = (
            repartition_for_compute(side, "shard", "block").groupBy("shard", "block")
            for side in (query_side, index_side)
        )
        candidates = query_side.cogroup(index_side).applyInArrow(
            find_nearest, "query_id long, vec_id long, score double"
        )
        ranked = with_sql_columns(
            candidates,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
        )
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "embedding"], "vectors")
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _VALID_VECTOR_SQL
    )


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """L2-normalise the vectors in double precision and return their first ``dimension`` components."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    # Scaling by a power of two is exact and avoids overflow or underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimension]


def _compute_sign_dot_products(codes: np.ndarray, rotated: np.ndarray) -> np.ndarray:
    """Return one row per column of ``rotated``, containing its dot product with each code's sign vector.

    The codes stay packed: each byte indexes a 256-row lookup table of partial dot products.
    """
    lookup_tables = (_BYTE_SIGN_TABLE @ rotated.reshape(codes.shape[1], 8, -1)).astype(
        np.float32
    )
    dot_products = np.empty((rotated.shape[1], len(codes)), np.float32)
    for start in range(0, len(codes), _CODE_BATCH_SIZE):
        tile = slice(start, start + _CODE_BATCH_SIZE)
        dot_products[:, tile] = sum(
            table.take(column, axis=0)
            for table, column in zip(lookup_tables, codes[tile].T)
        ).T
    return dot_products


def _select_top_k_candidates(
    ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of possible top-``k`` rows. Identical vectors tie, so only their ``k + 1`` smallest ids qualify."""
    as_bytes = (
        np.ascontiguousarray(unit_vectors)
        .view(f"V{unit_vectors.itemsize * unit_vectors.shape[1]}")
        .ravel()
    )
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    pairs, pair_indices = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_inverse=True
    )
    rank_in_group = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    return rank_in_group[pair_indices] <= k


def _search_shard(
    block: pa.Table, shard: pa.Table, quantiser: Quantiser, k: int, confidence: float
) -> pa.Table:
    num_bits, dimension = quantiser.rotation.shape
    ids = shard["vec_id"].to_numpy()
    unit_vectors = _to_unit_vectors(shard["embedding"], dimension)
    encoded = {name: shard[name].to_numpy() for name in ("scale", "shift", "spread")}
    encoded["code"] = np.frombuffer(
        b"".join(shard["code"].to_pylist()), np.uint8
    ).reshape(-1, num_bits // 8)
    eligible_mask = _select_top_k_candidates(ids, unit_vectors, k)
    ids, unit_vectors, encoded = (
        ids[eligible_mask],
        unit_vectors[eligible_mask],
        {name: encoded[name][eligible_mask] for name in encoded},
    )
    query_ids = block["vec_id"].to_numpy()
    queries = _to_unit_vectors(block["embedding"], dimension)
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, (estimates, std_errors) in zip(
        query_ids, queries, quantiser.estimate(encoded, queries)
    ):
        rerank_mask = ids != query_id
        if np.count_nonzero(rerank_mask) > _INITIAL_CANDIDATE_FACTOR * k:
            estimates[~rerank_mask] = -np.inf
            initial_candidates = np.argpartition(
                estimates, -_INITIAL_CANDIDATE_FACTOR * k
            )[-_INITIAL_CANDIDATE_FACTOR * k :]
            rerank_mask = (
                estimates + confidence * std_errors
                >= np.sort(unit_vectors[initial_candidates] @ query)[-k] - 1e-9
            )
            rerank_mask[initial_candidates] = True
        candidates = np.flatnonzero(rerank_mask)
        # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
        scores = (unit_vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
