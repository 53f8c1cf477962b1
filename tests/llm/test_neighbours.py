"""Tests approximate nearest-neighbour search against exact pairwise cosine similarity."""

import math

import numpy as np
import pytest

from hoopline.llm import jobs
from hoopline.llm.neighbours import IndexSettings, Quantiser, VectorIndex
from hoopline.sources.tables import create_small_dataframe
from tests.llm.corpus import read_table_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(results, vectors):
    similarities = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    np.fill_diagonal(similarities, -np.inf)
    assert all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id], abs=1e-12)
        for row in results
    )
    true_neighbours = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 50)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert len(results) == len(true_neighbours)
    return len(true_neighbours & {(row.query_id, row.vec_id) for row in results}) / len(
        true_neighbours
    )


def test_job_achieves_high_recall(spark, data_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(data_dir, "embeddings")]
    )
    assert (
        compute_recall(jobs.nearest_embeddings(spark, data_dir).collect(), vectors)
        >= 0.95
    )


def test_recall_stays_high_with_many_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(1).normal(0.8, 1, (3000, 24))
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    index = VectorIndex.build(
        df, IndexSettings(max_components=50 * 24, max_sample_rows=100)
    )
    assert index.shards == 60
    assert (
        compute_recall(index.search(df.filter("vec_id % 50 = 0"), 5).collect(), vectors)
        >= 0.97
    )


def test_estimates_are_unbiased_and_error_bounds_prune_most_candidates():
    unit_vectors = normalize_vectors(
        np.random.default_rng(2).normal(0.5, 1, (20_000, 128))
    )
    quantiser = Quantiser.fit(unit_vectors[:1000], IndexSettings())
    encoded = quantiser.encode(unit_vectors[1:])
    (estimates, std_errors), exact = (
        next(quantiser.estimate(encoded, unit_vectors[:1])),
        unit_vectors[1:] @ unit_vectors[0],
    )
    z_scores = (estimates - exact) / std_errors
    assert (
        encoded["code"].shape[1] == 16
        and abs(z_scores.mean()) < 0.05
        and 0.9 < z_scores.std() < 1.05
    )
    assert (estimates + 2.5 * std_errors >= np.sort(exact)[-5]).mean() < 0.1


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [2.0]),
        (10, [2.0]),
        (11, [1e300, 0.0]),
        (9, [-1.0, 1.0]),
    ]
    tied_rows = [(vec_id, [3.0, 4.0]) for vec_id in range(200, 100, -1)]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows + tied_rows, SCHEMA),
        "score",
        "shard",
        "code",
        "rank",
    )
    index = VectorIndex.build(df)

    results = (
        index.search(df.filter("vec_id <= 10 AND vec_id != 9"), 3)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (10, 1, 11, 1.0),
        (10, 2, 101, 0.6),
        (10, 3, 102, 0.6),
    ]
    assert index.search(df.filter("vec_id = 9"), 500).count() == 103
    assert (
        index.search(df.limit(0), 5).isEmpty()
        and VectorIndex.build(df.limit(0)).search(df, 5).isEmpty()
    )


def test_identical_vectors_return_lowest_ids_excluding_duplicate_self_matches(spark):
    rows = [
        *[(0, [3.0, 4.0])] * 30,
        *((vec_id, [3.0, 4.0]) for vec_id in range(1, 300)),
        (300, [1.0, 0.0]),
    ]
    df = create_small_dataframe(spark, rows, SCHEMA)
    results = (
        VectorIndex.build(df)
        .search(df.filter("vec_id IN (0, 299)"), 3)
        .orderBy("query_id", "rank")
    )
    assert [row.vec_id for row in results.collect()] == [1, 2, 3, 0, 0, 0]
