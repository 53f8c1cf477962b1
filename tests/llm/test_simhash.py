"""Tests that SimHash fingerprints, near-duplicate pairs and groups match a brute-force reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hoopline.llm import jobs
from hoopline.llm.components import find_connected_components
from hoopline.llm.simhash import drop_near_duplicates, group_near_duplicates
from hoopline.llm.vantage_trees import ShardTrees, find_close_pairs, find_spanning_edges
from hoopline.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)


def plain_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance=3):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
    ).tolist()


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


@pytest.fixture(scope="module")
def clustered():
    """Return random fingerprints with near neighbours, one dense cluster, and a group sharing the low 32 bits."""
    rng = random.Random(5)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(1500)]
    fingerprints = {
        0,
        2**64 - 1,
        *base_fingerprints,
        *(flip_random_bits(value, rng.randint(1, 5)) for value in base_fingerprints),
    }
    fingerprints |= {
        flip_random_bits(base_fingerprints[0], rng.randint(1, 4)) for _ in range(700)
    }
    fingerprints |= {rng.getrandbits(20) << 32 for _ in range(700)}
    return sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())


@pytest.mark.parametrize(("distance", "shard_rows"), [(3, 200), (3, 10_000), (4, 700)])
def test_vantage_tree_pairs_match_brute_force(spark, clustered, distance, shard_rows):
    fingerprints_df = create_small_dataframe(spark, zip(clustered), "fingerprint long")
    expected = [
        (clustered[a], clustered[b])
        for a, b in find_pairs_within_distance(
            [value % 2**64 for value in clustered], distance
        )
    ]
    assert (
        sorted(
            map(
                tuple, find_close_pairs(fingerprints_df, distance, shard_rows).collect()
            )
        )
        == expected
    )
    edges = find_spanning_edges(fingerprints_df, distance, shard_rows).collect()
    assert smallest_reachable(clustered, edges) == smallest_reachable(
        clustered, expected
    )


def test_shard_size_and_replication_are_bounded():
    fingerprints = np.random.default_rng(6).integers(0, 2**64, 200_000, np.uint64)
    shard_sizes = np.bincount(
        np.concatenate(
            [
                shards
                for shards, _ in ShardTrees.fit(fingerprints[:6400], 64, 3).route(
                    fingerprints
                )
            ]
        )
    )
    assert shard_sizes.max() < 2 * 2000 and shard_sizes.sum() < 7 * len(fingerprints)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges_df = create_small_dataframe(
        spark,
        [*zip(chain, chain[1:]), (200, 201), (201, 200), (300, 300)],
        "left long, right long",
    )
    assert sorted(map(tuple, find_connected_components(edges_df).collect())) == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]


def test_simhash_job_matches_brute_force(spark, small_dir):
    fingerprints = [
        plain_fingerprint(row["text"])
        for row in read_table_rows(small_dir, "documents")
    ]
    roots = smallest_reachable(
        range(len(fingerprints)), find_pairs_within_distance(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        sorted(map(tuple, jobs.simhash_groups(spark, small_dir).collect())) == expected
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = generate_prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        "two words",
        generate_prose(2),
        generate_prose(2),
        generate_prose(3),
        generate_prose(4),
        generate_prose(4),
    ]
    ids = [*range(8), None, 9, 9, 9, None, None]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, ids), "fingerprint", "row_key", "component_id"
    )

    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_near_duplicates(documents_df).collect()
    ]
    expected = zip(
        ids,
        map(plain_fingerprint, texts),
        [0, 0, 0, 3, 4, 5, 6, 6, 4, 9, 9, 9, None, None],
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)

    rows = documents_df.collect()
    expected_rows = [rows[index] for index in (0, 3, 4, 5, 6, 9, 11, 12)]
    assert sorted(drop_near_duplicates(documents_df).collect(), key=str) == sorted(
        expected_rows, key=str
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        drop_near_duplicates(make_documents(spark, [])).isEmpty()
        and group_near_duplicates(make_documents(spark, [])).isEmpty()
    )
