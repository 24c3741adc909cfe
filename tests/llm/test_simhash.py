"""Test SimHash clustering against bit-by-bit reference fingerprints and an all-pairs comparison."""

import itertools
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from leafline.llm import queries, simhash
from leafline.llm.components import connected_components
from tests.llm.corpus import (
    Rows,
    ascii_lower,
    collect_multiset,
    documents,
    make_df,
    edge_case_rows,
    random_prose,
    split_words,
)


@cache
def plain_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        larger, smaller = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    }


def reference_clusters(rows: Rows) -> Counter:
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    pairs = itertools.combinations_with_replacement(range(len(rows)), 2)
    expected = Counter()
    for cluster in reference_components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ):
        min_doc_id = min(
            (rows[member][0] for member in cluster if rows[member][0] is not None),
            default=None,
        )
        expected.update(
            (rows[member][0], f"{fingerprints[member]:016x}", min_doc_id)
            for member in cluster
        )
    return expected


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so small shuffles still run as many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("radius, tile_size", [(0, 64), (2, 1), (2, 1024), (3, 8)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(600):
        parent = fingerprints[2] if rng.random() < 1 / 3 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = sorted(set(fingerprints))
    fingerprints_df = make_df(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        fingerprint=pa.int64(),
    )
    actual_edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.link_fingerprints(
            fingerprints_df, radius, tile_size
        ).collect()
    ]
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert reference_components(actual_edges) == reference_components(expected_edges)


def test_connected_components_of_long_chain_star_and_pairs(uncoalesced):
    chain = random.Random(0).sample(range(-3000, 3000, 2), 3000)
    star_edges = [(1, leaf) for leaf in range(3, 3000, 2)]
    pairs = [(-n, -n - 2) for n in range(1, 99, 4)]
    edges = [*zip(chain, chain[1:]), *star_edges, *pairs]
    actual = connected_components(
        make_df(uncoalesced, edges, a=pa.int64(), b=pa.int64())
    ).collect()
    assert reference_components(actual) == reference_components(edges)
    assert Counter(Counter(row.component for row in actual).values()) == Counter(
        map(len, reference_components(edges))
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_inputs(spark, rows):
    actual = simhash.cluster_near_duplicates(
        documents(spark, rows, "fingerprint component_id key")
    ).collect()
    assert Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == reference_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = random_prose(1, 3000)
    expected = [
        (1, original),
        (3, random_prose(3)),
        (3, random_prose(4)),
        (None, random_prose(5)),
        (6, None),
    ]
    duplicates = [
        (2, original + " more"),
        (None, original),
        (3, random_prose(3)),
        (None, random_prose(5)),
        (7, " "),
        (7, " "),
    ]
    docs = documents(spark, expected + duplicates, "key doc stays")
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes and collect_multiset(
        result, "doc_id", "text"
    ) == Counter(expected)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert collect_multiset(
        queries.near_copies(spark, sample_dir)
    ) == reference_clusters(sample_rows)
