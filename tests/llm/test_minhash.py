"""Test MinHash fingerprints and clusters against exact Jaccard similarity. All texts are synthetic."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from leafline.llm import minhash
from leafline.llm.minhash import MinHash
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_df,
    edge_case_rows,
    random_prose,
    random_words,
    split_words,
)


def make_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    )


def jaccard(a: frozenset, b: frozenset) -> float:
    n_shared = len(a & b)
    return n_shared / (len(a) + len(b) - n_shared)


def reference_clusters(rows, min_jaccard: float = 0.8) -> Counter:
    """Cluster rows by the exact Jaccard similarity of every pair sharing a shingle, without fingerprints."""
    shingle_sets = [make_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    clusters = [{i} for i in range(len(rows))]
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(postings, 2)
    }:
        if (
            clusters[a] is not clusters[b]
            and jaccard(shingle_sets[a], shingle_sets[b]) >= min_jaccard
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    cluster_doc_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return Counter(
        (doc_id, min(member_ids, default=None))
        for (doc_id, _), member_ids in zip(rows, cluster_doc_ids)
    )


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    words, rng = list(words), random.Random(seed)
    for position in rng.sample(range(0, len(words), 25), n_edits):
        words[position] = "changed"
    return " ".join(words)


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_rows):
    result = minhash.cluster_similar_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    expected = reference_clusters(sample_rows)
    assert collect_multiset(result, "doc_id", "class_id") == expected
    assert sum(doc_id != class_id for doc_id, class_id in expected) > 20


@pytest.mark.parametrize("tile_texts", [7, 1024])
def test_links_similar_documents_that_do_not_match_bucket_representative(
    spark, tile_texts
):
    base_words = random_words(1, 400)
    chain_words = random_words(2, 900)
    rows = [(i, apply_random_edits(base_words, 8, i)) for i in range(150)]
    rows += [
        (200 + i, apply_random_edits(base_words, 16, 0) + f" tail{i}")
        for i in range(60)
    ]
    rows += [
        (300 + step, " ".join(chain_words[20 * step : 20 * step + 400]))
        for step in range(25)
    ]
    expected = reference_clusters(rows, 0.9)
    assert len({class_id for _, class_id in expected}) > 2
    result = minhash.cluster_similar_documents(
        documents(spark, rows), min_jaccard=0.9, tile_texts=tile_texts
    )
    assert collect_multiset(result, "doc_id", "class_id") == expected


def test_edge_case_rows_and_similarity_at_threshold(spark):
    words = random_words(3, 104)
    rows = [
        *edge_case_rows(),
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
    ]
    rows += [(4, "ONE"), (5, "one two"), (6, random_prose(109, 169_000))]
    result = minhash.cluster_similar_documents(
        documents(spark, rows, clashing="fingerprint class_id node key hub")
    )
    assignments = collect_multiset(result, "doc_id", "class_id")
    assert assignments == reference_clusters(rows)
    assert assignments.keys() >= {
        (2, 1),
        (3, 3),
        (102, 100),
        (103, 4),
        (109, 6),
        (None, None),
    }


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        *edge_case_rows(),
        (None, random_prose(1)),
        (None, random_prose(2) + " more"),
        (8, random_prose(2)),
        (7, random_prose(2) + " other"),
    ]
    docs = documents(spark, rows, clashing="fingerprint keeper identity key doc stays")
    result = minhash.drop_similar(docs)
    expected_ids = (100, 103, 104, 105, -(2**63), 109, 7)
    expected = {row for row in rows if row[0] in expected_ids} | {
        (None, random_prose(107)),
        (None, random_prose(1)),
    }
    assert result.dtypes == docs.dtypes
    assert collect_multiset(result, "doc_id", "text", "key.was") == Counter(
        (*row, "key") for row in expected
    )


def test_jaccard_estimate_is_unbiased(spark):
    word_lists = [random_words(seed, 600) for seed in range(200)]
    pairs = [
        (" ".join(words[:300]), " ".join(words[shift : shift + 300]))
        for shift, words in enumerate(word_lists)
    ]
    pairs += [(None, ""), (random_prose(1), random_prose(2)), (random_prose(3), "")]
    hasher = MinHash()
    pairs_df = make_df(spark, pairs, a=pa.string(), b=pa.string())
    estimate = minhash.estimate_jaccard(
        hasher.fingerprint("a"), hasher.fingerprint("b")
    )
    rows = pairs_df.select(
        "a", "b", estimate, hasher.compare("a", "b")["jaccard"]
    ).collect()
    assert all(
        exact == pytest.approx(jaccard(make_shingles(a), make_shingles(b)))
        for a, b, _, exact in rows
    )
    errors = [estimated - exact for _, _, estimated, exact in rows]
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.16


def test_fingerprints_depend_only_on_text_and_seed(spark):
    def collect_fingerprints(rows, hasher):
        return dict(
            documents(spark, rows)
            .select("doc_id", hasher.fingerprint("text"))
            .collect()
        )

    single = collect_fingerprints([(1, "a b")], MinHash())
    batched = collect_fingerprints(
        [(0, random_prose(0)), (1, "A\n b "), (2, "c")], MinHash()
    )
    assert (
        single[1]
        == batched[1]
        != collect_fingerprints([(1, "a b")], MinHash(seed=1))[1]
    )
    assert len(single[1]) == 250


def test_jaccard_estimate_propagates_nulls(spark):
    pairs_df = make_df(
        spark, [(b"abcd", None), (b"abcd", b"abxd")], a=pa.binary(), b=pa.binary()
    )
    assert collect_multiset(
        pairs_df.select(minhash.estimate_jaccard("a", "b"))
    ) == Counter([(None,), (0.5,)])


def test_empty_input(spark):
    assert minhash.cluster_similar_documents(documents(spark, [])).collect() == []
    assert minhash.drop_similar(documents(spark, [])).collect() == []
