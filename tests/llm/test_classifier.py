"""Tests for the classifier's components against their definitions, and for end-to-end held-out accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from leafline.llm import classifier, queries
from leafline.llm.rows import bounded_sample
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_df,
    edge_case_rows,
    random_prose,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def test_log_count_ratios_match_hand_computed_values():
    ratios = classifier.log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])], np.array([1, 1, -1])
    )
    expected = [
        math.log(3 / 6 / (1 / 5)),
        math.log(2 / 6 / (2 / 5)),
        math.log(1 / 6 / (2 / 5)),
        0,
    ]
    assert ratios[:4].tolist() == pytest.approx(expected)


def test_dual_coordinate_descent_converges_to_minimum(monkeypatch):
    monkeypatch.setattr(classifier, "TOLERANCE", 1e-5)
    monkeypatch.setattr(classifier, "MAX_PASSES", 3000)
    rng = np.random.default_rng(1)
    feature_mask = rng.random((60, 5)) < 0.4
    scales = np.array([1.5, -0.5, 2, 0, -1], np.float32)
    norms = np.linalg.norm(feature_mask * scales, axis=1, keepdims=True)
    assert (norms == 0).any()
    features = feature_mask * scales / np.where(norms > 0, norms, 1)
    signs = np.sign(features @ [1, -2, 0, 0, 3] + 0.5 + rng.normal(size=60))
    weights, bias = classifier.dual_coordinate_descent(
        list(map(np.flatnonzero, feature_mask)), scales, signs, 0.5
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - signs * (features @ params[:5] + params[5]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) < objective(solution + perturbation) + 1e-4
        for perturbation in rng.normal(0, 0.02, (500, 6))
    )


def test_learns_from_word_order_alone(spark):
    rng = random.Random(0)
    true_labels = {doc_id: rng.randrange(2) for doc_id in range(400)}
    phrases = ("good not and bad quite", "bad not and good quite")
    docs = documents(
        spark,
        [
            (doc_id, f"{random_prose(doc_id, 18)} {phrases[label]}")
            for doc_id, label in true_labels.items()
        ],
    )
    model = classifier.fit(docs, make_labels_df(spark, list(true_labels.items())[:300]))
    scores = classifier.score(docs.filter("doc_id >= 300"), model).collect()
    assert sum((score > 0.5) == true_labels[doc_id] for doc_id, score in scores) >= 98


def test_bounded_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark, [(doc_id % 3, f"{doc_id:010}") for doc_id in range(100)] * 2
    )
    assert (
        bounded_sample(docs, 30, 1000).count() == 30
        and bounded_sample(docs, 30, 125).count() == 12
    )
    assert collect_multiset(bounded_sample(docs, 30, 1000), "text") == collect_multiset(
        bounded_sample(docs.repartition(7), 30, 1000), "text"
    )


def test_margins_match_dense_reference_model(spark, monkeypatch):
    monkeypatch.setattr(classifier, "TOLERANCE", 1e-5)
    monkeypatch.setattr(classifier, "MAX_PASSES", 3000)
    rng = random.Random(0)
    words = ["good", "Fine.", "bad", "BUY!", "42"]
    labels = np.arange(40) % 2
    texts = [
        rng.choices(words, [1 + label, 1 + label, 2 - label, 2 - label, 1], k=8)
        for label in labels
    ]

    def extract_ngrams(tokens: list[str]) -> set:
        word_shapes = [
            "".join(
                "a" if c.islower() else "A" if c.isupper() else c for c in (w[0], w[-1])
            )
            for w in tokens
        ]
        shape_tokens = [
            (shape, word == prev_word)
            for shape, word, prev_word in zip(word_shapes, tokens, ["", *tokens])
        ]
        ngram_specs = [
            (tokens, 1),
            (tokens, 2),
            (shape_tokens, 1),
            (shape_tokens, 2),
            (shape_tokens, 3),
        ]
        return {
            tuple(symbols[start : start + n])
            for symbols, n in ngram_specs
            for start in range(len(symbols) - n + 1)
        }

    vocabulary = list(set().union(*map(extract_ngrams, texts[:30])))
    feature_mask = np.array(
        [[ngram in extract_ngrams(text) for ngram in vocabulary] for text in texts]
    )
    neg_counts, pos_counts = (
        1 + feature_mask[:30][labels[:30] == label].sum(axis=0) for label in (0, 1)
    )
    scaled = feature_mask * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    vectors = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(40)]
    )
    signed_vectors = (vectors * (2 * labels[:, None] - 1))[:30]
    duals = np.zeros(30)
    for _ in range(20_000):
        duals = np.clip(
            duals + (1 - signed_vectors @ (duals @ signed_vectors)) / 60, 0, 1
        )

    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    model = classifier.fit(
        docs, make_labels_df(spark, list(enumerate(labels[:30].tolist())))
    )
    scores = np.array(sorted(classifier.score(docs, model).collect()))[:, 1]
    margins = (np.log(scores / (1 - scores)) - model.intercept) / model.slope
    assert margins == pytest.approx(vectors @ (duals @ signed_vectors), abs=1e-3)


def test_oversized_documents_do_not_dominate_training_sample(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents").select("doc_id", "text")
    labels = queries.read(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    large_docs = spark.range(-3, 0).selectExpr(
        "id", "repeat('1234 5678\\n', 400000) AS text"
    )
    training_sets = (
        (docs, labels),
        (docs.union(large_docs), labels.union(large_docs.selectExpr("id", "0"))),
    )
    models = (
        classifier.fit(*training_set, max_bytes=4_100_000)
        for training_set in training_sets
    )
    before, after = (
        set(collect_multiset(classifier.filter_by_score(docs, model, 0.3), "doc_id"))
        for model in models
    )
    assert len(before ^ after) < 0.01 * docs.count()


def test_handles_edge_case_inputs(spark):
    spam_rows = [(doc_id, "BUY!! NOW!! " * doc_id) for doc_id in range(1, 21)]
    clean_rows = [(doc_id, random_prose(doc_id)) for doc_id in range(21, 61)]
    labels = [(doc_id, int(doc_id > 20)) for doc_id in range(1, 61)] * 2
    labels += [(None, 0), (100, 1), (103, None), (104, 7), (105, 0), (105, 1), (999, 0)]
    docs = documents(
        spark,
        [*edge_case_rows(), *spam_rows, *clean_rows],
        "label score key size features",
    )
    model = classifier.fit(docs, make_labels_df(spark, labels))
    scores = classifier.score(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[100] == dict(scores)[101] == dict(scores)[102]
    filtered_df = classifier.filter_by_score(docs, model, 0.3)
    assert filtered_df.dtypes == docs.dtypes and set(
        collect_multiset(docs, "doc_id", "text")
        - collect_multiset(filtered_df, "doc_id", "text")
    ) == set(spam_rows)


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (1, 0.7, 1), (0, 0, 0.3)]
)
def test_handles_missing_labels_or_single_class(spark, label, low, high):
    docs = documents(spark, [(doc_id, random_prose(doc_id)) for doc_id in range(12)])
    model = classifier.fit(
        docs, make_labels_df(spark, [(doc_id, label) for doc_id in range(9)])
    )
    assert all(
        low <= row.score <= high for row in classifier.score(docs, model).collect()
    )
    assert classifier.score(documents(spark, []), model).collect() == []


def test_quality_scores_are_accurate_on_held_out_documents(
    spark, sample_dir, corpus_db
):
    true_labels = dict(corpus_db.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, table) for table in ("documents", "labels")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    assert np.array_equal(
        queries.quality_model(docs, labels).weights,
        queries.quality_model(docs, flipped_labels).weights,
    )


@pytest.mark.parametrize("n_labels", [0, 30])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, n_labels):
    docs = documents(
        spark,
        [
            (doc_id, random_prose(doc_id) if doc_id % 2 else "BUY!! " * doc_id)
            for doc_id in range(40)
        ],
    )
    model = classifier.fit(
        docs,
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(n_labels)]),
    )
    model.save(spark, str(tmp_path))
    loaded = classifier.Classifier.load(spark, str(tmp_path))
    assert collect_multiset(classifier.score(docs, loaded)) == collect_multiset(
        classifier.score(docs, model)
    )
