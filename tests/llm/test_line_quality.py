"""Test CRF decoding against exhaustive search, and the quality filter on synthetic pages."""

import itertools
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from leafline.llm import crf, line_quality, plain_sql, queries
from leafline.llm.rows import bounded_sample
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_prose,
    random_words,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model = crf.ChainModel(rng.normal(size=2), rng.normal(size=(2, 2)))
        chains, expected = [
            rng.normal(size=(length, 2)) for length in rng.integers(1, 8, 3)
        ], []
        for chain in chains:
            label_sequences = np.array(
                list(itertools.product((0, 1), repeat=len(chain)))
            )
            transition_scores = model.transitions[
                label_sequences[:, :-1], label_sequences[:, 1:]
            ].sum(axis=1)
            expected += label_sequences[
                np.argmax(label_sequences @ chain @ model.weights + transition_scores)
            ].tolist()
        is_chain_start = np.concatenate(
            [np.arange(len(chain)) == 0 for chain in chains]
        )
        assert model.decode(np.vstack(chains), is_chain_start).tolist() == expected


def test_crf_trained_on_partial_labels_beats_per_line_baseline():
    rng = np.random.default_rng(1)
    true_labels = np.cumsum(rng.random(6000) < 0.05) % 2
    features = np.column_stack(
        [np.ones(6000), true_labels - 0.5 + rng.normal(0, 0.6, 6000)]
    )
    is_chain_start = (np.arange(6000) % 20 == 0) | (rng.random(6000) < 0.02)
    model = crf.fit_crf(
        features[:3000],
        np.where(rng.random(3000) < 0.5, true_labels[:3000], crf.UNKNOWN),
        is_chain_start[:3000],
    )
    assert np.mean((features[:, 1] > 0) == true_labels) < 0.82
    assert (
        np.mean(
            model.decode(features[3000:], is_chain_start[3000:]) == true_labels[3000:]
        )
        > 0.9
    )


def test_filters_documents_by_content_ratio(spark, sample_dir):
    model = line_quality.fit_line_model(queries.read(spark, sample_dir, "documents"))
    menu = "\n".join(" | ".join(random_words(seed, 5)) for seed in range(3))
    texts = [
        f"{menu}\n\n{random_prose(1)}\nA heading\n{random_prose(2)}",
        " ".join(random_words(3, 200)),
        "\n".join(" | ".join(random_words(seed, 5)) for seed in range(30))
        + "\n"
        + random_prose(4, 27),
        random_prose(5).upper().replace(" ", "!! "),
        random_prose(6, 19),
        random_prose(7, 20),
    ]
    actual = (
        line_quality.evaluate_documents(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True, True, False, False, False, True]
    assert [row.base_failed for row in actual] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert (actual[0].boilerplate_lines, actual[2].boilerplate_lines) == (
        [0, 1, 2],
        list(range(30)),
    )


def test_filter_decisions_match_exhaustive_search(spark, sample_dir, sample_rows):
    model = line_quality.fit_line_model(queries.read(spark, sample_dir, "documents"))
    rows = [(doc_id, text) for doc_id, text in sample_rows if text.count("\n") < 9]
    actual = {
        row.doc_id: row
        for row in line_quality.evaluate_documents(
            documents(spark, rows), model
        ).collect()
    }
    for doc_id, text in rows:
        line_lengths = [
            length
            for line in text.split("\n")
            if (length := len("".join(split_words(line))))
        ]
        label_sequences = np.array(
            list(itertools.product((1, 0), repeat=len(line_lengths))), int
        )
        emission_scores = (
            line_quality._LineFeatures(pa.array([text])).features() @ model.weights
        )
        scores = label_sequences @ emission_scores + model.transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(axis=1)
        is_mostly_content = 2 * label_sequences[scores.argmax()] @ line_lengths >= sum(
            line_lengths
        )
        assert actual[doc_id].kept == (
            is_mostly_content and not actual[doc_id].base_failed
        )


@pytest.mark.parametrize("line", ["1234 5678 9012 3456 7890\n", "7\n"])
def test_training_is_robust_to_large_numeric_documents(spark, sample_dir, line):
    docs = queries.read(spark, sample_dir, "documents").select("doc_id", "text")
    numeric_docs = spark.range(-3, 0).select(
        "id", repeat(lit(line), 4_000_000 // len(line))
    )
    assert (
        bounded_sample(docs.union(numeric_docs), 2000, 4 << 20).count()
        == docs.count() + 3
    )
    models = map(line_quality.fit_line_model, (docs, docs.union(numeric_docs)))
    before, after = (
        collect_multiset(line_quality.evaluate_documents(docs, model), "doc_id", "kept")
        for model in models
    )
    assert (before - after).total() < 0.01 * before.total()


@pytest.mark.parametrize(
    "rows",
    [
        [
            *edge_case_rows(),
            (1, "a <b>\na <b>\r\n \n \na <b>"),
            (2, "a " * 8),
            (3, "a " * 9),
        ],
        [(1, None)],
        [],
    ],
    ids=["odd", "no words", "empty"],
)
def test_metrics_match_reference_sql_on_edge_cases(spark, rows):
    docs = documents(spark, rows, "kept measures n_words lines")
    result = line_quality.evaluate_documents(docs, line_quality.fit_line_model(docs))
    db = duckdb.connect()
    texts = pa.array([text for _, text in rows], pa.string())
    db.register("documents", pa.table({"doc_id": np.arange(len(rows)), "text": texts}))
    expected = Counter(
        (rows[i][0], *metrics)
        for i, *metrics in db.sql(plain_sql.TEXT_METRICS_SQL).fetchall()
    )
    assert collect_multiset(result, "doc_id", *METRIC_COLUMNS) == expected
    assert result.filter("kept AND base_failed").isEmpty()


def test_query_matches_reference_sql_and_held_out_labels(spark, sample_dir, corpus_db):
    result = queries.content_verdicts(spark, sample_dir)
    assert collect_multiset(result, "doc_id", *METRIC_COLUMNS) == Counter(
        corpus_db.sql(plain_sql.TEXT_METRICS_SQL).fetchall()
    )
    quality_labels = dict(
        corpus_db.sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    predictions = result.filter("NOT base_failed").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in predictions
                    if quality_labels.get(row.doc_id) == label
                ]
            )
            >= 0.98
        )
