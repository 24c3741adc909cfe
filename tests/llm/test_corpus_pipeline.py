"""Tests that each pipeline stage handles its injected test cases and leaves all other documents unchanged."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, length, repeat

import corpus_pipeline
from leafline.llm import queries
from leafline.storage.scratch import materialize
from tests.llm.corpus import collect_multiset, documents, edge_case_rows, random_prose

CONFLICTING_COLUMNS = "key doc label score leaks secrets fingerprint rate"


def make_documents_df(spark, rows):
    docs = documents(spark, rows, CONFLICTING_COLUMNS)
    return docs.withColumns(
        {"source": expr("string(doc_id % 2)"), "n_chars": length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    spark.range(1, 61).selectExpr(
        "id AS doc_id", "int(id > 20) AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    documents(spark, [(0, random_prose(900, 40))]).toDF(
        "item_id", "text"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, side_tables):
    spam_rows = [(doc_id, "BUY!! NOW!! " * doc_id) for doc_id in range(1, 21)]
    clean_rows = [(doc_id, random_prose(doc_id)) for doc_id in range(21, 61)]
    duplicate = (70, random_prose(21).replace("\n", "  "))
    contaminated = (71, f"{random_prose(71)}\n{random_prose(900, 40)}")
    # The password is a dummy test value.
    unredacted = (72, f"{random_prose(72)} password=notreal123")
    redacted = (72, f"{random_prose(72)} [REDACTED]")
    edge_cases = edge_case_rows()
    blank_rows = [*edge_cases[:3], edge_cases[10]]
    edge_case_duplicates = [edge_cases[6], edge_cases[8], edge_cases[12]]

    docs = make_documents_df(
        spark,
        [*spam_rows, *clean_rows, duplicate, contaminated, unredacted, *edge_cases],
    )
    expected_changes = [
        ([*spam_rows, *blank_rows], []),
        ([duplicate, *edge_case_duplicates], []),
        ([contaminated], []),
        ([unredacted], [redacted]),
    ]
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, expected_changes):
        result = materialize(stage(spark, docs, side_tables))
        before = collect_multiset(docs, "doc_id", "text")
        after = collect_multiset(result, "doc_id", "text")
        assert (before - after, after - before, result.dtypes) == (
            Counter(removed),
            Counter(added),
            docs.dtypes,
        )
        docs = result
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert (
        set()
        < set(
            collect_multiset(
                corpus_pipeline.mix_sources(spark, docs, side_tables), "doc_id", "text"
            )
        )
        <= set(after)
    )


def test_all_stages_handle_30_mb_document(spark, side_tables):
    # The password is a dummy test value.
    page = f"{random_prose(72, 15_000)} password=notreal123\n"
    n_pages = 30_000_000 // len(page)
    docs = make_documents_df(spark, [(72, page)]).withColumn(
        "text", repeat("text", n_pages)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, side_tables))
    assert (
        docs.first().text == page.replace("password=notreal123", "[REDACTED]") * n_pages
    )
    assert (
        corpus_pipeline.mix_sources(spark, docs, side_tables)
        .filter("text LIKE '%password%'")
        .isEmpty()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, side_tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), side_tables
        ).collect()
        == []
    )


def test_sample_output_has_no_duplicates_contamination_spam_or_secrets(
    spark, sample_dir, corpus_db
):
    mixture = dict(
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "text").collect()
    )
    contaminated_rows = (
        queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
        .collect()
    )
    low_quality_rows = corpus_db.sql(
        "SELECT doc_id FROM labels WHERE quality = 0"
    ).fetchall()
    assert len(set(mixture.values())) == len(mixture) > 400
    assert not mixture.keys() & {
        doc_id for (doc_id,) in [*contaminated_rows, *low_quality_rows]
    }
    assert not any('token = "' in text for text in mixture.values())


def test_interrupted_build_resumes_after_completed_stages(
    spark, sample_dir, side_tables, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    expected = corpus_pipeline.run(spark, sample_dir).toArrow().to_pylist()
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_mixture(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    mixture = corpus_pipeline.build_mixture(spark, sample_dir, str(tmp_path))[
        "source_mixing"
    ]
    assert pq.read_table(mixture.location("documents")).to_pylist() == expected

    make_documents_df(spark, [(1, random_prose(1))]).write.parquet(
        f"{side_tables}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.build_mixture(spark, side_tables, str(tmp_path))
