"""Test Poisson resampling against the Poisson PMF and the target source proportions."""

import itertools
import json
import math
from collections import Counter
from functools import reduce

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from leafline.llm import mixing, queries
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_df,
    edge_case_rows,
    uses_python_udf,
)


def make_documents_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_weights_df(spark, rows):
    return make_df(spark, rows, source=pa.string(), weight=pa.float64())


def poisson_pmf(mean: float, count: int) -> float:
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def test_poisson_quantile_for_small_and_large_means(spark):
    cases = list(
        itertools.product(
            [1e-9, 0.3, 1, 7.5, 90, 2000, 50_000], [1e-6, 0.1, 0.5, 0.9, 0.999999]
        )
    )
    cases_df = make_df(spark, [*cases, (0, 0.99)], mean=pa.float64(), u=pa.float64())
    actual = [
        row[0]
        for row in cases_df.select(
            mixing.poisson_quantile(col("mean"), col("u"))
        ).collect()
    ]

    def reference_quantile(mean: float, u: float) -> int:
        cdf = itertools.accumulate(
            poisson_pmf(mean, count) for count in itertools.count()
        )
        return next(count for count, probability in enumerate(cdf) if probability >= u)

    assert actual == [*itertools.starmap(reference_quantile, cases), 0]


def test_mixture_matches_target_proportions_with_poisson_counts_and_seeded_shuffle(
    spark,
):
    rows = [(n, "x" * 9, "web") for n in range(18_000)] + [
        (n, "y" * 19, "books") for n in range(1000)
    ]
    docs = make_documents_df(spark, rows)
    weights = make_weights_df(spark, [("web", 3), ("books", 1), ("absent", 5)])
    mixture = mixing.mix_sources(docs, weights).collect()
    source_counts = Counter(row.source for row in mixture)
    assert (10 * source_counts["web"], 20 * source_counts["books"]) == pytest.approx(
        (150_000, 50_000), rel=0.06
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixture if row.source == "web").values()
    )
    assert [copy_histogram[n] / 18_000 for n in (1, 2, 3)] == pytest.approx(
        [poisson_pmf(5 / 6, n) for n in (1, 2, 3)], abs=0.015
    )
    assert sum(row.source == "books" for row in mixture[:3500]) == pytest.approx(
        500, rel=0.2
    )
    assert mixing.mix_sources(docs.repartition(5), weights).collect() == mixture
    assert mixing.mix_sources(docs, weights, seed=1).collect() != mixture


def test_copy_counts_match_reference_and_distinct_rows_are_sampled_independently(spark):
    rows = [(7, "x" * (n % 3), "ab"[n % 5 == 0], n) for n in range(200)]
    docs = make_df(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        extra=pa.int64(),
    )
    source_sizes = {
        name: sum(len(row[1]) + 1 for row in rows if row[2] == name) for name in "ab"
    }
    expected = Counter()
    for doc_id, text, source, extra in rows:
        metadata_json = json.dumps(
            {"doc_id": doc_id, "source": source, "extra": extra}, separators=(",", ":")
        )
        int_fields = (
            doc_id,
            xxh64_intdigest(text.encode(), 42),
            xxh64_intdigest(metadata_json.encode(), 42),
        )
        hash_inputs = (
            bytes(4),
            *(value.to_bytes(8, "little") for value in int_fields),
            source.encode(),
        )
        u = (
            reduce(lambda seed, data: xxh64_intdigest(data, seed), hash_inputs, 42)
            / 2**64
        )
        cdf = itertools.accumulate(
            poisson_pmf(sum(source_sizes.values()) / 2 / source_sizes[source], n)
            for n in itertools.count()
        )
        expected[extra,] = next(
            count for count, probability in enumerate(cdf) if probability >= u
        )
    mixture = mixing.mix_sources(docs, make_weights_df(spark, [("a", 1), ("b", 1)]))
    assert (
        collect_multiset(mixture, "extra") == +expected
        and len(collect_multiset(mixture, "shuffle_key")) == expected.total()
    )


def test_duplicate_rows_and_tiny_source_get_target_counts_and_unique_shuffle_keys(
    spark,
):
    docs = make_documents_df(spark, [(None, "a", "hot")] * 10_000 + [(1, "b", "tiny")])
    mixture = mixing.mix_sources(
        docs, make_weights_df(spark, [("hot", 1), ("tiny", 1)])
    ).collect()
    for source in ("hot", "tiny"):
        copy_indices = sorted(row["copy"] for row in mixture if row.source == source)
        assert copy_indices == list(range(len(copy_indices))) and len(
            copy_indices
        ) == pytest.approx(5000, rel=0.06)
    assert len({row.shuffle_key for row in mixture}) == len(mixture)


def test_edge_case_inputs(spark):
    source = expr(
        "CASE doc_id WHEN 100 THEN 'zero' WHEN 101 THEN 'unlisted' WHEN 102 THEN 'broken' END"
    )
    docs = documents(
        spark, edge_case_rows(), "doc rate n first copy shuffle_key weight"
    ).withColumn("source", source)
    weights = [
        (None, 1),
        (None, 2),
        ("zero", 0),
        ("broken", math.nan),
        ("broken", -1),
        ("broken", None),
    ]
    mixture = mixing.mix_sources(docs, make_weights_df(spark, weights), epochs=12)
    assert mixture.dtypes == [
        *docs.drop("copy", "shuffle_key").dtypes,
        ("copy", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert set(collect_multiset(mixture, "doc_id", "text")) == set(edge_case_rows()[3:])
    assert mixing.mix_sources(docs, make_weights_df(spark, [])).collect() == []
    empty_df = make_documents_df(spark, [])
    assert (
        mixing.mix_sources(empty_df, mixing.temperature_weights(empty_df, 2)).collect()
        == []
    )


def test_temperature_flattens_source_weights(spark):
    docs = make_documents_df(
        spark, [(1, "x" * 98, "large"), (2, None, "large"), (3, "xxx", None)]
    )
    assert dict(mixing.temperature_weights(docs, 2).collect()) == {"large": 10, None: 2}


def test_query_samples_one_epoch_of_whole_documents_without_python_udfs(
    spark, sample_dir, sample_rows
):
    mixture = queries.source_mixture(spark, sample_dir)
    copy_counts = collect_multiset(mixture, "doc_id", "text")
    assert set(copy_counts) <= set(
        sample_rows
    ) and copy_counts.total() == pytest.approx(len(sample_rows), rel=0.12)
    assert not uses_python_udf(mixture)
