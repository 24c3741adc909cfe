"""Test substring deduplication against a reference that indexes every word n-gram."""

import itertools
import random
from collections import Counter

import pytest

from leafline.llm import plain_sql, queries
from leafline.llm.parcels import TaskLimits
from leafline.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    Rows,
    collect_multiset,
    documents,
    edge_case_rows,
    random_words,
    split_words,
)


def reference_dedup(rows: Rows, width: int) -> Counter:
    def get_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(split_words(text)[offset:] for offset in range(width))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    expected = Counter()
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = tuple(
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        )
        expected[
            doc_id, len(split_words(text)), len(removed_positions), remaining_words
        ] += 1
    return expected


def summarize_dedup_result(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in rows
    )


@pytest.mark.parametrize(
    "width, direct_buckets", [(1, 100), (6, 1), (13, 100), (13, 1)]
)
def test_finds_maximal_repeats_at_any_offset_with_two_word_vocabulary(
    spark, width, direct_buckets
):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    result = remove_repeats(
        documents(spark, rows), width, TaskLimits(600, 40, direct_buckets)
    ).collect()
    assert summarize_dedup_result(result) == reference_dedup(rows, width)
    padded_words = {
        doc_id: [(doc_id,), *split_words(text), (doc_id,)] for doc_id, text in rows
    }
    for row in result:
        assert (
            len({pos for start, end, *_ in row.repeats for pos in range(start, end)})
            == row.n_removed
        )
        assert all(
            a.start < b.start and a.end < b.end
            for a, b in itertools.pairwise(row.repeats)
        )
        for start, end, source_id, source_start in row.repeats:
            span = padded_words[row.doc_id][start : end + 2]
            source_span = padded_words[source_id][source_start:][: end + 2 - start]
            assert source_id < row.doc_id and span[1:-1] == source_span[1:-1]
            assert (
                span[0] != source_span[0] and span[-1] != source_span[-1]
            ), "the repeat could be extended"


def test_exact_duplicate_is_single_repeat_despite_earlier_partial_matches(spark):
    words = [f"w{i}" for i in range(100)]
    passages = (words[40:60], words[45:70], words[:15], words[85:], words, words)
    docs = documents(spark, list(enumerate(map(" ".join, passages))))
    repeats_by_doc = dict(remove_repeats(docs).select("doc_id", "repeats").collect())
    assert repeats_by_doc[4] == [
        (0, 15, 2, 0),
        (40, 60, 0, 0),
        (45, 70, 1, 0),
        (85, 100, 3, 0),
    ]
    assert repeats_by_doc[5] == [(0, 100, 4, 0)]


def test_extends_match_to_full_repeat_and_keeps_twelve_word_overlap(spark):
    source_words = [f"w{i}" for i in range(100)]
    rows = [
        (1, " ".join(source_words)),
        (2, "a\nb " + "  ".join(source_words[3:64]) + " c\n"),
        (3, " ".join(source_words[7:19])),
    ]
    result = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert (result[2].text, [tuple(repeat) for repeat in result[2].repeats]) == (
        "a\nb c\n",
        [(2, 63, 1, 3)],
    )
    assert [(result[doc_id].text, result[doc_id].repeats) for doc_id in (1, 3)] == [
        (rows[0][1], []),
        (rows[2][1], []),
    ]


def test_keeps_shared_passage_only_in_first_document(spark):
    passage = random_words(0, 60)
    rows = [
        (doc_id, " ".join([f"x{doc_id}"] * (doc_id % 9) + passage))
        for doc_id in range(1, 2001)
    ]
    result = remove_repeats(
        documents(spark, rows), sizes=TaskLimits(shard_bytes=50_000)
    )
    assert collect_multiset(result, "n_removed") == {(0,): 1, (60,): 1999}


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "no words", "empty"]
)
def test_edge_cases_match_reference(spark, rows):
    docs = documents(spark, rows, "shard content n_words repeats")
    assert summarize_dedup_result(remove_repeats(docs).collect()) == reference_dedup(
        rows, 13
    )


def test_repeated_passages_matches_reference_sql(spark, sample_dir, corpus_db):
    expected = Counter(corpus_db.sql(plain_sql.REPEATED_PASSAGES_SQL).fetchall())
    assert collect_multiset(queries.repeated_passages(spark, sample_dir)) == expected
