"""Tests for the q-gram filter and banded alignment against a brute-force alignment of all passages and texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from leafline.llm import decontamination, queries
from leafline.llm.decontamination import MatchRule, drop_contaminated, find_leaks
from tests.llm.corpus import (
    Rows,
    collect_multiset,
    documents,
    make_df,
    edge_case_rows,
    random_prose,
)


def normalize_text(text: str | None) -> str:
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_edit_distance(passages: list[str], text: str) -> int:
    chars = np.array([*text], "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), int)
    for row, passage_chars in enumerate(zip(*passages), 1):
        step_costs = np.minimum(
            costs[:, :-1] + (chars != np.array(passage_chars)[:, None]),
            costs[:, 1:] + 1,
        )
        costs = (
            np.minimum.accumulate(
                np.insert(step_costs, 0, row, axis=1) - offsets, axis=1
            )
            + offsets
        )
    return costs.min()


def reference_leaks(rows: Rows, items: Rows, rule: MatchRule) -> set:
    expected = set()
    for item_id, item in (
        (item_id, normalize_text(text).strip()) for item_id, text in items
    ):
        if len(item) < rule.min_fuzzy_chars:
            expected |= {
                (doc_id, item_id, 0)
                for doc_id, text in rows
                if f" {item} " in f" {normalize_text(text)} "
            }
            continue
        width = min(len(item), rule.passage_chars)
        for doc_id, text in rows:
            edits = min_edit_distance(
                [item[start : start + width] for start in range(len(item) - width + 1)],
                normalize_text(text),
            )
            if edits <= min(
                width * rule.max_edits // rule.passage_chars, width // rule.q - 1
            ):
                expected.add((doc_id, item_id, edits))
    return expected


def benchmark(spark, items: Rows):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def collect_leaks(leaks_df) -> set:
    return {
        (row.doc_id, leak.item_id, leak.edits)
        for row in leaks_df.collect()
        for leak in row.leaks
    }


def corrupt_text(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply ``n_edits`` random character deletions, substitutions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", text[pos] + "q"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 3, 12, 4), MatchRule(40, 0, 20, 12)]
)
def test_find_leaks_has_no_false_negatives_or_false_positives(spark, monkeypatch, rule):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 100)
    rng = random.Random(rule.q)
    items = [
        (item_id, random_prose(item_id, n_words))
        for item_id, n_words in enumerate((1, 4, 7, 10, 14))
    ]
    rows = []
    for doc_id in range(150):
        excerpt = rng.choice(items[1:])[1][rng.choice([0, rng.randrange(12)]) :]
        excerpt = excerpt[: rng.choice([rule.passage_chars, 999])]
        quote = corrupt_text(excerpt, rng.randrange(11), rng) + rng.choice(
            ["", "", f" {items[0][1]}", f"x{items[0][1]}"]
        )
        rows.append(
            (
                doc_id,
                random_prose(1000 + doc_id, rng.randrange(3))
                + quote
                + random_prose(2000 + doc_id, rng.randrange(3)),
            )
        )
    expected = reference_leaks(rows, items, rule)
    assert 10 < len(expected) < 140
    assert (
        collect_leaks(
            find_leaks(
                documents(spark, rows), benchmark(spark, items), rule, block_chars=150
            )
        )
        == expected
    )


def test_locates_leak_ignoring_case_and_punctuation(spark):
    item = "Which moon of the ringed planet hides a salty ocean beneath its icy southern crust"
    quote = item.upper().replace(" ", " -\n")
    rows = [(1, f"😀 Quiz: {quote}? Think."), (2, item[:41]), (3, item[41:])]
    leaks_by_doc = dict(
        find_leaks(
            documents(spark, rows).coalesce(1), benchmark(spark, [(9, item)])
        ).collect()
    )
    assert leaks_by_doc == {1: [(9, 0, 8, 8 + len(quote), 1)], 2: [], 3: []}


def test_short_items_require_full_match_at_word_boundaries(spark):
    items = benchmark(
        spark, [(1, "Who wrote Moby Dick?"), (2, "世界上最高的山是哪一座？")]
    )
    rows = [
        (1, "Q: who wrote MOBY-DICK"),
        (2, "Who wrote Moby Dickens?"),
        (5, "Who wrote Moby"),
        (6, "Dick"),
    ]
    rows += [(3, "请问世界上最高的山是哪一座呢"), (4, "请问Who wrote Moby Dick呢")]
    assert collect_leaks(find_leaks(documents(spark, rows), items)) == {
        (1, 1, 0),
        (3, 2, 0),
        (4, 1, 0),
    }


def test_shared_preamble_is_indexed_and_reported_once(spark):
    preamble = random_prose(5000, 30)
    items = [
        (item_id, f"{preamble} {random_prose(item_id, 20)}")
        for item_id in range(1, 1001)
    ]
    block = decontamination._BenchmarkBlock(
        benchmark(spark, items).toArrow(), MatchRule()
    )
    assert block.indexes[0].n_items.tolist() == [1000]
    rows = [
        (1, preamble),
        (2, items[6][1]),
        (3, items[8][1][len(preamble) - 30 :][:70]),
        (4, random_prose(6000)),
    ]
    leaks_by_doc = dict(
        find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    )
    assert [(leak.item_id, leak.n_items) for leak in leaks_by_doc[1]] == [(1, 1000)]
    assert [(leak.item_id, leak.n_items) for leak in leaks_by_doc[2]] == [
        (1, 1000),
        (7, 1),
    ]
    assert [leak.item_id for leak in leaks_by_doc[3]] == [9] and leaks_by_doc[4] == []


def test_finds_all_documents_matching_overlapping_and_periodic_items_in_one_scan(spark):
    rng, text = random.Random(0), random_prose(1, 50)
    items = [
        *enumerate(text[start : start + 110] for start in range(0, 150, 30)),
        (9, f"Row: {'0,' * 90}"),
    ]
    rows = [
        (offset, corrupt_text(text[offset : offset + 68], rng.randrange(10), rng))
        for offset in range(0, 270, 3)
    ]
    rows += [(-1, "0," * 300), (-2, "0," * 25)]
    expected = {doc_id for doc_id, *_ in reference_leaks(rows, items, MatchRule())}
    for block_chars in (300, 1 << 20):
        leaks_df = find_leaks(
            documents(spark, rows), benchmark(spark, items), block_chars=block_chars
        )
        assert (
            leaks_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
        )
        assert {doc_id for doc_id, *_ in collect_leaks(leaks_df)} == expected


def test_handles_edge_case_inputs(spark):
    rows = edge_case_rows()
    tail = edge_case_rows()[-1][1][-200:]
    items = benchmark(
        spark,
        [
            (1, tail),
            (1, tail),
            (None, random_prose(106)),
            (2, None),
            (3, ""),
            (4, "One"),
            (5, "!?"),
        ],
    )
    docs = documents(spark, rows, "doc leaks item_id")
    leaks_df = find_leaks(docs, items)
    assert leaks_df.count() == len(rows) and collect_leaks(leaks_df) == {
        (109, 1, 0),
        (105, None, 0),
        (103, 4, 0),
    }
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert set(
        collect_multiset(docs, "doc_id", "text")
        - collect_multiset(clean_df, "doc_id", "text")
    ) == {rows[3], rows[-1], (105, random_prose(106))}
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
    assert drop_contaminated(docs, benchmark(spark, [(1, "")])).count() == len(rows)
    assert find_leaks(documents(spark, []), items).collect() == []


def test_rejects_max_edits_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="smaller q"):
        MatchRule(max_edits=7)


def test_benchmark_leaks_returns_exactly_the_quoted_items(
    spark, sample_dir, corpus_db, sample_rows
):
    items = [
        (item_id, normalize_text(text).strip())
        for item_id, text in corpus_db.sql("FROM benchmark").fetchall()
    ]
    texts = [(doc_id, normalize_text(text)) for doc_id, text in sample_rows]
    expected = {
        (doc_id, item_id, 0)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and collect_leaks(queries.benchmark_leaks(spark, sample_dir)) == expected
    )
