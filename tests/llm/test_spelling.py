"""Test spelling variant grouping against a brute-force single-edit search. All words are synthetic."""

import itertools
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
import pytest

from leafline.llm import spelling
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_df,
    edge_case_rows,
)


def runs_of(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def reference_variants(
    occurrences: Iterable[str],
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
) -> Counter:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if n >= min_count and len(word) >= min_length
    }
    neighbours = defaultdict(set)
    wildcard_index = defaultdict(list)
    for word in counts:
        for pos in range(len(word)):
            wildcard_index[word[:pos], word[pos + 1 :]].append(word)
    for (prefix, suffix), words in wildcard_index.items():
        for a, b in itertools.permutations(
            words + [prefix + suffix] * (prefix + suffix in counts), 2
        ):
            neighbours[a].add(b)
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if form and counts[form] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def make_words_df(spark, occurrences):
    return make_df(
        spark, ((word, "x") for word in occurrences), word=pa.string(), n=pa.string()
    )


def test_variants_match_reference_on_sample_and_edge_cases(spark, sample_rows):
    rows = [
        *sample_rows,
        *edge_case_rows(),
        (7, "ÉCOLIÈRE Écolière×ÿ ÉcoliÈre écolière×ÿ Écolière×ÿ"),
    ]
    words_df = spelling.extract_words(documents(spark, rows, clashing="word run n"), 7)
    expected = reference_variants(word for _, text in rows for word in runs_of(text))
    assert collect_multiset(spelling.group_variants(words_df)) == expected
    assert sum(form is not None for _, form, *_ in expected) > 100


@pytest.mark.parametrize("block_words", [3, 512])
def test_dense_vocabulary_matches_reference_across_block_sizes(spark, block_words):
    rng = random.Random(0)
    # The last two characters map to the same character-count bucket as the first.
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in itertools.product("ab¡😡", repeat=length)
    ]
    occurrences = [
        word
        for word in rng.sample(words, 900)
        for _ in range(rng.choice([1, 1, 2, 4, 9, 20]))
    ]
    result = spelling.group_variants(
        make_words_df(spark, [*occurrences, None, ""]), 0, 1, 2, block_words
    )
    assert collect_multiset(result) == reference_variants(occurrences, 1, 1, 2)


def test_handles_ties_chains_transpositions_and_long_words(spark):
    long_word = "ab" * 300_000
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperet": 2,
        "seperaté": 200,
        "sepaarte": 2,
    }
    counts |= {
        "separatex": 201,
        long_word: 20,
        long_word[1:]: 2,
        long_word[2:] + "ba": 2,
        "onlyonce": 1,
        "short": 9,
    }
    result = spelling.group_variants(make_words_df(spark, Counter(counts).elements()))
    assert collect_multiset(result) == Counter(
        [
            ("separate", None, "separate", 2000, 2, None),
            ("separatex", None, "separatex", 201, 1, None),
            ("seperate", "separate", "separate", 200, 3, 2000),
            ("seperaté", None, "seperaté", 200, 2, None),
            ("seperat", "seperate", "separate", 20, 3, 200),
            ("seperet", "seperat", "separate", 2, 1, 20),
            ("sepaarte", None, "sepaarte", 2, 0, None),
            (long_word, None, long_word, 20, 1, None),
            (long_word[1:], long_word, long_word, 2, 1, 20),
            (long_word[2:] + "ba", None, long_word[2:] + "ba", 2, 0, None),
        ]
    )


def test_standardise_spelling_replaces_whole_words_and_preserves_case(spark):
    roots = [
        ("seperat", "separate"),
        ("separate", "separate"),
        ("écolièr", "écolière"),
        (None, "x"),
        ("y", None),
    ]
    variants = make_df(spark, roots, word=pa.string(), root=pa.string())
    before = "Seperat, SEPERAT;\n9seperat😀 seperately unseperat écolièr Écolièr"
    after = "Separate, SEPARATE;\n9separate😀 seperately unseperat écolière Écolièr"

    def make_rows(text):
        return [
            *edge_case_rows(),
            (1, text),
            (1, text),
            (1, "separate"),
            (None, text),
            (2, f"{text} " * 20_000),
        ]

    docs = documents(spark, make_rows(before), clashing="key doc fixes word root run")
    result = spelling.standardise_spelling(docs, variants)
    assert result.dtypes == docs.dtypes
    assert collect_multiset(result, "doc_id", "text", "fixes.was") == Counter(
        (*row, "fixes") for row in make_rows(after)
    )
    assert spelling.standardise_spelling(docs, variants.limit(0)) is docs
    assert spelling.standardise_spelling(documents(spark, []), variants).collect() == []


def test_standardise_spelling_restores_clean_corpus(spark):
    clean_rows = [
        (doc_id, "Definitely separate, and necessary.") for doc_id in range(40)
    ]
    typo_rows = [(doc_id, "Definately seperate, and necesary.") for doc_id in (0, 1)]
    docs = documents(spark, typo_rows + clean_rows[2:])
    assert collect_multiset(
        spelling.standardise_spelling(
            docs, spelling.group_variants(spelling.extract_words(docs))
        )
    ) == Counter(clean_rows)


def test_empty_input_returns_no_variants(spark):
    assert (
        spelling.group_variants(spelling.extract_words(documents(spark, []))).collect()
        == []
    )


def test_min_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        spelling.group_variants(make_words_df(spark, ["word"]), min_ratio=1)
