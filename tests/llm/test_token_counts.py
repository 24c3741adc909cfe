"""Test token counts against an independent unigram tokenizer with the same vocabulary."""

import os
import random
import re
from collections import Counter

import pytest
from tokenizers.models import Unigram

from leafline.llm import queries, token_counts
from tests.llm.corpus import (
    Rows,
    collect_multiset,
    documents,
    edge_case_rows,
    random_words,
)

PRE_TOKEN_PATTERN = re.compile(
    r" ?[^\x20\x09-\x0D]+| +(?![^\x20\x09-\x0D])|[\x09-\x0D]"
)


def reference_token_counts(rows: Rows, pieces: dict[str, float]) -> Counter:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_pieces, *pieces.items()], 0, True)
    expected = Counter()
    for doc_id, text in rows:
        pre_tokens = PRE_TOKEN_PATTERN.findall(" " + text if text else "")
        n_tokens = sum(
            len(model.tokenize(pre_token)) * n
            for pre_token, n in Counter(pre_tokens).items()
        )
        expected[doc_id, len((text or "").encode()), len(pre_tokens), n_tokens] += 1
    return expected


def test_trie_prefers_optimal_over_greedy_segmentation_and_shares_prefixes():
    trie = token_counts.PrefixTrie(
        {"a": -1, "b": -3, "c": -3, "d": -3, "ab": -1, "bcd": -2}
    )
    assert [
        trie.count(word.encode()) for word in ("abcd", "abc", "ab", "abé", "abcd")
    ] == [2, 2, 1, 3, 2]
    assert len(trie) == 5


@pytest.mark.parametrize("max_trie_nodes", [50, token_counts.MAX_TRIE_NODES])
def test_edge_cases_match_reference_across_trie_sizes(spark, max_trie_nodes):
    rng = random.Random(0)
    subwords = [
        f" {word}"[start : start + rng.randint(1, 5)]
        for word in random_words(0, 300)
        for start in (0, 1)
    ]
    pieces = {piece: -rng.uniform(2, 9) for piece in [*subwords, *"aeiou ", "  "]}
    rows = [*edge_case_rows(), (1, "  ka   lo \n\n mi\t</s>  "), (2, " ")]
    result = token_counts.count_tokens(
        documents(spark, rows, "n_tokens n_bytes"), pieces, max_trie_nodes
    )
    assert collect_multiset(result) == reference_token_counts(rows, pieces)
    assert token_counts.count_tokens(documents(spark, []), pieces).collect() == []


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model"
)
def test_document_tokens_matches_reference_with_public_vocabulary(
    spark, sample_dir, sample_rows
):
    pieces = token_counts.read_pieces()
    assert pieces[" the"] > pieces[" theory"] and "<s>" not in pieces
    assert collect_multiset(
        queries.document_tokens(spark, sample_dir)
    ) == reference_token_counts(sample_rows, pieces)


def test_long_word_token_count_is_exact_with_bounded_trie_size():
    trie = token_counts.PrefixTrie({"a": -2.0, "b": -2.0, "ab": -3.0, "aba": -3.5})
    depth = token_counts.MAX_TRIE_DEPTH
    # No piece spans "aa" or the two-byte "é", so each "abaé" is tokenized as "aba" plus two byte-fallback tokens.
    for n in (1, depth // 4 - 1, depth // 4, depth // 4 + 1, 50_000):
        assert trie.count(("abaé" * n).encode()) == 3 * n
        assert trie.count(b"aba" * 2 * n) == 2 * n
    assert len(trie) < 2 * depth
