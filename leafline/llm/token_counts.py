"""Count tokens with a unigram tokenizer, memoising the dynamic programme across pre-tokens.

A unigram tokenizer segments each pre-token into the pieces with the highest total score. The best score
at a position depends only on the preceding prefix, so each task caches its distinct pre-tokens in a
trie. A node's forward score is computed once for all pre-tokens sharing that prefix, and a terminal
node gives the pre-token's token count. No text is shuffled.
"""

import math
import os
from collections import deque
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from leafline.llm.rows import select_ids_and_texts
from leafline.llm.texts import (
    SPACE,
    binary_array,
    concat_texts,
    is_whitespace,
    text_slices,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARK, UNKNOWN_PENALTY = "▁", 10.0

# A trie of this many nodes uses about 200 MB. A task resets its trie on reaching the limit.
MAX_TRIE_NODES = 1_000_000

# Longer prefixes are rarely shared, so they are scored as usual but not cached.
MAX_TRIE_DEPTH = 256

# (node id, score, token count), the last two for the best segmentation of the node's prefix.
_Node = tuple[int, float, int]
_ROOT: _Node = (0, 0.0, 0)


def read_pieces(path: str | None = None) -> dict[str, float]:
    """The log-probabilities of the ordinary pieces of a SentencePiece model, with spaces as spaces.

    A unigram model states them. A BPE model only ranks its pieces, so they follow Zipf's law by rank.
    The default is ``DEFAULT_MODEL`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to a folder that has {DEFAULT_MODEL}"
        )
    path = path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(scores) + 1)]
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): score
        for piece_id, score in zip(piece_ids, scores)
    }


class PrefixTrie:
    """A character trie of pre-tokens that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, pieces: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES):
        # Index every suffix of every piece, so the backward search for pieces ending at a node can stop early.
        self._endings = {
            piece[start:]: -math.inf for piece in pieces for start in range(len(piece))
        } | dict(pieces)
        self._unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest_piece = max(map(len, pieces), default=1)
        self._max_nodes = max_nodes
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, _Node] = {}
        self._terminals: dict[bytes, int] = {}

    def __len__(self) -> int:
        return len(self._children)

    def count(self, pre_token: bytes) -> int:
        """Return the token count of a UTF-8 pre-token, inserting it on a cache miss."""
        return self._terminals.get(pre_token) or self._insert(pre_token)

    def _insert(self, pre_token: bytes) -> int:
        if len(self._children) >= self._max_nodes:
            self._clear()
        chars = pre_token.decode(errors="replace")
        children = self._children
        node = _ROOT
        ancestors = deque([node], self._longest_piece)
        for end, char in enumerate(chars[:MAX_TRIE_DEPTH], 1):
            edge = node[0] << 21 | ord(char)
            if (node := children.get(edge)) is None:
                node = children[edge] = self._new_node(chars, end, ancestors)
            ancestors.appendleft(node)
        for end in range(MAX_TRIE_DEPTH + 1, len(chars) + 1):
            ancestors.appendleft(self._new_node(chars, end, ancestors))
        _, _, n_tokens = ancestors[0]
        if len(chars) <= MAX_TRIE_DEPTH:
            self._terminals[pre_token] = n_tokens
        return n_tokens

    def _new_node(self, chars: str, end: int, ancestors: deque[_Node]) -> _Node:
        """Score ``chars[:end]`` from its ancestors, nearest first. Ties go to the longest final piece."""
        _, score, count = ancestors[0]
        best_score = score + self._unknown
        n_tokens = count + len(chars[end - 1].encode())
        start = end
        for _, score, count in ancestors:
            start -= 1
            if (piece_score := self._endings.get(chars[start:end])) is None:
                break
            if score + piece_score >= best_score:
                best_score = score + piece_score
                n_tokens = count + 1
        return len(self._children) + 1, best_score, n_tokens


def _count_batch_tokens(texts: pa.Array, trie: PrefixTrie) -> list[np.ndarray]:
    data, offsets = concat_texts(texts, before=b" ")
    is_space = data == SPACE
    is_blank = is_whitespace(data)
    is_control = is_blank & ~is_space
    is_start = (
        is_control
        | np.roll(is_control, 1)
        | (is_space & ~(np.roll(is_space, 1) & np.roll(is_blank, -1)))
    )
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    pre_tokens = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    counts = np.fromiter(
        map(trie.count, pre_tokens.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    pre_token_offsets = np.searchsorted(starts, offsets)
    n_bytes = np.diff(offsets) - 1
    n_tokens = np.add.reduceat(
        counts[pre_tokens.indices.to_numpy()], pre_token_offsets[:-1]
    )
    return [
        n_bytes,
        np.diff(pre_token_offsets) * (n_bytes > 0),
        n_tokens * (n_bytes > 0),
    ]


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return ``n_bytes``, ``n_pre_tokens`` and ``n_tokens`` for each document, all 0 for an empty text.

    A space is prepended to each text. A pre-token is a word with its one leading space, a run of remaining
    spaces, or any other whitespace character. Characters missing from ``pieces`` use byte fallback (one token
    per byte). No special tokens are added, and their literal forms are treated as plain text.

    Null texts count as empty, duplicate rows are kept, other columns are ignored and empty input gives empty output.
    A word of any length is counted exactly, and adds at most ``MAX_TRIE_DEPTH`` nodes to the trie.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(pieces, max_trie_nodes)
        for batch in batches:
            for batch_slice in text_slices(batch["text"]):
                columns = [
                    batch["doc_id"][batch_slice],
                    *_count_batch_tokens(batch["text"][batch_slice], trie),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_bytes", "n_pre_tokens", "n_tokens"]
                )

    return select_ids_and_texts(docs).mapInArrow(
        count_partition,
        "doc_id BIGINT, n_bytes BIGINT, n_pre_tokens BIGINT, n_tokens BIGINT",
    )
