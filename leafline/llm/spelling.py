"""Map rare spelling variants in a corpus to frequent words at edit distance 1.

A single edit moves a word's letter-count vector by a squared distance of at most 2. Within a *block* of
words, the Gram matrix of those vectors gives all pairwise distances in one matrix product. The few candidate
pairs within that bound are then verified character by character.

A block contains words of a given ``length``, plus those one letter longer, that match outside a given span.
An edit within a span must fall in one of its halves, so bisecting spans loses no pairs. Oversized blocks are
bisected until they are small enough, which keeps the work proportional to the vocabulary size.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from leafline.llm.rows import select_ids_and_texts, with_row_key, row_key, store
from leafline.llm.texts import balanced_slices, sizes_to_offsets, concat_ranges
from leafline.operators.skew import skew_aware_join, force_shuffle_join, salted_join

# Word characters: ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

# Blocks with more words than this are split.
BLOCK_WORDS = 512

# Number of hash buckets in a letter-count vector. Collisions never cause a pair at edit distance 1 to be missed.
LETTER_COLUMNS = 64

# Approximate number of array elements processed per chunk.
STEP_SIZE = 1 << 21

_NEIGHBOURS_SCHEMA = "word STRING, n BIGINT, n_near BIGINT, form STRING, form_n BIGINT"


def _extract_letter_runs(min_length: int) -> Column:
    return regexp_extract_all("text", lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0)


def _normalise_run() -> Column:
    alphabet = "".join(map(chr, range(ord("a"), ord("z") + 1)))
    is_ascii = length("run") == octet_length("run")
    return (
        when(is_ascii, lower("run"))
        .otherwise(translate("run", alphabet.upper(), alphabet))
        .alias("word")
    )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each maximal run of at least ``min_length`` ``LETTERS``.

    Null and empty texts have no words, and long texts are read in full. Duplicate rows are each processed. Other
    columns are ignored, and empty input produces empty output.
    """
    tokens = select_ids_and_texts(docs).select(
        "doc_id", explode(_extract_letter_runs(min_length)).alias("run")
    )
    return tokens.select("doc_id", _normalise_run())


def _bisect_spans(entries: DataFrame) -> DataFrame:
    """Emit one row per non-empty half of each span [``first``, ``last``), with its blocking key as ``block``."""
    midpoint = "int((first + last) DIV 2)"
    halves = f"inline(array(struct(first, {midpoint} AS last), struct({midpoint} AS first, last)))"
    block_key = expr(
        "xxhash64(length, first, last, left(word, first), right(word, length - last))"
    )
    return (
        entries.selectExpr("word", "n", "length", halves)
        .filter("first < last")
        .withColumn("block", block_key)
    )


def _build_candidate_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return the span and ``words`` of each block that may contain a pair, with the ``n_short`` shorter words first."""
    by_length = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    pending = _bisect_spans(by_length.selectExpr("*", "0 AS first", "length AS last"))
    completed = []
    while True:
        sizes = pending.filter("last - first > 1").groupBy("block").count()
        oversized = store(sizes.filter(col("count") > block_words))
        if oversized.isEmpty():
            break
        flagged = skew_aware_join(pending, oversized, ["block"], "left")
        completed.append(flagged.filter("count IS NULL").drop("count"))
        pending = _bisect_spans(store(flagged.filter("count IS NOT NULL")))
    return (
        reduce(DataFrame.unionByName, completed, pending)
        .repartition("block")
        .groupBy("block", "length", "first", "last")
        .agg(
            expr(
                "collect_list(struct(word, n)) FILTER (WHERE length(word) = length) AS shorter"
            ),
            expr(
                "collect_list(struct(word, n)) FILTER (WHERE length(word) > length) AS longer"
            ),
        )
        .selectExpr(
            "first",
            "last",
            "size(shorter) AS n_short",
            "concat(shorter, longer) AS words",
        )
        .filter("n_short > 0 AND size(words) > 1")
    )


class _EncodedWords:
    """Words from a batch of blocks, encoded as code points and letter-count vectors."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        bins = (
            np.repeat(np.arange(len(words)) * LETTER_COLUMNS, self.lengths)
            + self.codes % LETTER_COLUMNS
        )
        self.letters = (
            np.bincount(bins, minlength=len(words) * LETTER_COLUMNS)
            .reshape(len(words), -1)
            .astype(float)
        )
        self.norms = np.einsum("ij,ij->i", self.letters, self.letters)

    def close_pairs(self, start: int, short_end: int, end: int) -> Iterator[np.ndarray]:
        """Yield a block's index pairs with squared distance at most 2. Its shorter words precede ``short_end``."""
        for offset in range(
            start, short_end, chunk_rows := STEP_SIZE // (end - start) + 1
        ):
            rows = slice(offset, min(offset + chunk_rows, short_end))
            columns = slice(offset, end)
            gram = self.letters[rows] @ self.letters[columns].T
            a, b = np.nonzero(
                self.norms[rows, None] + self.norms[columns] - 2 * gram <= 2
            )
            yield np.array([a, b])[:, a < b] + offset

    def edit_places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the first mismatch position of each word pair (``a``, ``b``), or -1 if the edit distance exceeds 1.

        Each word in ``b`` must be as long as its counterpart in ``a`` or one longer. A pair is one edit apart if
        the common prefix and suffix cover everything but the edit.
        """
        lengths = self.lengths[a]
        length_diff = self.lengths[b] - self.lengths[a]
        offsets = sizes_to_offsets(lengths)[:-1]
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        a_codes = self.codes[concat_ranges(self.starts[a], lengths)]
        prefix_diff, suffix_diff = (
            a_codes != self.codes[concat_ranges(self.starts[b] + shift, lengths)]
            for shift in (0, length_diff)
        )
        first = np.minimum(
            np.minimum.reduceat(
                np.where(prefix_diff, positions, len(self.codes)), offsets
            ),
            lengths,
        )
        last = np.maximum.reduceat(np.where(suffix_diff, positions, -1), offsets)
        return np.where(last + length_diff <= first, first, -1)


def _find_one_edit_pairs(blocks: pa.RecordBatch, words: pa.Array) -> np.ndarray:
    """Find pairs of ``words`` at edit distance 1. Only the block whose span covers the first mismatch emits a pair."""
    encoded = _EncodedWords(words)
    sizes = blocks["words"].value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    block_bounds = zip(
        offsets[:-1].tolist(),
        (offsets[:-1] + blocks["n_short"].to_numpy()).tolist(),
        offsets[1:].tolist(),
    )
    candidates = np.hstack(
        [pairs for bounds in block_bounds for pairs in encoded.close_pairs(*bounds)]
    )
    first, last = (
        np.repeat(blocks[bound].to_numpy(), sizes) for bound in ("first", "last")
    )
    is_match = np.zeros(candidates.shape[1], bool)
    for chunk in balanced_slices(encoded.lengths[candidates[0]], STEP_SIZE):
        a, b = candidates[:, chunk]
        positions = np.minimum(encoded.edit_places(a, b), encoded.lengths[a] - 1)
        is_match[chunk] = (first[a] <= positions) & (positions < last[a])
    return candidates[:, is_match]


def _summarise_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and most frequent neighbour per block. Pairs are aggregated within the task."""
    for batch in batches:
        sizes = batch["words"].value_lengths().to_numpy().astype(np.int64)
        for chunk in balanced_slices(sizes * (sizes + LETTER_COLUMNS), STEP_SIZE):
            entries = batch["words"][chunk].flatten()
            words, counts = entries.flatten()
            pairs = _find_one_edit_pairs(batch[chunk], words)
            by_frequency = pc.sort_indices(
                entries, [("n", "descending"), ("word", "ascending")]
            ).to_numpy()
            best_rank = np.full(len(words), len(words))
            np.minimum.at(
                best_rank, pairs.ravel(), np.argsort(by_frequency)[pairs[::-1].ravel()]
            )
            n_near = np.bincount(pairs.ravel(), minlength=len(words))
            matched = np.flatnonzero(n_near)
            forms = by_frequency[best_rank[matched]]
            columns = (
                words.take(matched),
                counts.take(matched),
                n_near[matched],
                words.take(forms),
                counts.take(forms),
            )
            yield pa.record_batch(
                list(columns), ["word", "n", "n_near", "form", "form_n"]
            )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve each ``form`` that is itself a variant to the ``root`` of its chain, using pointer doubling."""
    edges = variants.filter("form IS NOT NULL")
    chains = store(
        edges.selectExpr("word AS form", "form AS root").join(
            edges.select("form").distinct(), "form"
        )
    )
    while True:
        extended = store(
            skew_aware_join(chains, chains.toDF("root", "beyond"), ["root"], "left")
        )
        if extended.filter("beyond IS NOT NULL").isEmpty():
            return chains
        chains = extended.selectExpr("form", "coalesce(beyond, root) AS root")


def group_variants(
    words: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Count occurrences in the ``word`` column and map each distinct word to its likely standard spelling.

    Returns one row per word with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.
    ``n_near`` is the number of those words that differ from it by one inserted, deleted or substituted code point.
    The most frequent such neighbour, with ties broken by code point order, becomes its ``form`` if its count,
    ``form_n``, is at least ``min_ratio`` times ``n``. Following ``form`` transitively gives the ``root``, which
    identifies the word's group.

    Null and empty words are skipped, and long words are compared in full. Other columns are ignored, empty input
    produces empty output, and ``block_words`` does not affect the result.
    """
    if not min_ratio > 1:
        raise ValueError(
            "min_ratio must exceed 1, so that no two words are each other's form"
        )
    counts = (
        words.filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = store(counts.filter(col("n") >= min_count))
    by_block = _build_candidate_blocks(vocabulary, block_words).mapInArrow(
        _summarise_neighbours, _NEIGHBOURS_SCHEMA
    )
    candidate = when(
        col("form_n") >= min_ratio * col("n"), expr("struct(-form_n AS rarity, form)")
    )
    variants = store(
        by_block.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(expr("coalesce(sum(n_near), 0) AS n_near"), F.min(candidate).alias("best"))
        .selectExpr("word", "n", "n_near", "best.form", "-best.rarity AS form_n")
    )
    resolved = skew_aware_join(
        variants.filter("form IS NOT NULL"), _resolve_roots(variants), ["form"], "left"
    )
    return resolved.unionByName(
        variants.filter("form IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def _match_case(original: str, replacement: str) -> str:
    """Apply the casing of ``original`` (all caps or initial capital) to the ASCII letters of ``replacement``."""
    n_upper = len(replacement) if original.isupper() else int(original[0].isupper())
    return replacement[:n_upper].encode().upper().decode() + replacement[n_upper:]


def _correct_text(text: str | None, fixes: list[dict] | None) -> str | None:
    if not fixes:
        return None
    replacements = {fix["run"]: _match_case(fix["run"], fix["root"]) for fix in fixes}
    return re.sub(
        f"[{LETTERS}]+", lambda match: replacements.get(match[0], match[0]), text
    )


def _correct_batch(texts: pa.Array, fixes: pa.Array) -> pa.Array:
    return pa.array(
        [
            _correct_text(text.as_py(), doc_fixes.as_py())
            for text, doc_fixes in zip(texts, fixes, strict=True)
        ],
        pa.string(),
    )


def standardise_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return all rows, replacing each token that matches a ``word`` in ``variants`` with that word's ``root``.

    ``variants`` is the output of ``group_variants`` for this or another corpus. Filter it first to exclude rare but
    correct words. Replacements preserve an initial capital or all caps, and the rest of the text is unchanged.

    Each document is joined only to the corrections it needs, so no task has to hold the full vocabulary. Null texts
    stay null, long texts are corrected in full, and ids may be null or duplicated. Other columns are preserved, and
    empty input produces empty output.
    """
    corrections = store(
        variants.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    min_length = corrections.select(F.min(length("word"))).first()[0]
    if min_length is None:
        return docs
    tokens = select_ids_and_texts(docs).select(
        row_key().alias("key"),
        explode(array_distinct(_extract_letter_runs(min_length))).alias("run"),
    )
    misspelt = skew_aware_join(
        tokens.select("*", _normalise_run()), corrections, ["word"]
    )
    fixes = store(
        misspelt.groupBy("key").agg(expr("collect_set(struct(run, root)) AS fixes"))
    )
    # Force a shuffle join: a list of fixes can be as large as its text, so row count does not bound broadcast size.
    joined = salted_join(with_row_key(docs), force_shuffle_join(fixes), ["key"], "left")
    corrected = arrow_udf(_correct_batch, "string")(
        expr("IF(fixes IS NULL, NULL, doc.text)"), "fixes"
    )
    return joined.select(
        col("doc").withField("text", coalesce(corrected, "doc.text")).alias("doc")
    ).select("doc.*")
