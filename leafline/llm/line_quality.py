"""Score documents by their content share, using a conditional random field (CRF) to classify lines.

Viterbi decoding labels each non-blank line as content or boilerplate, so ambiguous lines, such as
headings, take the label of their neighbors. Training is weakly supervised and needs no manual labels:
strict heuristics label the unambiguous lines in a corpus sample, and the CRF learns feature weights from
them to classify the rest. Features describe line structure, not vocabulary, so the model is language-agnostic.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from leafline.llm.crf import UNKNOWN, ChainModel, fit_crf
from leafline.llm.rows import bounded_sample, select_ids_and_texts
from leafline.llm.texts import (
    LINE_FEED,
    Words,
    binary_array,
    coverage_mask,
    is_whitespace,
    records,
    mix64,
    make_text_udf,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"

# Punctuation that is common in prose, and terminal punctuation that ends a line of prose.
PROSE_MARKS, CLOSING_MARKS = b".,'\"-", b".!?\"'"

# A word counts as repeated if it is part of an n-gram of this length that occurs more than once in its text.
REPEAT_WORDS = 8

# Maximum lines per training sequence, and maximum training sequences sampled per text.
TRAINING_LINES, RUNS_PER_TEXT = 16, 2

FEATURES = (
    "bias",
    "length",
    "closed",
    "duplicate",
    "capitals",
    "digits",
    "marks",
    "bare",
    "stutter",
)

_PLAIN, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(5)


def _classify_byte(byte: int) -> int:
    char = bytes([byte])
    if (
        byte > 127
        or char.islower()
        or char in PROSE_MARKS
        or is_whitespace(np.uint8(byte))
    ):
        return _PLAIN
    return (
        _CAPITAL
        if char.isupper()
        else _DIGIT if char.isdigit() else _SYMBOL if char in SYMBOLS else _MARK
    )


_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "content_chars",
)
_METRICS_TYPE = pa.struct(
    {**dict.fromkeys(_COUNTS, pa.int64()), "boilerplate_lines": pa.list_(pa.int64())}
)


class _LineFeatures:
    """Features of the non-blank lines in a batch of texts, stored as arrays with one value per line.

    ``capitals``, ``digits`` and ``marks`` are character ratios. ``bare`` is the fraction of words that start and end
    with a special character, such as separators. ``stutter`` is the fraction of words that repeat the previous word.
    """

    def __init__(self, texts: pa.Array):
        words = self.words = Words(texts)
        self.hashes = words.hashes()
        line_offsets = np.append(0, np.flatnonzero(words.data == LINE_FEED) + 1)
        first_words = np.searchsorted(words.starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(first_words))
        starts = line_offsets[non_blank]
        first_words = first_words[non_blank]
        self.owners = words.owners[first_words]
        self.numbers = (
            non_blank - np.searchsorted(line_offsets, words.bounds)[self.owners]
        )
        self.opens = np.diff(self.owners, prepend=-1) > 0
        self.n_words = np.diff(first_words, append=len(words))

        def count_per_line(
            positions: np.ndarray, line_starts: np.ndarray
        ) -> np.ndarray:
            return np.diff(
                np.searchsorted(positions, line_starts), append=len(positions)
            )

        byte_classes = _CLASSES.take(words.data)
        special = np.flatnonzero(byte_classes != _PLAIN)
        n_capitals, n_digits, n_marks, self.n_symbols = (
            count_per_line(special[byte_classes[special] == kind], starts)
            for kind in (_CAPITAL, _DIGIT, _MARK, _SYMBOL)
        )
        n_continuation_bytes = count_per_line(
            np.flatnonzero(words.data & 0xC0 == 0x80), starts
        )
        self.n_chars = (
            np.add.reduceat(words.ends - words.starts, first_words)
            - n_continuation_bytes
        )

        line_codes = (
            binary_array(words.data, line_offsets)
            .dictionary_encode()
            .indices.to_numpy()[non_blank]
        )
        self.duplicate = np.ones(len(non_blank), bool)
        self.duplicate[
            np.unique(self.owners * len(line_offsets) + line_codes, return_index=True)[
                1
            ]
        ] = False
        last_bytes = words.data[words.ends[first_words + self.n_words - 1] - 1]
        self.closed = np.isin(last_bytes, list(CLOSING_MARKS))
        repeats_previous = self.hashes == np.roll(self.hashes, 1)
        repeats_previous[first_words] = False
        self.stutter = (
            count_per_line(np.flatnonzero(repeats_previous), first_words) / self.n_words
        )
        is_separator = (byte_classes[words.starts] >= _MARK) & (
            byte_classes[words.ends - 1] >= _MARK
        )
        self.bare = (
            count_per_line(np.flatnonzero(is_separator), first_words) / self.n_words
        )
        # Ignore one capital per line: a sentence-initial capital carries no signal, even in a short sentence.
        char_counts = np.stack(
            [np.maximum(n_capitals - 1, 0), n_digits, n_marks + self.n_symbols]
        )
        self.capitals, self.digits, self.marks = char_counts / np.maximum(
            self.n_chars, 1
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix in ``FEATURES`` order, capping length at 100 characters and scaling up ratios."""
        log_length = np.log(np.clip(self.n_chars, 1, 100) / 25)
        ratios = [
            5 * ratio
            for ratio in (
                self.capitals,
                self.digits,
                3 * self.marks,
                self.bare,
                self.stutter,
            )
        ]
        return np.column_stack(
            [np.ones(len(log_length)), log_length, self.closed, self.duplicate, *ratios]
        )

    def clear_cases(self) -> np.ndarray:
        """Return heuristic line labels: 1 for clear content, 0 for clear boilerplate and ``UNKNOWN`` otherwise."""
        is_noisy = (self.marks > 0.12) | (self.capitals > 0.6) | (self.digits > 0.6)
        is_noisy |= (self.bare > 0.3) | (self.stutter > 0.5)
        is_clean = (
            (self.marks < 0.03)
            & (self.capitals < 0.15)
            & (self.digits < 0.15)
            & (self.stutter < 0.15)
        )
        is_boilerplate = (is_noisy & (self.n_words >= 3)) | (
            ~self.closed & (self.duplicate | (self.n_chars < 15))
        )
        is_content = (
            is_clean & ~self.duplicate & (self.n_chars >= np.where(self.closed, 20, 60))
        )
        return np.select([is_boilerplate, is_content], [0, 1], UNKNOWN)

    def offsets(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each text's offset into the selected lines."""
        return np.searchsorted(
            self.owners[selection], np.arange(len(self.words.counts) + 1)
        )


def _sample_examples(texts: pa.Array) -> pa.Array:
    """Sample training sequences by hash, as a flat list per text of each line's label, start flag and features."""
    lines = _LineFeatures(texts)
    sequence_ids, positions = np.divmod(
        np.arange(len(lines.owners)) - lines.offsets()[lines.owners], TRAINING_LINES
    )
    n_sequences = -(-np.diff(lines.offsets()) // TRAINING_LINES)
    length_hashes = mix64(np.diff(lines.words.bounds)).astype(np.uint32)
    is_sampled = (sequence_ids + length_hashes[lines.owners]) % n_sequences[
        lines.owners
    ] < RUNS_PER_TEXT
    examples = np.column_stack([lines.clear_cases(), positions == 0, lines.features()])[
        is_sampled
    ]
    return pa.LargeListArray.from_arrays(
        lines.offsets(is_sampled) * examples.shape[1], examples.ravel()
    )


def fit_line_model(
    docs: DataFrame, max_documents: int = 2000, max_bytes: int = 4 << 20
) -> ChainModel:
    """Fit the line classifier on a sample of at most ``max_documents`` documents and ``max_bytes`` of text.

    Each document contributes at most ``RUNS_PER_TEXT`` line sequences, so long or outlier documents cannot dominate
    training. If the heuristics label no lines in the sample, the model classifies every line as content.
    """
    examples = make_text_udf(_sample_examples, pa.list_(pa.float64()))("text")
    sample = bounded_sample(docs, max_documents, max_bytes)
    table = (
        sample.select(xxhash64("key").alias("rank"), examples.alias("lines"))
        .toArrow()
        .sort_by("rank")
    )
    lines = pc.list_flatten(table["lines"]).to_numpy().reshape(-1, 2 + len(FEATURES))
    return fit_crf(lines[:, 2:], lines[:, 0].astype(int), lines[:, 1] > 0)


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WORDS)
    keys = window_hashes(hashes, REPEAT_WORDS)[starts] + words.owners[starts].view(
        np.uint64
    )
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(zero_copy_only=False)
    return words.count_by_text(
        coverage_mask(starts[is_repeated], REPEAT_WORDS, len(words))
    )


def _compute_metrics(texts: pa.Array, model: ChainModel) -> pa.Array:
    lines = _LineFeatures(texts)
    is_content = model.decode(lines.features(), lines.opens)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.owners, values, len(texts)).astype(np.int64)

    return records(
        n_words=lines.words.counts,
        word_chars=sum_per_text(lines.n_chars),
        n_symbols=sum_per_text(lines.n_symbols),
        n_dup_lines=sum_per_text(lines.duplicate),
        n_repeat_words=_count_repeated_words(lines.words, lines.hashes),
        content_chars=sum_per_text(lines.n_chars * is_content),
        boilerplate_lines=pa.LargeListArray.from_arrays(
            lines.offsets(~is_content), lines.numbers[~is_content]
        ),
    )


def evaluate_documents(
    docs: DataFrame,
    model: ChainModel,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute quality metrics for each document, classify its lines, and flag whether it is ``kept``.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``SYMBOLS``),
    ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words``. ``base_failed`` is set if a
    document has too few words or too many repeated words. Otherwise it is kept if ``content_share``, the fraction
    of word characters on content lines, is at least ``min_content_share``. ``boilerplate_lines`` lists the 0-based
    numbers of the boilerplate lines. A text with no words has a share of 0 and is not kept.

    Null texts are treated as empty, and long texts are not truncated. Each input row produces one output row, even
    if its ID is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    metrics = make_text_udf(partial(_compute_metrics, model=model), _METRICS_TYPE)(
        "text"
    )
    metrics_df = (
        select_ids_and_texts(docs)
        .select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    content_share = col("content_chars") / greatest("word_chars", lit(1))
    return metrics_df.select(
        "doc_id",
        *_COUNTS[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "boilerplate_lines",
    )
