"""Find exact and fuzzy matches of benchmark text in documents using q-gram lemma filtering and banded alignment.

Both sides are normalised by lowercasing and collapsing each run of non-alphanumeric characters to one
space. A *passage* starts at every character of a benchmark item. By the q-gram lemma, a passage of length
``n`` that occurs with ``k`` edits shares at least ``n + 1 - q (k + 1)`` q-grams with the text, all on
``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in bands of ``2k`` diagonals that overlap by
half, and only the regions that reach the threshold are aligned. The filter has no false negatives.

Each distinct passage is indexed once, even if several items contain it. Runs of such passages are *segments*.
"""

import math
import mmap
import pickle
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, size, sort_array, xxhash64

from leafline.llm.rows import select_ids_and_texts
from leafline.llm.texts import (
    balanced_slices,
    group_records_by_text,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    make_text_udf,
    window_hashes,
)
from leafline.storage.filesystem import Folder
from leafline.storage.scratch import create_scratch_folder

# Number of benchmark characters indexed per block. The index uses about 50 bytes per character.
BLOCK_CHARS = 1 << 21

# Batch sizes for filtering shared q-grams and for aligning candidate regions.
HITS_AT_ONCE, REGIONS_AT_ONCE = 1 << 17, 1 << 14

# Every Nth region is aligned first. Regions between the exact matches found cannot change the result and are skipped.
PREFILTER_STRIDE = 16

# Code point ranges, as start/end pairs, of scripts written without spaces between words: Thai and Lao, Myanmar,
# Khmer, kana and Han, and the supplementary Han planes.
UNSPACED_SCRIPTS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
    0x20000,
    0x40000,
)

_GAP, _END_OF_TEXT = ord(" "), 0

# Match arrays have one row per field and one column per match. Start and end are positions in the normalised texts.
_MATCH_FIELDS = ("owner", "item", "n_items", "edits", "start", "end")
_LEAK_TYPE = pa.struct(
    dict.fromkeys(("item_id", "edits", "start", "end", "n_items"), pa.int64())
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching benchmark text.

    A passage has ``passage_chars`` characters and matches with up to ``max_edits`` edits. A shorter item is a single
    passage with proportionally fewer edits. An item shorter than ``min_fuzzy_chars`` must match exactly and in full,
    and on word boundaries if its script uses spaces.
    """

    passage_chars: int = 64
    max_edits: int = 5
    min_fuzzy_chars: int = 24
    q: int = 9

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_fuzzy_chars <= self.passage_chars
            or self.max_edits < 0
        ):
            raise ValueError(
                "Expected 0 < q <= min_fuzzy_chars <= passage_chars and max_edits >= 0"
            )
        if self.q * (self.max_edits + 1) > self.passage_chars:
            raise ValueError(
                "With so many edits a passage need not share any q-gram; choose a smaller q"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edits allowed for each passage length, capped so that at least one q-gram stays intact."""
        return np.minimum(
            lengths * self.max_edits // self.passage_chars, lengths // self.q - 1
        )


def _as_string(chars: np.ndarray) -> str:
    return chars.astype("<u4").tobytes().decode("utf-32-le")


class _NormalisedTexts:
    """A batch of normalised, zero-terminated texts, stored as code points in ``chars`` with offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        strings = [(text or b"").decode(errors="replace") + " " for text in raw]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        lookup = np.zeros(max(128, code_points.max(initial=0) + 1), np.uint32)
        for code_point in [
            *range(128),
            *np.unique(code_points[code_points > 127]).tolist(),
        ]:
            lookup[code_point] = (
                ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else _GAP
            )
        normalised = lookup.take(code_points)
        is_alnum = normalised != _GAP
        keep_mask = is_alnum | np.roll(is_alnum, 1)
        self._raw_bounds = sizes_to_offsets(np.fromiter(map(len, strings), np.int64))
        normalised[self._raw_bounds[1:] - 1], keep_mask[self._raw_bounds[1:] - 1] = (
            _END_OF_TEXT,
            True,
        )
        self._origins = np.flatnonzero(keep_mask)
        self.chars, self.bounds = normalised[self._origins], np.searchsorted(
            self._origins, self._raw_bounds
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def inside(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Clamp each position to the bounds of the corresponding text."""
        return np.clip(
            positions, self.bounds[text_indices], self.bounds[text_indices + 1] - 1
        )

    def original(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Map normalised positions back to offsets in the original texts."""
        return self._origins[positions] - self._raw_bounds[text_indices]


def _find_unique_segments(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Deduplicate passages into segments, returning each one's start, length, item and number of items sharing it."""
    padded_offsets = sizes_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = mix64(
        chars[concat_ranges(starts, lengths)]
    )
    n_passages = np.diff(padded_offsets) - width + 1
    items = np.repeat(np.arange(len(starts)), n_passages)
    positions = concat_ranges(starts, n_passages)
    hashes = window_hashes(padded, width)[
        concat_ranges(padded_offsets[:-1], n_passages)
    ]
    _, first_indices, passage_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    first_indices.sort()
    n_items = np.bincount(
        np.unique(passage_ids * len(padded_offsets) + items) // len(padded_offsets)
    )[passage_ids[first_indices]]
    items = items[first_indices]
    positions = positions[first_indices]
    start_mask = (np.diff(positions, prepend=-2) != 1) | (
        np.diff(n_items, prepend=0) != 0
    )
    ends = (
        positions[np.roll(start_mask, -1)]
        + np.minimum(lengths, width)[items[start_mask]]
    )
    return np.stack(
        [
            positions[start_mask],
            ends - positions[start_mask],
            items[start_mask],
            n_items[start_mask],
        ]
    )


class _QGramIndex:
    """An inverted q-gram index over a set of segments of the benchmark's ``chars``."""

    def __init__(self, chars: np.ndarray, segments: np.ndarray, rule: MatchRule):
        self.rule = rule
        self.chars = chars
        self.step = max(rule.max_edits, 1)
        self.starts, lengths, self.items, self.n_items = np.ascontiguousarray(segments)
        self.widths = np.minimum(lengths, rule.passage_chars)
        self.last_offsets = lengths - self.widths
        self.budgets = rule.edit_budget(self.widths)
        self.thresholds = self.widths + 1 - rule.q * (self.budgets + 1)

        positions = concat_ranges(self.starts, lengths - rule.q + 1)
        self.slot_bits = min(len(positions).bit_length() + 4, 24)
        slots = self._slots(window_hashes(chars, rule.q)[positions])
        segments = np.repeat(np.arange(len(lengths)), lengths - rule.q + 1)
        # Sort so that the first entry of each slot has the lowest threshold.
        order = np.lexsort((self.thresholds[segments], slots))
        self.places = positions[order].astype(np.int32)
        self.segments = segments[order].astype(np.int32)
        self.slot_offsets = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)

    def _slots(self, qgram_hashes: np.ndarray) -> np.ndarray:
        """Map q-gram hashes to hash table slots. Collisions count as hits, which can only add candidate regions."""
        return qgram_hashes >> np.uint32(32 - self.slot_bits)

    def _hits(
        self, chars: np.ndarray, qgram_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shared q-grams as text positions and index entries, in batches that overlap enough to hold any match.

        Positions with too few nearby hits are dropped first, so an isolated common word is never expanded.
        """
        slots = self._slots(qgram_hashes).astype(np.intp)
        max_match_len = self.rule.passage_chars + self.rule.max_edits
        slot_starts = self.slot_offsets[slots]
        slot_sizes = self.slot_offsets[1:][slots] - slot_starts
        positions = np.flatnonzero(slot_sizes > 0)
        positions = positions[chars[positions] != _END_OF_TEXT]
        n_nearby = np.searchsorted(
            positions, positions + max_match_len
        ) - np.searchsorted(positions, positions - max_match_len)
        positions = positions[
            n_nearby >= self.thresholds[self.segments[slot_starts[positions]]]
        ]
        slot_starts = slot_starts[positions]
        slot_sizes = slot_sizes[positions]
        for batch in balanced_slices(slot_sizes, HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + max_match_len),
            )
            yield np.repeat(positions[batch], slot_sizes[batch]), concat_ranges(
                slot_starts[batch], slot_sizes[batch]
            )

    def _regions(
        self, text: _NormalisedTexts, positions: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the regions that pass the q-gram filter as (text index, segment, passage offset, lowest diagonal)."""
        segments = self.segments[entries]
        offsets = self.places[entries] - self.starts[segments]
        n_half_bands = (len(text.chars) + len(self.chars)) // self.step + 3
        half_bands = (
            segments * np.int64(n_half_bands)
            + (positions - offsets + len(self.chars)) // self.step
            + 1
        )

        # Prune bands below the threshold over the whole segment (nearly all), as none of their passages can reach it.
        sorted_half_bands = np.sort(half_bands)
        required_indices = (
            np.arange(len(sorted_half_bands))
            + self.thresholds[sorted_half_bands // n_half_bands]
            - 1
        )
        candidate_bands = np.unique(
            sorted_half_bands[
                np.append(sorted_half_bands, np.iinfo(np.int64).max).take(
                    required_indices, mode="clip"
                )
                <= sorted_half_bands + 1
            ]
        )
        is_candidate = pc.is_in(
            half_bands, pa.array(np.append(candidate_bands, candidate_bands + 1))
        ).to_numpy(zero_copy_only=False)
        hits = np.stack(
            [
                offsets[is_candidate],
                half_bands[is_candidate],
                text.owners(positions[is_candidate]),
            ]
        )
        hits = np.hstack([hits, hits - [[0], [1], [0]]])
        offsets, bands, text_indices = hits[:, np.lexsort(hits)]

        # Each hit is the first hit for a range of passages. Keep those with enough later hits to reach the threshold.
        segments = bands // n_half_bands
        is_first = (np.diff(bands, prepend=-1) != 0) | (
            np.diff(text_indices, prepend=-1) != 0
        )
        groups = np.cumsum(is_first)
        threshold_indices = np.arange(len(bands)) + self.thresholds[segments] - 1
        first_offsets = (
            offsets.take(threshold_indices, mode="clip")
            + self.rule.q
            - self.widths[segments]
        )
        first_offsets = np.maximum(
            first_offsets, np.where(is_first, 0, np.roll(offsets, 1) + 1)
        )
        n_passages = np.maximum(
            np.minimum(offsets, self.last_offsets[segments]) - first_offsets + 1, 0
        )
        n_passages *= (
            np.append(groups, 0).take(threshold_indices, mode="clip") == groups
        )
        regions = np.stack(
            [
                text_indices,
                segments,
                first_offsets,
                (bands % n_half_bands - 1) * self.step - len(self.chars),
            ]
        )
        regions = np.repeat(regions, n_passages, axis=1)
        regions[2] = concat_ranges(first_offsets, n_passages)
        return regions

    def _align(
        self, text: _NormalisedTexts, chars: np.ndarray, regions: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return (text index, segment, edits, end) for the regions within the edit budget."""
        text_indices, segments, offsets, diagonals = regions
        band_width = 2 * self.step
        rows = np.arange(self.rule.passage_chars + 2 * self.step)[:, None]
        positions = np.clip(
            diagonals + offsets + rows,
            text.bounds[text_indices] - 1,
            text.bounds[text_indices + 1] - 1,
        )
        window = chars[positions]
        passage = self.chars.take(self.starts[segments] + offsets + rows, mode="clip")
        widths = self.widths[segments]
        insertion_costs = rows[:band_width].astype(np.int16)
        costs, final_costs = np.zeros((2, band_width, len(segments)), np.int16)
        for row in range(widths.max(initial=0)):
            next_costs = costs + (window[row : row + band_width] != passage[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = (
                np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
            )
            np.copyto(final_costs, costs, where=widths == row + 1)
        matches = np.stack(
            [
                text_indices,
                segments,
                final_costs.min(axis=0),
                diagonals + offsets + widths + final_costs.argmin(axis=0),
            ]
        )
        return matches[:, matches[2] <= self.budgets[segments]]

    def _verify(
        self, text: _NormalisedTexts, chars: np.ndarray, regions: np.ndarray
    ) -> np.ndarray:
        """Align the candidate regions, skipping those between exact matches of the same segment in the same text."""

        def align_in_batches(mask: np.ndarray) -> np.ndarray:
            batches = np.array_split(
                regions[:, mask], mask.sum() // REGIONS_AT_ONCE + 1, axis=1
            )
            return np.hstack([self._align(text, chars, batch) for batch in batches])

        text_indices, segments, offsets, diagonals = regions
        pair_keys, pair_indices = np.unique(
            text_indices * len(self.starts) + segments, return_inverse=True
        )
        is_sampled = np.arange(len(text_indices)) % PREFILTER_STRIDE == 0
        sampled_matches = align_in_batches(is_sampled)
        exact_matches = sampled_matches[:, sampled_matches[2] == 0]
        min_ends = np.full(len(pair_keys), len(chars))
        max_ends = np.zeros(len(pair_keys), np.int64)
        for ufunc, bound in ((np.minimum, min_ends), (np.maximum, max_ends)):
            ufunc.at(
                bound,
                np.searchsorted(
                    pair_keys, exact_matches[0] * len(self.starts) + exact_matches[1]
                ),
                exact_matches[3],
            )
        ends = diagonals + offsets + self.widths[segments]
        is_outside = (ends < min_ends[pair_indices]) | (
            ends + 2 * self.step > max_ends[pair_indices]
        )
        return np.hstack([sampled_matches, align_in_batches(is_outside & ~is_sampled)])

    def search(
        self, text: _NormalisedTexts, chars: np.ndarray, qgram_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the matches in ``chars``, a partly masked copy of ``text.chars``, given the text's q-gram hashes."""
        matches = [np.empty((4, 0), np.int64)]
        for hits in self._hits(chars, qgram_hashes):
            matches.append(self._verify(text, chars, self._regions(text, *hits)))
        text_indices, segments, edits, ends = np.hstack(matches)
        span = text.inside(ends - self.widths[segments], text_indices), text.inside(
            ends, text_indices
        )
        return np.stack(
            [text_indices, self.items[segments], self.n_items[segments], edits, *span]
        )


def _is_spaced_letter(chars: np.ndarray) -> np.ndarray:
    return (chars > _GAP) & (
        np.searchsorted(UNSPACED_SCRIPTS, chars, side="right") % 2 == 0
    )


class _BenchmarkBlock:
    """A block of benchmark items, with q-gram indexes (most shared segments first) and an automaton for short items."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        normalised = _NormalisedTexts(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        chars = normalised.chars
        starts = normalised.bounds[:-1]
        lengths = np.diff(normalised.bounds) - 1
        lengths -= (lengths > 0) & (chars[starts + lengths - 1] == _GAP)

        fuzzy_items = np.flatnonzero(lengths >= rule.min_fuzzy_chars)
        segments = _find_unique_segments(
            chars, starts[fuzzy_items], lengths[fuzzy_items], rule.passage_chars
        )
        segments[2], tiers = fuzzy_items[segments[2]], np.ceil(np.log2(segments[3]))
        self.indexes = [
            _QGramIndex(chars, segments[:, tiers == tier], rule)
            for tier in np.unique(tiers)[::-1]
        ]

        self.short = ahocorasick.Automaton()
        for item in np.flatnonzero(
            (lengths > 0) & (lengths < rule.min_fuzzy_chars)
        ).tolist():
            phrase = _as_string(chars[starts[item] :][: lengths[item]])
            first_item, n_items, _ = self.short.get(phrase, (item, 0, 0))
            self.short.add_word(phrase, (first_item, n_items + 1, len(phrase)))
        self.short.make_automaton()

    def _short_matches(self, text: _NormalisedTexts) -> np.ndarray:
        hits = self.short.iter(_as_string(text.chars)) if len(self.short) else ()
        last_positions, items, n_items, lengths = np.fromiter(
            ((last_pos, *item) for last_pos, item in hits), (np.int64, 4)
        ).T
        starts = last_positions + 1 - lengths
        ends = last_positions + 1
        splits_word = [
            _is_spaced_letter(text.chars[[boundaries - 1, boundaries]]).all(axis=0)
            for boundaries in (starts, ends)
        ]
        matches = np.stack(
            [text.owners(starts), items, n_items, np.zeros_like(items), starts, ends]
        )
        return matches[:, ~np.any(splits_word, axis=0)]

    def leaks(self, text: _NormalisedTexts, qgram_hashes: np.ndarray) -> pa.Table:
        """Return one row per leak, with its text index as ``owner``. Matched spans are masked for later indexes."""
        matches = [self._short_matches(text)]
        masked_chars = text.chars.copy()
        for index in self.indexes:
            *_, starts, ends = spans = _merge_matches(
                index.search(text, masked_chars, qgram_hashes)
            )
            masked_chars[concat_ranges(starts, ends - starts)] = _END_OF_TEXT
            matches.append(spans)
        text_indices, items, n_items, edits, *span = _merge_matches(np.hstack(matches))
        columns = [
            self.item_ids.take(items),
            edits,
            *(text.original(bound, text_indices) for bound in span),
            n_items,
        ]
        return pa.table([text_indices, *columns], ["owner", *_LEAK_TYPE.names])


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge the matches of each text and item into one, with the fewest edits and the widest span."""
    grouped = pa.table(list(matches), _MATCH_FIELDS).group_by(_MATCH_FIELDS[:3])
    merged = grouped.aggregate([("edits", "min"), ("start", "min"), ("end", "max")])
    return np.stack(
        [
            merged[name].to_numpy()
            for name in (*_MATCH_FIELDS[:3], "edits_min", "start_min", "end_max")
        ]
    )


def _load_mmap_block(name: str, bounds: list[tuple[int, int]]) -> _BenchmarkBlock:
    with open(SparkFiles.get(name), "rb") as file:
        content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    pickled, *buffers = (content[start:end] for start, end in bounds)
    return pickle.loads(pickled, buffers=buffers)


def _distribute_block(
    spark: SparkSession, block: _BenchmarkBlock
) -> Callable[[], _BenchmarkBlock]:
    """Send a block to the executors as a file and return its loader. Workers on a host share one memory-mapped copy."""
    buffers = []
    name = f"benchmark-{uuid.uuid4().hex}"
    parts = [
        cloudpickle.dumps(block, protocol=5, buffer_callback=buffers.append),
        *map(bytes, buffers),
    ]
    padded_parts = [part + bytes(-len(part) % 8) for part in parts]
    folder = Folder(spark, create_scratch_folder(spark, "index"))
    folder.publish(name, b"".join(padded_parts))
    spark.sparkContext.addFile(f"{folder.address}/{name}")
    starts = sizes_to_offsets([len(part) for part in padded_parts]).tolist()
    return partial(
        _load_mmap_block,
        name,
        [(start, start + len(part)) for start, part in zip(starts, parts)],
    )


def _build_leaks_column(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> Column:
    """Build a column of the leaks in ``text``. Each text is read and normalised once for all benchmark blocks."""
    items = (
        benchmark.filter("text IS NOT NULL")
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    n_blocks = max(
        math.ceil(
            items.selectExpr("coalesce(sum(length(text)), 0)").first()[0] / block_chars
        ),
        1,
    )
    block_id = pmod(xxhash64("text"), lit(n_blocks))
    blocks = (
        _BenchmarkBlock(items.filter(block_id == i).toArrow(), rule)
        for i in range(n_blocks)
    )
    block_loaders = [
        _distribute_block(benchmark.sparkSession, block) for block in blocks
    ]

    def search(texts: pa.Array) -> pa.Array:
        text = _NormalisedTexts(texts)
        qgram_hashes = window_hashes(text.chars, rule.q)
        leaks = pa.concat_tables(
            [load_block().leaks(text, qgram_hashes) for load_block in block_loaders]
        ).sort_by("owner")
        fields = {name: leaks[name].combine_chunks() for name in _LEAK_TYPE.names}
        return group_records_by_text(leaks["owner"].to_numpy(), len(texts), **fields)

    return make_text_udf(search, pa.list_(_LEAK_TYPE))("text")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``leaks``: the ``benchmark`` items (``item_id``, ``text``) with a passage found in it.

    Each leak has the ``item_id``, the minimum ``edits`` over its passages, and the code point offsets of the
    ``start`` of the first match and the ``end`` of the last, accurate to within the edit budget. Text shared by
    ``n_items`` items in a block, such as a preamble, is reported as one leak under the smallest of their ids, and
    its span is not attributed to any other item. Items with no alphanumeric characters are ignored, duplicate items
    count once, and an empty benchmark produces no leaks. Whether a document has a leak never depends on
    ``block_chars``.

    Null and empty texts have no leaks, and long texts are searched in full. Every row gets a result, even if its
    id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    return select_ids_and_texts(docs).select(
        "doc_id",
        sort_array(_build_leaks_column(benchmark, rule, block_chars)).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return only the rows for which ``find_leaks`` reports no leaks."""
    return docs.filter(size(_build_leaks_column(benchmark, rule, BLOCK_CHARS)) == 0)
