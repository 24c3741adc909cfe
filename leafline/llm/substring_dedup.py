"""Deduplicate substrings across documents, using fixed-size blocks as anchors and keeping the earliest occurrence.

Every document is split into non-overlapping *blocks* of ``(min_words + 1) // 2`` words, so any passage
of ``min_words`` words contains a whole block. The job takes two request/reply rounds and a join.

1. **Anchor.** Index the blocks and probe the index with every sliding window of the same length. A hit
   is a block that also occurs in another document. Short hashes suffice, as hits are verified next.
2. **Extend.** Expand each hit to every window of ``min_words`` words that contains it, and match these
   candidate passages on 128-bit hashes. Matches that are consecutive in both documents are merged
   into *chains*.
3. **Maximise.** A chain ends early if the next words have an even earlier occurrence. Extend it along
   its own diagonal in both directions until the two documents differ; see ``diagonals``.

Each occurrence is matched only to the earliest one rather than pairwise, so even a passage found in a
third of the corpus costs no more than its length in each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from leafline.llm import diagonals, parcels
from leafline.llm.parcels import Columns
from leafline.llm.rows import store
from leafline.llm.texts import (
    Words,
    binary_array,
    concat_texts,
    coverage_mask,
    group_records_by_text,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)

RESULT_SCHEMA = """doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,
    repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT, source_id: BIGINT, source_start: BIGINT>>"""

# Anchor hash bits beyond those needed to index every byte of the corpus, to keep false positives rare.
SPARE_ANCHOR_BITS = 4

# Probe bit flags: the window is a block of some text; the window occurs in multiple texts of its shard.
IS_BLOCK, IS_SHARED = 1, 2

# The odd bases of the two polynomial hashes that identify a passage.
PASSAGE_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Assumed word size, including the space, for sizing buckets. The shortest words give 2.5 times the target load.
BYTES_PER_WORD = 5


def _compress_texts(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    data, offsets = concat_texts(texts)
    return np.diff(offsets), zstandard.compress(data)


class _Shard:
    """A stored shard, decompressed and split into words."""

    def __init__(self, row: pa.Table):
        data = np.frombuffer(zstandard.decompress(row["content"][0].as_py()), np.uint8)
        self.number = row["shard"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.words = Words(
            binary_array(data, sizes_to_offsets(row["lengths"][0].values.to_numpy()))
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed lazily."""
        return self.words.hashes()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window, skipping documents with a null id."""
        starts = self.words.window_starts(width)
        return starts[
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False)[
                self.words.owners[starts]
            ]
        ]

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map word indices in the shard to document ids and positions within those documents."""
        doc_indices = self.words.owners[starts]
        return (
            self.doc_ids.fill_null(0).to_numpy()[doc_indices],
            starts - self.words.offsets[doc_indices],
        )


def _merge_flags(groups: np.ndarray, values: Columns) -> Columns:
    """Merge the probe flags of each window across shards."""
    flags = (np.bincount(groups) > 1) * np.uint8(IS_SHARED)
    for flag in (IS_BLOCK, IS_SHARED):
        flags[groups[values[0] & flag > 0]] |= flag
    return [flags]


def _earliest(groups: np.ndarray, places: Columns) -> np.ndarray:
    """Return each group's smallest document id and its first position in that document."""
    doc_ids, positions = (column.view(np.int64) for column in places)
    first_ids, first_positions = earliest = np.full(
        (2, groups.max(initial=-1) + 1), np.iinfo(np.int64).max
    )
    np.minimum.at(first_ids, groups, doc_ids)
    in_first_doc = doc_ids == first_ids[groups]
    np.minimum.at(first_positions, groups[in_first_doc], positions[in_first_doc])
    return earliest


def _remove_words(words: Words, removed: np.ndarray) -> pa.Array:
    """Return the texts without the words flagged in ``removed`` and their trailing whitespace."""
    delimiters = words.bounds[1:] - 1
    stops = np.minimum(
        np.append(words.starts[1:], len(words.data)), delimiters[words.owners]
    )[removed]
    dropped = np.sort(
        np.concatenate(
            [
                concat_ranges(words.starts[removed], stops - words.starts[removed]),
                delimiters,
            ]
        )
    )
    cleaned = binary_array(
        np.delete(words.data, dropped),
        words.bounds - np.searchsorted(dropped, words.bounds),
    )
    return cleaned.cast(pa.string(), safe=False)


@dataclass(frozen=True)
class _RepeatSearch:
    """The stages of the duplicate search, which alternate between running per shard and per bucket."""

    min_words: int
    anchor_bits: int
    buckets: parcels.Buckets

    # Message topics. A shard passes its candidate positions to the next stage by having a bucket echo them back.
    PASSAGES, PLACES = 0, 1

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def _bucket_of(self, hashes: np.ndarray, bits: int) -> np.ndarray:
        """Range-partition hashes into buckets, which keeps the deltas within a message small."""
        return hashes // np.uint64((1 << bits) // self.buckets.count + 1)

    def _probes(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = shard.window_starts(self.block_words)
        hashes = mix64(
            window_hashes(shard.hashes, self.block_words)[starts]
        ) >> np.uint64(64 - self.anchor_bits)
        return starts, *np.unique(hashes, return_inverse=True)

    def _passages(
        self, shard: _Shard, starts: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        hash_halves = [
            window_hashes(shard.hashes, self.min_words, base)[starts]
            for base in PASSAGE_BASES
        ]
        return parcels.distinct_records(hash_halves)

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each shard's distinct window hashes with their flags."""
        for shard in map(_Shard, parcels.iter_rows(batches)):
            starts, hashes, groups = self._probes(shard)
            doc_indices = shard.words.owners[starts]
            representative_docs = np.empty(len(hashes), np.int64)
            representative_docs[groups] = doc_indices
            flags = np.zeros(len(hashes), np.uint8)
            flags[
                groups[
                    (starts - shard.words.offsets[doc_indices]) % self.block_words == 0
                ]
            ] = IS_BLOCK
            flags[groups[doc_indices != representative_docs[groups]]] |= IS_SHARED
            buckets = self._bucket_of(hashes, self.anchor_bits)
            yield from self.buckets.send(
                shard.number, buckets, [hashes], [flags]
            ).to_batches()

    def find_hits(self, probes: pa.Table) -> pa.Table:
        """Reply to each probe with whether its window is a block that occurs in more than one text."""
        (hashes,), values = parcels.decode_messages(probes)
        groups = np.unique(hashes, return_inverse=True)[1]
        (flags,) = _merge_flags(groups, values)
        return parcels.build_replies(probes, [(flags == IS_BLOCK | IS_SHARED)[groups]])

    def extend(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        """Emit each distinct passage of ``min_words`` words around a hit, with its first occurrence in the shard."""
        shard = _Shard(row)
        probe_starts, hashes, groups = self._probes(shard)
        (is_hit,) = parcels.read_replies(
            replies, self._bucket_of(hashes, self.anchor_bits), 1
        )
        margin = self.min_words - self.block_words
        contains_hit = coverage_mask(
            probe_starts[is_hit[groups] > 0], margin + 1, len(shard.words) + margin
        )[margin:]
        starts = shard.window_starts(self.min_words)
        starts = starts[contains_hit[starts]]
        passages, groups = self._passages(shard, starts)
        first_occurrences = _earliest(groups, shard.locate(starts))
        passage_msgs = self.buckets.send(
            shard.number, self._bucket_of(passages[0], 64), passages, first_occurrences
        )
        echo_bucket = np.repeat(
            self._bucket_of(mix64(np.array([shard.number])), 64), len(starts)
        )
        position_msgs = self.buckets.send(
            shard.number, echo_bucket, (), [np.diff(starts, prepend=0)], self.PLACES
        )
        return pa.concat_tables([passage_msgs, position_msgs])

    def match(self, messages: pa.Table) -> pa.Table:
        """Reply with each passage's first occurrence in the corpus, and echo the candidate positions."""
        replies = []
        if len(passage_msgs := parcels.filter_by_topic(messages, self.PASSAGES)):
            keys, occurrences = parcels.decode_messages(passage_msgs)
            _, groups = parcels.distinct_records(keys)
            replies.append(
                parcels.build_replies(
                    passage_msgs, _earliest(groups, occurrences)[:, groups]
                )
            )
        if len(position_msgs := parcels.filter_by_topic(messages, self.PLACES)):
            replies.append(
                parcels.build_replies(
                    position_msgs, parcels.decode_messages(position_msgs)[1]
                )
            )
        return pa.concat_tables(replies)

    def chain(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        """Merge passages that have an earlier occurrence into chains keyed by this shard."""
        shard = _Shard(row)
        position_msgs = parcels.filter_by_topic(replies, self.PLACES)
        starts = np.cumsum(
            parcels.decode_messages(position_msgs)[1] if len(position_msgs) else [],
            dtype=np.int64,
        )
        passages, groups = self._passages(shard, starts)
        sources = parcels.read_replies(
            replies, self._bucket_of(passages[0], 64), 2
        ).view(np.int64)[:, groups]
        windows = np.stack(
            [shard.words.owners[starts], *shard.locate(starts), *sources]
        )
        return diagonals.build_chains(shard.number, windows)

    def cut(self, row: pa.Table, chains: pa.Table) -> pa.Table:
        """Remove the maximal repeats from the shard's texts."""
        shard = _Shard(row)
        words, (doc_indices, starts, stops, source_ids, shifts) = (
            shard.words,
            diagonals.maximal_repeats(chains),
        )
        ends = stops + self.min_words - 1
        removed = np.zeros(len(words), bool)
        removed[concat_ranges(words.offsets[doc_indices] + starts, ends - starts)] = (
            True
        )
        spans = dict(
            start=starts, end=ends, source_id=source_ids, source_start=starts + shifts
        )
        repeats = group_records_by_text(doc_indices, len(shard.doc_ids), **spans)
        columns = [
            shard.doc_ids,
            _remove_words(words, removed),
            words.counts,
            words.count_by_text(removed),
            repeats,
        ]
        return pa.table(columns, ["doc_id", "text", "n_words", "n_removed", "repeats"])


def remove_repeats(
    docs: DataFrame,
    min_words: int = 13,
    sizes: parcels.TaskLimits = parcels.TaskLimits(),
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``repeats``. A repeat is a
    word range (zero-based, end exclusive) with its source document and position. It is maximal: the match cannot
    be extended on either side and is not contained in another repeat, though adjacent repeats may overlap.
    A repeat may be fragmented only if several rows share an id, which makes that id ambiguous.

    Repeats are detected in the original input, not the deduplicated output. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Null texts become
    empty strings, and long texts are searched in full. Other columns are ignored; empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    shards = parcels.store_shards(docs, _compress_texts, sizes.shard_bytes)
    n_bytes = (
        shards.selectExpr("explode(lengths) AS length")
        .selectExpr("coalesce(sum(length), 0)")
        .first()[0]
    )
    buckets = parcels.Buckets.for_records(
        docs.sparkSession, n_bytes // BYTES_PER_WORD, sizes
    )
    search = _RepeatSearch(min_words, n_bytes.bit_length() + SPARE_ANCHOR_BITS, buckets)

    probes = shards.mapInArrow(search.probe, parcels.MESSAGE_SCHEMA)
    hits = buckets.ask(
        probes, partial(parcels.per_bucket, handle=search.find_hits), _merge_flags
    )
    passages = parcels.apply_per_shard(shards, hits, search.extend)
    sources = buckets.ask(
        passages, partial(parcels.per_bucket, handle=search.match), _earliest
    )
    chains = store(
        parcels.apply_per_shard(shards, sources, search.chain, diagonals.CHAIN_SCHEMA)
    )
    extended = diagonals.with_source_segments(
        chains, shards.selectExpr("explode(doc_ids) AS doc_id")
    )
    return parcels.apply_per_shard(shards, extended, search.cut, RESULT_SCHEMA)
