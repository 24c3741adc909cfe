"""Vectorised text utilities that represent batches of documents as NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Small enough that the arrays derived from one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 20

SPACE, LINE_FEED = ord(" "), ord("\n")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices of similar total size, each exceeding ``target_size`` by at most one item."""
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // target_size + 1, endpoint=False
    ).astype(np.int64)
    bounds = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    ).tolist()
    return map(slice, bounds, bounds[1:])


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` bytes each, without splitting any text."""
    return balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a small batch of texts to one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        values = [
            func(texts[batch_slice]).cast(return_type)
            for batch_slice in text_slices(texts)
        ]
        return pa.chunked_array(values, return_type).combine_chunks()

    return arrow_udf(apply_in_batches, from_arrow_type(return_type))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_records_by_text(
    text_indices: np.ndarray, n_texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into one list per text. The records must be sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, records(**fields))


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    symbols: np.ndarray, width: int, base: int = 0x9E3779B1
) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` unsigned symbols, in the input dtype."""
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = np.zeros(n_windows, symbols.dtype)
    for offset in range(width):
        hashes += symbols[offset : offset + n_windows]
        hashes *= symbols.dtype.type(base)
    return hashes


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any window ``[start, start + width)``."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def concat_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated UTF-8 bytes and text offsets."""
    before, after, empty = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()).fill_null(empty), after, empty
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


class Words:
    """A batch of texts split into words on whitespace.

    ``data`` holds the newline-terminated texts at the byte offsets in ``bounds``. Word ``i`` is
    ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. ``offsets`` indexes each text's first word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = concat_texts(texts, after=b"\n")
        self.blank = is_whitespace(self.data)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.blank, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, hashing each distinct word only once."""
        words = binary_array(
            self.data[~self.blank], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[words.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by a single space, and the word offsets."""
        keep_mask = ~self.blank
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data, offsets
