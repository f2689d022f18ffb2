"""NumPy helpers for vectorized processing of text batches as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Texts are processed in slices of about this size, so that temporary arrays stay in cache.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection of 64-bit integers with full avalanche."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO_64
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``. Empty segments reduce to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = np.zeros(len(non_empty), dtype or values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return reduced


def slice_by_size(
    lengths: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of ``lengths`` that each sum to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_bounds(lengths)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def rebatch_by_text_size(
    batches: Batches, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_size`` bytes of ``text``, without splitting any text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_size
        ):
            yield batch[row_slice]


def groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same integer ``keys``, across batch boundaries.

    With many small groups, this is far cheaper than one JVM round trip per group.
    """
    current_key, chunks = None, []
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        for start, end, key in zip(
            starts, [*starts[1:], len(batch)], key_values[starts].tolist()
        ):
            if key != current_key and chunks:
                yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch[start:end])
    if chunks:
        yield pa.concat_batches(chunks)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value bounds of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def segments_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return one binary value per segment of ``values``, without copying the data."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values).ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class Words(NamedTuple):
    """Tokenized texts: the hash and byte range of each word, and the word bounds of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray | None = None
) -> Words:
    """Tokenize with :func:`word_ranges`, then hash the words and group them by text."""
    starts, ends = word_ranges(data, bounds, word_mask)
    return Words(
        hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, bounds)
    )


def word_ranges(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word.

    ``word_mask`` marks the bytes that belong to words: by default, all but ASCII whitespace.
    """
    if word_mask is None:
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[bounds] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack one to eight bytes from each start offset into a 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return uint64_view[starts] << (64 - 8 * lengths).astype(np.uint64)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading it in eight-byte blocks."""
    block_counts = (ends - starts + 7) >> 3
    bounds = lengths_to_bounds(block_counts)
    block_starts = 8 * np.arange(bounds[-1]) + np.repeat(
        starts - 8 * bounds[:-1], block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    blocks = pack_leading_bytes(data, block_starts, np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes.astype(np.uint64)), bounds[:-1]
    )


def window_hashes(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every n-gram of ``width`` words within each text.

    Returns the hashes, the index of each n-gram's first word, and the n-gram bounds of each text.
    """
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], counts)
    rolling_hashes = np.zeros(max(len(words.hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += words.hashes[offset : offset + len(rolling_hashes)]
    return (
        mix64(rolling_hashes[window_starts]),
        window_starts,
        lengths_to_bounds(counts),
    )


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For hashes, sorting is much faster than ``numpy.unique``."""
    sorted_values = np.sort(values, axis=None)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
