"""Vectorized helpers that represent a batch's texts, words and hashes as flat NumPy arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit constants: the golden ratio and the two multipliers of the SplitMix64 finalizer.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Texts(NamedTuple):
    """Byte strings in one contiguous buffer: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def folded(cls, column: pa.Array | pa.ChunkedArray, allowed_ascii: str) -> "Texts":
        """Lowercase valid UTF-8 texts, replacing typographic marks and ASCII not in `allowed_ascii` with spaces."""
        data, offsets = cls.of(pc.utf8_lower(column))
        translation_table = bytes(
            byte if byte > 127 or chr(byte) in allowed_ascii else 32
            for byte in range(256)
        )
        data = np.frombuffer(bytearray(data).translate(translation_table), np.uint8)
        # Replace U+0080 to U+00BF and General Punctuation (U+2000 to U+207F), located by their UTF-8 lead bytes.
        latin1_starts = np.flatnonzero(data == 0xC2)
        punct_starts = np.flatnonzero(data == 0xE2)
        data[latin1_starts[:, None] + np.arange(2)] = 32
        data[punct_starts[data[punct_starts + 1] <= 0x81][:, None] + np.arange(3)] = 32
        return cls(data, offsets)

    def to_arrow(self) -> pa.Array:
        return binary_array(self.data, self.offsets)


class Words(NamedTuple):
    """Byte ranges of words. The words of text i have indices `offsets[i]` to `offsets[i + 1]`, exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Tokenize `texts` on ASCII whitespace."""
        starts, ends = find_runs(
            (texts.data != 32) & (texts.data - np.uint8(9) > 4), texts.offsets
        )
        return cls(starts, ends, np.searchsorted(starts, texts.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values ^= values >> 27
    values *= np.uint64(MIX_2)
    values ^= values >> 31
    return values


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(texts.data), "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * np.uint64(GOLDEN)
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, counts)
    chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tail_hashes = hash_chunks(
        words.starts[word_indices] + chunk_offsets,
        lengths[word_indices] - chunk_offsets,
    )
    hashes[long_words] += np.add.reduceat(tail_hashes, counts_to_offsets(counts)[:-1])
    return hashes


def rolling_hashes(values: np.ndarray, width: int, base: int = GOLDEN) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2^64, of each sliding window of `width` values."""
    num_windows = len(values) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    # With inverse powers, the rolling update becomes a difference of prefix sums.
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * _powers(pow(base, -1, 1 << 64), len(values)), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        base, num_windows + width
    )[width:]


def _powers(base: int, count: int) -> np.ndarray:
    """Compute powers 1 to `count` of `base`, modulo 2^64, as the outer product of two small tables."""
    low = np.cumprod(np.full(256, base, np.uint64))
    high = np.full(count // 256 + 1, low[-1])
    high[0] = 1
    return np.multiply.outer(np.cumprod(high), low).ravel()[:count]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of `width` items that fits within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and each value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the half-open ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def span_lists(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text's maximal runs of True as spans, with `start` and exclusive `end` relative to the text."""
    starts, ends = find_runs(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    return list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        span_offsets,
    )


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index in `value_set`, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each `values[offsets[i]:offsets[i + 1]]` into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all rows of a `binary_array` into one flat array of `dtype`."""
    return Texts.of(column).data.view(dtype)


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices with about `target_bytes` bytes of text each. No text is split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [*np.flatnonzero(changes(ends // target_bytes)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])
