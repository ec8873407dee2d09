"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Computing
longest common prefixes (LCPs) and skipping resolved blocks follow Egidi and Manzini, "Lightweight BWT and
LCP merging via the Gap algorithm" (2017). A symbol is a byte plus one; 0 is the string terminator and
never matches any symbol, including another terminator.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np

from tillworks.llm.arrays import Texts, changes, counts_to_offsets

SYMBOL_DTYPE = np.uint16

_MAX_ROWS = (1 << 27) - 1
# Number of symbols sorted per pass in each successive phase. Each stride is a multiple of the previous one.
_STRIDES = (1, 3, 9)
# Above this row count, a multi-symbol sort key no longer fits in one int64.
_MAX_ROWS_FOR_STRIDES = (1 << 21) - 1
_NO_MOVE = np.iinfo(np.int64).max


def transform(strings: Texts) -> np.ndarray:
    """Compute the BWT of `strings` (the symbol preceding each sorted suffix) by prefix doubling."""
    symbols = np.insert(strings.data.astype(SYMBOL_DTYPE) + 1, strings.offsets[1:], 0)
    num_strings = len(strings.offsets) - 1
    ranks = symbols.astype(np.int64) + num_strings
    ranks[symbols == 0] = np.arange(num_strings)
    suffix_array = np.arange(len(ranks))
    slots = np.arange(len(ranks))
    prefix_len = 1
    while len(slots):
        tied = suffix_array[slots]
        rank_pairs = (ranks[tied] << 32) | ranks.take(tied + prefix_len, mode="clip")
        order = np.argsort(rank_pairs)
        suffix_array[slots], is_block_start = tied[order], changes(rank_pairs[order])
        ranks[tied[order]] = np.maximum.accumulate(slots * is_block_start)
        slots = slots[~_alone(is_block_start)]
        prefix_len = 2 * prefix_len
    return symbols[suffix_array - 1]


def _alone(is_block_start: np.ndarray) -> np.ndarray:
    return is_block_start & np.append(is_block_start[1:], True)


class Transforms:
    """A collection of BWTs, with rows numbered consecutively across all of them."""

    def __init__(self, transforms: Sequence[np.ndarray]) -> None:
        self._symbols = np.concatenate(transforms)
        if len(self._symbols) > _MAX_ROWS:
            raise ValueError(f"At most {_MAX_ROWS} symbols can be merged at once.")
        # Last-to-first (LF) mapping: the row of the suffix that is one symbol longer.
        self._longer = np.empty(len(self._symbols), np.int64)
        terminator_rows = []
        for offset, symbols in zip(
            counts_to_offsets([len(bwt) for bwt in transforms]), transforms
        ):
            self._longer[offset + np.argsort(symbols, kind="stable")] = (
                offset + np.arange(len(symbols))
            )
            terminator_rows.append(offset + np.arange(np.count_nonzero(symbols == 0)))
        self._string_ends = np.concatenate(terminator_rows)
        self._places = self._walk_backwards()

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and suffix length of each row."""
        return self._places

    def _walk_backwards(self) -> tuple[np.ndarray, np.ndarray]:
        string_ids = np.empty_like(self._longer)
        lengths = np.empty_like(self._longer)
        rows = self._string_ends
        active_ids = np.arange(len(self._string_ends))
        length = 0
        while len(rows):
            string_ids[rows], lengths[rows] = active_ids, length
            has_previous = self._symbols[rows] != 0
            rows = self._longer[rows[has_previous]]
            active_ids = active_ids[has_previous]
            length = length + 1
        return string_ids, lengths

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Interleave the rows in order of their first `depth` symbols, using only the BWTs.

        Returns the interleave and the LCP array: each row's common prefix length with the previous row,
        capped at `depth`. Each pass buckets the interleave by the symbols preceding each row, which extends
        the sorted prefix by that many symbols and splits blocks of equal prefixes. The first passes use
        one symbol. Their block IDs then identify multi-symbol sequences, which later passes sort in one step.
        """
        order = np.argsort(self._symbols, kind="stable")
        interleave = self._longer[order]
        first_symbols = self._symbols[order]
        lcp = np.where(changes(first_symbols) | (first_symbols == 0), 0, depth)
        inverse_lf = np.empty_like(interleave)
        inverse_lf[self._longer] = np.arange(len(inverse_lf))
        strides = _STRIDES if len(inverse_lf) <= _MAX_ROWS_FOR_STRIDES else _STRIDES[:1]
        for prev_stride, stride, target_depth in zip(
            (1, *strides), strides, (*strides[1:], depth)
        ):
            if stride < depth:
                inverse_lf = reduce(np.take, [inverse_lf] * (stride // prev_stride))
                _refine_interleave(
                    interleave, lcp, inverse_lf, stride, min(target_depth, depth)
                )
        self._complete(interleave, lcp, depth)
        return interleave, lcp

    def _complete(self, interleave: np.ndarray, lcp: np.ndarray, depth: int) -> None:
        """Extend each LCP value by the matching symbols within the stride where its two rows diverged."""
        string_ids, lengths = self._places
        positions = np.cumsum(np.bincount(string_ids))[string_ids] - 1 - lengths
        text = np.empty_like(self._symbols)
        text[positions - 1] = self._symbols
        slots = np.flatnonzero((lcp > 0) & (lcp < depth))
        left, right = (
            positions[interleave[indices]] + lcp[slots]
            for indices in (slots - 1, slots)
        )
        while len(slots):
            symbols = text.take(left)
            matches = np.flatnonzero((symbols == text.take(right)) & (symbols != 0))
            slots, left, right = (
                slots.take(matches),
                left.take(matches) + 1,
                right.take(matches) + 1,
            )
            lcp[slots] += 1
        np.minimum(lcp, depth, out=lcp)


def _refine_interleave(
    interleave: np.ndarray,
    lcp: np.ndarray,
    inverse_lf: np.ndarray,
    stride: int,
    depth: int,
) -> None:
    """Extend an interleave's sorted prefix from `stride` to `depth` symbols in place, `stride` symbols per pass.

    `inverse_lf` maps each row to the row of its suffix without the first `stride` symbols. Rows in singleton
    blocks are skipped in later passes. When a pass separates two rows, `lcp` records the prefix length
    known to match before that pass.
    """
    bits = len(interleave).bit_length()
    rows = interleave.copy()
    slots = np.arange(len(interleave))
    is_block_start = lcp < stride
    # Pack each row's sort key into one integer: ID of the preceding symbols, space for the block ID, destination row.
    base_keys = np.empty_like(rows)
    base_keys[inverse_lf[rows]] = (
        np.cumsum(is_block_start & ~_alone(is_block_start)) << 2 * bits
    ) | rows
    for prefix_len in range(stride, depth, stride):
        is_singleton = _alone(is_block_start)
        if is_singleton.all():
            break
        resolved = np.flatnonzero(is_singleton)
        tied = np.flatnonzero(~is_singleton)
        interleave[slots[resolved]], base_keys[inverse_lf[rows[resolved]]] = (
            rows[resolved],
            _NO_MOVE,
        )
        sort_keys = base_keys.take(rows)
        sort_keys |= np.cumsum(is_block_start.astype(np.int64)) << bits
        sort_keys.sort()
        slots = slots.take(tied)
        is_block_start = is_block_start.take(tied)
        rows = sort_keys[: len(slots)] & ((1 << bits) - 1)
        splits = changes(sort_keys[: len(slots)] >> bits)
        lcp[slots.compress(splits > is_block_start)] = prefix_len
        is_block_start |= splits
    interleave[slots] = rows
