"""A hashed maximum-entropy model of a stream of symbols, with a class-factored softmax.

Classes follow Goodman, "Classes for fast maximum entropy training" (2001), and hashed n-gram weights
follow Mikolov et al., "Strategies for training large scale neural network language models" (2011).
A symbol is `class * WIDTH + slot`. Each context feature hashes to one weight row that predicts the
class and, combined with the class, to another row that predicts the slot. When several words share
a symbol, additional hierarchical softmax levels distinguish between them.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import GOLDEN, MIX_1, changes, mix64

WIDTH = 32
SYMBOLS = WIDTH * WIDTH

# Lags of the context words in each feature: the bigram, the trigram, and two skip-grams.
_WORD_FEATURES = ((1,), (1, 2), (2,), (3,))
# Lags for symbol features, which remain informative after a rare or unknown word.
_SYMBOL_FEATURES = ((1,),)
_HISTORY = max(map(max, _WORD_FEATURES + _SYMBOL_FEATURES))
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().nbytes))
_POSITION_BITS = 11
_BATCH_SIZE = 1 << _POSITION_BITS
# Rows copied per chunk, small enough that they stay in the CPU cache until they are used.
_CACHED_ROWS = 1_024
# In its default mode, `take` writes to the output array through a temporary buffer.
_UNBUFFERED_MODE = "clip"
_HASH_BATCH_TOKENS = 1 << 14
_SORT_BATCH_CELLS = 1 << 20
_COUNT_BATCH_CELLS = 1 << 13
# A count below this limit cannot overflow 16 bits while the next batch of cells is counted.
_SMALL_COUNT_LIMIT = (1 << 16) - _COUNT_BATCH_CELLS
# Pseudo-count that damps updates, as if each weight had this many extra observations with zero gradient.
_SHRINKAGE = 8.0
# All features contribute to the same logits, so each takes only a fraction of its full step.
_LEARNING_RATE = 1.5 / len(_WORD_FEATURES)


class SoftmaxLevel(NamedTuple):
    """One hierarchical softmax level: the node and target branch (`chosen`) for each token position in `places`.

    `nodes` index into the branches' log `priors` and into `names`, node identifiers that are stable across texts.
    """

    places: np.ndarray
    nodes: np.ndarray
    chosen: np.ndarray
    priors: np.ndarray
    names: np.ndarray


class WordPaths(NamedTuple):
    """The word key of each token, and the softmax levels that resolve symbols to individual words."""

    keys: np.ndarray
    levels: Sequence[SoftmaxLevel]


class FeatureCounts:
    """Per-weight counts that unpack as `(observed, expected)`. Their difference is the log-likelihood gradient.

    Nearly all observed counts are small, so they are stored in 16 bits; large ones spill to a separate counter.
    Observed cell indices are buffered and counted in bulk, since sorting is cheaper than random memory access.
    """

    def __init__(self, rows: int) -> None:
        self._expected = _RowAccumulator(rows)
        self._small = np.zeros(rows * WIDTH, np.uint16)
        self._large = Counter()
        self._cells = np.empty(_SORT_BATCH_CELLS, _select_uint_dtype(rows * WIDTH))
        self._waiting = 0

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(next(self.blocks(len(self._expected.sums))))

    def blocks(self, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the observed and expected counts in blocks of up to `rows` rows."""
        self._count_waiting()
        cells, counts = np.array(sorted(self._large.items()), np.int64).reshape(-1, 2).T
        for start_row in range(0, len(self._expected.sums), rows):
            start = WIDTH * start_row
            end = WIDTH * (start_row + rows)
            observed = self._small[start:end].astype(np.int64)
            large_slice = slice(*cells.searchsorted([start, end]))
            observed[cells[large_slice] - start] += counts[large_slice]
            yield observed.reshape(-1, WIDTH), self._expected.sums[
                start_row : start_row + rows
            ]

    def add(self, rows: np.ndarray, targets: np.ndarray, probs: np.ndarray) -> None:
        """Accumulate a batch's observed `targets` and predicted `probs` into each feature's `rows`."""
        if self._waiting + rows.size > len(self._cells):
            self._count_waiting()
        cells = self._cells[self._waiting : self._waiting + rows.size].reshape(
            rows.shape
        )
        cells[:] = rows
        cells *= WIDTH
        cells += targets.astype(cells.dtype)
        self._waiting += rows.size
        self._expected.add(rows, probs)

    def _count_waiting(self) -> None:
        pending, self._waiting = self._cells[: self._waiting], 0
        pending.sort()
        for start in range(0, len(pending), _COUNT_BATCH_CELLS):
            cells = pending[start : start + _COUNT_BATCH_CELLS].astype(np.intp)
            np.add.at(self._small, cells, np.uint16(1))
            for cell in set(
                cells[self._small.take(cells) >= _SMALL_COUNT_LIMIT].tolist()
            ):
                self._large[cell] += int(self._small[cell])
                self._small[cell] = 0


class _RowAccumulator:
    """Row-wise scatter-add into `sums`, like `np.add.at`. This operation dominates training time."""

    def __init__(self, rows: int) -> None:
        self._table = _aligned_zeros(rows + 1)
        self._room = _aligned_zeros(_CACHED_ROWS)
        self._table_rows, self._room_rows = _as_row_view(self._table), _as_row_view(
            self._room
        )
        self._pairs = np.arange(_BATCH_SIZE * WIDTH // 2).reshape(_BATCH_SIZE, -1)
        self._places = np.arange(
            _BATCH_SIZE, dtype=_select_uint_dtype(rows * _BATCH_SIZE)
        )
        self.sums = self._table[:rows]

    def add(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Add `values` to each feature's `rows`. For duplicate indices, add the last first, then the rest in order."""
        features, positions, groups, duplicate_rows = self._repeats(rows)
        # Redirecting duplicates to a dummy row is cheaper than filtering them out.
        unique_rows = rows.copy()
        unique_rows.ravel()[features * len(values) + positions] = len(self.sums)
        bounds = features.searchsorted(np.arange(len(rows) + 1)).tolist()
        chunks = [
            (chunk, values[chunk], self._room[:size], self._room_rows[:size])
            for chunk, size in _cache_sized_slices(len(values))
        ]
        for feature_rows, start, end in zip(unique_rows, bounds, bounds[1:]):
            for chunk, chunk_values, sums, row_view in chunks:
                self._table.take(
                    chunk_rows := feature_rows[chunk], 0, sums, _UNBUFFERED_MODE
                )
                sums += chunk_values
                self._table_rows[chunk_rows] = row_view
            if start < end:
                self._add_repeats(
                    duplicate_rows,
                    groups[start:end],
                    values.take(positions[start:end], axis=0),
                )

    def _repeats(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the feature, position and group of each row that recurs later in its feature, and each group's row."""
        keys = rows.astype(self._places.dtype)
        keys <<= _POSITION_BITS
        keys |= self._places[: rows.shape[1]]
        keys.sort()
        matches_next = np.zeros(rows.shape, bool)
        np.less(keys[:, :-1] ^ keys[:, 1:], _BATCH_SIZE, out=matches_next[:, :-1])
        (indices,) = matches_next.ravel().nonzero()
        duplicates = keys.take(indices).astype(np.intp)
        group_starts = changes(indices - np.arange(len(indices)))
        return (
            indices // rows.shape[1],
            duplicates & (_BATCH_SIZE - 1),
            group_starts.cumsum() - 1,
            duplicates[group_starts] >> _POSITION_BITS,
        )

    def _add_repeats(
        self, duplicate_rows: np.ndarray, groups: np.ndarray, values: np.ndarray
    ) -> None:
        """Add `values` to `duplicate_rows` by ascending `groups`, using a complex view to add two floats at a time."""
        rows = duplicate_rows[groups[0] : groups[-1] + 1]
        pair_indices = self._pairs.take(groups - groups[0], axis=0)
        sums = self._table_rows.take(rows)
        np.add.at(
            sums.view(np.complex64),
            pair_indices.ravel(),
            values.ravel().view(np.complex64),
        )
        self._table_rows[rows] = sums


@dataclass(frozen=True)
class MaxEnt:
    """Learned `weights` added to fixed log `priors`: one row of slot priors per class, then one of class priors."""

    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, frequencies: np.ndarray, hash_bits: int) -> "MaxEnt":
        """Create an untrained model that predicts symbols in proportion to `frequencies`, regardless of context."""
        by_class = np.maximum(frequencies, 1e-9).reshape(WIDTH, WIDTH)
        prior_masses = np.vstack([by_class, by_class.sum(axis=1)])
        priors = np.log(prior_masses / prior_masses.sum(axis=1, keepdims=True))
        return cls(
            priors.astype(np.float32), np.zeros((1 << hash_bits, WIDTH), np.float32)
        )

    def log_probabilities(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        word_paths: WordPaths | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each token, given the preceding tokens in the same text.

        Without `word_paths`, each symbol is treated as a word.
        """
        log_probs = np.zeros(len(symbols))
        for positions, _, targets, exp_logits, normalisers in self._softmaxes(
            symbols, offsets, word_paths
        ):
            probs = (
                exp_logits.take(WIDTH * np.arange(len(targets)) + targets) / normalisers
            )
            np.add.at(log_probs, positions, np.log(probs, dtype=np.float64))
        return log_probs

    def tally(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        word_paths: WordPaths | None = None,
        counts: FeatureCounts | None = None,
    ) -> FeatureCounts:
        """Accumulate the texts' feature counts into `counts`, or into a new `FeatureCounts` if none is given."""
        counts = counts or FeatureCounts(len(self.weights))
        for _, rows, targets, exp_logits, normalisers in self._softmaxes(
            symbols, offsets, word_paths
        ):
            exp_logits /= normalisers[:, None]
            counts.add(rows, targets, exp_logits)
        return counts

    def updated(
        self, counts: np.ndarray, curvature: np.ndarray | float
    ) -> tuple["MaxEnt", np.ndarray]:
        """Take a gradient step scaled per weight by a decayed curvature sum. Return the new model and that sum."""
        observed, expected = counts
        curvature = (curvature + observed + expected) / 2
        step = _LEARNING_RATE * (observed - expected) / (curvature + _SHRINKAGE)
        return replace(self, weights=self.weights + step), curvature

    def _softmaxes(
        self, symbols: np.ndarray, offsets: np.ndarray, word_paths: WordPaths | None
    ) -> Iterator[tuple]:
        """Yield token positions, feature rows, targets, exponentiated logits and their sums, per level and batch.

        The logits buffer is reused, so each batch overwrites the previous one.
        """
        keys, lower_levels = word_paths or (symbols, ())
        contexts = _hash_contexts(keys, symbols, offsets)
        classes, slots = np.divmod(symbols.astype(np.uint16), WIDTH)
        all_positions = np.arange(len(symbols))
        top_node_ids = np.arange(WIDTH + 1)
        class_level = SoftmaxLevel(
            all_positions,
            np.full_like(classes, WIDTH),
            classes,
            self.priors,
            top_node_ids,
        )
        slot_level = SoftmaxLevel(
            all_positions, classes, slots, self.priors, top_node_ids
        )
        shift = 65 - len(self.weights).bit_length()
        ones = np.ones(WIDTH, np.float32)
        logits_buffer = _aligned_zeros(_BATCH_SIZE)
        scratch = _aligned_zeros(_CACHED_ROWS)
        for level in (class_level, slot_level, *lower_levels):
            salts = level.names.astype(np.uint64) * np.uint64(MIX_1) * np.uint64(GOLDEN)
            for start in range(0, len(level.places), _BATCH_SIZE):
                batch = slice(start, start + _BATCH_SIZE)
                positions = level.places[batch]
                nodes = level.nodes[batch]
                hashes = (
                    contexts[:, batch]
                    if level.places is all_positions
                    else contexts.take(positions, axis=1)
                )
                hashes = hashes + salts.take(nodes)
                rows = np.right_shift(hashes, shift, out=hashes).view(np.int64)
                for chunk, size in _cache_sized_slices(len(nodes)):
                    logits = level.priors.take(
                        nodes[chunk], 0, logits_buffer[chunk], _UNBUFFERED_MODE
                    )
                    chunk_scratch = scratch[:size]
                    if self._is_trained:
                        for feature_rows in rows[:, chunk]:
                            logits += self.weights.take(
                                feature_rows, 0, chunk_scratch, _UNBUFFERED_MODE
                            )
                    np.exp(logits, out=logits)
                exp_logits = logits_buffer[: len(nodes)]
                yield positions, rows, level.chosen[batch], exp_logits, np.einsum(
                    "rc,c->r", exp_logits, ones
                )

    @cached_property
    def _is_trained(self) -> bool:
        return any(
            self.weights[chunk].any()
            for chunk, _ in _cache_sized_slices(len(self.weights))
        )


def align_to_cache_lines(weights: np.ndarray) -> np.ndarray:
    """Return `weights` aligned so that each row spans two CPU cache lines instead of three, copying if needed."""
    if weights.ctypes.data % weights.strides[0] == 0:
        return weights
    aligned = _aligned_zeros(len(weights))
    aligned[:] = weights
    return aligned


def _aligned_zeros(rows: int) -> np.ndarray:
    buffer = np.zeros((rows + 1) * WIDTH, np.float32)
    offset = -buffer.ctypes.data // buffer.itemsize % WIDTH
    return buffer[offset : offset + rows * WIDTH].reshape(rows, WIDTH)


def _as_row_view(table: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so that NumPy copies each row as a single block."""
    return table.ravel().view(_ROW_DTYPE)


def _select_uint_dtype(limit: int) -> type:
    return np.uint32 if limit <= 1 << 32 else np.uint64


def _cache_sized_slices(rows: int) -> list[tuple[slice, int]]:
    """Split `rows` rows into chunks that fit in the CPU cache, returning `(slice, size)` pairs."""
    bounds = [*range(0, rows, _CACHED_ROWS), rows]
    return [(slice(start, end), end - start) for start, end in pairwise(bounds)]


def _hash_contexts(
    keys: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of the context words or symbols for each feature and token."""
    features = [(keys, lags) for lags in _WORD_FEATURES] + [
        (symbols, lags) for lags in _SYMBOL_FEATURES
    ]
    contexts = np.empty((len(features), len(keys)), np.uint64)
    seeds = np.arange(len(features), dtype=np.uint64) + 1
    positions = np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))
    for context, seed, (tokens, feature_lags) in zip(contexts, mix64(seeds), features):
        padded = np.zeros(_HISTORY + len(tokens), np.uint64)
        np.add(tokens, 1, out=padded[_HISTORY:].view(np.int64))
        for start in range(0, len(tokens), _HASH_BATCH_TOKENS):
            batch = slice(start, start + _HASH_BATCH_TOKENS)
            hashes = seed
            for lag in feature_lags:
                lagged_tokens = padded[_HISTORY - lag : -lag][batch].copy()
                lagged_tokens[positions[batch] < lag] = 0
                hashes = mix64(hashes + lagged_tokens)
            np.multiply(hashes, np.uint64(GOLDEN), out=context[batch])
    return contexts
