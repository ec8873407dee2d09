"""An implicit hierarchical softmax tree with one leaf per word, built without storing the vocabulary.

Word ids are ordered by symbol, then by descending count. Each node is a range of ids, recursively split
into branches of roughly equal mass until one word remains, so depth adapts to the vocabulary size and
frequent words have short paths. A word's mass is its count plus one, so all masses can be derived from
a histogram of word counts, which grows at most with the square root of the number of tokens.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import changes, counts_to_offsets, concat_ranges
from tillworks.llm.maxent import SYMBOLS, WIDTH, SoftmaxLevel, WordPaths

_MASS_EPSILON = 1e-9


@dataclass(frozen=True)
class WordTree:
    """Run-length encoded `symbols` and `counts`, with each run's first word id and the cumulative mass before it."""

    symbols: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    mass_before: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> "WordTree":
        """Build the tree from runs of `sizes` words. The runs need not be sorted."""
        order = np.lexsort((-counts, symbols))
        return cls(
            symbols[order],
            counts[order],
            counts_to_offsets(sizes[order]),
            counts_to_offsets((sizes * (counts + 1))[order]),
        )

    def symbol_masses(self) -> np.ndarray:
        return np.diff(self.mass_before[self._first_runs()])

    def first_numbers(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the first word id for each (symbol, count) pair."""
        stride = self.counts.max() + 1
        return self.starts[
            np.searchsorted(
                self.symbols * stride - self.counts, symbols * stride - counts
            )
        ]

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.starts, word_ids, side="right") - 1]

    def paths(self, word_ids: np.ndarray) -> tuple[np.ndarray, WordPaths]:
        """Return each word's symbol and the path from that symbol to the word's leaf."""
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        bounds = self.starts[self._first_runs()]
        branches = np.searchsorted(bounds, unique_ids, side="right") - 1
        symbols = branches[inverse]
        positions = np.arange(len(word_ids))
        levels = []
        while (is_internal := bounds[branches + 1] - bounds[branches] > 1).any():
            active_tokens = np.flatnonzero(is_internal[inverse])
            active_words = np.flatnonzero(is_internal)
            positions = positions[active_tokens]
            inverse = (np.cumsum(is_internal) - 1)[inverse[active_tokens]]
            unique_ids = unique_ids[active_words]
            branches = branches[active_words]
            is_node_start = changes(branches)
            nodes = np.cumsum(is_node_start) - 1
            unique_branches = branches.compress(is_node_start)
            starts = bounds[unique_branches]
            ends = bounds[unique_branches + 1]
            bounds, offsets, log_priors = self._split(starts, ends)
            branches = np.searchsorted(bounds, unique_ids, side="right") - 1
            child_indices = (branches - offsets[nodes]).astype(np.uint8)
            node_keys = (len(levels) + 1) << 56 | starts
            levels.append(
                SoftmaxLevel(
                    positions,
                    nodes[inverse],
                    child_indices[inverse],
                    log_priors,
                    node_keys,
                )
            )
        return symbols, WordPaths(word_ids, levels)

    def _first_runs(self) -> np.ndarray:
        return np.searchsorted(self.symbols, np.arange(SYMBOLS + 1))

    def _split(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split word id ranges, returning the branch bounds, each range's offset into them, and log mass fractions.

        Most ranges have far fewer words than a softmax has branches. Unused branches get no bounds.
        """
        widths = np.minimum(ends - starts, WIDTH)
        bounds = concat_ranges(starts, widths + 1)
        offsets = counts_to_offsets(widths + 1)[:-1]
        start_mass = self._mass_before(starts)
        end_mass = self._mass_before(ends)
        wide = np.flatnonzero(ends - starts > WIDTH)
        target_masses = start_mass[wide, None] + (end_mass - start_mass)[
            wide, None
        ] / WIDTH * np.arange(1, WIDTH)
        inner = offsets[wide, None] + np.arange(1, WIDTH)
        bounds[inner] = np.maximum(
            bounds[inner],
            np.rint(np.interp(target_masses, self.mass_before, self.starts)),
        )
        bounds[offsets + widths] = ends
        masses = np.full((len(starts), WIDTH), _MASS_EPSILON, np.float32)
        branch_masses = np.delete(
            np.diff(self._mass_before(bounds)).astype(np.float32), offsets[1:] - 1
        )
        masses[np.arange(WIDTH) < widths[:, None]] = np.maximum(
            branch_masses, _MASS_EPSILON
        )
        masses /= masses.sum(axis=1, keepdims=True)
        return bounds, offsets, np.log(masses, out=masses)

    def _mass_before(self, word_ids: np.ndarray) -> np.ndarray:
        return np.interp(word_ids, self.starts, self.mass_before)
