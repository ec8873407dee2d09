"""Greedy string tiling of two token sequences.

Implements Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
Tiles may appear in any order, so reordering passages does not reduce coverage.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import counts_to_offsets, rolling_hashes, find_runs

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    length: int


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens until none has at least `min_match` tokens.

    Ties are broken by earliest position in the item, then in the document. Each pass considers only
    matches of at least the search length, which is then halved.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            _find_maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while heap:
            neg_length, item_pos, doc_pos = heapq.heappop(heap)
            item_mask = item_unmarked[item_pos : item_pos - neg_length]
            doc_mask = doc_unmarked[doc_pos : doc_pos - neg_length]
            unmarked = item_mask & doc_mask
            if unmarked.all():
                item_mask[:] = doc_mask[:] = False
                tiles.append(Tile(item_pos, doc_pos, len(unmarked)))
                continue
            for start, end in zip(
                *(bounds.tolist() for bounds in find_runs(unmarked, np.zeros(1, int)))
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, item_pos + start, doc_pos + start)
                    )
        if search_length == min_match or np.count_nonzero(item_unmarked) < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Return the start position and Karp-Rabin hash of each window with no marked tokens."""
    hashes = rolling_hashes(tokens, width)
    marked_before = counts_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_before[width:] == marked_before[: len(hashes)])
    return zip(starts.tolist(), hashes[starts].tolist())


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, item_pos, doc_pos)` for each maximal unmarked match of at least `search_length` tokens."""
    positions_by_hash = defaultdict(list)
    for item_pos, window_hash in _hash_unmarked_windows(
        item, item_unmarked, search_length
    ):
        positions_by_hash[window_hash].append(item_pos)
    for doc_pos, window_hash in _hash_unmarked_windows(
        doc, doc_unmarked, search_length
    ):
        for item_pos in positions_by_hash.get(window_hash, ()):
            can_extend_left = (
                item_pos
                and doc_pos
                and item_unmarked[item_pos - 1]
                and doc_unmarked[doc_pos - 1]
            )
            if can_extend_left and item[item_pos - 1] == doc[doc_pos - 1]:
                continue
            max_length = min(len(item) - item_pos, len(doc) - doc_pos)
            left = slice(item_pos, item_pos + max_length)
            right = slice(doc_pos, doc_pos + max_length)
            length = int(
                np.argmin(
                    np.append(
                        (item[left] == doc[right])
                        & item_unmarked[left]
                        & doc_unmarked[right],
                        False,
                    )
                )
            )
            if length >= search_length:
                yield -length, item_pos, doc_pos
