"""Random-projection trees over unit vectors, searched with a single priority queue shared by all trees."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node 1 is the root, and node n has children 2n and 2n + 1.

    `normals` and `cuts` define the splitting hyperplane of each internal node. Leaf ids are unique across trees.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Recursively split the sample at the median of its projection onto the line through two random points."""
        rng = np.random.default_rng(seed)
        num_leaves = 1 << (max(len(sample) // max(leaf_size, 2), 1).bit_length() - 1)
        num_trees = num_trees if num_leaves > 1 else 1
        normals = np.zeros((num_trees, num_leaves, sample.shape[1]))
        thresholds = np.zeros((num_trees, num_leaves))
        for tree in range(num_trees):
            node_rows = {1: np.arange(len(sample))}
            for node in range(1, num_leaves):
                rows = node_rows.pop(node)
                direction = np.subtract(*sample[rng.choice(rows, 2, replace=False)])
                normals[tree, node] = direction / (np.linalg.norm(direction) or 1)
                projections = sample[rows] @ normals[tree, node]
                thresholds[tree, node] = np.median(projections)
                node_rows[2 * node], node_rows[2 * node + 1] = np.array_split(
                    rows[np.argsort(projections, kind="stable")], 2
                )
        return cls(normals, thresholds)

    @property
    def dimension(self) -> int:
        return self.normals.shape[2]

    def leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        num_trees, num_leaves = self.cuts.shape
        nodes = np.ones((num_trees, len(unit_vectors)), np.int32)
        for tree in range(num_trees):
            for _ in range(num_leaves.bit_length() - 1):
                go_right = (
                    np.einsum("rd,rd->r", unit_vectors, self.normals[tree, nodes[tree]])
                    > self.cuts[tree, nodes[tree]]
                )
                nodes[tree] = 2 * nodes[tree] + go_right
        return nodes.T + num_leaves * (np.arange(num_trees, dtype=np.int32) - 1)

    def search(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        A branch's cost in the shared priority queue is the sum of squared distances from the query to the
        hyperplanes crossed to reach it, so the search favours trees whose splits lie closest to the query.
        """
        num_trees, num_leaves = self.cuts.shape
        margins = self.normals @ unit_vector - self.cuts
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * num_leaves + node

    def probes_for(
        self,
        sample: np.ndarray,
        query_indices: np.ndarray,
        k: int,
        target_recall: float,
    ) -> int:
        """Estimate the probes needed for `target_recall` at `k` in `sample`, querying its rows at `query_indices`."""
        leaves = self.leaves(sample)
        leaf_ranks = np.empty(self.cuts.size, np.int64)
        first_hit_ranks = [0]
        for query_index in query_indices:
            nearest = np.argsort(-(sample @ sample[query_index]))[1 : k + 1]
            leaf_ranks[list(self.search(sample[query_index]))] = np.arange(
                len(leaf_ranks)
            )
            first_hit_ranks.extend(leaf_ranks[leaves[nearest]].min(axis=1))
        return max(
            int(np.quantile(first_hit_ranks, target_recall, method="higher")) + 1,
            len(self.cuts),
        )
