"""Approximate nearest neighbour search by cosine similarity, using random-projection trees and exact reranking.

The trees are fitted on a bounded sample, and every vector is assigned to one leaf per tree. Each query
traverses all trees with a single priority queue, is shuffled to the leaves it probes, and is scored
exactly against their vectors. A skewed leaf with many vectors or queries (e.g. from duplicates) is
split into blocks on both sides, so that no task holds more than one block of each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.projection_forest import Forest
from tillworks.llm.sharing import broadcast_model
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.storage import materialize

_TRIAL_QUERIES = 256
_QUERY_BATCH_SIZE = 16
# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9
_INDEXED_VECTOR_SCHEMA = "id long, vector array<double>, leaves array<int>"
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vector_block long, found array<struct<distance:double,vec_id:long>>"
)


@dataclass(frozen=True)
class NeighbourIndex:
    """A broadcast forest, the number of leaves to probe per query, and all vectors with their leaf assignments."""

    forest: Broadcast
    probes: int
    vectors: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        trees: int = 12,
        sample_rows: int = 65_536,
        leaf_size: int = 128,
        target_recall: float = 0.98,
        k: int = 5,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build an index from the `vec_id` and `embedding` of every valid row.

        At most `sample_rows` vectors are sampled by hash and collected, which bounds the size of the broadcast
        trees. Each leaf holds about `leaf_size` of them. The probe count is tuned to reach `target_recall`
        against the brute-force top `k` within that sample, where neighbours are harder to find.

        A row is skipped if its id is null, or its vector is null, is all zeros, has a null or non-finite
        component, or differs from the most common dimension. Duplicate ids keep the lexicographically
        smallest vector. Other columns are ignored, and an empty index returns no results.
        """
        spark = embeddings.sparkSession
        valid_df = _filter_valid_embeddings(embeddings)
        dimensions_df = valid_df.groupBy(size("vector").alias("dimension")).count()
        dimension, count = dimensions_df.orderBy(
            desc("count"), "dimension"
        ).first() or (1, 1)
        vectors_df = _deduplicate_by_id(valid_df, dimension)
        sample_key = pmod(xxhash64("id", lit(seed)), lit(count))
        sample_table = (
            vectors_df.where(sample_key < sample_rows)
            .orderBy(sample_key, "id")
            .limit(sample_rows)
            .select("vector")
            .toArrow()
        )
        sample = np.unique(
            _normalise_vectors(sample_table["vector"], dimension), axis=0
        )
        forest = Forest.fit(sample, trees, leaf_size, seed)
        query_indices = np.random.default_rng(seed).permutation(len(sample))[
            :_TRIAL_QUERIES
        ]
        broadcast_forest = broadcast_model(spark, forest)
        indexed_df = materialize(
            vectors_df.mapInArrow(
                partial(_assign_leaves, broadcast_forest), _INDEXED_VECTOR_SCHEMA
            )
        )
        return cls(
            broadcast_forest,
            forest.probes_for(sample, query_indices, k, target_recall),
            indexed_df,
        )

    def search(
        self, queries: DataFrame, k: int = 5, block_rows: int = 1_024
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each valid row of `queries`, excluding its own `vec_id`.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision cosine similarity.
        Ties go to the smaller id. A task scores about `block_rows` vectors against as many queries at a time.
        """
        probes_df = _deduplicate_by_id(
            _filter_valid_embeddings(queries), self.forest.value.dimension
        )
        probes_df = materialize(
            probes_df.mapInArrow(
                partial(_probe_leaves, self.forest, self.probes), _INDEXED_VECTOR_SCHEMA
            )
        )
        vectors_df, probes_df = (
            df.withColumn("leaf", explode("leaves")) for df in (self.vectors, probes_df)
        )
        num_blocks = ceil(F.count("*") / block_rows)
        grid_df = vectors_df.groupBy("leaf").agg(num_blocks.alias("vector_blocks"))
        grid_df = materialize_join_side(
            grid_df.join(
                probes_df.groupBy("leaf").agg(num_blocks.alias("query_blocks")), "leaf"
            )
        )
        group_keys = ("leaf", "vector_block", "query_block")
        vectors_df, probes_df = _replicate_to_grid(
            vectors_df, grid_df, "vector", "query"
        ), _replicate_to_grid(probes_df, grid_df, "query", "vector")
        candidates = vectors_df.groupBy(*group_keys).cogroup(
            probes_df.groupBy(*group_keys)
        )
        candidates = candidates.applyInArrow(
            lambda vector_block, query_block: _rerank(vector_block, query_block, k),
            _SEARCH_RESULT_SCHEMA,
        )
        # Each query-vector pair appears at most once per tree.
        shortlist = F.slice(
            sort_array(flatten(collect_list("found"))),
            1,
            k * len(self.forest.value.cuts),
        )
        top_k = F.slice(array_distinct(shortlist), 1, k).alias("found")
        nearest_df = (
            candidates.groupBy("query_id", "vector_block")
            .agg(top_k)
            .groupBy("query_id")
            .agg(top_k)
        )
        return nearest_df.select("query_id", posexplode("found")).select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            "col.vec_id",
            (0 - col("col.distance")).alias("score"),
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return df.where(
        col("id").isNotNull()
        & forall("vector", is_finite)
        & exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(valid_df: DataFrame, dimension: int) -> DataFrame:
    return (
        valid_df.where(size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _replicate_to_grid(
    df: DataFrame, grid_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row into one of its leaf's `side` blocks, and replicate it across all `other_side` blocks."""
    return lookup(df, grid_df, "leaf", "inner").select(
        "leaf",
        pmod(xxhash64("id"), col(f"{side}_blocks")).alias(f"{side}_block"),
        explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
            f"{other_side}_block"
        ),
        "id",
        "vector",
    )


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a scaled matrix and its row norms. Power-of-two row scaling prevents overflow and preserves cosines."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, dimension)
    return matrix / norms[:, None]


def _with_leaves(batch: pa.RecordBatch, leaves: np.ndarray) -> pa.RecordBatch:
    offsets = leaves.shape[1] * np.arange(len(batch) + 1)
    return batch.append_column(
        "leaves", arrays.list_array(leaves.astype(np.int32).ravel(), offsets)
    )


def _assign_leaves(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _with_leaves(
            batch,
            shared.value.leaves(
                _normalise_vectors(batch["vector"], shared.value.dimension)
            ),
        )


def _probe_leaves(
    shared: Broadcast, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = shared.value
    for batch in batches:
        unit_vectors = _normalise_vectors(batch["vector"], forest.dimension)
        probed_leaves = [
            np.fromiter(islice(forest.search(query), probes), np.int32)
            for query in unit_vectors
        ]
        yield _with_leaves(batch, np.stack(probed_leaves))


def _rerank(vector_block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` neighbours within one vector block of a leaf.

    A matrix product selects candidates, which are then rescored pairwise. This makes a pair's score
    bit-identical in every leaf and block, so ties are broken consistently.
    """
    dimension = len((vector_block or query_block)["vector"][0])
    ids = vector_block["id"].to_numpy()
    query_ids = query_block["id"].to_numpy()
    (matrix, norms), (queries, query_norms) = (
        _scale_vectors(table["vector"], dimension)
        for table in (vector_block, query_block)
    )
    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    for start in range(0, len(queries) if len(ids) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = queries[batch] @ matrix.T / np.outer(query_norms[batch], norms)
        non_self_mask = query_ids[batch, None] != ids
        approx_scores[~non_self_mask] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids)), None
        ]
        query_rows, vector_rows = np.nonzero(
            non_self_mask & (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
        )
        query_rows += start
        distances = -(queries[query_rows] * matrix[vector_rows]).sum(axis=1) / (
            query_norms[query_rows] * norms[vector_rows]
        )
        order = np.lexsort((ids[vector_rows], distances, query_rows))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_rows, query_rows) < k
        ]
        results.append((query_rows[top_k], distances[top_k], ids[vector_rows[top_k]]))
    query_rows, *neighbour_fields = map(np.concatenate, zip(*results))
    neighbours = pa.StructArray.from_arrays(neighbour_fields, ["distance", "vec_id"])
    neighbour_lists = arrays.list_array(
        neighbours, np.searchsorted(query_rows, np.arange(len(queries) + 1))
    )
    return pa.table(
        {
            "query_id": query_ids,
            "vector_block": query_block["vector_block"],
            "found": neighbour_lists,
        }
    )
