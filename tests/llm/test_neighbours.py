"""Test the approximate nearest neighbour index against brute force for recall, exact scores and tie-breaking."""

import numpy as np
import pytest

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import jobs
from tillworks.llm.neighbours import NeighbourIndex


def brute_force(rows):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query in np.flatnonzero(ids % 50 == 0):
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -scores))[:6] if row != query][:5]
        yield from (
            (int(ids[query]), rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(nearest, 1)
        )


def assert_recall(actual, rows):
    expected = {
        (query, neighbour): score for query, _, neighbour, score in brute_force(rows)
    }
    hits = {
        (row.query_id, row.vec_id): row.score
        for row in actual
        if (row.query_id, row.vec_id) in expected
    }
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, abs=1e-14)


def test_recall_on_sample_data(spark, large_shop):
    assert_recall(
        jobs.nearest_neighbours(spark, large_shop).collect(),
        corpus.read_sample_rows(large_shop, "embeddings"),
    )


def test_clustered_vectors_are_fully_indexed_and_need_few_probes(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 24))[
        rng.integers(60, size=8_000)
    ] + 0.4 * rng.normal(size=(8_000, 24))
    rows = list(enumerate(vectors.tolist()))
    embeddings = corpus.table(spark, tmp_path, rows, "embeddings")

    index = NeighbourIndex.build(embeddings, trees=6, sample_rows=2_000, leaf_size=15)

    assert (
        index.vectors.count() == 8_000
        and index.probes < index.forest.value.cuts.size / 20
    )
    assert_recall(index.search(embeddings.where("vec_id % 50 = 0")).collect(), rows)


def test_searches_duplicate_vectors_in_blocks_and_breaks_ties_by_smallest_id(
    spark, tmp_path
):
    vectors = np.random.default_rng(1).normal(size=(600, 8)).tolist()
    rows = [(n, vectors[n] if n % 3 else vectors[0]) for n in range(600)]
    embeddings = corpus.table(spark, tmp_path, rows, "embeddings")

    index = NeighbourIndex.build(embeddings, leaf_size=1_000)

    assert_same_rows(
        index.search(embeddings.where("vec_id % 50 = 0"), block_rows=8).collect(),
        brute_force(rows),
    )


def test_ignores_invalid_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (2, [-3.0, 4.0]),
        (2, [-3.0, 4.0]),
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]

    neighbours = jobs.nearest_neighbours(
        spark, corpus.write(tmp_path, "embeddings", rows)
    )

    assert_same_rows(neighbours.collect(), [(0, 1, 1, 0.0), (0, 2, 2, -0.6)])
