"""Test that greedy string tiling matches brute force and that the seed join misses no contaminated pairs."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import jobs
from tillworks.llm.decontamination import drop_leaks, find_leaks
from tillworks.llm.tiling import find_greedy_tiles

TOKENS = st.lists(st.integers(1, 3), max_size=70)


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        runs = {}
        for i in reversed(range(len(item))):
            runs |= {
                (i, j): runs.get((i + 1, j + 1), 0) + 1
                for j, token in enumerate(doc)
                if token == item[i]
            }
        (i, j), length = min(
            runs.items(), key=lambda run: (-run[1], run[0]), default=((0, 0), 0)
        )
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked item"] * length, [
            "marked doc"
        ] * length
        tiles.append((i, j, length))


@settings(deadline=None, database=None)
@given(TOKENS, TOKENS, TOKENS, st.integers(1, 5))
def test_running_karp_rabin_tiling_matches_brute_force(
    shared, item_prefix, doc_suffix, min_match
):
    item = item_prefix + shared
    doc = shared + doc_suffix
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert tiles == brute_force_tiles(item, doc, min_match)


def test_seed_join_matches_all_pairs_tiling(spark, tmp_path):
    rng = random.Random(2)
    docs, items = (
        [rng.choices("abcdef", k=rng.randrange(size)) for _ in range(25)]
        for size in (70, 16)
    )
    expected = [
        (doc_id, item_id, sum(tile[2] for tile in tiles) / len(item), tiles)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (tiles := brute_force_tiles(item, doc, 3))
    ]
    benchmark = corpus.table(
        spark, tmp_path, enumerate(map(" ".join, items)), "benchmark"
    )

    leaks = find_leaks(
        corpus.table(spark, tmp_path, enumerate(map(" ".join, docs))),
        benchmark,
        3,
        0.6,
        bitmap_bits=9,
    )

    actual = [
        (row.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in leaks.collect()
    ]
    assert len(actual) > 20
    assert_same_rows(actual, [row for row in expected if row[2] >= 0.6])


def test_drops_reordered_and_reformatted_leaks_and_keeps_clean_rows(spark, tmp_path):
    item = corpus.generate_text("item", 40, "south").split()
    reordered = ". ".join(
        " ".join(item[start : start + 8]) for start in (24, 0, 32, 16, 8)
    )
    contaminated = [
        (1, f"{corpus.generate_text(1, 20_000)} {reordered}"),
        (None, "!! ".join(item).upper()),
        *[(2, reordered)] * 2,
    ]
    clean = [
        (2, " ".join(item[:15])),
        (None, None),
        (3, " ".join(item[::-1])),
        *corpus.edge_case_documents(),
    ]
    docs = corpus.table(spark, tmp_path, contaminated + clean)
    benchmark = corpus.table(
        spark,
        tmp_path,
        [(None, " ".join(item)), (1, None), (2, "two words")],
        "benchmark",
    )

    decontaminated = drop_leaks(docs, benchmark)

    assert decontaminated.dtypes == docs.dtypes
    assert_same_rows(decontaminated.select("doc_id", "text").collect(), clean)
    assert drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_detects_injected_benchmark_items_in_sample_data(spark, small_shop):
    def normalize(rows):
        return [(row[0], " ".join(re.findall(r"\w+", row[1].lower()))) for row in rows]

    docs, items = (
        normalize(corpus.read_sample_rows(small_shop, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    }
    assert (
        expected
        and {row[:2] for row in jobs.benchmark_leaks(spark, small_shop).collect()}
        == expected
    )
