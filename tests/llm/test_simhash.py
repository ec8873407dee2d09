"""SimHash fingerprints, near-duplicate pairs and groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import jobs
from tillworks.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_pairs,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text, *_ in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    ]


def test_edge_cases_match_brute_force(spark, tmp_path):
    source = corpus.write(tmp_path, "documents", corpus.edge_case_documents())
    assert_same_rows(
        jobs.simhash_near_dedup(spark, source).collect(),
        brute_force(corpus.edge_case_documents()),
    )


def test_sample_dataset_matches_brute_force(spark, samples):
    source = str(samples / "sf0.01")
    assert_same_rows(
        jobs.simhash_near_dedup(spark, source).collect(),
        brute_force(corpus.read_sample_rows(source)),
    )


@pytest.mark.parametrize("distance, segment_bits", [(0, 2), (1, 4), (2, 2), (3, 8)])
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, 2**62, rng.getrandbits(64)]
    bits = [0, 1, 2, 7, 8, 30, 61, 62, 63]
    values = [
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(4)))
        for centre in centres * 30
    ]
    signed = np.array(values, np.uint64).view(np.int64)

    actual_df = find_near_pairs(
        spark.createDataFrame(pa.table({"fingerprint": signed})), distance, segment_bits
    )

    pairs = combinations(sorted(set(signed.tolist())), 2)
    expected = {
        (low, high)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= distance
    }
    assert set(map(tuple, actual_df.collect())) == expected


def test_dedup_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(
    spark, tmp_path
):
    first, second, third = (corpus.generate_text(seed, 50) for seed in "abc")
    rows = [
        (None, first),
        (4, first),
        (4, first),
        (9, first.title()),
        (None, second),
        (None, second),
        (4, third),
    ]
    docs_df = corpus.table(
        spark, tmp_path, [(doc_id, text.replace("Ø", "ø")) for doc_id, text in rows]
    )

    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(4, first), (None, second), (4, third)],
    )
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert_same_rows(
        groups, [(None, 4), (4, 4), (4, 4), (9, 4), (None, None), (None, None), (4, 4)]
    )


def test_grid_and_dedup_joins_use_sort_merge_not_broadcast(spark, tmp_path, capsys):
    find_near_pairs(spark.range(100).toDF("fingerprint")).explain()
    drop_near_duplicates(
        corpus.table(
            spark, tmp_path, [(n, corpus.generate_text(n, 9)) for n in range(9)]
        )
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_fingerprints_are_repartitioned_before_exploding_grid_cells(spark, capsys):
    find_near_pairs(spark.range(100).toDF("fingerprint")).explain()
    plan = capsys.readouterr().out
    assert (
        "RoundRobinPartitioning(4), REPARTITION_BY_NUM" in plan.partition("Generate")[2]
        and "Broadcast" not in plan
    )
