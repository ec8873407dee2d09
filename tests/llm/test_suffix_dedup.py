"""Merged Burrows-Wheeler transforms match a full suffix sort, and deduplication matches brute force."""

import random
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import bwt, jobs
from tillworks.llm.arrays import Texts
from tillworks.llm.shards import Shards
from tillworks.llm.suffix_dedup import remove_repeated_bytes

STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_merge_returns_suffix_order_and_lcp_array(shards, depth):
    transforms = bwt.Transforms(
        [bwt.transform(Texts.of(pa.array(shard))) for shard in shards]
    )
    strings = [string for shard in shards for string in shard]

    interleave, lcp = transforms.merge(depth)

    suffixes = [
        strings[index][len(strings[index]) - length :]
        for index, length in zip(*transforms.locate())
    ]
    expected = sorted(
        string[start : start + depth]
        for string in strings
        for start in range(len(string) + 1)
    )
    assert sorted(interleave) == list(range(len(expected)))
    assert [suffixes[row][:depth] for row in interleave] == expected
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


def brute_force(rows, length):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        cleaned = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), corpus.mask_to_spans(
            removal_mask
        ), cleaned


def assert_matches_brute_force(cleaned_df, rows, length):
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept))
        for row in cleaned_df.collect()
    ]
    assert_same_rows(actual, brute_force(rows, length))


@pytest.mark.parametrize("length", [1, 100])
def test_edge_cases_match_brute_force_across_shards(spark, tmp_path, length):
    duplicate_row = (5_000, corpus.generate_text("repeated row", 40))
    rows = [
        *corpus.edge_case_documents(),
        duplicate_row,
        duplicate_row,
        (None, corpus.generate_text("passage", 45)),
    ]
    cleaned_df = remove_repeated_bytes(
        corpus.table(spark, tmp_path, rows), length, shard_bytes=2_000
    )
    assert_matches_brute_force(cleaned_df, rows, length)


@pytest.mark.parametrize("crowd", [3, 1_000_000])
def test_removes_all_duplicates_with_skewed_anchors(spark, tmp_path, crowd):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(80)
    ]
    cleaned_df = remove_repeated_bytes(
        corpus.table(spark, tmp_path, rows), 15, crowd, shard_bytes=500
    )
    assert_matches_brute_force(cleaned_df, rows, 15)


def test_job_output_hashes_match_brute_force(spark, small_shop):
    reference_rows = brute_force(corpus.read_sample_rows(small_shop), 100)
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest()) for row in reference_rows
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, small_shop).collect(), expected)


def test_skewed_anchors_do_not_add_corpus_shuffles(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    original_combine = Shards.combine
    shuffles = []
    rows = [(doc_id, "".join(rng.choices("ab", k=60))) for doc_id in range(20)]
    monkeypatch.setattr(
        Shards, "combine", lambda *args: shuffles.append(1) or original_combine(*args)
    )

    assert_matches_brute_force(
        remove_repeated_bytes(corpus.table(spark, tmp_path, rows), 6, crowd=3), rows, 6
    )
    assert len(shuffles) == 3


def test_long_common_prefixes_are_exact_after_few_passes(monkeypatch):
    text = random.Random(0).randbytes(120)
    original_changes = bwt.changes
    passes = []
    shards = [
        [text[:length] for length in range(min_length, 121, 14)]
        for min_length in (1, 8, 11)
    ]
    transforms = bwt.Transforms(
        [bwt.transform(Texts.of(pa.array(shard))) for shard in shards]
    )
    monkeypatch.setattr(
        bwt, "changes", lambda values: passes.append(1) or original_changes(values)
    )

    _, lcp = transforms.merge(100)

    suffixes = sorted(
        doc[start : start + 100]
        for shard in shards
        for doc in shard
        for start in range(len(doc) + 1)
    )
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert len(passes) < 20
