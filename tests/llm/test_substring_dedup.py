"""Deduplication of repeated word windows matches a brute-force reference implementation."""

from collections import Counter
from hashlib import sha256

import pytest

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import jobs
from tillworks.llm.substring_dedup import remove_repeated_windows


def brute_force(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text, *_ in rows]
    ngrams = [
        [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for row, words, doc_ngrams in zip(rows, tokenized_docs, ngrams):
        removal_mask = [False] * len(words)
        for start in (
            start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        ):
            removal_mask[start : start + window] = [True] * window
        cleaned = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        yield row[0], len(words), sum(removal_mask), corpus.mask_to_spans(
            removal_mask
        ), cleaned.decode()


@pytest.mark.parametrize("window", [1, 4, 35])
def test_edge_cases_match_brute_force_across_shards(spark, tmp_path, window):
    duplicate_row = (7, corpus.generate_text("repeated row", 40))
    rows = [
        *corpus.edge_case_documents(),
        duplicate_row,
        duplicate_row,
        (None, corpus.generate_text("passage", 45)),
    ]

    cleaned = remove_repeated_windows(
        corpus.table(spark, tmp_path, rows), window, shard_bytes=2_000
    ).collect()

    assert_same_rows(
        [(*row[:3], list(map(tuple, row.spans)), row.text) for row in cleaned],
        brute_force(rows, window),
    )


def test_job_output_hashes_match_brute_force(spark, samples):
    reference_rows = brute_force(corpus.read_sample_rows(samples / "sf0.01"), 35)
    expected = [
        (*row[:3], sha256(row[4].encode()).hexdigest()) for row in reference_rows
    ]
    assert_same_rows(
        jobs.substring_dedup(spark, str(samples / "sf0.01")).collect(), expected
    )
