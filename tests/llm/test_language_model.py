"""Test that counts are exact, probabilities sum to one, and the model beats a unigram baseline on held-out text."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.expected import assert_same_rows
from tests.llm import corpus
from tests.usage import usage_of
from tillworks.llm import jobs, language_model
from tillworks.llm.language_model import score_documents
from tillworks.llm.maxent import SYMBOLS, WIDTH, MaxEnt, FeatureCounts
from tillworks.llm.word_tree import WordTree
from tillworks.storage import new_scratch_path


def brute_force(rows):
    held_out = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in rows
    ]
    texts = [[*(row[1] or "").encode().lower().split(), "end"] for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for row, is_held_out, tokens in zip(rows, held_out, texts):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield row[0], is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def random_model():
    rng = np.random.default_rng(0)
    untrained = MaxEnt.unigram(rng.integers(1, 100, SYMBOLS), hash_bits=6)
    return MaxEnt(
        untrained.priors, rng.normal(0, 0.3, untrained.weights.shape).astype(np.float32)
    )


def measure_peak_bytes(func):
    """Return the peak bytes allocated while `func` runs. All threads are traced, so the test must run serially."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_next_symbol_probabilities_sum_to_one():
    texts = np.array([[5, 900, 77, symbol] for symbol in range(SYMBOLS)])
    log_probs = random_model().log_probabilities(
        texts.ravel(), 4 * np.arange(SYMBOLS + 1)
    )
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_differences():
    model = random_model()
    batch = (
        np.random.default_rng(1).integers(0, SYMBOLS, 300),
        np.array([0, 1, 120, 300]),
    )
    delta = (
        np.random.default_rng(2)
        .normal(0, 0.003, model.weights.shape)
        .astype(np.float32)
    )
    observed, expected = model.tally(*batch)

    plus, minus = (
        MaxEnt(model.priors, model.weights + sign * delta).log_probabilities(*batch)
        for sign in (1, -1)
    )

    assert (plus - minus).sum() / 2 == pytest.approx(
        ((observed - expected) * delta).sum(), rel=0.01
    )


def test_edge_case_rows_match_brute_force_counts(spark, tmp_path):
    rows = [*corpus.edge_case_documents(), *[(None, "end of text")] * 2]
    scores = jobs.language_model_scores(
        spark, corpus.write(tmp_path, "documents", rows)
    ).collect()

    assert_same_rows([row[:6] for row in scores], brute_force(rows))
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_beats_unigram_baseline_on_held_out_sample_data(spark, samples):
    scores = jobs.language_model_scores(spark, str(samples / "sf0.01")).collect()

    assert_same_rows(
        [row[:6] for row in scores],
        brute_force(corpus.read_sample_rows(samples / "sf0.01")),
    )
    assert (
        np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.95
    )


def test_learns_word_order_regardless_of_task_count(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(50)] * 3
    rows = [
        (n, " ".join(cycle[start : start + 100]))
        for n, start in enumerate(rng.choices(range(50), k=300))
    ]
    rows += [(-1, " ".join(cycle[:50])), (-2, " ".join(rng.sample(cycle[:50], 50)))]
    docs = corpus.table(spark, tmp_path, rows)

    def score_held_out(**options):
        return sorted(
            score_documents(docs, col("doc_id") >= 0, steps=3, **options)
            .where("NOT training")
            .collect()
        )

    shuffled, ordered = score_held_out()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )

    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 3_000)
    monkeypatch.setattr(language_model, "_TALLIES_PER_TASK", 2)
    multi_task_scores = [row.score for row in score_held_out(shard_bytes=9_000)]
    assert multi_task_scores == pytest.approx([shuffled.score, ordered.score], rel=1e-4)


def test_all_words_are_unknown_without_training_rows(spark, tmp_path):
    (row,) = score_documents(
        corpus.table(spark, tmp_path, [(1, "a b")]), lit(None), steps=1
    ).collect()
    assert (
        row.training,
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
    ) == (False, 3, 0, 0, 0)
    assert -math.inf < row.score < 0


def test_learns_bigrams_of_rare_words_with_same_suffix(spark, tmp_path):
    rng = random.Random(0)
    common_words = [f"w{i}" for i in range(SYMBOLS)]
    bigrams = [f"first{i}th second{i}th" for i in range(60)]
    unseen_bigrams = [f"first{i}th second{(i + 7) % 60}th" for i in range(60)]
    phrases = 2 * common_words + bigrams
    rows = [(n, " ".join(rng.sample(phrases, len(phrases)))) for n in range(90)]
    docs = corpus.table(
        spark,
        tmp_path,
        [*rows, (-1, " ".join(bigrams)), (-2, " ".join(unseen_bigrams))],
    )

    unseen, seen = sorted(
        score_documents(docs, col("doc_id") >= 0, steps=3)
        .where("NOT training")
        .collect()
    )

    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score - unseen.score > len(bigrams) * math.log10(2)


def test_word_probabilities_are_normalized_over_large_vocabulary():
    symbols, counts, sizes = np.array(
        [[0, 900, 1], [800, 500, 2], [800, 3, 70], [800, 1, 40_000], [801, 0, 1]]
    ).T
    tree = WordTree.of(symbols, counts, sizes)
    masses = np.repeat(counts + 1, sizes)
    untrained = MaxEnt.unigram(tree.symbol_masses(), hash_bits=6)
    text_symbols, word_paths = tree.paths(
        np.array([[77, word_id] for word_id in range(len(masses))]).ravel()
    )

    def next_word_probs(model):
        return np.exp(
            model.log_probabilities(
                text_symbols, 2 * np.arange(len(masses) + 1), word_paths
            )[1::2]
        )

    assert np.allclose(
        next_word_probs(untrained), masses / masses.sum(), rtol=1e-4, atol=0
    )
    assert next_word_probs(
        MaxEnt(untrained.priors, random_model().weights)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_hash_bits_scale_with_token_count_up_to_memory_limit():
    cases = [(0, 1 << 30), (4_000_000, 1 << 30), (10**12, 1 << 30)]
    assert [language_model._choose_hash_bits(*args) for args in cases] == [16, 19, 23]


def test_full_gradient_is_never_collected_at_once(spark, tmp_path, settings):
    docs = corpus.table(
        spark, tmp_path, [(n, corpus.generate_text(n % 5, 50)) for n in range(50)]
    )

    with usage_of(spark) as usage:
        scores = score_documents(docs, lit(True), steps=1, hash_bits=19).collect()

    assert all(row.score > row.base_score for row in scores)
    assert 0 < usage.largest_result_bytes < 8 << 20


def test_feature_counts_use_less_than_twice_the_weights_memory(settings):
    model = MaxEnt.unigram(np.ones(SYMBOLS), hash_bits=19)
    assert (
        measure_peak_bytes(
            lambda: model.tally(np.arange(SYMBOLS), np.array([0, SYMBOLS]))
        )
        < 1.6 * model.weights.nbytes
    )


def test_feature_counts_are_exact_for_high_frequency_bigram():
    # Uniform probabilities are powers of two here, so their float32 sums accumulate no rounding error.
    model = MaxEnt.unigram(np.ones(SYMBOLS), hash_bits=6)
    n_copies = 150_000
    observed_once, expected_once = model.tally(np.array([5, 900]), np.array([0, 2]))

    observed, expected = model.tally(
        np.tile([5, 900], n_copies), 2 * np.arange(n_copies + 1)
    )

    assert np.array_equal(observed, n_copies * observed_once)
    assert np.allclose(expected, n_copies * expected_once, rtol=1e-5, atol=0)


def test_training_bounds_driver_memory_and_leaves_one_scratch_table(
    spark, tmp_path, settings
):
    docs = corpus.table(
        spark, tmp_path, [(n, corpus.generate_text(n % 5, 50)) for n in range(50)]
    )
    scratch_dir = Path(new_scratch_path(spark, "table")).parent
    existing_paths = set(scratch_dir.glob("*"))

    peak_bytes = measure_peak_bytes(
        lambda: score_documents(docs, lit(True), steps=1, hash_bits=19)
    )

    assert peak_bytes < 128 << 20
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


def test_gradient_is_written_in_small_row_groups(spark, tmp_path, monkeypatch):
    docs = corpus.table(
        spark, tmp_path, [(n, corpus.generate_text(n % 5, 50)) for n in range(50)]
    )
    original_update = language_model._update
    row_group_sizes = []

    def spy_update(model, curvature, gradient):
        for metadata in map(pq.read_metadata, gradient.inputFiles()):
            row_group_sizes.extend(
                metadata.row_group(n).total_byte_size
                for n in range(metadata.num_row_groups)
            )
        original_update(model, curvature, gradient)

    monkeypatch.setattr(language_model, "_update", spy_update)
    score_documents(docs, lit(True), steps=1, hash_bits=18)

    assert sum(row_group_sizes) > 32 << 20
    assert max(row_group_sizes) < 8 << 20


def test_short_rows_are_batched_into_one_tree_traversal_without_changing_scores():
    tree = WordTree.of(*np.array([[0, 900, 1], [800, 3, 70], [800, 1, 70_000]]).T)
    model = random_model()
    texts = [
        np.random.default_rng(size).integers(0, 70_071, size) for size in range(1, 40)
    ]
    rows = [
        {
            "texts": [{"n_tokens": len(text)}],
            "numbers": language_model._compress_ints(text),
        }
        for text in texts
    ]
    vocabulary = Mock(value=Mock(tree=Mock(wraps=tree)))
    weights = SimpleNamespace(value=[model.weights])

    def score_batch(batch_rows):
        scored = language_model._score(
            vocabulary, model.priors, weights, [pa.RecordBatch.from_pylist(batch_rows)]
        )
        return pa.Table.from_batches(scored)["score"].to_pylist()

    batched_scores = score_batch(rows)

    assert vocabulary.value.tree.paths.call_count == 1
    assert batched_scores == [score for row in rows for score in score_batch([row])]


def test_feature_counts_over_many_batches_match_naive_sums():
    rng = np.random.default_rng(0)
    feature_counts = FeatureCounts(4_096)
    observed, expected = np.zeros((2, 4_096, WIDTH))
    for size in [1, 2, 1_025, *[2_048] * 110]:
        rows, targets = rng.zipf(1.5, (5, size)) % 4_096, rng.zipf(2, size) % WIDTH
        probs = rng.integers(0, 8, (size, WIDTH)).astype(np.float32) / 8
        feature_counts.add(rows, targets, probs)
        np.add.at(observed, (rows, targets), 1)
        expected += np.column_stack(
            [np.bincount(rows.ravel(), np.tile(column, 5), 4_096) for column in probs.T]
        )

    assert observed.max() > 1 << 16
    assert np.array_equal(list(feature_counts), [observed, expected])
