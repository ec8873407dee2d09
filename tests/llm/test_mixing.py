"""Test that Poisson resampling is exact and that the source mix matches its target weights."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm import corpus
from tillworks.llm.mixing import mix_sources, repetition_rates
from tillworks.sources.literals import create_literal_df


def make_documents(spark, base_dir, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return corpus.table(
        spark,
        base_dir,
        [(n, f"text {n}", None, source, 10) for n, source in enumerate(sources)],
    )


def poisson_quantile(rate, probability):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def test_copy_counts_match_inverse_poisson_cdf_at_any_rate(spark, tmp_path):
    rates = {"rare": 0.01, "even": 1.0, None: 3.5, "huge": 900.0, "none": 0.0}
    docs = make_documents(
        spark,
        tmp_path,
        {"rare": 500, "even": 200, None: 100, "huge": 10, "none": 5, "unlisted": 5},
    )

    mixed = mix_sources(
        docs,
        create_literal_df(spark, rates.items(), "source string, rate double"),
        seed=7,
    ).collect()

    draws = docs.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id", "text")
    ).collect()
    uniforms = [
        (n, rates[source], draw % 2**64 / 2**64)
        for n, source, draw in draws
        if rates.get(source)
    ]
    counts = {n: poisson_quantile(rate, uniform) for n, rate, uniform in uniforms}
    assert sorted((row.doc_id, row.copy) for row in mixed) == sorted(
        (n, c) for n in counts for c in range(counts[n])
    )


def test_skewed_corpus_matches_target_weights_throughout_output(spark, tmp_path):
    docs = make_documents(
        spark, tmp_path, {"hot": 9_000, "small": 300, None: 700, "unwanted": 50}
    )
    rates = repetition_rates(
        docs, {"hot": 2, "small": 1, None: 1, "absent": 5}, total=20_000
    )

    mixed = mix_sources(docs, rates).collect()

    assert len(mixed) == pytest.approx(20_000, rel=0.03)
    for chunk in (mixed[:4_000], mixed[-4_000:]):
        source_counts = Counter(row.source for row in chunk)
        assert source_counts == pytest.approx(
            {"hot": 2_000, "small": 1_000, None: 1_000}, rel=0.1
        )
    assert mix_sources(docs.repartition(5), rates).collect() == mixed
    assert mix_sources(docs, rates, seed=1).collect() != mixed


def test_default_weights_scale_with_square_root_of_source_size(spark, tmp_path):
    rates = repetition_rates(
        make_documents(spark, tmp_path, {"a": 90, "b": 10}), size=col("n_chars")
    ).collect()
    assert {row.source: row.weight for row in rates} == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert {row.source: row.rate for row in rates} == pytest.approx(
        {"a": 750 / 900, "b": 2.5}
    )


def test_resamples_duplicate_null_rows_identically_and_preserves_columns(
    spark, tmp_path
):
    docs = corpus.table(spark, tmp_path, [(None, None)] * 2)
    mixed = mix_sources(docs, repetition_rates(docs, total=100))

    assert mixed.columns == [
        *(name for name in docs.columns if name != "copy"),
        "copy",
        "shuffle_key",
    ]
    assert set(Counter(mixed.collect()).values()) == {2}
