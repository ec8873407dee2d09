"""Test that every job returns its expected schema for empty and all-null input."""

import pytest

from tests.llm import corpus
from tillworks.llm import jobs

EXPECTED_SCHEMAS = {
    jobs.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.benchmark_leaks: "doc_id bigint, item_id bigint, coverage double",
    jobs.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    jobs.secret_scan: "doc_id bigint, start bigint, length bigint, score double, sha256 string",
    jobs.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    jobs.source_mix: "doc_id bigint, text string, lang string, source string, n_chars bigint",
    jobs.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.license_scan: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    ),
    jobs.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    jobs.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
}
LISTING_JOBS = (jobs.nearest_neighbours, jobs.benchmark_leaks, jobs.secret_scan)


@pytest.mark.parametrize("null_rows", [0, 2])
@pytest.mark.parametrize("job", jobs.JOBS)
def test_handles_empty_and_all_null_tables(spark, tmp_path, job, null_rows):
    for name in corpus.SCHEMAS:
        corpus.write(tmp_path, name, [()] * null_rows)

    result = job(spark, str(tmp_path))

    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[job])
    row_count = len(result.collect())
    assert job is jobs.source_mix or row_count == (
        0 if job in LISTING_JOBS else null_rows
    )
