"""Test that each pipeline stage affects only the rows it targets."""

import corpus_pipeline
from tests.llm import corpus
from tillworks.llm.secret_scan import REDACTION_MARKER
from tillworks.storage import materialize


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    item = corpus.generate_text("item", 30)
    texts = {n: corpus.generate_text(n, 80) for n in range(40)}
    # The password is fake test data.
    texts[104] = f"{texts[5][:99]} password=9f3b7c01d2e4a6"
    texts |= {100: None, 101: "1234 ...", 102: texts[3], 103: f"{texts[4][:90]} {item}"}
    texts[None] = corpus.generate_text("long", 20_000)
    rows = [
        (n, text, "north", None if n == 7 else "web", len(text or ""))
        for n, text in texts.items()
    ]
    source = corpus.write(tmp_path, "benchmark", [(0, item)])
    docs = original = corpus.table(spark, tmp_path, [*rows, rows[0]])
    expected_ids = [*texts, 0]

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([100, 101], [102, 0], [103], [])
    ):
        docs = materialize(stage(spark, docs, source))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == original.dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    texts[104] = f"{texts[5][:99]} password={REDACTION_MARKER}"
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
        for row in docs.collect()
    )
    mixed = corpus_pipeline.source_mixing(spark, docs, source).collect()
    assert {row.doc_id for row in mixed} < set(expected_ids) and max(
        row.copy for row in mixed
    ) > 0


def test_runs_end_to_end_on_sample_data(spark, small_shop):
    mixed = corpus_pipeline.run(spark, small_shop).collect()
    assert 120 < len(mixed) < 240
    assert len({row.text for row in mixed}) == len({row.doc_id for row in mixed})


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    corpus.write(tmp_path, "benchmark", [])
    assert corpus_pipeline.run(spark, corpus.write(tmp_path, "documents", [])).isEmpty()
