"""Test the suffix automaton against naive substring search, and language identification on held-out text."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import jobs
from tillworks.llm.language_id import LanguageIdentifier
from tillworks.llm.suffix_automaton import PADDING, PhraseCounter, build_transitions


def brute_force_phrases(reference, text):
    start = n_phrases = 0
    while start < len(text):
        start = max(
            (
                end
                for end in range(start + 1, len(text) + 1)
                if text[start:end] in reference
            ),
            default=start + 1,
        )
        n_phrases += 1
    return n_phrases


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, texts):
    padded_batch = np.array(
        [[*text.encode(), *[PADDING] * (30 - len(text))] for text in texts], np.uint8
    ).T
    counts = PhraseCounter(build_transitions(reference.encode())).count(padded_batch)
    assert counts.tolist() == [brute_force_phrases(reference, text) for text in texts]


@pytest.fixture(scope="module")
def identifier(spark, tmp_path_factory):
    sizes = {"north": 60, "south": 2, "east": 10}
    rows = [
        (n, corpus.generate_text(n, 200, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    invalid = [(0, None, "blank"), (0, "123", "digits"), (0, "no label", None)]
    duplicates = [(None, "sk sk sk", "north")] * 400
    return LanguageIdentifier.train(
        corpus.table(
            spark, tmp_path_factory.mktemp("labelled"), rows + invalid + duplicates
        )
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    labels = {row[0]: row[2] for row in corpus.read_sample_rows(samples / "sf0.01")}
    predicted = jobs.language_id(spark, str(samples / "sf0.01")).collect()

    assert {row.doc_id: row.held_out for row in predicted} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predicted if row.held_out]
        )
        > 0.98
    )
    assert all(0 < row.score <= 1 for row in predicted)


def test_predict_uses_full_text_and_returns_undetermined_without_letters(
    spark, tmp_path, identifier
):
    lang_by_text = {
        **dict.fromkeys([None, "", "12 !? —"], "und"),
        corpus.generate_text("new", 12, "south").upper(): "south",
        f"{corpus.generate_text('new', 1, 'east')} lamiquero@sadocipa.invalid": "east",
        f"{corpus.generate_text('start', 2_000, 'south')} {corpus.generate_text('rest', 20_000)}": "north",
    }
    rows = [
        (None if n % 2 else n, text, "a wrong label")
        for n, text in enumerate(lang_by_text)
    ] * 2

    predicted = identifier.predict(corpus.table(spark, tmp_path, rows)).collect()

    assert_same_rows(
        [row[:2] for row in predicted],
        [(doc_id, lang_by_text[text]) for doc_id, text, _ in rows],
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predicted)


def test_drops_unknown_scripts_and_texts_without_letters(spark, tmp_path, identifier):
    known = [(1, "Or."), (None, corpus.generate_text("new", 50, "south"))]
    unknown = (2, "".join(random.Random(0).choices("αβγδεζηθικλμ", k=200)))
    docs = corpus.table(spark, tmp_path, [*known, unknown, (3, None), (4, "42")])

    identified = identifier.drop_unidentified(docs)

    assert identified.dtypes == docs.dtypes
    assert_same_rows(identified.select("doc_id", "text").collect(), known)
    untrained = LanguageIdentifier.train(docs)
    assert {row.lang_pred for row in untrained.predict(docs).collect()} == {"und"}
    assert_same_rows(
        untrained.drop_unidentified(docs).select("doc_id", "text").collect(),
        [*known, unknown],
    )


def test_drops_unseen_language_in_same_script_and_keeps_trained_languages(
    spark, samples
):
    docs = jobs.read_table(spark, str(samples / "sf0.01"), "documents")
    train_docs = docs.where("lang != 'de'")
    unseen_docs = docs.where("lang = 'de'")

    identifier = LanguageIdentifier.train(train_docs)

    assert identifier.drop_unidentified(train_docs).count() == train_docs.count()
    assert (
        identifier.drop_unidentified(unseen_docs).count() < 0.05 * unseen_docs.count()
    )


def test_hex_base64_and_email_only_texts_are_undetermined_and_dropped(
    spark, tmp_path, identifier
):
    # The encoded strings and the email address are fake test data.
    texts = [
        "9f3b7c01d2e4a6 04dbeb7b91ab",
        "bWFkZSB1cCB0ZXh0IDE=",
        "someone@host.invalid \U0001f600",
    ]
    docs = corpus.table(spark, tmp_path, enumerate(texts))

    assert {row[1:] for row in identifier.predict(docs).collect()} == {("und", 0, None)}
    assert identifier.drop_unidentified(docs).isEmpty()
