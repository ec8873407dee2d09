"""Test the array helpers against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillworks.llm import arrays
from tillworks.llm.arrays import Texts, Words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\r", max_size=40), max_size=8))
def test_word_hashes_match_iff_words_are_equal(values):
    texts = Texts.of(pa.array(["skipped", *values], pa.string())[1:])
    words = Words.of(texts)
    expected = [(value or "").encode().split() for value in values]
    flat_words = [word for tokens in expected for word in tokens]

    assert [
        texts.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == flat_words
    assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
    hashes = arrays.word_hashes(texts, words).tolist()
    assert len(set(hashes)) == len(set(flat_words)) == len(set(zip(hashes, flat_words)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=300), st.integers(1, 6))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(x * arrays.GOLDEN ** (width - i) for i, x in enumerate(window)) % 2**64
        for window in windows
    ]
    assert (
        arrays.rolling_hashes(np.array(values, np.uint64), width).tolist() == expected
    )


def test_case_folding_keeps_unicode_letters_and_replaces_punctuation_with_spaces():
    folded = Texts.folded(pa.array(["«Ça»—VA, “ЖУК”9"]), "abcdefghijklmnopqrstuvwxyz")
    assert folded.data.tobytes().decode().split() == ["ça", "va", "жук"]
