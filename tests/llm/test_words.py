import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.arrays import portions
from footfall.llm.words import Words, window_hashes, split_words

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é語 \t\n\x0b\x0c\r\x1c\xa0", max_size=60), min_size=1, max_size=5
)


def split_words_by_text(words):
    decoded_words = [
        words.data[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [
        decoded_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    sliced = pa.array(["ignored", *texts])[1:]
    assert split_words_by_text(Words.between_spaces(sliced)) == expected
    assert split_words(sliced).to_pylist() == expected


@given(st.lists(st.text("a\x00", min_size=1, max_size=30), min_size=1, max_size=40))
def test_word_hashes_match_iff_words_are_equal(words):
    hashes = Words.between_spaces(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_normalization_ignores_case_and_punctuation():
    texts = pa.array(["“Größe”—ÉTÉ, x_1!", "", "a日本語b"])
    assert split_words_by_text(Words.normalised(texts)) == [
        ["grösse", "été", "x", "1"],
        [],
        ["a", "日", "本", "語", "b"],
    ]


@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 40))
def test_window_hashes_match_iff_windows_are_equal(words, width):
    hashes = window_hashes(
        Words.between_spaces(pa.array([" ".join(words)])).hashes(), width
    ).tolist()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_oversized_item_gets_its_own_batch():
    assert list(portions(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
