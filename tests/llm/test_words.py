"""Tests for flat word arrays against regex and pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lineworks.llm import tasks
from lineworks.llm.words import Words, mix64, window_hashes

TEXTS = st.lists(st.none() | st.text("aAb é\t\n\x00\xa0", max_size=12), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_and_row_indices_match_regex_split(texts):
    words = Words(pa.array(["unused", *texts], pa.string())[1:])
    vocabulary, ids = words.encoded()
    actual = [
        (row, word.decode())
        for row, word in zip(words.rows, vocabulary.take(ids).to_pylist())
    ]
    assert actual == [
        (row, word) for row, text in enumerate(texts) for word in split(text)
    ]
    assert len(set(words.hashes())) == len(vocabulary)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(0, 99))
def test_spans_and_word_removal_match_mask(texts, seed):
    words = Words(pa.array(texts, pa.string()))
    mask = np.random.default_rng(seed).random(len(words)) < 0.5
    assert (words.mask_of(words.spans_of(mask)) == mask).all()
    mask_iter = iter(mask)
    expected = [[word for word in split(text) if not next(mask_iter)] for text in texts]
    assert list(map(split, words.without(mask).to_pylist())) == expected
    assert words.without(mask & False).to_pylist() == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 21))
def test_window_hashes_are_equal_iff_windows_are_equal(values, length):
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    hashes = window_hashes(mix64(np.array(values, np.int64)), length).tolist()
    assert len(hashes) == len(windows) and len(set(hashes)) == len(set(windows)) == len(
        set(zip(hashes, windows))
    )


def test_chunks_split_by_size_at_text_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 10)
    texts = pa.array(["aaaa", None, "b" * 35, "cc", "d" * 9, "e"])
    assert tasks.chunk_slices(texts) == [slice(0, 3), slice(3, 5), slice(5, 6)]
