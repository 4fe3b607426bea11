"""Tests that the vectorized word tokenizer matches regex tokenization."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.words import (
    CASE_SENSITIVE_TABLE,
    ALPHANUMERIC_TABLE,
    Words,
    slice_by_bytes,
)
from tests.llm.corpus import ascii_lower, split

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n\x0b\x1c\x00é.,\u00a0😀", max_size=30), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None)


def group_words_by_text(words: Words) -> list[list[str]]:
    tokens = [
        word.decode() for word in words.spellings(np.arange(len(words))).to_pylist()
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@hypothesis_settings
@given(TEXTS)
def test_split_matches_regex_tokenization(texts):
    batch = pa.array(texts, pa.string())
    alphanumeric_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert group_words_by_text(Words.split(batch, CASE_SENSITIVE_TABLE)) == [
        split(text) for text in texts
    ]
    assert group_words_by_text(Words.split(batch, ALPHANUMERIC_TABLE)) == [
        re.findall(alphanumeric_pattern, ascii_lower(text)) for text in texts
    ]


@hypothesis_settings
@given(TEXTS, st.integers(0, 99))
def test_cut_removes_exactly_the_masked_spans(texts, seed):
    batch = pa.array(texts, pa.string())
    words = Words.split(batch, CASE_SENSITIVE_TABLE)
    mask = np.random.default_rng(seed).random(len(words)) < 0.5
    results = zip(
        texts,
        words.spans(mask).to_pylist(),
        words.cut(batch, mask).to_pylist(),
        words.total(mask),
    )
    for text, spans, remaining_text, n_masked in results:
        removed_indices = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        assert len(removed_indices) == n_masked and (
            removed_indices or remaining_text == text
        )
        assert split(remaining_text) == [
            word for i, word in enumerate(split(text)) if i not in removed_indices
        ]


def test_word_hash_uses_every_byte_and_ignores_delimiters():
    lengths = (1, 7, 8, 9, 16, 63, 64, 65, 200)
    tokens = {
        "a" * i + char + "a" * (n - i - 1)
        for n in lengths
        for i in range(n)
        for char in "b\0"
    }
    hashes = (
        Words.split(
            pa.array([" ".join(tokens), "\n\n".join(tokens)]), CASE_SENSITIVE_TABLE
        )
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(tokens) and (hashes[0] == hashes[1]).all()


def test_slice_by_bytes_limits_batch_size_without_splitting_texts():
    texts = pa.array(["x" * 5000, None, *["y" * 400] * 10])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 1000)
    ]
    assert sum(batches, []) == texts.to_pylist() and max(map(len, batches)) <= 4
