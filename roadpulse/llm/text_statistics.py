"""Language-agnostic document statistics for distinguishing prose from menus, noise and repetition."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from roadpulse.llm.words import (
    LOWERCASE_TABLE,
    Words,
    apply_text_udf,
    struct_array,
    text_bytes,
    window_hashes,
)

# Byte classes, keyed by the statistic that reports their share of all non-whitespace bytes.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "words_per_line",
    *_BYTE_CLASSES,
    "letter_initial_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "ended_line_share",
)
# Makes line breaks the only delimiter, so Words.split returns lines instead of words.
_LINE_TRANSLATION_TABLE = bytes.maketrans(b"\n\r ", b"  _")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _is_one_of(data: bytes, offsets: np.ndarray, allowed: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(allowed))[
        np.frombuffer(data, np.uint8)[offsets]
    ]


def _distinct_and_top_counts(
    row_indices: np.ndarray, hashes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of distinct hashes and the count of the most frequent hash."""
    keys, counts = np.unique(
        row_indices << 44 | (hashes >> 20).view(np.int64), return_counts=True
    )
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, keys >> 44, counts)
    return np.bincount(keys >> 44, minlength=texts), max_counts


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, LOWERCASE_TABLE)
    lines = Words.split(texts, _LINE_TRANSLATION_TABLE)
    n_texts = len(texts)
    row_indices = words.owners()
    hashes = words.hashes()
    word_bytes = words.total(words.ends - words.starts)
    byte_counts = np.zeros((n_texts, 256), np.int32)
    for row, text in zip(byte_counts, text_bytes(texts)):
        row[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    starts = np.flatnonzero(words.remaining() >= 3)
    n_trigrams = np.maximum(words.counts - 2, 0)
    distinct_words, top_word_count = _distinct_and_top_counts(
        row_indices, hashes, n_texts
    )
    distinct_trigrams, _ = _distinct_and_top_counts(
        row_indices[starts], window_hashes(hashes, starts, 3), n_texts
    )
    distinct_lines, _ = _distinct_and_top_counts(
        lines.owners(), lines.hashes(), n_texts
    )
    n_letter_initial = words.total(
        _is_one_of(words.data, words.starts, _BYTE_CLASSES["lower_case_share"])
    )
    return struct_array(
        n_words=words.counts.astype(np.float64),
        mean_word_bytes=_safe_ratio(word_bytes, words.counts),
        words_per_line=_safe_ratio(words.counts, lines.counts),
        **{
            name: _safe_ratio(byte_counts[:, list(byte_class)].sum(axis=1), word_bytes)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        letter_initial_share=_safe_ratio(n_letter_initial, words.counts),
        distinct_word_share=_safe_ratio(distinct_words, words.counts),
        top_word_share=_safe_ratio(top_word_count, words.counts),
        repeated_trigram_share=_safe_ratio(n_trigrams - distinct_trigrams, n_trigrams),
        repeated_line_share=_safe_ratio(lines.counts - distinct_lines, lines.counts),
        ended_line_share=_safe_ratio(
            lines.total(_is_one_of(lines.data, lines.ends - 1, b'.!?"')), lines.counts
        ),
    )


def text_statistics(text_col: str = "text") -> Column:
    """Return a struct column with a double for each of ``STATISTICS``. All are 0 for null or empty text."""
    return apply_text_udf(
        _compute_statistics,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
        text_col,
    )
