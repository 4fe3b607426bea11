"""Vectorised word tokenisation and hashing for Arrow batches of text, run inside a Spark task."""

import hashlib
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = ord(" ")
# Translation tables that normalise each byte. Bytes mapped to a space act as word separators.
CASE_SENSITIVE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LANE = 8
_LONG_WORD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def absorb(states: np.ndarray, hashes: np.ndarray) -> None:
    """Update each sequence's hash state in place with the hash of its next word."""
    states ^= hashes
    states *= np.uint64(0x9E3779B97F4A7C15)
    states ^= states >> 29


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` words at each start index, given the hashes of all words."""
    states = np.repeat(mix64(np.array([seed], np.uint64)), len(starts))
    for offset in range(width):
        absorb(states, hashes[offset:][starts])
    return states


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    offsets = offsets_of(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(offsets_of(counts).astype(np.int32), values)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenise texts using a byte translation table. A null text has no words."""
        normalised = [text.translate(translation_table) for text in text_bytes(texts)]
        data = b" ".join([b"", *normalised, b" " * _LANE])
        in_word = np.frombuffer(data, np.uint8) != SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = 1 + offsets_of(np.fromiter(map(len, normalised), np.int64) + 1)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(offsets_of(values)[self.bounds])

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        buffers = [None, pa.py_buffer(offsets_of(lengths)), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        # View every eight-byte window as one integer, so that most words need only a single read.
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)
        lengths = self.ends - self.starts
        result = mix64(lanes[self.starts] & masks[np.minimum(lengths, _LANE)])
        pending = np.flatnonzero(lengths > _LANE)
        for offset in range(_LANE, _LONG_WORD, _LANE):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & masks[np.minimum(remaining_bytes, _LANE)]
            )
            result[pending] = mix64(result[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE]
        for word_id in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[word_id] : self.ends[word_id]], digest_size=_LANE
            ).digest()
            result[word_id] = int.from_bytes(digest)
        absorb(result, lengths.astype(np.uint64))
        return result

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, first word and last word indices of each maximal run of words selected by ``mask``."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        first = np.flatnonzero(mask & ~continues_run[:-1])
        last = np.flatnonzero(mask & ~continues_run[1:])
        return np.searchsorted(self.bounds, first, "right") - 1, first, last

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask`` as zero-based, half-open (start, end) positions."""
        text_ids, first, last = self._runs(mask)
        base = self.bounds[text_ids]
        spans = pa.StructArray.from_arrays(
            [first - base, last + 1 - base], ["start", "end"]
        )
        return list_array(np.bincount(text_ids, minlength=len(self.counts)), spans)

    def cut(self, texts: pa.Array, mask: np.ndarray) -> pa.Array:
        """Remove the words selected by ``mask`` and their trailing separators, leaving all other text unchanged."""
        result = texts.cast(pa.binary()).to_pylist()
        text_ids, first, last = self._runs(mask)
        next_starts = np.append(self.starts, len(self.data))[last + 1]
        removed_spans = (
            np.column_stack([self.starts[first], next_starts])
            - self.text_starts[text_ids, None]
        )
        for text_id, runs in itertools.groupby(
            zip(text_ids, removed_spans.tolist()), key=lambda run: run[0]
        ):
            text = result[text_id]
            offsets = [0, *(offset for _, span in runs for offset in span), len(text)]
            result[text_id] = b"".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
        return pa.array(result, pa.binary()).view(pa.string())


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each. Texts are never split, so a long one can exceed the target."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    split_points = np.flatnonzero(np.diff(offsets_of(lengths)[:-1] // target_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(texts)])
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into one Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices unless the session sets a limit, since each batch is copied several times."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, text_col: str, *other_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the text column and any other columns."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in slice_by_bytes(columns[0])
            ]
        )

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it into each filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        F.col(text_col).cast("string"), *other_cols
    )
