"""Deduplicate substrings across the corpus using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted into it by
the same offset, smaller than the period (Burkhardt and Kärkkäinen, CPM 2003). Two identical windows
therefore contain the same short *anchor* at a cover position, regardless of alignment:

1. Hash only the anchors at cover positions and count them across the corpus.
2. Extend repeated anchors to the full windows around them and find each window's first occurrence. These
   candidates include every occurrence of a repeated window, so the first is also the first in the corpus.
3. Treat the remaining candidate windows as duplicates, merge them into maximal spans and remove them.

Both corpus-wide steps are aggregations that return the few positions that are *not* duplicates. A passage
shared by many documents is thus reduced to one row per task before the shuffle and is never a join key.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import apply_text_removals, unique_column_name
from roadpulse.llm.words import (
    CASE_SENSITIVE_TABLE,
    Words,
    interval_mask,
    apply_text_udf,
    mix64,
    slice_by_bytes,
    struct_array,
    use_small_batches,
    window_hashes,
)
from roadpulse.workspace import stage_to_parquet

_RESULT_TYPE = "struct<n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>, text: string>"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for matching ``window`` words at a time, with anchors at positions in ``cover`` modulo ``period``."""

    window: int = 20
    period: int = 13
    cover: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise ValueError("the period must lie between 1 and the window")
        differences = {
            (a - b) % self.period for a, b in itertools.product(self.cover, repeat=2)
        }
        if len(differences) < self.period or not set(self.cover) <= differences:
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )

    @property
    def anchor(self) -> int:
        """The maximum anchor length, in words, that fits in a window at any offset below the period."""
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return a mask of the words that start an anchor."""
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.positions() % self.period
        ]
        return in_cover & (words.remaining() >= self.anchor)

    def extended(self, words: Words, unique_anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that start a window containing a repeated anchor."""
        repeated_anchors = np.flatnonzero(
            self.anchors(words) & ~_listed(words, unique_anchors)
        )
        is_candidate = interval_mask(
            len(words),
            np.maximum(repeated_anchors - self.period + 1, 0),
            repeated_anchors + 1,
        )
        return is_candidate & (words.remaining() >= self.window)


def _listed(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text position lists to a boolean mask over all words."""
    row_indices = np.repeat(
        np.arange(len(positions)), positions.value_lengths().fill_null(0).to_numpy()
    )
    offsets = positions.flatten().to_numpy()
    mask = np.zeros(len(words), bool)
    mask[(words.bounds[row_indices] + offsets)[offsets < words.counts[row_indices]]] = (
        True
    )
    return mask


def _extract_positions(
    df: DataFrame, selector: Callable[..., tuple[np.ndarray, ...]], *keys: str
) -> DataFrame:
    """Return ``doc_id``, ``position`` and hash columns ``keys`` for the words ``selector`` picks per batch slice."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            words = Words.split(chunk["text"], CASE_SENSITIVE_TABLE)
            starts, *hashes = selector(words, chunk)
            row_indices = words.owners()[starts]
            columns = [
                chunk["doc_id"].take(row_indices),
                (starts - words.bounds[row_indices]).astype(np.int32),
            ]
            yield pa.record_batch(
                columns + [key.view(np.int64) for key in hashes],
                ["doc_id", "position", *keys],
            )

    use_small_batches(df.sparkSession)
    return df.mapInArrow(
        extract_batches,
        ", ".join(["doc_id long", "position int", *(f"{key} long" for key in keys)]),
    )


def _collect_positions(df: DataFrame, output_col: str) -> DataFrame:
    # Repartition first: rows arrive in hash order, so map-side aggregation would combine almost nothing.
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("position")).alias(output_col))
    )


def _find_unique_anchors(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return, per document, the positions of anchors that occur exactly once in the corpus."""

    def hash_anchors(words: Words, _: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        starts = np.flatnonzero(settings.anchors(words))
        return starts, window_hashes(words.hashes(), starts, settings.anchor)

    anchor_counts = (
        _extract_positions(texts, hash_anchors, "anchor")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("occurrences"),
            F.max("doc_id").alias("doc_id"),
            F.max("position").alias("position"),
        )
    )
    return _collect_positions(
        anchor_counts.where("occurrences = 1").select("doc_id", "position"), "lone"
    )


def _find_first_occurrences(
    texts: DataFrame, unique_anchors_df: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Return, per document, the positions where candidate windows first occur, compared by 128-bit hash."""

    def hash_windows(words: Words, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        starts = np.flatnonzero(settings.extended(words, chunk["lone"]))
        hashes = words.hashes()
        high = window_hashes(hashes, starts, settings.window)
        low = window_hashes(mix64(hashes), starts, settings.window, seed=1)
        # Keep only each window's first occurrence in the chunk, so it has at most one position per document.
        order = np.lexsort([chunk["doc_id"].to_numpy()[words.owners()[starts]], high])
        starts = starts[order]
        high = high[order]
        low = low[order]
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        return starts[is_first], high[is_first], low[is_first]

    first_occurrences = (
        _extract_positions(
            texts.join(unique_anchors_df, "doc_id", "left"), hash_windows, "high", "low"
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("position", "doc_id").alias("position"),
        )
    )
    return _collect_positions(first_occurrences.select("doc_id", "position"), "first")


def mark_repeats(
    documents: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    output_col: str = "repeats",
) -> DataFrame:
    """Add a struct column with ``n_words``, ``n_removed``, the removed word ``spans`` and the remaining ``text``.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it is in a window that also
    occurs earlier, either in a document with a smaller id or in the same document. Matching uses the original
    input. Null text stays null and has no words. Duplicate rows count as one document and are not deduplicated
    against each other. Rows with a null id are excluded from matching and left unchanged.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    unique_anchors_df = stage_to_parquet(
        _find_unique_anchors(texts, settings), "lone-anchors"
    )
    first_windows_df = stage_to_parquet(
        _find_first_occurrences(texts, unique_anchors_df, settings), "first-windows"
    )

    def deduplicate(
        text: pa.Array,
        has_id: pa.Array,
        unique_anchors: pa.Array,
        first_windows: pa.Array,
    ) -> pa.Array:
        words = Words.split(text, CASE_SENSITIVE_TABLE)
        is_eligible = np.repeat(has_id.to_numpy(zero_copy_only=False), words.counts)
        starts = np.flatnonzero(
            is_eligible
            & settings.extended(words, unique_anchors)
            & ~_listed(words, first_windows)
        )
        is_removed = interval_mask(len(words), starts, starts + settings.window)
        return struct_array(
            n_words=words.counts,
            n_removed=words.total(is_removed),
            spans=words.spans(is_removed),
            text=words.cut(text, is_removed),
        )

    id_col = unique_column_name(documents, "marked_id")
    positions_col = unique_column_name(documents, "marks")
    positions_df = (
        unique_anchors_df.join(first_windows_df, "doc_id", "full")
        .select("doc_id", F.struct("lone", "first"))
        .toDF(id_col, positions_col)
    )
    has_id = F.col("doc_id").isNotNull()
    repeats = apply_text_udf(
        deduplicate,
        _RESULT_TYPE,
        "text",
        has_id,
        F.col(positions_col)["lone"],
        F.col(positions_col)["first"],
    )
    return (
        documents.join(positions_df, F.col("doc_id") == F.col(id_col), "left")
        .withColumn(output_col, repeats)
        .drop(id_col, positions_col)
    )


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove duplicate passages and drop documents that consist entirely of them. See :func:`mark_repeats`."""
    temp_col = unique_column_name(documents, "repeats")
    marked_df = mark_repeats(documents, settings, temp_col)
    repeats = F.col(temp_col)
    return apply_text_removals(
        marked_df, repeats["text"], repeats["n_words"], repeats["n_removed"]
    ).drop(temp_col)
