"""Find and remove benchmark passages in training texts.

The hashes of the benchmark's word windows (n-grams) are broadcast as a set. Every document window is looked
up in it, and each match is verified word by word, so the result is exact. The corpus is not shuffled. A
benchmark that exceeds the broadcast limit is sharded, and the corpus is scanned once per shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shards import split_into_shards
from roadpulse.llm.tables import apply_text_removals, unique_column_name
from roadpulse.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    absorb,
    interval_mask,
    apply_text_udf,
    concat_ranges,
    struct_array,
)
from roadpulse.workspace import stage_to_parquet

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_TYPE = f"struct<spans: {_SPANS_TYPE}, item_ids: array<string>>"
_RESULT_TYPE = f"struct<n_words: long, n_hit: long, spans: {_SPANS_TYPE}, item_ids: array<string>, text: string>"
_SLOTS_PER_WINDOW = 16


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for benchmark contamination detection.

    A match is ``window`` consecutive words shared with a benchmark item. A document is contaminated when the
    fraction of its words covered by matches is at least ``hit_share``. Each broadcast holds the windows for at
    most ``broadcast_bytes`` of item text and takes up about twelve times that size.
    """

    window: int = 13
    hit_share: float = 0.05
    broadcast_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 <= self.hit_share <= 1:
            raise ValueError(
                "the window must be positive, and hit_share between 0 and 1"
            )


def _window_hashes_by_width(
    words: Words, widths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width and the window hash at every word position. Windows that overrun their text are invalid."""
    requested_widths = set(widths)
    max_width = max(requested_widths, default=0)
    word_hashes = np.pad(words.hashes(), (0, max_width))
    hash_states = np.zeros(len(words), np.uint64)
    for width in range(1, max_width + 1):
        absorb(hash_states, word_hashes[width - 1 :][: len(words)])
        if width in requested_widths:
            yield width, hash_states


class _WindowSet(NamedTuple):
    """Distinct benchmark windows of a single width, sorted by hash."""

    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        starts: np.ndarray,
        width: int,
        word_ids: np.ndarray,
        item_indices: np.ndarray,
    ):
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_group_start = np.arange(len(starts)) == 0
        for offset in range(width):
            is_group_start[1:] |= np.diff(word_ids[starts + offset]) != 0
        occupied = np.zeros(
            1 << (_SLOTS_PER_WINDOW * len(starts)).bit_length() - 1, bool
        )
        occupied[hashes.view(np.int64) & len(occupied) - 1] = True
        item_bounds = np.append(np.flatnonzero(is_group_start), len(starts))
        return cls(
            occupied,
            hashes[is_group_start],
            starts[is_group_start],
            item_indices[starts].astype(np.int32),
            item_bounds,
        )

    def matching(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the window index of every hash match, as parallel arrays."""
        positions = np.flatnonzero(
            self.occupied[hashes.view(np.int64) & len(self.occupied) - 1]
        )
        start, end = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return np.repeat(positions, end - start), concat_ranges(start, end - start)


def _broadcast_windows(items_df: DataFrame, window: int) -> Broadcast:
    """Broadcast the benchmark items' ids, words and per-width window sets as plain arrays."""
    table = items_df.toArrow()
    words = Words.split(table["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    item_words = words.spellings(np.arange(len(words)))
    item_indices = words.owners()
    word_ids = item_words.dictionary_encode().indices.to_numpy()
    window_widths = np.minimum(words.counts, window)[item_indices]
    window_sets = {}
    for width, hashes in _window_hashes_by_width(
        words, np.unique(window_widths).tolist()
    ):
        starts = np.flatnonzero((window_widths == width) & (words.remaining() >= width))
        window_sets[width] = tuple(
            _WindowSet.of(hashes[starts], starts, width, word_ids, item_indices)
        )
    return items_df.sparkSession.sparkContext.broadcast(
        (table["item_id"].to_pylist(), item_words, window_sets)
    )


def _verify_matches(
    words: Words,
    positions: np.ndarray,
    item_words: pa.Array,
    item_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the candidate window pairs that match word for word, ruling out hash collisions."""
    is_match = np.ones(len(positions), bool)
    for offset in range(width):
        is_equal = pc.equal(
            words.spellings(positions + offset), item_words.take(item_starts + offset)
        )
        is_match &= is_equal.to_numpy(zero_copy_only=False)
    return is_match


def _scan_for_matches(
    windows_broadcast: Broadcast, previous_matches: Column, with_text: bool
) -> Column:
    """Match each text against the broadcast windows and merge in the matches from previous scans."""

    def scan_batch(
        texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
    ) -> pa.Array:
        item_ids, item_words, window_sets = windows_broadcast.value
        words = Words.split(texts, ALPHANUMERIC_TABLE)
        doc_indices = words.owners()
        remaining = words.remaining()
        doc_offsets = np.repeat(
            words.bounds[:-1], previous_spans.value_lengths().fill_null(0).to_numpy()
        )
        match_mask = interval_mask(
            len(words),
            *(
                doc_offsets + bound.to_numpy()
                for bound in previous_spans.flatten().flatten()
            ),
        )
        matched_ids = [set(ids or ()) for ids in previous_item_ids.to_pylist()]

        for width, hashes in _window_hashes_by_width(words, window_sets):
            window_set = _WindowSet(*window_sets[width])
            candidates = np.stack(window_set.matching(hashes))
            positions, window_indices = candidates = candidates[
                :, remaining[candidates[0]] >= width
            ]
            positions, window_indices = candidates[
                :,
                _verify_matches(
                    words,
                    positions,
                    item_words,
                    window_set.starts[window_indices],
                    width,
                ),
            ]
            match_mask[concat_ranges(positions, np.full(len(positions), width))] = True
            for doc_idx, window_idx in set(
                zip(doc_indices[positions].tolist(), window_indices.tolist())
            ):
                item_indices = window_set.items[
                    window_set.item_bounds[window_idx] : window_set.item_bounds[
                        window_idx + 1
                    ]
                ]
                matched_ids[doc_idx].update(
                    item_ids[item_idx] for item_idx in item_indices.tolist()
                )

        return struct_array(
            n_words=words.counts,
            n_hit=words.total(match_mask),
            spans=words.spans(match_mask),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
            ),
            text=(
                words.cut(texts, match_mask)
                if with_text
                else pa.nulls(len(texts), pa.string())
            ),
        )

    return apply_text_udf(
        scan_batch,
        _RESULT_TYPE,
        "text",
        previous_matches["spans"],
        previous_matches["item_ids"],
    )


def _with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings,
    into: str,
    with_text: bool,
) -> DataFrame:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).dropna(subset="text")
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    *shards, last_shard = split_into_shards(
        items_df, item_bytes, settings.broadcast_bytes
    )

    # Carry matches between scans using a row digest as the join key, which also works for rows with a null id.
    digest = F.unhex(
        F.sha2(F.concat_ws(" ", F.quote(F.col("doc_id").cast("string")), "text"), 256)
    )
    key_col = unique_column_name(documents, "row_digest")
    matches_col = unique_column_name(documents, "findings")
    df = documents.withColumn(matches_col, F.lit(None).cast(_FINDINGS_TYPE))
    for shard in shards:
        windows_broadcast = _broadcast_windows(shard, settings.window)
        scanned_df = df.select(
            digest.alias(key_col),
            _scan_for_matches(windows_broadcast, F.col(matches_col), False).alias(
                "overlap"
            ),
        )
        matches_df = scanned_df.where("overlap.n_hit > 0").select(
            key_col, F.struct("overlap.spans", "overlap.item_ids")
        )
        accumulated_df = stage_to_parquet(
            matches_df.toDF(key_col, matches_col).dropDuplicates([key_col]),
            "benchmark-hits",
        )
        df = documents.join(accumulated_df, digest == F.col(key_col), "left").drop(
            key_col
        )
        windows_broadcast.destroy()
    overlap = _scan_for_matches(
        _broadcast_windows(last_shard, settings.window), F.col(matches_col), with_text
    )
    return df.withColumn(into, overlap).drop(matches_col)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    into: str = "overlap",
) -> DataFrame:
    """Add a struct with ``n_words``, ``n_hit``, matched word ``spans``, sorted ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII characters,
    with A-Z lower-cased. An item shorter than the window size is treated as a single window. Null or blank
    documents and items have no words, and a document needs at least one match to be contaminated. Each row is
    evaluated on its text alone. Duplicate item ids are listed once; an item with a null id still matches words
    but is omitted from ``item_ids``.
    """
    threshold = Fraction(settings.hit_share).limit_denominator(10**6)
    overlap = F.col(into)
    meets_threshold = (
        overlap["n_hit"] * threshold.denominator
        >= overlap["n_words"] * threshold.numerator
    )
    flagged_overlap = overlap.dropFields("text").withField(
        "contaminated", (overlap["n_hit"] > 0) & meets_threshold
    )
    return _with_overlap(
        documents, benchmark, settings, into, with_text=False
    ).withColumn(into, flagged_overlap)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Filter out contaminated documents; see :func:`mark_contamination`."""
    overlap_col = unique_column_name(documents, "overlap")
    marked_df = mark_contamination(documents, benchmark, settings, overlap_col)
    return marked_df.where(~F.col(overlap_col)["contaminated"]).drop(overlap_col)


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Remove all matched words and drop any documents left empty; see :func:`mark_contamination`."""
    overlap_col = unique_column_name(documents, "overlap")
    marked_df = _with_overlap(
        documents, benchmark, settings, overlap_col, with_text=True
    )
    overlap = F.col(overlap_col)
    return apply_text_removals(
        marked_df, overlap["text"], overlap["n_words"], overlap["n_hit"]
    ).drop(overlap_col)
