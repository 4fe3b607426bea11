"""Skew-tolerant window functions over ordered series that may be too large for a single task.

A long series is split into chunks that are processed in parallel. Two mechanisms keep the results
identical to those of a single window over the entire series:

* each chunk includes overlap rows copied from just before it, so ``lag`` and trailing frames work across chunk boundaries;
* running aggregates (sums, min/max, last non-null values) are carried forward from a table of chunk totals.

When no series needs splitting, this reduces to plain window functions with a single shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.operators.cleaning import all_of
from roadpulse.operators.skew import (
    CHUNK,
    LAST_CHUNK,
    chunk_hot_keys,
    broadcast_left_join,
)
from roadpulse.workspace import materialize

_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a series, up to and including the current row. Nulls are ignored."""

    value: Column
    fold: Callable[[Column], Column]
    """The aggregate function applied over an ordered window frame."""
    total: Callable[[Column, Column], Column]
    """The equivalent aggregate over unordered rows, given each row's value and sort key."""
    merge: Callable[[Column, Column], Column]
    """Combines the result from preceding chunks with the result from the current chunk."""


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda prior, current: F.coalesce(prior + current, prior, current),
    )


def running_count(condition: Column) -> RunningAggregate:
    """Build a cumulative count of rows matching ``condition``."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_min(value: Column) -> RunningAggregate:
    """Build a cumulative minimum."""
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), F.least)


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def last_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        lambda prior, current: F.coalesce(current, prior),
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``. Rows that tie on both must be exact duplicates."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
        like: DataFrame | None = None,
    ) -> "Series":
        """Build a series from ``df``, splitting hot keys into chunks. Skew is estimated from the cheaper proxy ``like`` if given.

        Expressions over :attr:`window` may look back up to ``lookback`` rows in total, but must not read the
        running aggregates of earlier rows. If ``df`` may contain duplicates, call :meth:`distinct` next.
        """
        chunked = chunk_hot_keys(df, keys, order, like)
        frame = chunked.rows.withColumn(_IS_OVERLAP, F.lit(False))
        if chunked.has_heavy_ties:
            # A row has enough duplicates to overload a task, so deduplicate before the shuffle.
            frame = frame.dropDuplicates([*keys, CHUNK, *order])
        series = cls(frame, tuple(keys), tuple(order), chunked.is_cut)
        if lookback and series.is_cut:
            return replace(
                series, frame=frame.unionByName(series._borrowed_rows(lookback))
            )
        return series

    @cached_property
    def window(self) -> WindowSpec:
        """The window spec for ``lag`` and frames that stay within the lookback."""
        return self._window_within()

    def trailing(self, n_rows: int) -> WindowSpec:
        """Return the window frame covering the current row and the preceding ``n_rows - 1`` rows."""
        return self.window.rowsBetween(1 - n_rows, Window.currentRow)

    @property
    def rows(self) -> DataFrame:
        """The result, without overlap rows or internal columns."""
        return self.chunked_rows.drop(CHUNK)

    @property
    def chunked_rows(self) -> DataFrame:
        """:attr:`rows` plus the ``_chunk`` column, for operators that propagate their own state across chunks."""
        return self._own_rows().drop(LAST_CHUNK, _IS_OVERLAP)

    @property
    def partitioning(self) -> tuple[str, ...]:
        """The partition columns: the keys, plus the chunk index if any series was split."""
        return (*self.keys, CHUNK) if self.is_cut else self.keys

    def with_columns(self, **columns: Column) -> "Series":
        """Add or replace columns."""
        return replace(self, frame=self.frame.withColumns(columns))

    def distinct(self, **columns: Column) -> "Series":
        """Deduplicate rows without an extra shuffle.

        ``columns`` are added in the same pass, so use expressions that duplicates don't affect:
        ``dense_rank`` and a one-row ``lag``.
        """
        is_first = F.row_number().over(self.window) == F.rank().over(self.window)
        flagged = self.frame.withColumns({**columns, "_first": is_first})
        return replace(self, frame=flagged.where("_first").drop("_first"))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a column-preserving transformation, such as scoring, to all rows including overlap rows."""
        return replace(self, frame=func(self.frame))

    def in_order(self, *columns: Column | str) -> "Series":
        """Select the keys, sort columns and ``columns``, then repartition and sort so each series is contiguous.

        After a window function the rows already have this layout, so Spark skips the shuffle and sort.
        """
        internal_columns = (CHUNK, LAST_CHUNK, _IS_OVERLAP) if self.is_cut else ()
        projected = self.frame.select(
            *self.keys, *self.order, *internal_columns, *columns
        ).repartition(*self.partitioning)
        return replace(
            self, frame=projected.sortWithinPartitions(*self.partitioning, *self.order)
        )

    def where(self, condition: Column) -> "Series":
        """Filter rows by ``condition``. Overlap rows are dropped, so later steps cannot look back across chunks."""
        return replace(self, frame=self._own_rows().where(condition))

    def numbered(self, name: str) -> "Series":
        """Add a 1-based row number within each series."""
        return self.accumulate(**{name: running_sum(F.lit(1))})

    def accumulate(
        self, within: str | None = None, **aggregates: RunningAggregate
    ) -> "Series":
        """Add running aggregates, resetting them whenever the non-decreasing column ``within`` changes."""
        segment = [within] if within else []
        frame = cumulative_frame(self._window_within(*segment))
        if not self.is_cut:
            return self.with_columns(
                **{
                    name: agg.fold(agg.value).over(frame)
                    for name, agg in aggregates.items()
                }
            )

        is_original = ~F.col(_IS_OVERLAP)
        partials = {
            name: agg.fold(F.when(is_original, agg.value)).over(frame)
            for name, agg in aggregates.items()
        }
        merged = {
            name: agg.merge(F.col(f"_past_{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        prior_totals = self._carried_values(segment, aggregates)
        joined = broadcast_left_join(
            self.frame.withColumns(partials),
            prior_totals,
            [*self.keys, CHUNK, *segment],
        )
        return replace(
            self,
            frame=joined.withColumns(merged).drop(
                *[f"_past_{name}" for name in aggregates]
            ),
        )

    def complete_runs(self, name: str, condition: Column) -> "Series":
        """Extend column ``name``, a per-chunk run length of rows matching ``condition``, across chunk boundaries."""
        if not self.is_cut:
            return self
        row_number = F.col("_row")
        numbered = self._own_rows().withColumn("_row", F.row_number().over(self.window))
        chunks = numbered.where(F.col(CHUNK).isNotNull()).groupBy(*self.keys, CHUNK)
        last_reset = F.max(F.when(condition, 0).otherwise(row_number))
        prior_runs = self._carried_runs(
            chunks.agg(F.count("*").alias("_size"), last_reset.alias("_miss"))
        )
        run_length = F.coalesce(
            F.when(F.col(name) >= row_number, row_number + F.col("_past")), name
        )
        completed = broadcast_left_join(
            numbered, prior_runs, [*self.keys, CHUNK]
        ).withColumn(name, run_length)
        return replace(self, frame=completed.drop("_row", "_past"))

    def _window_within(self, *segment: str) -> WindowSpec:
        return Window.partitionBy(*self.partitioning, *segment).orderBy(*self.order)

    def _along_chunks(self, *segment: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *segment).orderBy(CHUNK)

    def _own_rows(self) -> DataFrame:
        return self.frame.where(~F.col(_IS_OVERLAP)) if self.is_cut else self.frame

    def _borrowed_rows(self, lookback: int) -> DataFrame:
        """Return each chunk's overlap: copies of the preceding ``lookback`` rows, which may span several short chunks."""
        descending_window = Window.partitionBy(*self.keys, CHUNK).orderBy(
            *[F.desc(name) for name in self.order]
        )
        tails = (
            self.frame.where(F.col(CHUNK).isNotNull())
            .withColumn("_from_end", F.dense_rank().over(descending_window))
            .where(F.col("_from_end") <= lookback)
            .dropDuplicates([*self.keys, CHUNK, "_from_end"])
        )
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, lookback)
        )
        return materialize(
            tails.withColumn(
                "_borrowers",
                F.array_remove(
                    F.collect_set(CHUNK).over(lookahead_window), F.col(CHUNK)
                ),
            )
            .withColumn(CHUNK, F.explode("_borrowers"))
            .withColumn(_IS_OVERLAP, F.lit(True))
            .drop("_from_end", "_borrowers")
        )

    def _carried_values(
        self, segment: list[str], aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per chunk with the running aggregates as of the end of the previous chunk."""
        has_next_chunk = F.col(CHUNK).isNotNull() & (F.col(CHUNK) < F.col(LAST_CHUNK))
        df = self._own_rows().where(has_next_chunk)
        sort_key = F.struct(*self.order)
        if not segment:
            df = df.where(~all_of(agg.value.isNull() for agg in aggregates.values()))
        chunk_keys = [*self.keys, CHUNK, LAST_CHUNK]
        totals = df.groupBy(*chunk_keys, *segment).agg(
            *[
                agg.total(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        if segment:
            last_segment = F.max_by(F.struct(*segment, *aggregates), segment[0]).alias(
                "_last"
            )
            totals = (
                totals.groupBy(*chunk_keys)
                .agg(last_segment)
                .select(*chunk_keys, "_last.*")
            )

        frame = cumulative_frame(self._along_chunks(*segment))
        prior_columns = [
            agg.fold(F.col(name)).over(frame).alias(f"_past_{name}")
            for name, agg in aggregates.items()
        ]
        # Forward-fill the totals through chunks that have no values.
        target_chunks = F.sequence(
            F.col(CHUNK) + 1,
            F.coalesce(F.lead(CHUNK).over(self._along_chunks()), LAST_CHUNK),
        )
        prior_totals = totals.select(
            *self.keys, *segment, target_chunks.alias(CHUNK), *prior_columns
        )
        return materialize(prior_totals.withColumn(CHUNK, F.explode(CHUNK)))

    def _carried_runs(self, chunk_stats: DataFrame) -> DataFrame:
        """Return one row per chunk with the run length as of the end of the previous chunk."""
        chunk_window = self._along_chunks()
        end_offsets = chunk_stats.withColumn(
            "_end", F.sum("_size").over(cumulative_frame(chunk_window))
        )
        reset_offset = F.when(
            F.col("_miss") > 0, F.col("_end") - F.col("_size") + F.col("_miss")
        ).otherwise(0)
        run_length = F.col("_end") - F.max(reset_offset).over(
            cumulative_frame(chunk_window)
        )
        prior_runs = end_offsets.select(
            *self.keys,
            F.lead(CHUNK).over(chunk_window).alias(CHUNK),
            run_length.alias("_past"),
        )
        return materialize(prior_runs.where(F.col(CHUNK).isNotNull()))
