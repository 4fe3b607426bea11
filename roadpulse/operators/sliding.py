"""Vectorized rolling statistics over each row's trailing window.

Spark recomputes a sliding frame from scratch for every row. That is fine for a few maxima, but for
dozens of means and standard deviations it takes about eight times as long as the approach used here:
Spark shuffles and sorts the series, then NumPy computes the statistics one Arrow batch at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from roadpulse.functions.numbers import holds
from roadpulse.operators.series import Series

ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class WindowStatistics:
    """The statistics to compute over windows of ``channels``, shared by batch and streaming jobs."""

    channels: Sequence[str]
    schema: StructType
    measure: Callable[[ColumnArrays], ColumnArrays]
    """Receives one matrix per channel, with one window per column and the oldest value in the first row."""

    def of(
        self, values: ColumnArrays, end_indices: np.ndarray, window_size: int
    ) -> ColumnArrays:
        """Compute the statistics for the windows of ``window_size`` values ending at ``end_indices``."""
        window_indices = np.maximum(
            end_indices + np.arange(1 - window_size, 1)[:, None], 0
        )
        with np.errstate(invalid="ignore", over="ignore"):
            results = self.measure(
                {name: values[name][window_indices] for name in self.channels}
            )
        return {name: results[name] for name in self.schema.names}


def with_window_statistics(
    series: Series,
    window_size: int,
    statistics: WindowStatistics,
    condition: Column,
    keep: Sequence[str] = (),
) -> Series:
    """Return the keys, sort columns, ``keep`` columns and trailing-window statistics of rows matching ``condition``.

    The statistics are undefined for rows with fewer than ``window_size - 1`` preceding rows in their series.
    """

    def add_statistics(sorted_df: DataFrame) -> DataFrame:
        passthrough_schema = sorted_df.drop(
            *statistics.channels, "_wanted"
        ).schema.toNullable()

        def compute_statistics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            overlap = []
            for batch in batches:
                rows = pa.concat_batches([*overlap, batch])
                overlap = [rows[1 - window_size :]]
                end_indices = (
                    np.flatnonzero(batch["_wanted"].to_numpy(zero_copy_only=False))
                    + len(rows)
                    - len(batch)
                )
                if end_indices.size:
                    values = {
                        name: rows[name].to_numpy(zero_copy_only=False)
                        for name in statistics.channels
                    }
                    passthrough_columns = {
                        name: rows[name].take(end_indices)
                        for name in passthrough_schema.names
                    }
                    yield pa.record_batch(
                        passthrough_columns
                        | statistics.of(values, end_indices, window_size)
                    )

        return sorted_df.mapInArrow(
            compute_statistics, StructType([*passthrough_schema, *statistics.schema])
        )

    if window_size < 2:
        raise ValueError("a window needs at least two rows")
    return series.in_order(
        *keep, *statistics.channels, holds(condition).alias("_wanted")
    ).transform(add_statistics)
