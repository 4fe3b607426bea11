"""Downsample a series so that consecutive selected rows are at least a given interval apart.

Whether a row is selected depends on the previously selected row, which a window frame cannot express,
so a small Arrow UDF selects rows sequentially. For a series split into chunks, each chunk first
computes its end state for every possible starting row. Chaining these state transitions gives
each chunk its start state, and the chunks are then downsampled in parallel.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadpulse.functions.clock import SECOND_US
from roadpulse.operators.series import Series
from roadpulse.operators.skew import CHUNK, broadcast_left_join
from roadpulse.sources.schemas import LONG, extended
from roadpulse.workspace import materialize


def downsample(
    series: Series, interval_s: float, columns: list[str], row_number_column: str
) -> DataFrame:
    """Downsample a series ordered by ``ts``, returning ``columns`` and a 1-based ``row_number_column`` for the selected rows."""
    interval_us = round(interval_s * SECOND_US)
    if interval_us <= 0:
        raise ValueError("the interval must be at least a microsecond")

    df = series.chunked_rows.withColumn("_time", F.unix_micros("ts"))
    eligible_at = F.col("_time")
    prior_count = F.lit(0).cast("long")
    if series.is_cut:
        df = broadcast_left_join(
            df,
            _compute_chunk_start_states(df, series.keys, interval_us),
            [*series.keys, CHUNK],
        )
        eligible_at = F.coalesce("_due", eligible_at)
        prior_count = F.coalesce("_kept_before", prior_count)
    sorted_df = (
        df.withColumn("_opens", F.row_number().over(series.window) == 1)
        .sortWithinPartitions(*series.partitioning, *series.order)
        .select(
            *columns,
            "_time",
            "_opens",
            eligible_at.alias("_due"),
            prior_count.alias("_kept_before"),
        )
    )

    def downsample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_eligible_at = count = 0
        for batch in batches:
            times = batch["_time"].to_numpy()
            is_group_start = batch["_opens"].to_numpy(zero_copy_only=False)
            selected_indices, row_numbers = [], []
            for index, end in pairwise(
                [0, *np.flatnonzero(is_group_start), len(times)]
            ):
                if index < end and is_group_start[index]:
                    next_eligible_at = batch["_due"][index].as_py()
                    count = batch["_kept_before"][index].as_py()
                while (index := bisect_left(times, next_eligible_at, index, end)) < end:
                    next_eligible_at = times[index] + interval_us
                    count = count + 1
                    selected_indices.append(index)
                    row_numbers.append(count)
            selected = batch.select(columns).take(
                pa.array(selected_indices, pa.int64())
            )
            yield selected.append_column(
                row_number_column, pa.array(row_numbers, pa.int64())
            )

    return sorted_df.mapInArrow(
        downsample_partition,
        extended(sorted_df.select(*columns).schema, **{row_number_column: LONG}),
    )


def _compute_chunk_start_states(
    df: DataFrame, keys: tuple[str, ...], interval_us: int
) -> DataFrame:
    """Return each chunk's earliest eligible timestamp and the number of rows selected in preceding chunks."""
    chunk_keys = [*keys, CHUNK]

    def compute_transitions(chunk: pa.Table) -> pa.Table:
        times = np.unique(chunk["_time"].to_numpy())
        next_indices = np.searchsorted(times, times + interval_us)
        start_indices = np.arange(min(next_indices[0] + 1, len(times)))
        last_indices = start_indices.copy()
        counts = np.ones(len(start_indices), dtype=np.int64)
        while (has_next := next_indices[last_indices] < len(times)).any():
            last_indices[has_next] = next_indices[last_indices[has_next]]
            counts += has_next
        transitions = chunk.select(chunk_keys).slice(0, 1)
        for name, values in (
            ("entries", times[start_indices]),
            ("exits", times[last_indices]),
            ("kept", counts),
        ):
            transitions = transitions.append_column(name, pa.array([values]))
        return transitions

    def resolve_start_states(transitions: pa.Table) -> pa.Table:
        transitions = transitions.sort_by(CHUNK)
        eligible_at = None
        count = 0
        eligible_times = []
        counts = []
        for transition in transitions.select(["entries", "exits", "kept"]).to_pylist():
            eligible_times.append(eligible_at)
            counts.append(count)
            start_index = (
                0
                if eligible_at is None
                else bisect_left(transition["entries"], eligible_at)
            )
            if start_index < len(transition["entries"]):
                eligible_at = transition["exits"][start_index] + interval_us
                count = count + transition["kept"][start_index]
        start_states = transitions.select(chunk_keys).append_column(
            "_due", pa.array(eligible_times, pa.int64())
        )
        return start_states.append_column("_kept_before", pa.array(counts, pa.int64()))

    chunked_df = df.where(F.col(CHUNK).isNotNull()).select(*chunk_keys, "_time")
    key_schema = chunked_df.select(*chunk_keys).schema.toNullable()
    long_array = ArrayType(LONG)
    return materialize(
        chunked_df.groupBy(*chunk_keys)
        .applyInArrow(
            compute_transitions,
            extended(key_schema, entries=long_array, exits=long_array, kept=long_array),
        )
        .groupBy(*keys)
        .applyInArrow(
            resolve_start_states, extended(key_schema, _due=LONG, _kept_before=LONG)
        )
    )
