"""Trailing windows over a stream of readings, with each series' last rows kept as state.

Structured Streaming has no row-based window functions, so the statistics are computed with NumPy inside
``applyInPandasWithState``. The crash rules reuse the batch detector's column expressions.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, StructType

from roadpulse.functions import crash_rules as rules
from roadpulse.functions.clock import SECOND_US
from roadpulse.functions.crash_rules import LATE, DetectorSettings
from roadpulse.functions.motion import CHANNELS, is_usable, magnitudes
from roadpulse.operators.detector import TRIP_KEYS
from roadpulse.operators.motion_features import LIVE_STATISTICS, WINDOW_SIZE
from roadpulse.operators.sliding import ColumnArrays
from roadpulse.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    double_fields,
    extended,
    make_schema,
)
from roadpulse.streaming import chunked
from roadpulse.streaming.packing import RecordCodec
from roadpulse.streaming.routing import (
    FLAGS_SCHEMA,
    IS_OVERTAKEN,
    IS_REVISED,
    SEGMENT_COLUMN,
    SeriesStep,
)

MAGNITUDES = ("acc_mag", "gyro_mag")
SERIES_STATE_SCHEMA = make_schema(
    last_arrival=LONG,
    last_id=LONG,
    newest_ts=LONG,
    seen=LONG,
    run=LONG,
    tail=ArrayType(DOUBLE),
)

_MIN_LONG = -(2**63)
_FAR_FUTURE_S = 2**33
_CHUNK_ROWS = 10_000
_WATERMARK_DELAY_S = 1


def take_rows(rows: ColumnArrays, indexer: np.ndarray | slice) -> ColumnArrays:
    """Select rows by boolean mask, index array or slice."""
    return {name: values[indexer] for name, values in rows.items()}


def iter_chunks(rows: ColumnArrays) -> Iterator[ColumnArrays]:
    """Split rows into chunks small enough to materialize all their windows at once."""
    return (
        take_rows(rows, slice(start, start + _CHUNK_ROWS))
        for start in range(0, len(rows["ts"]), _CHUNK_ROWS)
    )


def iter_segments(is_boundary: np.ndarray) -> Iterator[tuple[slice, bool]]:
    """Split at boundary rows, yielding each segment's slice and whether its first row is a boundary."""
    for start, end in pairwise(
        np.unique([0, *np.flatnonzero(is_boundary), len(is_boundary)])
    ):
        yield slice(start, end), is_boundary[start]


def with_arrival_watermark(readings: DataFrame) -> DataFrame:
    """Add an arrival-time watermark to drive state timeouts.

    Spark would silently drop rows behind the watermark. So that they can still be logged as out of order, the
    watermarked column is moved to the far future after Spark has collected its event-time statistics.
    """
    watermarked_df = readings.withColumn("arrival", F.col("received_at")).withWatermark(
        "arrival", f"{_WATERMARK_DELAY_S} second"
    )
    far_future_ts = F.greatest("arrival", F.timestamp_seconds(F.lit(_FAR_FUTURE_S)))
    return watermarked_df.select(
        *readings.columns,
        far_future_ts.alias(
            "arrival", metadata=watermarked_df.schema["arrival"].metadata
        ),
    )


def watermark_after(arrival_us: int) -> int:
    """Return the minimum watermark of micro-batches that follow this arrival. Both are epoch microseconds."""
    return arrival_us // 1000 * 1000 - _WATERMARK_DELAY_S * SECOND_US


@dataclass
class SeriesState:
    """Per-series state persisted between micro-batches. Times are epoch microseconds."""

    last_arrival: int = _MIN_LONG
    last_id: int = _MIN_LONG
    newest_ts: int = _MIN_LONG
    seen: int = 0
    run: int = 0
    tail: list[float] = field(default_factory=list)

    def as_state(self) -> tuple:
        """Return the fields as a tuple in state schema order."""
        return tuple(vars(self).values())

    def admit(
        self, rows: ColumnArrays, id_column: str, cutoff_us: int
    ) -> tuple[ColumnArrays, ColumnArrays]:
        """Deduplicate a micro-batch and split it into new and out-of-order rows, each sorted by arrival.

        Arrivals before ``cutoff_us`` count as out of order, because the state of later rows may have expired. The
        rows fit in memory: a feed either limits its micro-batch size or routes high-volume series separately.
        """
        order = np.lexsort((rows[id_column], rows["received_at"]))
        arrivals = rows["received_at"][order]
        ids = rows[id_column][order]
        is_distinct = np.append(True, ids[1:] != ids[:-1]) & (ids != self.last_id)
        is_new = (arrivals > self.last_arrival) | (
            (arrivals == self.last_arrival) & (ids > self.last_id)
        )
        is_new &= arrivals >= cutoff_us
        if is_new.any():
            self.last_arrival, self.last_id = int(arrivals[-1]), int(ids[-1])
        return take_rows(rows, order[is_distinct & is_new]), take_rows(
            rows, order[is_distinct & ~is_new]
        )

    def start_afresh(self) -> None:
        """Reset the reading history, keeping the last arrival time and id."""
        self.newest_ts, self.seen, self.run = _MIN_LONG, 0, 0

    def mark_late(self, ts: np.ndarray) -> np.ndarray:
        """Flag readings that arrive after one with a later device time, and update ``newest_ts``."""
        running_max_ts = np.maximum.accumulate(np.append(self.newest_ts, ts))
        self.newest_ts = int(running_max_ts[-1])
        return ts < running_max_ts[1:]

    def slide(
        self, rows: ColumnArrays, channels: Sequence[str], window_size: int
    ) -> ColumnArrays:
        """Advance the window and return one array per channel, with each row's trailing window as a column.

        Incomplete windows are padded with the first reading.
        """
        new_values = np.array([rows[name] for name in channels])
        history = (
            np.reshape(self.tail, (len(channels), window_size - 1))
            if self.seen
            else new_values[:, :1].repeat(window_size - 1, axis=1)
        )
        values = np.hstack([history, new_values])
        self.tail, self.seen = (
            values[:, 1 - window_size :].ravel().tolist(),
            self.seen + new_values.shape[1],
        )
        return dict(
            zip(channels, sliding_window_view(values, new_values.shape[1], axis=1))
        )


StateUpdateFn = Callable[[ColumnArrays, SeriesState], ColumnArrays]


def _runs(flags: np.ndarray, initial_length: int = 0) -> np.ndarray:
    """Count the consecutive true values ending at each position along the last axis."""
    positions = np.arange(1, flags.shape[-1] + 1)
    return positions - np.maximum.accumulate(
        np.where(flags, -initial_length, positions), axis=-1
    )


def detector_schema(channels: Sequence[str]) -> StructType:
    """Return the output schema of :func:`compute_detector_statistics`."""
    peak_fields = double_fields(*[f"max_{name}" for name in channels], "max_acc_change")
    return make_schema(
        reading_no=LONG, abnormal_run=LONG, impact_duration=INT, **peak_fields
    )


def compute_detector_statistics(
    rows: ColumnArrays,
    state: SeriesState,
    channels: Sequence[str],
    settings: DetectorSettings,
) -> ColumnArrays:
    """Compute crash rule inputs and per-channel peaks for the next rows of a series, updating its state."""
    windows = state.slide(rows, channels, settings.window)
    spikes = windows["acc_mag"] > settings.acc_limit
    changes = np.abs(np.diff(windows["acc_mag"], axis=0))
    is_abnormal = (
        spikes[-1]
        | (changes[-1] > settings.change_limit)
        | (rows["gyro_mag"] > settings.gyro_limit)
    )
    run_lengths = _runs(is_abnormal, state.run)
    state.run = int(run_lengths[-1])
    duration = np.zeros(len(run_lengths), dtype=np.int32)
    has_spike = spikes.any(axis=0)
    duration[has_spike] = _runs(spikes.T[has_spike]).max(axis=1)
    return {
        "reading_no": np.arange(state.seen - len(run_lengths), state.seen) + 1,
        "abnormal_run": run_lengths,
        "impact_duration": duration,
        **{
            f"max_{name}": np.abs(values).max(axis=0)
            for name, values in windows.items()
        },
        "max_acc_change": changes.max(axis=0),
    }


def with_crash_status(df: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Add ``confidence`` and ``crash_status`` based on the columns from :func:`compute_detector_statistics`."""
    run_length = F.col("abnormal_run")
    duration = F.col("impact_duration")
    is_full_window = F.col("reading_no") >= settings.window
    return (
        df.withColumn("max_acc_mag", F.when(is_full_window, F.col("max_acc_mag")))
        .withColumn("impact_duration", F.when(is_full_window, duration).otherwise(0))
        .withColumn("confidence", rules.crash_confidence(run_length, settings))
        .withColumn(
            "crash_status",
            rules.crash_status(F.col("confidence"), run_length, duration, settings),
        )
    )


@dataclass(frozen=True)
class StatefulSeriesProcessor:
    """Processes a stream's deduplicated, usable readings in arrival order, as one series per ``keys``.

    State is kept indefinitely unless ``forget_after_s`` is set. In that case, a longer gap between arrivals
    resets the series, and its state is evicted once the watermark confirms such a gap.
    The output has the keys, the id and ``ts``; other columns are expensive and are included only on request.
    """

    keys: Sequence[str] = TRIP_KEYS
    id_column: str = "reading_id"
    forget_after_s: int | None = None

    def verdicts(
        self,
        settings: DetectorSettings,
        peaks: Sequence[str] = (),
        keep: Sequence[str] = (),
    ) -> SeriesStep:
        """Build a step that emits each reading's crash status, plus window maxima of the extra ``peaks`` channels.

        A reading that arrives after one with a later device time is marked ``LATE`` and does not affect detection.
        Ties on device time are broken by id. Results at a series' latest time are therefore provisional, and are
        re-emitted with ``is_revised`` if a lower id with that time arrives in a later micro-batch.
        """
        channels = (*MAGNITUDES, *peaks)
        stats_schema = detector_schema(channels)

        def add_statistics(rows: ColumnArrays, state: SeriesState) -> ColumnArrays:
            return rows | compute_detector_statistics(rows, state, channels, settings)

        def process_stateful(readings: DataFrame) -> DataFrame:
            is_late = F.col("reading_no") == 0
            null_if_late = {
                name: F.when(~is_late, F.col(name))
                for name in (*stats_schema.names, "confidence")
            }
            status = F.when(is_late, LATE).otherwise(F.col("crash_status"))
            stats_df = self._with_memory(
                readings,
                add_statistics,
                channels,
                stats_schema,
                keep,
                by_device_time=True,
            )
            return with_crash_status(stats_df, settings).withColumns(
                {**null_if_late, "crash_status": status}
            )

        def process_chunked(readings: DataFrame, _: int) -> tuple[DataFrame, DataFrame]:
            return chunked.verdicts(
                readings,
                [*self.keys, SEGMENT_COLUMN],
                self.id_column,
                settings,
                skip_late=True,
            )

        return SeriesStep(
            self.keys,
            self.id_column,
            process_stateful,
            process_chunked,
            chunked.DETECTION_STATE_SCHEMA,
            self.forget_after_s,
        )

    def crashes(
        self,
        settings: DetectorSettings,
        peaks: Sequence[str] = (),
        keep: Sequence[str] = (),
        skip_late: bool = True,
    ) -> SeriesStep:
        """Build a step that emits only the ``CRASH_DETECTED`` results of :meth:`verdicts`.

        If ``skip_late`` is false, readings are processed in arrival order regardless of device time.
        """
        channels = (*MAGNITUDES, *peaks)
        is_crash = rules.has_status(rules.CRASH_DETECTED)

        def find_crash_candidates(
            rows: ColumnArrays, state: SeriesState
        ) -> ColumnArrays:
            rows = rows | compute_detector_statistics(rows, state, channels, settings)
            return take_rows(rows, rows["abnormal_run"] >= settings.min_run)

        def process_stateful(readings: DataFrame) -> DataFrame:
            stats_df = self._with_memory(
                readings,
                find_crash_candidates,
                channels,
                detector_schema(channels),
                keep,
                skip_late,
            )
            return with_crash_status(stats_df, settings).where(
                is_crash | F.col(IS_OVERTAKEN)
            )

        def process_chunked(readings: DataFrame, _: int) -> tuple[DataFrame, DataFrame]:
            results_df, state_df = chunked.verdicts(
                readings,
                [*self.keys, SEGMENT_COLUMN],
                self.id_column,
                settings,
                skip_late,
            )
            return results_df.where(is_crash), state_df

        return SeriesStep(
            self.keys,
            self.id_column,
            process_stateful,
            process_chunked,
            chunked.DETECTION_STATE_SCHEMA,
            self.forget_after_s,
        )

    def behaviour_inputs(self) -> SeriesStep:
        """Build a step that computes behaviour model features for each reading that completes a window."""

        def compute_features(rows: ColumnArrays, state: SeriesState) -> ColumnArrays:
            n_incomplete = max(WINDOW_SIZE - 1 - state.seen, 0)
            rows |= LIVE_STATISTICS.measure(state.slide(rows, CHANNELS, WINDOW_SIZE))
            return take_rows(rows, slice(n_incomplete, None))

        def process_chunked(readings: DataFrame, _: int) -> tuple[DataFrame, DataFrame]:
            return chunked.behaviour_inputs(
                readings, [*self.keys, SEGMENT_COLUMN], ["received_at", self.id_column]
            )

        process_stateful = partial(
            self._with_memory,
            advance=compute_features,
            channels=CHANNELS,
            measured=LIVE_STATISTICS.schema,
        )
        return SeriesStep(
            self.keys,
            self.id_column,
            process_stateful,
            process_chunked,
            make_schema(),
            self.forget_after_s,
        )

    def _with_memory(
        self,
        readings: DataFrame,
        advance: StateUpdateFn,
        channels: Sequence[str],
        measured: StructType,
        keep: Sequence[str] = (),
        by_device_time: bool = False,
    ) -> DataFrame:
        """Apply the state update function ``advance`` to each series' new rows.

        ``advance`` returns the rows to emit, with the columns of the ``measured`` schema added.
        """
        id_column = self.id_column
        ttl_us = (self.forget_after_s or 0) * SECOND_US
        passthrough_columns = [*self.keys, id_column, "ts", *keep]
        time_columns = ("ts", "received_at")
        input_columns = list(
            dict.fromkeys([*passthrough_columns, *time_columns, *channels])
        )
        usable_df = (
            readings.where(is_usable()).withColumns(magnitudes()).select(*input_columns)
        )
        input_df = with_arrival_watermark(usable_df) if ttl_us else usable_df
        numeric_df = input_df.withColumns(
            {name: F.unix_micros(name) for name in time_columns}
        )
        output_schema = StructType(
            [*numeric_df.select(*passthrough_columns).schema, *measured, *FLAGS_SCHEMA]
        )
        state_schema = extended(
            SERIES_STATE_SCHEMA,
            **{
                name: ArrayType(numeric_df.schema[name].dataType)
                for name in input_columns
            },
        )
        keys = self.keys
        input_codec = RecordCodec(
            numeric_df.select(*input_columns).drop(*self.keys).schema
        )
        output_codec = RecordCodec(output_schema)

        def process_group(
            key: tuple, pdf_iter: Iterable[pd.DataFrame], group_state: GroupState
        ) -> Iterator[pd.DataFrame]:
            if group_state.hasTimedOut:
                group_state.remove()
                return
            state_values = group_state.get if group_state.exists else ()
            state = SeriesState(*state_values[: len(SERIES_STATE_SCHEMA)])
            pending_rows = {
                name: np.array(column)
                for name, column in zip(
                    input_columns, state_values[len(SERIES_STATE_SCHEMA) :]
                )
                if column
            }
            previous_arrival = state.last_arrival
            cutoff_us = (
                group_state.getCurrentWatermarkMs() * 1000 - ttl_us
                if ttl_us
                else _MIN_LONG
            )
            rows = input_codec.columns(pdf_iter)
            rows |= {
                name: np.full(len(rows["ts"]), value) for name, value in zip(keys, key)
            }
            new_rows, out_of_order_rows = state.admit(rows, id_column, cutoff_us)
            yield from output_codec.blocks([out_of_order_rows | {IS_OVERTAKEN: True}])

            arrivals = new_rows["received_at"]
            gap_exceeds_ttl = (
                arrivals > np.append(previous_arrival, arrivals)[:-1] + ttl_us
            ) & bool(ttl_us)
            for segment, should_reset in iter_segments(gap_exceeds_ttl):
                if should_reset:
                    state.start_afresh()
                    pending_rows = {}
                for chunk in iter_chunks(
                    {name: new_rows[name][segment] for name in input_columns}
                ):
                    if by_device_time:
                        results, pending_rows = _process_in_event_time(
                            chunk, pending_rows, id_column, state, advance
                        )
                    else:
                        results = [advance(chunk, state)]
                    yield from output_codec.blocks(results)
            group_state.update(
                (
                    *state.as_state(),
                    *[
                        pending_rows[name].tolist() if pending_rows else []
                        for name in input_columns
                    ],
                )
            )
            if ttl_us:
                group_state.setTimeoutTimestamp(
                    (max(state.last_arrival, cutoff_us) + ttl_us) // 1000 + 1
                )

        timeout_conf = "EventTimeTimeout" if ttl_us else "NoTimeout"
        grouped = input_codec.packed(numeric_df).groupBy(*keys)
        blocks_df = grouped.applyInPandasWithState(
            process_group,
            output_codec.block_schema,
            state_schema,
            "append",
            timeout_conf,
        )
        output_df = output_codec.unpacked(blocks_df)
        return output_df.withColumns(
            {
                name: F.timestamp_micros(name)
                for name in time_columns
                if name in passthrough_columns
            }
        )


def _process_in_event_time(
    rows: ColumnArrays,
    pending_rows: ColumnArrays,
    id_column: str,
    state: SeriesState,
    advance: StateUpdateFn,
) -> tuple[list[ColumnArrays], ColumnArrays]:
    """Return the results for ``rows``, including late ones, and the readings at the latest device time.

    A lower id may still arrive for that time, so those readings are evaluated on a copy of the state and are
    passed to the next call as ``pending_rows``.
    """
    is_late = state.mark_late(rows["ts"])
    late_rows, rows = take_rows(rows, is_late), take_rows(rows, ~is_late)
    if is_late.all():
        return [late_rows], pending_rows
    n_pending = len(pending_rows["ts"]) if pending_rows else 0
    rows |= {
        name: np.append(values, rows[name]) for name, values in pending_rows.items()
    }
    order = np.lexsort((rows[id_column], rows["ts"]))
    rows, was_pending = take_rows(rows, order), order < n_pending
    flagged_rows = rows | {
        IS_REVISED: was_pending,
        "is_news": np.cumsum(~was_pending) > 0,
    }
    is_final = rows["ts"] < state.newest_ts
    results = (
        [advance(take_rows(flagged_rows, is_final), state)] if is_final.any() else []
    )
    results.append(advance(take_rows(flagged_rows, ~is_final), replace(state)))
    return [
        late_rows,
        *[take_rows(result, result["is_news"]) for result in results],
    ], take_rows(rows, ~is_final)
