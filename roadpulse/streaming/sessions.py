"""Streaming crash detection in event-time (device clock) order, with a new session after each inactivity gap.

A reading is *finalized* (``is_settled``) once no future arrival can precede it. Each vehicle's state holds
its buffered readings and the detector state as of the last finalized one. Every micro-batch logs a summary
of the readings it finalized and a provisional summary of the rest, so open sessions are visible immediately.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, StructType

from roadpulse.functions.clock import SECOND_US, seconds_between, utc_date
from roadpulse.functions.crash_rules import (
    CRASH_DETECTED,
    DEFAULT_DETECTOR,
    DetectorSettings,
    has_status,
)
from roadpulse.functions.motion import is_usable, magnitudes
from roadpulse.operators.sliding import ColumnArrays
from roadpulse.operators.trips import SESSION_GAP_S
from roadpulse.sources.logs import BatchLog, append_once, read_log
from roadpulse.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    TELEMETRY_SCHEMA,
    TEXT,
    TIME,
    extended,
    make_schema,
)
from roadpulse.streaming import chunked
from roadpulse.streaming.feed import Feed, run_streams, build_foreach_batch_writer
from roadpulse.streaming.packing import RecordCodec
from roadpulse.streaming.routing import (
    FLAGS_SCHEMA,
    IS_OVERTAKEN,
    SeriesStep,
    build_stateful_writer,
)
from roadpulse.streaming.trailing import (
    MAGNITUDES,
    SERIES_STATE_SCHEMA,
    SeriesState,
    detector_schema,
    compute_detector_statistics,
    take_rows,
    iter_chunks,
    iter_segments,
    watermark_after,
    with_arrival_watermark,
    with_crash_status,
)

logger = logging.getLogger(__name__)

TOLERANCE_S = 10

SESSION_PARTS_SCHEMA = make_schema(
    vehicle_id=LONG,
    session_start=TIME,
    is_settled=BOOLEAN,
    end_ts=TIME,
    n_readings=LONG,
    max_confidence=DOUBLE,
    first_crash_ts=TIME,
)
DROPPED_SCHEMA = make_schema(
    reading_id=LONG, vehicle_id=LONG, reason=TEXT, received_date=DATE
)

_BUFFERED_FIELDS = {"reading_id": LONG, "ts": LONG, **dict.fromkeys(MAGNITUDES, DOUBLE)}
_STATE_SCHEMA = extended(
    SERIES_STATE_SCHEMA,
    session_start=LONG,
    **{name: ArrayType(data_type) for name, data_type in _BUFFERED_FIELDS.items()},
)
_READING_SCHEMA = make_schema(
    vehicle_id=LONG, reading_id=LONG, ts=LONG, session_start=LONG, is_settled=BOOLEAN
)
_INPUT_CODEC = RecordCodec(
    make_schema(received_at=LONG, feed_clock=LONG, **_BUFFERED_FIELDS)
)
_OUTPUT_CODEC = RecordCodec(
    StructType([*_READING_SCHEMA, *detector_schema(MAGNITUDES), *FLAGS_SCHEMA])
)


@dataclass
class _SessionState(SeriesState):
    session_start: int = 0

    def advance(
        self, rows: ColumnArrays, gap_us: int, settings: DetectorSettings
    ) -> Iterator[ColumnArrays]:
        """Run time-ordered readings through the detector, resetting it after each inactivity gap.

        Yields only the readings a session summary needs: those whose window exceeds a threshold, and the last one.
        """
        for chunk in iter_chunks(rows):
            ts = chunk["ts"]
            is_session_start = ts > np.append(self.newest_ts, ts)[:-1] + gap_us
            for segment, is_new_session in iter_segments(is_session_start):
                segment_rows = take_rows(chunk, segment)
                if is_new_session:
                    self.start_afresh()
                    self.session_start = int(segment_rows["ts"][0])
                self.newest_ts = int(segment_rows["ts"][-1])
                segment_rows |= compute_detector_statistics(
                    segment_rows, self, MAGNITUDES, settings
                )
                should_emit = (
                    (
                        segment_rows["max_acc_mag"]
                        > min(settings.acc_limit, settings.severe_acc)
                    )
                    | (segment_rows["max_acc_change"] > settings.change_limit)
                    | (segment_rows["max_gyro_mag"] > settings.gyro_limit)
                    | (segment_rows["reading_no"] == self.seen)
                )
                yield take_rows(segment_rows, should_emit) | {
                    "session_start": self.session_start
                }


def _with_feed_clock(rows: ColumnArrays) -> ColumnArrays:
    """Set ``feed_clock`` to the latest arrival time in ``rows``, across all vehicles."""
    return rows | {"feed_clock": np.fmax.reduce(rows["feed_clock"])}


def judge_sessions_stream(
    readings: DataFrame,
    gap_s: float = SESSION_GAP_S,
    tolerance_s: float = TOLERANCE_S,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Run per-session crash detection. Readings must be usable, with ``ts`` within the tolerance of their arrival.

    Readings needed for a session summary are emitted once when finalized. Until then, they are emitted
    provisionally whenever their vehicle reports.
    """
    gap_us = round(gap_s * SECOND_US)
    tolerance_us = round(tolerance_s * SECOND_US)

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_values = (
            state.get
            if state.exists
            else (*_SessionState().as_state(), *[[] for _ in _BUFFERED_FIELDS])
        )
        session = _SessionState(*state_values[: -len(_BUFFERED_FIELDS)])
        buffered = {
            name: np.array(values, dtype=np.int64 if data_type == LONG else np.float64)
            for (name, data_type), values in zip(
                _BUFFERED_FIELDS.items(), state_values[-len(_BUFFERED_FIELDS) :]
            )
        }
        output_chunks = []
        watermark_us = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            rows = _INPUT_CODEC.columns(pdfs)
            accepted, out_of_order = session.admit(rows, "reading_id", watermark_us)
            # Close a session early if the next watermark is certain to end it, to avoid storing state and a timeout.
            watermark_us = max(
                watermark_us, watermark_after(rows["feed_clock"].max().item())
            )
            output_chunks.append(out_of_order | {IS_OVERTAKEN: True})
            buffered = {
                name: np.append(values, accepted[name])
                for name, values in buffered.items()
            }
            buffered = take_rows(
                buffered, np.lexsort((buffered["reading_id"], buffered["ts"]))
            )

        # No future reading can have an event time before this cutoff.
        cutoff_us = max(session.last_arrival, watermark_us) - tolerance_us
        is_finalized = buffered["ts"] < cutoff_us
        finalized, buffered = take_rows(buffered, is_finalized), take_rows(
            buffered, ~is_finalized
        )
        output_chunks += [
            chunk | {"is_settled": True}
            for chunk in session.advance(finalized, gap_us, settings)
        ]
        provisional_session = replace(session)
        output_chunks += provisional_session.advance(buffered, gap_us, settings)
        yield from _OUTPUT_CODEC.blocks(output_chunks, vehicle_id=key[0])

        if provisional_session.newest_ts + gap_us < cutoff_us:
            state.remove()
        else:
            state.update(
                (
                    *session.as_state(),
                    *[values.tolist() for values in buffered.values()],
                )
            )
            state.setTimeoutTimestamp(
                (provisional_session.newest_ts + gap_us + tolerance_us) // 1000 + 1
            )

    numeric_readings = (
        with_arrival_watermark(readings.withColumns(magnitudes()))
        .withColumns({name: F.unix_micros(name) for name in ("ts", "received_at")})
        .select(
            "vehicle_id",
            "arrival",
            "received_at",
            F.col("received_at").alias("feed_clock"),
            *_BUFFERED_FIELDS,
        )
    )
    by_vehicle = _INPUT_CODEC.packed(numeric_readings, _with_feed_clock).groupBy(
        "vehicle_id"
    )
    blocks = by_vehicle.applyInPandasWithState(
        update_state,
        _OUTPUT_CODEC.block_schema,
        _STATE_SCHEMA,
        "append",
        "EventTimeTimeout",
    )
    timestamp_columns = {
        name: F.timestamp_micros(name) for name in ("ts", "session_start")
    }
    return with_crash_status(_OUTPUT_CODEC.unpacked(blocks), settings).withColumns(
        timestamp_columns
    )


def run_session_detection(
    spark: SparkSession,
    telemetry: Feed,
    output_dir: str,
    gap_s: float = SESSION_GAP_S,
    tolerance_s: float = TOLERANCE_S,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Detect crashes per session in event-time order and return all sessions, including open ones."""
    session_log = BatchLog(spark, f"{output_dir}/sessions", SESSION_PARTS_SCHEMA)

    def log_sessions(classified: DataFrame, batch_id: int) -> None:
        summaries = classified.groupBy("vehicle_id", "session_start", "is_settled").agg(
            F.max("ts").alias("end_ts"),
            F.max("reading_no").alias("n_readings"),
            F.max("confidence").alias("max_confidence"),
            F.min(F.when(has_status(CRASH_DETECTED), F.col("ts"))).alias(
                "first_crash_ts"
            ),
        )
        session_log.write(summaries, batch_id)

    def log_dropped(dropped: DataFrame, _: int) -> None:
        append_once(
            dropped.distinct(), f"{output_dir}/dropped", ["reading_id"], "received_date"
        )

    exceeds_tolerance = F.abs(seconds_between("ts", "received_at")) > tolerance_s
    drop_reason = F.when(~is_usable(), "UNUSABLE").when(exceeds_tolerance, "UNTIMELY")
    readings = telemetry.read(spark, TELEMETRY_SCHEMA).withColumns(
        {"reason": drop_reason, "received_date": utc_date("received_at")}
    )
    accepted = readings.where(F.col("reason").isNull())
    dropped = readings.where(F.col("reason").isNotNull())
    session_kwargs = {"gap_s": gap_s, "tolerance_s": tolerance_s, "settings": settings}
    run_stateful = partial(judge_sessions_stream, **session_kwargs)
    run_chunked = partial(chunked.sessions, **session_kwargs)
    detector_step = SeriesStep(
        ["vehicle_id"],
        "reading_id",
        run_stateful,
        run_chunked,
        chunked.SESSION_STATE_SCHEMA,
        settles_in_time=True,
    )
    run_streams(
        spark,
        [telemetry],
        build_stateful_writer(
            telemetry, accepted, detector_step, output_dir, "sessions", log_sessions
        ),
        build_foreach_batch_writer(
            dropped.select(*DROPPED_SCHEMA.names), output_dir, "dropped", log_dropped
        ),
    )
    logger.info("dropped readings: %s", count_dropped(spark, output_dir))
    return read_sessions(spark, output_dir)


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the sessions so far, merging all finalized summaries with each vehicle's latest provisional ones."""
    summaries = BatchLog(
        spark, f"{output_dir}/sessions", SESSION_PARTS_SCHEMA
    ).with_batch_ids()
    latest_batches = summaries.groupBy("vehicle_id").agg(F.max("batch").alias("batch"))
    provisional = summaries.where(~F.col("is_settled")).join(
        latest_batches, ["vehicle_id", "batch"]
    )
    return (
        summaries.where("is_settled")
        .unionByName(provisional)
        .groupBy("vehicle_id", F.col("session_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.max("n_readings").alias("n_readings"),
            F.max("max_confidence").alias("max_confidence"),
            F.min("first_crash_ts").alias("first_crash_ts"),
        )
    )


def count_dropped(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Count distinct dropped readings by reason (``UNUSABLE`` or ``UNTIMELY``)."""
    return dict(
        read_log(spark, f"{output_dir}/dropped", DROPPED_SCHEMA)
        .groupBy("reason")
        .count()
        .collect()
    )
