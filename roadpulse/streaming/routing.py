"""Run stateful per-series computations on a stream whose hot keys may be too large for a single task.

Regular series keep their state in Spark's state store, where one task processes each series. The few that
the feed reports as hot keys bypass it. In each micro-batch, their rows are appended to those carried over
from the previous one and passed to the batch operators, which split them into chunks.

A reading is *out of order* (``is_overtaken``) if its file lands after that of a later arrival in the same series.
It may be a duplicate or delayed, and can't be used either way. Both paths log it instead of silently dropping it.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadpulse.functions.clock import SECOND_US, seconds_between
from roadpulse.functions.motion import is_usable
from roadpulse.functions.numbers import holds
from roadpulse.operators.cleaning import conform_to_schema
from roadpulse.operators.series import Series, running_count
from roadpulse.operators.skew import broadcast_left_join
from roadpulse.sources import files
from roadpulse.sources.logs import BatchLog, append_once, read_log
from roadpulse.sources.schemas import BOOLEAN, LONG, make_schema
from roadpulse.sources.tables import write_and_reload, write_table
from roadpulse.streaming.feed import Feed, checkpoint_folder, build_foreach_batch_writer
from roadpulse.workspace import Stage, materialize, scratch

logger = logging.getLogger(__name__)

IS_NEW = "is_new"
IS_OVERTAKEN = "is_overtaken"
IS_REVISED = "is_revised"
FLAGS_SCHEMA = make_schema(is_overtaken=BOOLEAN, is_revised=BOOLEAN)
# Segment id within a hot key's series. A new segment starts after each inactivity gap that expires its state.
SEGMENT_COLUMN = "_spell"


@dataclass(frozen=True)
class SeriesStep:
    """A computation over series grouped by ``keys``, with equivalent stateful and chunked implementations."""

    keys: Sequence[str]
    id_column: str
    stateful: Callable[[DataFrame], DataFrame]
    """Maps a stream of readings to results with ``FLAGS_SCHEMA`` columns. A revised result replaces an earlier one."""
    chunked: Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]
    """Maps carryover and ``is_new`` readings, plus the feed's latest arrival time, to results and the next carryover."""
    notes: StructType
    """Additional state columns stored with carryover readings. They are null for new readings."""
    forget_after_s: int | None = None
    """State TTL: a series resets when a reading arrives more than this many seconds after the previous one."""
    settles_in_time: bool = False
    """Whether advancing the feed's clock can change the results of a series that has no new readings."""

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "SeriesStep":
        """Chain a row-wise transform, which must preserve ids and flags. It runs before results are stored."""

        def run_chunked(
            readings: DataFrame, max_arrival_us: int
        ) -> tuple[DataFrame, DataFrame]:
            results, next_carryover = self.chunked(readings, max_arrival_us)
            return transform(results), next_carryover

        return replace(
            self,
            stateful=lambda readings: transform(self.stateful(readings)),
            chunked=run_chunked,
        )


def out_of_order_log_path(output_dir: str, stream_name: str) -> str:
    """Return the path where a stream logs the keys, id and ``ts`` of out-of-order readings."""
    return f"{output_dir}/overtaken/{stream_name}"


def _revision_log(spark: SparkSession, output_dir: str, stream_name: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/revised/{stream_name}", make_schema(id=LONG))


def filter_current_results(
    log: BatchLog, output_dir: str, stream_name: str
) -> DataFrame:
    """Return a stream's logged results per ``reading_id``, excluding those superseded by a later micro-batch."""
    results = log.with_batch_ids()
    revisions = _revision_log(log.spark, output_dir, stream_name).with_batch_ids()
    is_superseded = (results["reading_id"] == revisions["id"]) & (
        results["batch"] < revisions["batch"]
    )
    return results.join(revisions, is_superseded, "left_anti").drop("batch")


def build_stateful_writer(
    feed: Feed,
    readings: DataFrame,
    step: SeriesStep,
    output_dir: str,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of the step's results to ``batch_handler``.

    The results are staged once in columnar format and are available only until ``batch_handler`` returns.
    """

    def build_writer(
        stream: DataFrame, finalize: Callable[[DataFrame, int, Stage], DataFrame]
    ) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch(batch.sparkSession, "micro-batch") as stage:
                route_results(finalize(stage(batch), batch_id, stage), batch_id)

        return build_foreach_batch_writer(
            stream, output_dir, stream_name, process_batch
        )

    def route_results(results: DataFrame, batch_id: int) -> None:
        n_out_of_order, n_revised = results.agg(
            *map(F.count_if, FLAGS_SCHEMA.names)
        ).first()
        if n_revised:
            revised_ids = results.where(IS_REVISED).select(
                F.col(step.id_column).alias("id")
            )
            _revision_log(results.sparkSession, output_dir, stream_name).write(
                revised_ids, batch_id
            )
        if n_out_of_order:
            logger.warning(
                "%d readings were overtaken; see %s",
                n_out_of_order,
                out_of_order_log_path(output_dir, stream_name),
            )
            out_of_order = (
                results.where(IS_OVERTAKEN)
                .select(step.id_column, *step.keys, "ts")
                .distinct()
            )
            append_once(
                out_of_order,
                out_of_order_log_path(output_dir, stream_name),
                [step.id_column],
            )
        batch_handler(
            results.where(~F.col(IS_OVERTAKEN)).drop(*FLAGS_SCHEMA.names), batch_id
        )

    checkpoint = checkpoint_folder(output_dir, stream_name)
    hot_keys = _get_hot_keys(readings.sparkSession, feed, step.keys, checkpoint)
    if hot_keys is None:
        return build_writer(step.stateful(readings), lambda results, *_: results)

    flagged = broadcast_left_join(
        readings.where(is_usable()),
        hot_keys.withColumn("_busy", F.lit(True)),
        step.keys,
    )
    stateful_results = step.stateful(flagged.where(F.isnull("_busy")).drop("_busy"))
    hot_stream = flagged.where("_busy").select(
        F.struct(*readings.columns).alias("_reading")
    )
    stream = stateful_results.unionByName(hot_stream, allowMissingColumns=True)
    if needs_clock := step.settles_in_time or step.forget_after_s:
        feed_clock = readings.select(
            F.unix_micros("received_at").alias("_now")
        ).mapInArrow(_max_per_batch, "_now long")
        stream = stream.unionByName(feed_clock, allowMissingColumns=True)

    def merge_hot_key_results(
        batch: DataFrame, batch_id: int, stage: Stage
    ) -> DataFrame:
        max_arrival_us = batch.agg(F.max("_now")).first()[0] if needs_clock else None
        # Alternate between two folders so that a retried batch can still read the previous batch's state.
        previous_dir, current_dir = (
            carryover_folder(checkpoint, i) for i in (batch_id - 1, batch_id)
        )
        hot_readings = batch.where(F.isnotnull("_reading.ts")).select("_reading.*")
        regular_results = batch.where(F.isnotnull(IS_OVERTAKEN)).select(
            *stateful_results.columns
        )
        hot_results = _process_hot_keys(
            hot_readings, max_arrival_us, step, previous_dir, current_dir
        )
        if hot_results is None:
            return regular_results
        return regular_results.unionByName(
            stage(
                conform_to_schema(hot_results, stateful_results.schema).fillna(
                    False, FLAGS_SCHEMA.names
                )
            )
        )

    return build_writer(stream, merge_hot_key_results)


def carryover_folder(checkpoint: str, batch_id: int) -> str:
    """Return the folder where a micro-batch stores the latest ``readings`` and ``arrivals`` of the hot keys."""
    return f"{checkpoint}-busy/{batch_id % 2}"


def _max_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([[pc.max(batch[0]).as_py()]], batch.schema)


def _get_hot_keys(
    spark: SparkSession, feed: Feed, keys: Sequence[str], checkpoint: str
) -> DataFrame | None:
    """Return the hot keys, if any. They are fixed on the first run, as state can't migrate between the two paths."""
    path = f"{checkpoint}-busy/series"
    if not files.exists(spark, checkpoint) and (hot_keys := feed.busy_series(keys)):
        write_table(hot_keys, path)
    return spark.read.parquet(path) if files.exists(spark, path) else None


def _process_hot_keys(
    readings: DataFrame,
    max_arrival_us: int | None,
    step: SeriesStep,
    previous_dir: str,
    current_dir: str,
) -> DataFrame | None:
    """Return the hot keys' results and out-of-order readings, or None if the micro-batch can't affect them."""
    spark = readings.sparkSession
    arrival = F.struct("received_at", step.id_column)
    arrivals = readings.select(*step.keys, arrival.alias("_last"))
    previous_arrivals = read_log(
        spark, f"{previous_dir}/arrivals", arrivals.schema.toNullable()
    )
    carryover_schema = StructType([*readings.schema.toNullable(), *step.notes])
    carryover = read_log(spark, f"{previous_dir}/readings", carryover_schema)
    if readings.isEmpty() and (max_arrival_us is None or carryover.isEmpty()):
        write_table(previous_arrivals, f"{current_dir}/arrivals")
        write_table(carryover, f"{current_dir}/readings")
        return None

    latest_arrivals = (
        arrivals.unionByName(previous_arrivals)
        .groupBy(*step.keys)
        .agg(F.max("_last").alias("_last"))
    )
    latest_arrivals = write_and_reload(latest_arrivals, f"{current_dir}/arrivals")
    joined = broadcast_left_join(readings, previous_arrivals, step.keys)
    max_arrival_us = max_arrival_us or 0
    carryover = carryover.withColumns({IS_NEW: F.lit(False), SEGMENT_COLUMN: F.lit(0)})
    new_readings = _with_segment_ids(
        joined.where(~holds(arrival <= F.col("_last"))), step
    ).withColumn(IS_NEW, F.lit(True))
    results, next_carryover = step.chunked(
        carryover.unionByName(new_readings.drop("_last"), allowMissingColumns=True),
        max_arrival_us,
    )
    if step.forget_after_s:
        latest_segments = next_carryover.groupBy(*step.keys).agg(
            F.max(SEGMENT_COLUMN).alias(SEGMENT_COLUMN)
        )
        active_keys = latest_arrivals.where(
            F.unix_micros("_last.received_at") + step.forget_after_s * SECOND_US
            >= max_arrival_us
        )
        next_carryover = next_carryover.join(
            latest_segments.join(active_keys, list(step.keys)),
            [*step.keys, SEGMENT_COLUMN],
        )
    write_table(
        conform_to_schema(next_carryover, carryover_schema), f"{current_dir}/readings"
    )

    out_of_order = joined.where(arrival < F.col("_last")).select(
        *readings.columns, F.lit(True).alias(IS_OVERTAKEN)
    )
    return results.unionByName(out_of_order, allowMissingColumns=True)


def _with_segment_ids(readings: DataFrame, step: SeriesStep) -> DataFrame:
    """Assign a segment id to each new reading. Carryover readings belong to segment 0."""
    if not step.forget_after_s:
        return readings.withColumn(SEGMENT_COLUMN, F.lit(0))
    series = Series.of(readings, step.keys, ["received_at", step.id_column], lookback=1)
    previous_arrival = F.coalesce(
        F.lag("received_at").over(series.window), "_last.received_at"
    )
    flagged = series.distinct(
        _opens=seconds_between(previous_arrival, "received_at") > step.forget_after_s
    )
    return materialize(
        flagged.accumulate(
            **{SEGMENT_COLUMN: running_count(F.col("_opens"))}
        ).rows.drop("_opens")
    )
