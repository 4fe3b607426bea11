"""File-based streaming sources and helpers for running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from roadpulse.operators.skew import MAX_SPLITS, snapshot_hot_keys, shuffle_partitions
from roadpulse.sources.tables import READ_OPTIONS, infer_format
from roadpulse.workspace import int64_parquet_timestamps, setting

# A series above this row count is split in every micro-batch. Any other series needs at most about 100 MB in a task.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_ROWS_SETTING = "spark.roadpulse.busyRows"


@dataclass(frozen=True)
class Feed:
    """A streaming source directory where files land in arrival order. The format is inferred from its suffix.

    With a trigger ``interval``, such as ``"2 seconds"``, the job keeps running. Without one, it processes
    all available files and stops, and the next run resumes from the checkpoint.
    """

    path: str
    interval: str | None = None
    max_bytes_per_batch: int | None = 128 * 1024 * 1024
    """Limits the micro-batch size, and therefore how much data a single key can send to one task."""
    partitions: int | None = None
    """Overrides the session's shuffle partition count, which cannot change after a query first starts."""
    like: DataFrame | None = None
    """A reference table with a similar key distribution, such as the feed's archive, used to detect hot keys."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given schema."""
        fmt = infer_format(self.path)
        rate_limit_options = (
            {"maxBytesPerTrigger": self.max_bytes_per_batch}
            if self.max_bytes_per_batch
            else {}
        )
        reader = (
            spark.readStream.schema(schema)
            .format(fmt)
            .options(**READ_OPTIONS[fmt], **rate_limit_options)
        )
        return reader.load(self.path, recursiveFileLookup=True)

    def busy_series(self, keys: Sequence[str]) -> DataFrame | None:
        """Return up to ``MAX_SPLITS`` hot keys that exceed the per-task row threshold, or None if there are none."""
        if self.like is None:
            return None
        total_rows = self.like.count()
        threshold = max(
            int(
                self.like.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
            ),
            total_rows // MAX_SPLITS,
        )
        if total_rows <= threshold:
            return None
        return snapshot_hot_keys(
            self.like.groupBy(*keys)
            .count()
            .where(F.col("count") > threshold)
            .select(*keys)
        )

    def deliveries(self) -> Iterator[None]:
        """Yield each time the job should run. A live directory is populated externally, so this yields only once."""
        yield


def checkpoint_folder(output_dir: str, query_name: str) -> str:
    """Return a query's checkpoint location, kept alongside its output so that the two stay in sync."""
    return f"{output_dir}/_checkpoints/{query_name}"


def build_foreach_batch_writer(
    stream: DataFrame,
    output_dir: str,
    query_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch``, which must be idempotent for a given batch id."""
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_folder(output_dir, query_name)
    ).foreachBatch(process_batch)


def run_streams(
    spark: SparkSession, feeds: Sequence[Feed], *writers: DataStreamWriter
) -> None:
    """Run the writers concurrently over all data from the feeds. If any query fails, all are stopped.

    The first feed determines the trigger interval and the shuffle partition count.
    """
    primary_feed = feeds[0]
    trigger = (
        {"processingTime": primary_feed.interval}
        if primary_feed.interval
        else {"availableNow": True}
    )
    n_partitions = str(primary_feed.partitions or shuffle_partitions(spark))
    for _ in zip_longest(*[feed.deliveries() for feed in feeds]):
        active_queries: list[StreamingQuery] = []
        try:
            # A query copies the session config when it starts, so the overrides are only needed during startup.
            with setting(
                spark, "spark.sql.shuffle.partitions", n_partitions
            ), int64_parquet_timestamps(spark):
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
