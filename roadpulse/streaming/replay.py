"""Replay an archived table into a streaming job for backfills or testing."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.functions.clock import utc_date
from roadpulse.operators.cleaning import union_all
from roadpulse.operators.skew import shuffle_partitions
from roadpulse.sources import files
from roadpulse.streaming.feed import Feed
from roadpulse.workspace import int64_parquet_timestamps, unique_folder_path, setting

# The replay batch size scales with the number of cores in the cluster.
ROWS_PER_CORE = 2_000_000
_SAMPLES_PER_BATCH = 500
# Maximum number of buckets a task writes concurrently. Above this, rows are shuffled to limit the file count.
_MAX_OPEN_BUCKETS = 16
_BUCKET_COLUMN = "parcel"


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _assign_batch(
    arrival: Column, row_id: Column, boundaries: Sequence[Row], offset: int = 0
) -> Column:
    """Return each row's zero-padded batch number, by binary search over the (arrival, id) batch boundaries."""
    if not boundaries:
        return F.lit(f"{offset:09d}")
    mid = len(boundaries) // 2
    boundary_arrival, boundary_id = boundaries[mid]
    in_upper_half = (arrival > boundary_arrival) | (
        (arrival == boundary_arrival) & (row_id >= boundary_id)
    )
    upper_batch = _assign_batch(
        arrival, row_id, boundaries[mid + 1 :], offset + mid + 1
    )
    return F.when(in_upper_half, upper_batch).otherwise(
        _assign_batch(arrival, row_id, boundaries[:mid], offset)
    )


@dataclass(frozen=True, kw_only=True)
class Replay(Feed):
    """A feed that stages an unordered archive in the shared folder and replays it in batches.

    The job stops after each replay batch and resumes from its checkpoint for the next.
    """

    staging: str
    waiting: list[list[str]]
    """The staged bucket folders of each pending batch."""

    @classmethod
    def in_arrival_order(cls, archive: DataFrame, min_deliveries: int = 2) -> "Replay":
        """Replay one of the four feed tables in arrival order. Its first column must be the id assigned on arrival."""
        n_rows = archive.count()
        n_batches = max(
            math.ceil(n_rows / _default_parallelism(archive) / ROWS_PER_CORE),
            min_deliveries,
        )
        sort_key = F.unix_micros("received_at"), F.col(archive.columns[0])
        # The sample only determines the batch boundaries; every row is replayed.
        fraction = min(n_batches * _SAMPLES_PER_BATCH / max(n_rows, 1), 1.0)
        sample = sorted(
            archive.select(*sort_key).sample(fraction, seed=0).dropna().collect()
        )
        boundaries = [
            sample[len(sample) * i // n_batches] for i in range(1, n_batches) if sample
        ]
        bucketed = archive.withColumn(
            _BUCKET_COLUMN, _assign_batch(*sort_key, boundaries)
        )
        if n_batches > _MAX_OPEN_BUCKETS:
            bucketed = bucketed.hint("rebalance", _BUCKET_COLUMN)
        return cls._staged(archive, bucketed, n_batches)

    @classmethod
    def together(
        cls, archives: Sequence[DataFrame], min_deliveries: int = 2
    ) -> list["Replay"]:
        """Replay the feed tables that a job joins, split at the same arrival times to keep the streams aligned."""
        arrivals = union_all(
            archive.select(F.unix_seconds("received_at").alias("second"))
            for archive in archives
        )
        n_batches = max(
            math.ceil(
                arrivals.count() / _default_parallelism(arrivals) / ROWS_PER_CORE
            ),
            min_deliveries,
        )
        probabilities = [i / n_batches for i in range(1, n_batches + 1)]
        upper_bounds = F.lit(
            arrivals.approxQuantile("second", probabilities, 0.1 / n_batches) or [0.0]
        )
        bucket = F.format_string(
            "%09d",
            F.size(
                F.filter(
                    upper_bounds, lambda bound: bound < F.unix_seconds("received_at")
                )
            ),
        )
        replays = []
        for archive in archives:
            replay = cls._staged(
                archive,
                archive.withColumn(_BUCKET_COLUMN, bucket).hint(
                    "rebalance", _BUCKET_COLUMN
                ),
                1,
            )
            folders_by_batch = {
                int(name.split("=")[1]): [name]
                for names in replay.waiting
                for name in names
            }
            replays.append(
                replace(
                    replay,
                    waiting=[folders_by_batch.get(i, []) for i in range(n_batches)],
                )
            )
        return replays

    @classmethod
    def by_day(cls, archive: DataFrame, min_deliveries: int = 2) -> "Replay":
        """Replay a feed table in batches of whole days, by UTC arrival date."""
        n_batches = max(
            math.ceil(archive.count() / _default_parallelism(archive) / ROWS_PER_CORE),
            min_deliveries,
        )
        bucketed = archive.withColumn(_BUCKET_COLUMN, utc_date("received_at")).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return cls._staged(archive, bucketed, n_batches)

    @classmethod
    def _staged(
        cls, archive: DataFrame, bucketed: DataFrame, n_batches: int
    ) -> "Replay":
        """Write one staging folder per bucket and group the folders into batches in name order."""
        spark = archive.sparkSession
        staging_dir = unique_folder_path(spark, "staging")
        input_dir = unique_folder_path(spark, "inbox")
        with setting(
            spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_BUCKETS + 1),
        ), int64_parquet_timestamps(spark):
            bucketed.write.partitionBy(_BUCKET_COLUMN).parquet(staging_dir)
        folders = [
            name
            for name in files.list_names(spark, staging_dir)
            if name.startswith(_BUCKET_COLUMN)
        ]
        files.make_folder(spark, input_dir)
        return cls(
            path=input_dir,
            max_bytes_per_batch=None,
            partitions=min(shuffle_partitions(spark), _default_parallelism(archive)),
            like=archive,
            staging=staging_dir,
            waiting=[
                list(batch)
                for batch in batched(
                    folders, max(math.ceil(len(folders) / n_batches), 1)
                )
            ],
        )

    def deliveries(self) -> Iterator[None]:
        """Move each batch into the feed's folder, then yield. If the job fails, the batch stays pending for a retry."""
        while self.waiting:
            while self.waiting[0]:
                folder = self.waiting[0].pop()
                files.move(
                    self.like.sparkSession,
                    f"{self.staging}/{folder}",
                    f"{self.path}/{folder.split('=')[1]}",
                )
            yield
            self.waiting.pop(0)
