"""Persist intermediate results in the shared folder so that they survive executor loss."""

import atexit
import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roadpulse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Materializes a DataFrame and returns one backed by the stored result.
Stage = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without it."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="roadpulse-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """:func:`materialize` the rows and collect the aggregates as observed metrics, avoiding a separate job."""
    observation = Observation()
    metrics = {f"value_{index}": expr for index, expr in enumerate(aggregates)}
    materialized_df = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized_df, [observation.get[name] for name in metrics]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def int64_parquet_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet timestamps as INT64; Spark's default, INT96, is larger and slower."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path``, clean up the shuffle files and read the table back."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` as a Parquet table in the shared folder and clean up the shuffle files.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner an accurate size.
    """
    return written(rows, unique_folder_path(rows.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like :func:`stage_to_parquet` that writes to a temporary folder, deleted on exit."""
    counter = itertools.count()
    with files.temporary_folder(spark, shared_folder(spark), label) as folder:
        yield lambda rows: written(rows, f"{folder}/{next(counter)}")
