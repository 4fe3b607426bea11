"""Append-only Parquet logs with idempotent writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.sources import files
from roadpulse.sources.schemas import LONG, extended
from roadpulse.sources.tables import create_small_df, write_table
from roadpulse.workspace import materialize


def append_once(
    df: DataFrame, path: str, keys: Sequence[str], date_column: str | None = None
) -> None:
    """Append rows whose key is not already in the log. Assumes a single writer at a time.

    An interrupted write is completed by the next one. If ``date_column`` is given, the log is
    partitioned by it, and its value must be determined by the key.
    """
    if files.exists(df.sparkSession, path):
        df = _filter_new_rows(materialize(df), path, keys, date_column)
    # Rebalancing writes few files per date and still splits a skewed date across many tasks.
    writer = (
        df.hint("rebalance", date_column).write.partitionBy(date_column)
        if date_column
        else df.write
    )
    writer.mode("append").parquet(path)


def _filter_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], date_column: str | None
) -> DataFrame:
    """Anti-join ``df`` against the log, reading only the date partitions and leading-key range that ``df`` covers."""
    spark = df.sparkSession
    dates_expr = (
        F.collect_set(F.col(date_column).cast("string")) if date_column else F.lit(None)
    )
    min_key, max_key, dates = df.agg(F.min(keys[0]), F.max(keys[0]), dates_expr).first()
    folders = (
        [f"{path}/{date_column}={day}" for day in dates] if date_column else [path]
    )
    folders = [folder for folder in folders if files.exists(spark, folder)]
    if not folders:
        return df
    existing_keys = spark.read.schema(df.select(*keys).schema).parquet(*folders)
    keys_in_range = existing_keys.where(F.col(keys[0]).between(min_key, max_key))
    return df.join(keys_in_range, list(keys), "left_anti").select(*df.columns)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a log, returning an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_and_read_log(
    df: DataFrame, path: str, keys: Sequence[str], date_column: str | None = None
) -> DataFrame:
    """Append new rows to a log and return the full log."""
    append_once(df, path, keys, date_column)
    return read_log(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class BatchLog:
    """A streaming log partitioned by micro-batch. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return its rows reloaded from storage."""
        folder = f"{self.path}/batch={batch_id}"
        write_table(df.select(*self.schema.names), folder, "parquet")
        return self.spark.read.schema(self.schema).parquet(folder)

    def with_batch_ids(self) -> DataFrame:
        """Read the full log, including the ``batch`` partition column."""
        return read_log(self.spark, self.path, extended(self.schema, batch=LONG))

    def read(self) -> DataFrame:
        """Read the full log."""
        return self.with_batch_ids().drop("batch")
