"""Maintain a deduplicated archive of valid telemetry readings, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import utc_date
from roadpulse.functions.motion import is_usable
from roadpulse.sources.logs import append_once, read_log
from roadpulse.sources.schemas import DATE, TELEMETRY_SCHEMA, extended
from roadpulse.streaming.feed import Feed, run_streams, build_foreach_batch_writer

ARCHIVE_SCHEMA = extended(TELEMETRY_SCHEMA, event_date=DATE)


def merge_into_archive(batch_df: DataFrame, output_dir: str) -> None:
    """Append a batch's new valid readings to ``archive`` and its invalid readings to ``quarantine``.

    Readings are immutable, so the merge is append-only and never rewrites existing files.
    """
    valid_readings = (
        batch_df.where(is_usable()).distinct().withColumn("event_date", utc_date("ts"))
    )
    append_once(valid_readings, f"{output_dir}/archive", ["reading_id"], "event_date")
    invalid_readings = (
        batch_df.where(~is_usable())
        .distinct()
        .withColumn("received_date", utc_date("received_at"))
    )
    append_once(
        invalid_readings, f"{output_dir}/quarantine", ["reading_id"], "received_date"
    )


def run_archive_merge(
    spark: SparkSession, telemetry: Feed, output_dir: str
) -> DataFrame:
    """Merge the telemetry feed into the archive and return the archive. Tolerates out-of-order and duplicate deliveries."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_into_archive(batch_df, output_dir)

    run_streams(
        spark,
        [telemetry],
        build_foreach_batch_writer(
            telemetry.read(spark, TELEMETRY_SCHEMA), output_dir, "archive", merge_batch
        ),
    )
    return read_log(spark, f"{output_dir}/archive", ARCHIVE_SCHEMA)


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the time range and counts of readings, trips and readings received on a later day, per event date and vehicle."""
    return archive.groupBy("event_date", "vehicle_id").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("trip_id").alias("n_trips"),
        F.count_if(utc_date("received_at") > F.col("event_date")).alias(
            "n_from_later_delivery"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
