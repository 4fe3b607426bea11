"""Read and write CSV logs of sensor readings. Lines store only the time of day; the date comes from the partition path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import (
    DAY_MS,
    time_of_day_millis,
    time_of_day_text,
    utc_date,
)
from roadpulse.functions.motion import AXES
from roadpulse.functions.numbers import bulk_fixed_text
from roadpulse.operators.detector import TIME_ORDER, TRIP_KEYS
from roadpulse.operators.series import Series, running_count
from roadpulse.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    double_fields,
    extended,
    make_schema,
)
from roadpulse.sources.tables import WRITE_OPTIONS
from roadpulse.workspace import materialize, setting

DATE_PARTITION_COLUMN = "log_date"

RUN_LOG_SCHEMA = make_schema(
    reading_id=LONG,
    vehicle_id=LONG,
    trip_id=LONG,
    line_no=LONG,
    log_time=TEXT,
    **double_fields(*AXES),
)

AUDIT_LOG_SCHEMA = make_schema(
    log_time=TEXT,
    **double_fields(*AXES, "acc_mag", "gyro_mag"),
    drive_mode=TEXT,
    crash_status=TEXT,
    confidence=DOUBLE,
    severity=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
)


def write_log_lines(
    readings: DataFrame,
    columns: Sequence[str],
    date: Column,
    path: str,
    regroup: bool = True,
) -> None:
    """Write the given columns and ``log_time`` in time order, as CSV files partitioned by date.

    Doubles are formatted to six decimal places and confidence to four; nulls are left blank. With ``regroup``, rows are
    first shuffled by date to minimize the file count. Otherwise, each task writes one file per date in its partition.
    """
    lines = readings.withColumns(
        {"log_time": time_of_day_text("ts"), DATE_PARTITION_COLUMN: date}
    )
    decimals = {field.name: 6 for field in lines.schema if field.dataType == DOUBLE} | {
        "confidence": 4
    }
    output_columns = [
        bulk_fixed_text(name, decimals[name]).alias(name) if name in decimals else name
        for name in columns
    ]
    partitioned = lines.hint("rebalance", DATE_PARTITION_COLUMN) if regroup else lines
    sorted_lines = partitioned.sortWithinPartitions(
        DATE_PARTITION_COLUMN, *TRIP_KEYS, *TIME_ORDER
    )
    writer = sorted_lines.select(
        *output_columns, DATE_PARTITION_COLUMN
    ).write.partitionBy(DATE_PARTITION_COLUMN)
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen would exceed with this many columns.
    with setting(readings.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"):
        writer.mode("overwrite").options(**WRITE_OPTIONS["csv"]).csv(path)


def write_audit_log(readings: DataFrame, path: str) -> None:
    """Write the 15 audit columns of classified, geolocated readings, partitioned by UTC date, without a shuffle."""
    write_log_lines(
        readings, AUDIT_LOG_SCHEMA.names, utc_date("ts"), path, regroup=False
    )


def _with_log_timestamp(
    lines: DataFrame, run_keys: Sequence[str], start_ms: Column
) -> DataFrame:
    """Add ``log_ts``, starting each run at ``start_ms`` and advancing the date whenever the time of day decreases."""
    millis = F.col("_millis")
    start_millis_of_day = F.pmod(start_ms, F.lit(DAY_MS))
    # The series is read several times, so materialize it to parse the text only once.
    series = Series.of(
        materialize(lines.withColumn("_millis", time_of_day_millis("log_time"))),
        run_keys,
        ["line_no"],
        1,
    )
    with_rollovers = series.with_columns(
        _wraps=millis
        < F.coalesce(F.lag(millis).over(series.window), start_millis_of_day)
    )
    with_day_offsets = with_rollovers.accumulate(
        _midnights=running_count(F.col("_wraps"))
    )
    log_ts = F.timestamp_millis(
        start_ms - start_millis_of_day + F.col("_midnights") * DAY_MS + millis
    )
    return with_day_offsets.rows.select(*lines.columns, log_ts.alias("log_ts"))


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read line-numbered trip logs partitioned by trip start date, and reconstruct the full timestamp ``log_ts``."""
    lines = spark.read.schema(
        extended(RUN_LOG_SCHEMA, **{DATE_PARTITION_COLUMN: DATE})
    ).csv(path, header=True, enforceSchema=False)
    timestamped = _with_log_timestamp(
        lines, TRIP_KEYS, F.unix_date(DATE_PARTITION_COLUMN).cast("long") * DAY_MS
    )
    return timestamped.select("reading_id", *TRIP_KEYS, "line_no", "log_ts", *AXES)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_audit_log`, replacing the time of day with the full timestamp ``log_ts``."""
    lines = spark.read.schema(
        extended(AUDIT_LOG_SCHEMA, **{DATE_PARTITION_COLUMN: DATE})
    ).csv(path, header=True, escape='"')
    log_ts = F.timestamp_millis(
        F.unix_date(DATE_PARTITION_COLUMN).cast("long") * DAY_MS
        + time_of_day_millis("log_time")
    )
    return lines.select(log_ts.alias("log_ts"), *AUDIT_LOG_SCHEMA.names[1:])
