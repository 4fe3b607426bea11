"""Read CSV logs from on-board units: one file per run, named after its start time, with 15 fields per line.

Logs are loaded as raw lines (``UNIT_LOGS_SCHEMA``) so that a malformed line never invalidates the rest of its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import DAY_MS, time_of_day_millis
from roadpulse.functions.numbers import finite_or_null, holds, parse_number
from roadpulse.operators.cleaning import computed_once
from roadpulse.operators.series import Series, running_sum
from roadpulse.sources.run_logs import AUDIT_LOG_SCHEMA
from roadpulse.sources.schemas import DOUBLE, UNIT_LOGS_SCHEMA
from roadpulse.sources.tables import read_table
from roadpulse.workspace import materialize

RUN_KEYS = ("vehicle_id", "file_name")

_FILE_NAME_PATTERN = r"\Alive_sensor_data_(?!0000)(\d{4})(\d\d)(\d\d)_([01]\d|2[0-3])([0-5]\d)([0-5]\d)\.csv\z"
_READING_PATTERN = rf"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}(?:,[^,]*+){{{len(AUDIT_LOG_SCHEMA) - 1}}}\z"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log lines from a ``.parquet`` table or, for any other path, from the log files under it.

    Log files are expected in one directory per vehicle, whose name ends in the vehicle id, e.g. ``7`` or ``vehicle_id=7``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, UNIT_LOGS_SCHEMA)
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    return materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            line_position.alias("row_id"),
            F.regexp_extract("_metadata.file_path", r"(\d+)/[^/]+$", 1)
            .try_cast("long")
            .alias("vehicle_id"),
            "_metadata.file_name",
            F.col("value").alias("line_text"),
        )
    )


def parse_run_start() -> Column:
    """Parse the run's UTC start timestamp from ``file_name``, returning null if the name is invalid."""
    parts = [
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group).try_cast("int")
        for group in range(1, 7)
    ]
    return F.try_make_timestamp(*parts, F.lit("UTC"))


def is_reading() -> Column:
    """Return whether ``line_text`` has 15 fields and starts with a valid time of day. The result is never null."""
    return holds(F.col("line_text").rlike(_READING_PATTERN))


def _cell(place: int) -> Column:
    text = F.col("cells")[place]
    field = AUDIT_LOG_SCHEMA[place]
    return (
        parse_number(text) if field.dataType == DOUBLE else F.nullif(text, F.lit(""))
    ).alias(field.name)


def parse_log_readings(lines: DataFrame) -> DataFrame:
    """Parse lines from validly named files into numbered, typed readings with the full timestamp ``log_ts``.

    Lines store only the time of day. Each resolves to the timestamp nearest the previous line's, with ties going to
    the later one. A run can therefore span multiple days without a small clock correction being mistaken for a
    midnight rollover. Unparseable numbers become null.
    """
    time_columns = {
        "start_ms": F.unix_millis(parse_run_start()),
        "millis": time_of_day_millis("line_text"),
    }
    valid_lines = computed_once(
        lines.where(is_reading()).withColumns(time_columns), *time_columns
    ).where(F.isnotnull("start_ms"))
    series = Series.of(valid_lines, RUN_KEYS, ["row_id"], lookback=1, like=lines)
    min_delta_ms = 1 - DAY_MS // 2
    previous_ms = F.coalesce(F.lag("millis").over(series.window), "start_ms")
    with_deltas = series.with_columns(
        step=F.pmod(F.col("millis") - previous_ms - min_delta_ms, F.lit(DAY_MS))
        + min_delta_ms
    )
    parsed = (
        with_deltas.accumulate(
            reading_no=running_sum(F.lit(1)), elapsed_ms=running_sum(F.col("step"))
        )
        .rows.withColumn("cells", F.split("line_text", ","))
        .select(
            *RUN_KEYS,
            "reading_no",
            F.timestamp_millis(F.col("start_ms") + F.col("elapsed_ms")).alias("log_ts"),
            *map(_cell, range(1, len(AUDIT_LOG_SCHEMA))),
        )
    )
    return parsed.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in parsed.dtypes
            if data_type == "double"
        }
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Return ``is_misnamed``, ``n_lines`` and ``n_rejected`` (lines that are not valid readings) for each file."""
    counts = lines.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("n_lines"), F.count_if(~is_reading()).alias("n_rejected")
    )
    return counts.select(
        *RUN_KEYS,
        parse_run_start().isNull().alias("is_misnamed"),
        "n_lines",
        "n_rejected",
    )
