"""Read labelled motion recordings from a table or from CSV files exported by a recording app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.motion import AXES
from roadpulse.sources.schemas import MOTION_SAMPLES_SCHEMA
from roadpulse.sources.tables import infer_format, read_validated_table
from roadpulse.workspace import materialize

REQUIRED_COLUMNS = (*AXES, "drive_class", "tick")

# Map the column names used by recording apps to their canonical names.
AXIS_ALIASES = {
    "AccX": "acc_x",
    "AccY": "acc_y",
    "AccZ": "acc_z",
    "GyroX": "gyro_x",
    "GyroY": "gyro_y",
    "GyroZ": "gyro_z",
}
SAMPLE_ALIASES = {**AXIS_ALIASES, "Class": "drive_class", "Timestamp": "tick"}


def read_recordings(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read samples with ``row_id``, ``recording_id`` and the required columns. Raise if a required column is missing.

    If the source has no ``recording_id``, each file is treated as one recording. If it has no ``row_id``, the
    generated ids preserve row order within each file. Large CSV files are split across tasks unless
    ``multi_line`` is set to allow line breaks in fields.
    """
    samples = read_validated_table(
        spark,
        path,
        MOTION_SAMPLES_SCHEMA,
        REQUIRED_COLUMNS,
        aliases=SAMPLE_ALIASES,
        multi_line=multi_line,
    )
    default_ids = {
        "row_id": F.monotonically_increasing_id(),
        "recording_id": F.xxhash64("_metadata.file_path"),
    }
    missing_ids = {
        name: expr for name, expr in default_ids.items() if name not in samples.columns
    }
    samples = samples.withColumns(missing_ids).select(*default_ids, *REQUIRED_COLUMNS)
    # The samples are read several times, so materialize them to parse text and generate ids only once.
    return (
        materialize(samples)
        if missing_ids or infer_format(path) != "parquet"
        else samples
    )
