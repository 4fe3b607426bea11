"""Read and write whole tables. The format is inferred from the path suffix: ``.csv``, ``.json``, otherwise Parquet."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from roadpulse.sources import files, schemas

_CSV_DIALECT = {"header": True, "escape": '"'}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Together these options round-trip strings exactly, preserving whitespace, line breaks and empty versus null values.
READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\0",
    },
    "json": {},
    "parquet": {},
}
WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise :class:`MissingColumnsError` listing all missing required columns, if there are any."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def infer_format(path: str) -> str:
    """Infer the file format from the path suffix, defaulting to Parquet."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    return suffix if suffix in READ_OPTIONS else "parquet"


def find_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of the named table in ``data_dir``, in any supported format."""
    for suffix in (".parquet", ".csv", ".json", ""):
        path = f"{data_dir}/{table_name}{suffix}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"no table {table_name} in {data_dir}")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header, looking up column types in ``schema`` by name, regardless of case and order.

    The result has the files' columns; those not in the schema are read as strings. With ``multi_line``,
    quoted fields may contain line breaks. Without it, large files can be split across tasks.
    """
    reader = spark.read.options(**READ_OPTIONS["csv"]).option("multiLine", multi_line)
    column_types = {field.name: field.dataType for field in schema}
    header = reader.csv(path).columns
    read_schema = StructType(
        [
            StructField(name, column_types.get(name.lower(), schemas.TEXT))
            for name in header
        ]
    )
    return reader.schema(read_schema).csv(path)


def read_raw_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a table with its source columns. ``schema`` is used only to supply column types for CSV."""
    fmt = fmt or infer_format(path)
    return (
        read_csv(spark, path, schema, multi_line)
        if fmt == "csv"
        else spark.read.format(fmt).load(path)
    )


def read_validated_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str],
    fmt: str | None = None,
    aliases: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a table, lowercase its column names and validate that the required columns are present.

    ``aliases`` maps alternative source column names to their names in ``schema``.
    """
    canonical_names = {
        alias.lower(): name
        for alias, name in (aliases or {}).items()
        if name in schema.names
    }
    schema_with_aliases = schemas.extended(
        schema,
        **{alias: schema[name].dataType for alias, name in canonical_names.items()},
    )
    raw_df = read_raw_table(spark, path, schema_with_aliases, fmt, multi_line)
    df = raw_df.toDF(
        *[canonical_names.get(name.lower(), name.lower()) for name in raw_df.columns]
    )
    require_columns(df.columns, required, path)
    return df


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with exactly the columns in ``schema``."""
    if infer_format(path) == "csv":
        return read_validated_table(spark, path, schema, schema.names).select(
            *schema.names
        )
    return spark.read.schema(schema).format(infer_format(path)).load(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a standard input table by name."""
    return read_table(
        spark,
        find_table(spark, data_dir, table_name),
        schemas.TABLE_SCHEMAS[table_name],
    )


def load_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a standard input table with its source columns, lowercasing their names."""
    return read_validated_table(
        spark,
        find_table(spark, data_dir, table_name),
        schemas.TABLE_SCHEMAS[table_name],
        required=(),
    )


def write_table(df: DataFrame, path: str, fmt: str | None = None) -> None:
    """Write a table, overwriting any existing data at ``path``."""
    fmt = fmt or infer_format(path)
    df.write.mode("overwrite").format(fmt).options(**WRITE_OPTIONS[fmt]).save(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back so that downstream steps don't recompute it."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of report or settings rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
