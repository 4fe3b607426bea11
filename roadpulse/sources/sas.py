"""Read yearly releases of SAS exports (``.sas7bdat`` or ``.xpt``), processing files in parallel.

A release is a directory named after its year that contains one or more files per table::

    releases/2024/case.sas7bdat
    releases/2024/gv.sas7bdat
    releases/2025/case-0001.xpt

Neither format is splittable, so each file is decoded by a single task, in chunks, using pandas.
"""

import io
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.operators.cleaning import conform_to_schema
from roadpulse.operators.series import Series
from roadpulse.sources.schemas import DOUBLE, LONG, TEXT, make_schema
from roadpulse.workspace import materialize

# Map SAS export column names to their canonical names.
COLUMN_ALIASES = {
    "cirenid": "occupant_id",
    "occid": "occupant_id",
    "narrativ": "narrative",
}
_CHUNK_ROWS = 20_000


def _read_chunks(path: str, content: bytes, encoding: str) -> Iterator[pd.DataFrame]:
    """Yield a file's records in chunks, indexed by their position in the file."""
    fmt = "xport" if path.endswith(".xpt") else "sas7bdat"
    with pd.read_sas(
        io.BytesIO(content), format=fmt, encoding=encoding, chunksize=_CHUNK_ROWS
    ) as reader:
        if fmt == "xport":
            # Recompute the row count: with short records, pandas mistakes blank fields near the end for padding and drops rows.
            reader.nobs = math.ceil(
                (len(content.rstrip(b" ")) - reader.record_start) / reader.record_length
            )
        yield from reader


def _to_string_array(values: pd.Series) -> pa.Array:
    """Convert to Arrow strings, formatting whole numbers without ``.0``. Blanks become null, as SAS treats them as missing."""
    if pd.api.types.is_numeric_dtype(values):
        values = _to_numeric(values).map(
            lambda number: repr(number).removesuffix(".0"), na_action="ignore"
        )
    return pa.array(
        values.astype(object).where(values != ""), pa.string(), from_pandas=True
    )


def _to_numeric(values: pd.Series) -> pd.Series:
    numbers = pd.to_numeric(values, errors="coerce").astype("float64")
    # pandas decodes an XPORT zero as the smallest magnitude that format can represent.
    return numbers.mask(numbers.abs() == 16.0**-65, 0.0)


def read_releases(
    spark: SparkSession,
    releases_dir: str,
    stem: str,
    schema: StructType,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the files named ``stem`` or ``stem-*`` from all releases into one DataFrame with the given schema.

    Column case, order and types may vary between releases, and columns may be missing. A missing
    ``caseyear`` defaults to the release year. A missing ``row_id`` defaults to the row number,
    ordered by release, file and record.
    """
    column_types = {
        field.name: TEXT if field.dataType == TEXT else DOUBLE for field in schema
    }

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sas_file in (row for batch in batches for row in batch.to_pylist()):
            for chunk in _read_chunks(sas_file["path"], sas_file["content"], encoding):
                chunk = (
                    chunk.rename(columns=str.lower)
                    .rename(columns=COLUMN_ALIASES)
                    .reindex(columns=list(column_types))
                )
                columns = {
                    name: (
                        _to_string_array(chunk[name])
                        if data_type == TEXT
                        else pa.array(_to_numeric(chunk[name]))
                    )
                    for name, data_type in column_types.items()
                }
                source_metadata = {
                    "path": pa.repeat(sas_file["path"], len(chunk)),
                    "record_no": pa.array(chunk.index),
                }
                yield pa.record_batch(columns | source_metadata)

    sas_files = spark.read.format("binaryFile").load(
        f"{releases_dir}/*/{{{stem},{stem}-*}}.{{sas7bdat,xpt}}"
    )
    decoded = sas_files.select("path", "content").mapInArrow(
        decode_files, make_schema(**column_types, path=TEXT, record_no=LONG)
    )
    df = materialize(decoded)
    if not df.where(F.isnull("row_id")).isEmpty():
        numbered = Series.of(df, [], ["path", "record_no"]).numbered("place")
        df = numbered.rows.withColumn("row_id", F.coalesce("row_id", "place"))
    if "caseyear" in column_types:
        release_year = F.regexp_extract("path", r"(\d{4})[^/]*/[^/]+$", 1).try_cast(
            "int"
        )
        df = df.withColumn("caseyear", F.coalesce("caseyear", release_year))
    return conform_to_schema(df, schema)
