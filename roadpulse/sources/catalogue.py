"""A table catalogue that tolerates missing and corrupt tables."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from roadpulse.sources.schemas import INT, LONG, TEXT, make_schema
from roadpulse.sources.tables import find_table, read_raw_table, create_small_df

logger = logging.getLogger(__name__)

CATALOGUE_SCHEMA = make_schema(
    table_name=TEXT,
    table_status=TEXT,
    n_rows=LONG,
    n_columns=INT,
    column_names=ArrayType(TEXT),
)


def describe_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Return each table's row count and columns, or a ``NOT_FOUND`` or ``ERROR`` status.

    Each table is counted in a separate Spark job, so a corrupt file affects only that table's entry.
    """

    def describe_table(name: str) -> tuple:
        try:
            df = read_raw_table(spark, find_table(spark, data_dir, name), make_schema())
            return name, "OK", df.count(), len(df.columns), df.columns
        except FileNotFoundError:
            return name, "NOT_FOUND", None, None, None
        except (PySparkException, Py4JJavaError) as error:
            logger.warning(
                "table %s can't be read: %s", name, str(error).partition("\n\tat ")[0]
            )
            return name, "ERROR", None, None, None

    return create_small_df(
        spark, [describe_table(name) for name in table_names], CATALOGUE_SCHEMA
    )
