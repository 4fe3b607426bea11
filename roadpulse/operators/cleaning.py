"""DataFrame cleaning helpers shared by the preparation jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from roadpulse.functions.numbers import is_finite, nan_to_null, parse_number


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. They must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType).alias(field.name)
        column = F.col(field.name)
        return (
            column
            if source_types[field.name] == field.dataType
            else column.try_cast(field.dataType)
        )

    return rows.select(*[cast_field(field) for field in schema])


def split_columns_by_type(
    rows: DataFrame, names: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``names`` into numeric and non-numeric columns."""
    numeric = [
        name for name in names if isinstance(rows.schema[name].dataType, NumericType)
    ]
    return numeric, [name for name in names if name not in numeric]


def to_numeric(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the named columns to double, skipping missing ones. NaN and unparseable strings become null."""

    def cast_to_double(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, StringType):
            return parse_number(name)
        return nan_to_null(F.col(name).cast("double"))

    return rows.withColumns(
        {name: cast_to_double(name) for name in names if name in rows.columns}
    )


def nullify_unknown_codes(
    rows: DataFrame, codes: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace each column's sentinel codes for "unknown" with null, skipping missing columns."""
    present = [name for name in rows.columns if name in codes]
    return rows.withColumns(
        {name: F.when(~F.col(name).isin(*codes[name]), F.col(name)) for name in present}
    )


def drop_non_finite(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the rows in which all the named columns are finite numbers."""
    return rows.where(all_of(is_finite(name) for name in names))


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown so that expensive columns are evaluated only once.

    Spark pushes a filter below the projection it depends on, which re-evaluates the same expressions.
    It can't push a filter below a generator it depends on, so the columns are inlined from a one-element array.
    """
    return rows.select(
        *rows.drop(*names).columns, F.inline(F.array(F.struct(*names)))
    ).select(*rows.columns)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n_rows: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n_rows`` rows per key, with their row number in ``rank_column``.

    Spark also applies the limit on the map side, so a hot key shuffles only a few rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= n_rows
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")
