"""Data profiling for tables and labels. Each profile needs a single scan, regardless of the number of columns."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.numbers import finite_or_null, is_finite, nan_to_null, percent
from roadpulse.operators.cleaning import split_columns_by_type, top_n_per_key, union_all
from roadpulse.operators.skew import broadcast_left_join
from roadpulse.sources.schemas import DOUBLE, INT, TEXT, make_schema
from roadpulse.sources.tables import create_small_df
from roadpulse.workspace import materialize

logger = logging.getLogger(__name__)

_COLUMN_KEYS = ["table_name", "column_name"]
# An HLL sketch with 2^14 registers estimates a distinct count with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 1000


def label_distribution(labels: DataFrame, label_column: str) -> DataFrame:
    """Compute the row count, percentage, rank and balanced class weight per ``grain`` and label."""
    grain_window = Window.partitionBy("grain")
    total = F.sum("n_rows").over(grain_window)
    return (
        labels.groupBy("grain", label_column)
        .agg(F.count("*").alias("n_rows"))
        .select(
            "*", total.alias("total"), F.count("*").over(grain_window).alias("n_labels")
        )
        .select(
            "grain",
            label_column,
            "n_rows",
            percent("n_rows", "total").alias("share_percent"),
            F.row_number()
            .over(grain_window.orderBy(F.desc("n_rows"), label_column))
            .alias("class_rank"),
            (F.col("total") / (F.col("n_labels") * F.col("n_rows"))).alias(
                "class_weight"
            ),
        )
    )


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``n_rows``, ``n_missing`` and whether it has exactly one distinct value."""
    # Hashing maps all columns to one type, so three aggregates can cover any number of columns.
    hashes = df.select(
        F.posexplode(
            F.array(*[F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns])
        )
    )
    summaries = hashes.groupBy("pos").agg(
        F.count_if(F.isnull("col")).alias("n_missing"),
        (F.min("col") == F.max("col")).alias("is_constant"),
        F.count("*").alias("n_rows"),
    )
    column_lookup = create_small_df(
        df.sparkSession, enumerate(columns), make_schema(pos=INT, column_name=TEXT)
    )
    return column_lookup.join(summaries, "pos", "left").drop("pos").fillna(0)


def rank_columns_by_missing(summary: DataFrame, top: int = 20) -> DataFrame:
    """Return the columns of a :func:`column_summary` with the most missing values, or no rows for an empty table."""
    sort_order = [F.desc("n_missing"), F.asc("column_name")]
    return top_n_per_key(
        summary.where(F.col("n_rows") > 0), ["n_rows"], sort_order, top, "missing_rank"
    ).select(
        "column_name",
        "missing_rank",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_percent"),
    )


def _unpivot_columns(
    table_name: str, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Unpivot the columns to one row per cell, with its value in ``value_num`` or ``value_text``."""
    numeric_columns, _ = split_columns_by_type(table, columns)

    def to_cell_struct(name: str) -> Column:
        number, text = (
            (F.col(name), F.lit(None))
            if name in numeric_columns
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name),
            nan_to_null(number.cast("double")),
            text.cast("string").alias("text"),
        )

    cells = F.array(*[to_cell_struct(name) for name in columns])
    typed_cells = cells.cast(
        "array<struct<column_name:string,value_num:double,value_text:string>>"
    )
    return table.select(F.lit(table_name).alias("table_name"), F.inline(typed_cells))


def value_profile(
    tables: Mapping[str, DataFrame], wanted: Mapping[str, Sequence[str]], top: int = 15
) -> DataFrame:
    """Return the most frequent values of each ``wanted`` column, with its non-missing, missing and distinct counts.

    Null and NaN are treated as the same missing value. Columns absent from their table are logged and skipped.
    """
    unpivoted_tables = []
    for table_name, columns in wanted.items():
        table = tables[table_name]
        for missing_column in (name for name in columns if name not in table.columns):
            logger.warning(
                "%s has no column %s; it is left out of the profile",
                table_name,
                missing_column,
            )
        unpivoted_tables.append(
            _unpivot_columns(
                table_name, table, [name for name in columns if name in table.columns]
            )
        )

    counts = (
        union_all(unpivoted_tables)
        .groupBy(*_COLUMN_KEYS, "value_num", "value_text")
        .agg(F.count("*").alias("n_rows"))
    )
    has_value = F.col("value_num").isNotNull() | F.col("value_text").isNotNull()
    totals = counts.groupBy(*_COLUMN_KEYS).agg(
        F.sum(F.when(has_value, F.col("n_rows")).otherwise(0)).alias("n_filled"),
        F.sum(F.when(~has_value, F.col("n_rows")).otherwise(0)).alias("n_missing"),
        F.count_if(has_value).alias("n_distinct"),
    )
    top_values = top_n_per_key(
        counts,
        _COLUMN_KEYS,
        [F.desc("n_rows"), "value_num", "value_text"],
        top,
        "value_rank",
    )
    return top_values.join(totals, _COLUMN_KEYS).select(
        *_COLUMN_KEYS,
        "value_rank",
        "value_num",
        "value_text",
        "n_rows",
        "n_filled",
        "n_missing",
        "n_distinct"
    )


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, range, and approximate distinct count and median over each double column's finite values."""
    unpivoted = union_all(
        _unpivot_columns(
            name,
            table,
            [field.name for field in table.schema if field.dataType == DOUBLE],
        )
        for name, table in tables.items()
    )
    value = F.col("value")
    distinct_sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
    )
    return (
        unpivoted.withColumn("value", finite_or_null("value_num"))
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.count(value).alias("n_filled"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.hll_sketch_estimate(distinct_sketch).alias("approx_distinct"),
            F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY).alias("approx_median"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def range_drift(
    training: DataFrame, live: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report each numeric column's training range and mean, live mean, and count of out-of-range live values."""
    value = F.col("value")

    def unpivot_finite_values(table: DataFrame) -> DataFrame:
        return table.select(
            F.posexplode(F.array(*columns)).alias("pos", "value")
        ).where(is_finite(value))

    training_stats = (
        unpivot_finite_values(training)
        .groupBy("pos")
        .agg(
            F.min(value).alias("training_min"),
            F.max(value).alias("training_max"),
            F.avg(value).alias("training_mean"),
        )
    )
    return (
        broadcast_left_join(
            unpivot_finite_values(live), materialize(training_stats), ["pos"]
        )
        .withColumn("feature", F.get(F.lit(list(columns)), F.col("pos")))
        .groupBy("feature", "training_min", "training_max", "training_mean")
        .agg(
            F.avg(value).alias("live_mean"),
            F.count("*").alias("n_live"),
            F.count_if(value < F.col("training_min")).alias("n_below"),
            F.count_if(value > F.col("training_max")).alias("n_above"),
        )
    )
