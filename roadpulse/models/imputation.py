"""Numeric imputation with fill values fitted on training data and reused unchanged on other data."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numbers import finite_or_null, floor_div, is_finite
from roadpulse.operators.series import Series, running_sum
from roadpulse.operators.skew import broadcast_left_join
from roadpulse.sources import files
from roadpulse.workspace import materialize


def exact_medians(rows: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return the interpolated median of each column's finite values, omitting columns that have none.

    Spark's ``median`` collects a column's values in a single task. This instead finds the middle
    values in parallel, using a cumulative count over the distinct values.
    """
    if not names:
        return {}
    unpivoted = rows.select(
        F.posexplode(F.array(*names).cast("array<double>")).alias("feature", "value")
    )
    counts = materialize(
        unpivoted.where(is_finite("value")).groupBy("feature", "value").count()
    )
    ranked = (
        Series.of(counts, ["feature"], ["value"])
        .accumulate(up_to=running_sum(F.col("count")))
        .rows
    )
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("up_to") >= rank, F.col("value")))

    lower = value_at(floor_div(F.col("total") + 1, 2))
    upper = value_at(floor_div(F.col("total"), 2) + 1)
    medians = (
        broadcast_left_join(ranked, totals, ["feature"])
        .groupBy("feature")
        .agg(lower / 2 + upper / 2)
    )
    return {
        names[feature_index]: median
        for feature_index, median in sorted(medians.collect())
    }


def means(rows: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, omitting columns that have none."""
    if not names:
        return {}
    means_row = rows.agg(
        *[F.avg(finite_or_null(name)).alias(name) for name in names]
    ).first()
    return {
        name: value for name, value in means_row.asDict().items() if value is not None
    }


def impute(rows: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with the fill values and record the number replaced per row in ``n_imputed``."""
    null_flags = F.array(*[F.when(F.col(name).isNull(), True) for name in fill_values])
    imputed_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    return rows.withColumns(
        {"n_imputed": F.size(F.array_compact(null_flags)), **imputed_columns}
    )


def save_fill_values(
    spark: SparkSession, fill_values: Mapping[str, float], path: str
) -> None:
    """Write fill values to a JSON file for use at scoring time."""
    files.write_text(spark, path, json.dumps(fill_values, indent=2))


def load_fill_values(spark: SparkSession, path: str) -> dict[str, float]:
    """Read the fill values written by :func:`save_fill_values`."""
    return json.loads(files.read_text(spark, path))
