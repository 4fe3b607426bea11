"""Feature selection: determine which columns are usable as model inputs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.cleaning import split_columns_by_type
from roadpulse.operators.profiling import column_summary

IDENTIFIER = "IDENTIFIER"
OUTCOME = "OUTCOME"
EMPTY = "EMPTY"
SPARSE = "SPARSE"
CONSTANT = "CONSTANT"
KEPT = "KEPT"
MAX_MISSING_PERCENT = 80


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    identifiers: Collection[str] = (),
    outcomes: Collection[str] = (),
    max_missing_percent: int = MAX_MISSING_PERCENT,
) -> DataFrame:
    """Return each column's kind, missing value count and pruning ``decision``.

    Identifiers don't generalize to new rows, outcomes cause target leakage, and empty, sparse or
    constant columns carry too little signal.
    """
    name = F.col("column_name")
    n_missing = F.col("n_missing")
    n_rows = F.col("n_rows")
    decision = (
        F.when(name.isin(list(identifiers)), IDENTIFIER)
        .when(name.isin(list(outcomes)), OUTCOME)
        .when(n_missing == n_rows, EMPTY)
        .when(n_missing * 100 > n_rows * max_missing_percent, SPARSE)
        .when(F.col("is_constant"), CONSTANT)
        .otherwise(KEPT)
    )
    numeric_columns, _ = split_columns_by_type(df, columns)
    kind = F.when(name.isin(numeric_columns), "NUMERIC").otherwise("TEXT")
    return column_summary(df, columns).select(
        name, kind.alias("column_kind"), n_missing, decision.alias("decision")
    )


def decisions_by_column(profile_df: DataFrame, source_df: DataFrame) -> dict[str, str]:
    """Collect :func:`profile_columns` output into a column-to-decision mapping, in source column order."""
    decisions = dict(profile_df.select("column_name", "decision").collect())
    return {name: decisions[name] for name in source_df.columns if name in decisions}
