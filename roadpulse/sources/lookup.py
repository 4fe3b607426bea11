"""Parquet tables sorted by key, so that selective lookups can skip most pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import int64_parquet_timestamps

PAGE_ROWS = 1_024
_MAX_LISTED_KEYS = 100


def write_sorted_table(
    df: DataFrame, path: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Overwrite a table with sorted rows in small Parquet pages and return it reloaded from storage."""
    return write_paged_table(df.orderBy(*sort_columns), path)


def write_paged_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table like :func:`write_sorted_table`, for input that is already sorted."""
    with int64_parquet_timestamps(df.sparkSession):
        df.write.mode("overwrite").option(
            "parquet.page.row.count.limit", PAGE_ROWS
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_key_pushdown_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet page skipping that matches every integer ``key`` value in ``df``.

    Uses equality predicates for a small number of keys, and a min/max range otherwise.
    """
    distinct_keys = df.select(key).dropna().distinct().take(_MAX_LISTED_KEYS + 1)
    if len(distinct_keys) > _MAX_LISTED_KEYS:
        return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
    # Chain equality predicates with OR, since a long IN list is only pushed down as a min/max range.
    return F.expr(
        " OR ".join(f"{key} = {int(value)}" for (value,) in distinct_keys) or "false"
    )
