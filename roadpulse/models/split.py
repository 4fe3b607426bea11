"""Deterministic train/test splits with exact class proportions.

Each row's key is hashed with the seed, and the rows with the lowest hashes in each class are held out.
A histogram of the hashes identifies the narrow bucket containing each class's cutoff, so only that
bucket is ranked and the full table is never sorted or shuffled.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE = Fraction(1, 5)
_BUCKET_BITS = 14

Quotas = Callable[[Mapping[Hashable, int]], dict[Hashable, int]]


def class_quotas(
    sizes: Mapping[Hashable, int], share: Fraction = TEST_SHARE
) -> dict[Hashable, int]:
    """Allocate ``ceil(n * share)`` rows to classes by the largest remainder method, breaking ties alphabetically."""
    total = sum(sizes.values())
    n_test = math.ceil(total * share)
    quotas = {label: n_test * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def even_quotas(sizes: Mapping[Hashable, int], wanted: int) -> dict[Hashable, int]:
    """Allocate ``wanted`` rows evenly across classes, redistributing a small class's shortfall to larger ones."""
    quotas = {}
    for label in sorted(sizes, key=lambda label: (sizes[label], label)):
        quotas[label] = min(
            sizes[label], (wanted - sum(quotas.values())) // (len(sizes) - len(quotas))
        )
    return quotas


def lookup_by_class(
    label_col: str, values: Mapping[Hashable, Column | float], default: Column | float
) -> Column:
    """Look up each row's class label in ``values``, falling back to ``default``."""
    return F.coalesce(
        *[F.when(F.col(label_col) == label, value) for label, value in values.items()],
        F.lit(default)
    )


def _hold_out_columns(
    df: DataFrame, label_col: str, keys: Sequence[str], seed: int, quota_fn: Quotas
) -> dict[str, Column]:
    row_hash = F.xxhash64(F.lit(seed), *keys)
    bucket = F.shiftright(row_hash, 64 - _BUCKET_BITS)
    histogram = (
        df.groupBy(label_col, bucket.alias("bucket"))
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    class_histograms = {label: counts for label, counts in histogram.groupby(label_col)}
    quotas = quota_fn(
        {
            label: int(counts["count"].sum())
            for label, counts in class_histograms.items()
        }
    )

    cutoff_bucket, rank_in_bucket = {}, {}
    for label, counts in class_histograms.items():
        below_quota = counts["count"].cumsum() < quotas[label]
        cutoff_bucket[label] = int(counts["bucket"][~below_quota].iloc[0])
        rank_in_bucket[label] = quotas[label] - int(counts["count"][below_quota].sum())

    sort_key = F.struct(row_hash.alias("_draw"), *keys)
    cutoffs = (
        df.where(bucket == lookup_by_class(label_col, cutoff_bucket, 0))
        .select(label_col, sort_key.alias("place"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(label_col).orderBy("place"))
        )
        .where(F.col("rank") == lookup_by_class(label_col, rank_in_bucket, 0))
    )
    sort_key_type = cutoffs.schema["place"].dataType
    test_conditions = {
        row[label_col]: sort_key
        <= F.struct(*map(F.lit, row["place"])).cast(sort_key_type)
        for row in cutoffs.collect()
    }
    return {
        "class_test_rows": lookup_by_class(label_col, quotas, 0).cast("long"),
        "is_test": lookup_by_class(label_col, test_conditions, False),
    }


def stratified_split(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    seed: int = SEED,
    share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Add ``class_test_rows`` and ``is_test``. The label column must have low cardinality and no nulls."""
    return df.withColumns(
        _hold_out_columns(df, label_col, keys, seed, partial(class_quotas, share=share))
    )


def stratified_sample(
    df: DataFrame, label_col: str, keys: Sequence[str], n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n_rows`` rows (or all, if fewer), using :func:`even_quotas` to keep rare classes in full."""
    return df.where(
        _hold_out_columns(
            df, label_col, keys, seed, partial(even_quotas, wanted=n_rows)
        )["is_test"]
    )


def group_split(
    df: DataFrame, group_col: str, seed: int = SEED, share: Fraction = TEST_SHARE
) -> DataFrame:
    """Add ``is_test``, holding out whole groups so that overlapping windows can't leak between train and test."""
    single_class_df = df.withColumn("_class", F.lit("all"))
    groups = single_class_df.select(group_col, "_class").distinct()
    split_columns = _hold_out_columns(
        groups, "_class", [group_col], seed, partial(class_quotas, share=share)
    )
    return single_class_df.withColumn("is_test", split_columns["is_test"]).drop(
        "_class"
    )
