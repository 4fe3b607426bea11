"""Mitigate data skew by detecting hot keys and splitting their rows across tasks.

These helpers profile the data first and leave it unchanged when there are no hot keys. They collect and
broadcast at most about ``MAX_SPLITS`` rows regardless of input size, and that data only affects
partitioning: results are the same for any choice of splits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators.cleaning import computed_once
from roadpulse.workspace import materialize, materialize_with_metrics

CHUNK, LAST_CHUNK = "_chunk", "_last_chunk"
SALT = "_salt"

# A key is hot when its row count exceeds the average rows per core, clamped to these bounds. Below the
# lower bound, splitting a key takes longer than processing it in a single task.
MIN_HOT_ROWS = 400_000
MAX_HOT_ROWS = 4_000_000
# When set, every key with more rows than this is divided into splits of that size.
CHUNK_ROWS_SETTING = "spark.roadpulse.chunkRows"
MAX_SPLITS = 250_000
# Splits are hash-partitioned, so they must be much smaller than the average rows per core to spread evenly.
_SPLITS_PER_PARTITION = 8
_SAMPLES_PER_SPLIT = 32

BROADCAST_ROWS_SETTING = "spark.roadpulse.broadcastRows"
BROADCAST_ROWS = 1_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE doesn't coalesce small but compute-heavy data into one task."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame is within the broadcast row limit."""
    return df.count() <= _broadcast_row_limit(df.sparkSession)


def materialize_if_small(df: DataFrame) -> DataFrame | None:
    """Materialize a narrow DataFrame and return it, or None if it exceeds the broadcast row limit."""
    materialized, (n_rows,) = materialize_with_metrics(df, F.count("*"))
    return materialized if n_rows <= _broadcast_row_limit(df.sparkSession) else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def broadcast_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast lookup table of at most a few times ``MAX_SPLITS`` rows, using null-safe key equality."""
    if not keys:
        return df.withColumns(
            {name: lookup.select(name).scalar() for name in lookup.columns}
        )
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class _Sizes:
    """The hot-key threshold and split size, both in rows, with a sample for detecting hot keys."""

    hot: int
    piece: int
    sample: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "_Sizes | None":
        """Estimate the sizes in one pass. Return None early if ``df`` is too small to have a hot key."""
        spark = df.sparkSession
        fixed_size = int(spark.conf.get(CHUNK_ROWS_SETTING, "0"))
        if not df.select().offset(fixed_size or MIN_HOT_ROWS).take(1):
            return None
        fraction = _sample_fraction(fixed_size or MIN_HOT_ROWS // _SPLITS_PER_PARTITION)
        sampled, (n_sampled,) = materialize_with_metrics(
            df.sample(fraction, seed=0), F.count("*")
        )
        estimated_rows = n_sampled / fraction
        cores = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        rows_per_core = min(
            max(int(estimated_rows / cores), MIN_HOT_ROWS), MAX_HOT_ROWS
        )
        split_size = max(
            fixed_size or rows_per_core // _SPLITS_PER_PARTITION,
            math.ceil(estimated_rows / MAX_SPLITS),
        )
        return cls(
            max(fixed_size or rows_per_core, split_size),
            split_size,
            sampled.sample(_sample_fraction(split_size) / fraction, seed=-1),
        )

    @property
    def samples_per_piece(self) -> int:
        return min(_SAMPLES_PER_SPLIT, self.piece)


def _sample_fraction(split_size: int) -> float:
    return min(_SAMPLES_PER_SPLIT / split_size, 1.0)


def snapshot_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Collect a small table into a constant DataFrame that is stable across uses and retries. Return None if empty."""
    collected = hot_keys.toArrow()
    return (
        hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


@dataclass(frozen=True)
class ChunkedRows:
    """Rows with a ``_chunk`` index from 0 to ``_last_chunk`` within each split key. Both are null for unsplit keys."""

    rows: DataFrame
    is_cut: bool
    has_heavy_ties: bool = False


def chunk_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> ChunkedRows:
    """Split each hot key into chunks of consecutive rows.

    Boundaries are evenly spaced rows of a sample, so chunks stay balanced even with a stuck clock
    or a dense burst. Rows that tie on ``order`` stay in the same chunk. If ``df`` is expensive to compute,
    set ``like`` to a cheap proxy with roughly the same keys and order, such as its source table.

    Hot-key rows are materialized, so a step that filters to chunked rows never rescans the input.
    """
    unsplit = ChunkedRows(
        df.withColumns(dict.fromkeys((CHUNK, LAST_CHUNK), F.lit(None).cast("int"))),
        is_cut=False,
    )
    sizes = _Sizes.of((like or df).select(*keys, F.struct(*order).alias("_cut")))
    if sizes is None:
        return unsplit

    boundaries = snapshot_hot_keys(
        sizes.sample.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(F.col("_rank") % sizes.samples_per_piece == 0)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set("_cut")).alias("_cuts"),
            F.count("*").alias("_drawn"),
        )
        .where(F.col("_drawn") >= sizes.hot // sizes.piece)
        .withColumn(LAST_CHUNK, F.array_size("_cuts"))
    )
    if boundaries is None:
        return unsplit

    max_boundaries, has_heavy_ties = boundaries.agg(
        F.max(LAST_CHUNK), F.bool_or(F.col("_drawn") > F.col(LAST_CHUNK))
    ).first()
    is_hot = F.col(LAST_CHUNK).isNotNull()
    hot_df = _assign_chunk_index(
        broadcast_left_join(df, boundaries.drop("_drawn"), keys).where(is_hot),
        F.struct(*order),
        max_boundaries,
    )
    non_hot_df = (
        broadcast_left_join(df, boundaries.select(*keys, LAST_CHUNK), keys)
        .where(~is_hot)
        .drop(LAST_CHUNK)
    )
    chunked_df = non_hot_df.unionByName(materialize(hot_df), allowMissingColumns=True)
    return ChunkedRows(chunked_df, is_cut=True, has_heavy_ties=has_heavy_ties)


def _assign_chunk_index(
    df: DataFrame, sort_key: Column, max_boundaries: int
) -> DataFrame:
    """Find each row's chunk by binary search in the sorted ``_cuts`` array, using one projection per bit of the index."""
    df = df.withColumn(CHUNK, F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = F.col(CHUNK) + (1 << bit)
        is_past_boundary = F.try_element_at("_cuts", candidate_index) < sort_key
        df = df.withColumn(
            CHUNK, F.when(is_past_boundary, candidate_index).otherwise(F.col(CHUNK))
        )
    return computed_once(df.drop("_cuts"), CHUNK)


def _assign_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], row_hash: Column
) -> DataFrame:
    return (
        broadcast_left_join(df, hot_keys, keys)
        .withColumn(SALT, F.pmod(row_hash, F.coalesce("_salts", F.lit(1))))
        .drop("_salts")
    )


def _replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    return (
        broadcast_left_join(df, hot_keys, keys)
        .withColumn(SALT, F.explode(salts))
        .drop("_salts")
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-many join or cogroup, and return both sides with the join keys to use.

    A key with more than ``rows_per_salt`` rows in ``skewed_df`` is distributed over several salts, and
    its rows in ``other_df`` are replicated to each salt. Only the ``MAX_SPLITS`` largest keys are salted.
    """
    hot_keys = snapshot_hot_keys(
        (like or skewed_df)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SPLITS)
    )
    if hot_keys is None:
        return skewed_df, other_df, list(keys)
    salted_df = _assign_salts(skewed_df, hot_keys, keys, F.xxhash64(*skewed_df.columns))
    return (
        force_repartition(salted_df, *keys, SALT),
        _replicate_across_salts(other_df, hot_keys, keys),
        [*keys, SALT],
    )


def salt_both_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Apply :func:`salt_hot_keys` in both directions, splitting a key that is hot on either side into a grid of salt pairs."""
    left, right, keys = salt_hot_keys(left, right, keys, rows_per_salt)
    left, right = (side.withColumnRenamed(SALT, "_left_salt") for side in (left, right))
    keys = ["_left_salt" if key == SALT else key for key in keys]
    right, left, keys = salt_hot_keys(right, left, keys, rows_per_salt)
    return left, right, keys


def lookup_join(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join lookup tables of any size that have one row per key. Hot keys are salted by a hash of ``row_id``."""
    join_keys = list(keys)
    if sizes := _Sizes.of((like or df).select(*keys)):
        n_salts = F.floor(F.count("*") / sizes.samples_per_piece).alias("_salts")
        salt_counts = sizes.sample.groupBy(*keys).agg(n_salts)
        if hot_keys := snapshot_hot_keys(
            salt_counts.where(F.col("_salts") >= sizes.hot // sizes.piece)
        ):
            df = _assign_salts(df, hot_keys, keys, F.xxhash64(row_id))
            join_keys = [*keys, SALT]
            lookups = [
                _replicate_across_salts(lookup, hot_keys, keys) for lookup in lookups
            ]
    for lookup in lookups:
        df = df.join(lookup, join_keys, "left")
    return df.drop(SALT)
