"""Split a lookup table into size-bounded shards for broadcasting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_shards(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> list[DataFrame]:
    """Split the distinct rows of ``df`` into one or more disjoint shards.

    Shards are recursively bisected by row hash until each is at most ``max_bytes`` or contains a single row.
    """
    row_hash = F.xxhash64(*df.columns)

    def split_shard(shard: DataFrame) -> list[DataFrame]:
        n_bytes, min_hash, max_hash = shard.agg(
            F.sum(row_bytes), F.min(row_hash), F.max(row_hash)
        ).first()
        if (n_bytes or 0) <= max_bytes or min_hash == max_hash:
            return [shard]
        in_lower_half = row_hash <= (min_hash + max_hash) // 2
        return split_shard(shard.where(in_lower_half)) + split_shard(
            shard.where(~in_lower_half)
        )

    return split_shard(df.distinct())
