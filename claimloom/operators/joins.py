"""Helpers for many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

_KEY_HASH = "_key_hash"


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same keys, allowing skewed partitions to be split.

    Spark would otherwise reuse the aggregate's shuffle for the join, and adaptive query execution
    cannot split a partition that an aggregate reads. An extra join key forces a separate shuffle.
    """
    left_df, right_df = (
        side.withColumn(_KEY_HASH, xxhash64(*keys)) for side in (df, aggregate_df)
    )
    return left_df.join(right_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast table on null-safe keys. The caller must bound the table's size."""
    aliases = {key: f"_attached{index}" for index, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    broadcast_df = broadcast(lookup_df.withColumnsRenamed(aliases))
    return df.join(broadcast_df, join_conditions, "left").drop(*aliases.values())
