"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``order_cols`` from the row that sorts highest for each key.

    Columns are compared left to right, with null lowest and NaN highest. Partial aggregation means
    each task shuffles only one candidate per key, regardless of skew.
    """
    max_rows_df = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_winner"))
    return max_rows_df.select(*keys, "_winner.*")
