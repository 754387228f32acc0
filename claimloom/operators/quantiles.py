"""Order statistics of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    log1p,
    rint,
    signum,
    sort_array,
    when,
)

from claimloom.operators.ordering import Ordering
from claimloom.operators.running import ALL_ROWS, with_running_aggregates, total
from claimloom.session import checkpoint_to_shared_folder

_BINS_PER_LOG_UNIT = 2048


def rank_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one ranked row per key and distinct value, for ``value_at_rank`` and ``quantile``.

    ``frequency`` is the number of rows with that value, ``last_rank`` is their highest 1-based
    ascending rank, and ``value_count`` is the key's non-null count. Null gets a row but no rank.
    """
    frequencies_df = checkpoint_to_shared_folder(
        df.groupBy(*keys, value.cast("double").alias("value")).agg(
            count("*").alias("frequency")
        )
    )
    ordering = Ordering.sample(
        frequencies_df, keys, coalesce("value", lit(float("-inf")))
    )
    non_null_frequency = when(col("value").isNotNull(), col("frequency"))
    return with_running_aggregates(
        frequencies_df,
        ordering,
        {
            "last_rank": total(non_null_frequency),
            "value_count": total(non_null_frequency, ALL_ROWS),
        },
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate ``rank_values`` output to the value at a 1-based ascending rank."""
    return F.min(when(col("last_rank") >= rank, col("value")))


def quantile(share: float) -> Column:
    """Aggregate ``rank_values`` output to the ``share`` quantile, using linear interpolation."""
    position = share * (col("value_count") - 1)
    lower = value_at_rank(floor(position) + 1)
    upper = value_at_rank(ceil(position) + 1)
    interpolated = lower + F.max(position - floor(position)) * (upper - lower)
    return when(lower == upper, lower).otherwise(interpolated)


def _unpivot_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``(feature, number)`` rows, dropping missing values."""
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    return numeric_df.unpivot([], list(columns), "feature", "number").dropna()


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list[float]]:
    """Return each column's distinct split points for ``num_buckets`` equal-frequency buckets."""
    ranks = [
        ceil(col("value_count") * bucket / num_buckets)
        for bucket in range(1, num_buckets)
    ]
    edges = array_distinct(array(*map(value_at_rank, ranks)))
    ranked_df = rank_values(_unpivot_features(df, columns), ["feature"], col("number"))
    edges_by_feature = dict(ranked_df.groupBy("feature").agg(edges).collect())
    return {name: edges_by_feature.get(name, []) for name in columns}


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list[float]]:
    """Return each non-empty column's approximate minimum, quantile split points and maximum.

    Values are counted in a fine-grained log-scale histogram whose size is independent of the row
    count. Like a quantile sketch, this takes a single scan, but the result is deterministic.
    """
    value = col("number")
    bin_id = rint(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    histogram_df = (
        _unpivot_features(df, columns)
        .groupBy("feature", bin_id)
        .agg(count("*").alias("rows"), F.max(value).alias("top"))
    )
    feature_window = Window.partitionBy("feature")
    cumulative_fraction = F.sum("rows").over(feature_window.orderBy("top")) / F.sum(
        "rows"
    ).over(feature_window)
    edges_df = (
        histogram_df.withColumn("part", floor(cumulative_fraction * num_buckets))
        .groupBy("feature", "part")
        .agg(F.min("top").alias("edge"))
    )
    return dict(
        edges_df.groupBy("feature").agg(sort_array(collect_list("edge"))).collect()
    )
