"""Compute the exact area under the ROC curve (AUC) for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from claimloom.operators.ordering import Ordering
from claimloom.operators.running import with_running_aggregates, total
from claimloom.session import checkpoint_to_shared_folder


def score_counts(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    is_positive: Column,
    *extra_aggs: Column
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per key and ``score``, and checkpoint the result.

    Rows with a null score or label are excluded from both counts, but are still included in
    ``extra_aggs``.
    """
    return checkpoint_to_shared_folder(
        df.groupBy(*keys, score.alias("score")).agg(
            count_if(score.isNotNull() & is_positive).alias("positives"),
            count_if(score.isNotNull() & ~is_positive).alias("negatives"),
            *extra_aggs,
        )
    )


def build_score_ordering(counts_df: DataFrame, keys: Sequence[str]) -> Ordering:
    """Build an ordering that sorts ``score_counts`` output by ascending score."""
    return Ordering.sample(counts_df, keys, coalesce("score", lit(float("-inf"))))


def auc_per_key(
    counts_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``score_counts`` output to one row per key with ``extra_aggs`` and ``auc``.

    AUC is the probability that a positive scores higher than a negative, with ties counting as
    half. It is null if either class is missing.
    """
    positives = col("positives").cast("double")
    negatives = col("negatives")
    cumulative_df = with_running_aggregates(
        counts_df,
        build_score_ordering(counts_df, keys),
        {"_negatives_up_to": total(negatives)},
    )
    u_statistic = F.sum(positives * (col("_negatives_up_to") - negatives / 2))
    auc = try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    return cumulative_df.groupBy(*keys).agg(*extra_aggs, auc.alias("auc"))
