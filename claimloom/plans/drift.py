"""Score and feature distributions, and their drift from a baseline period."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from claimloom.functions.columns import alias_columns, zero_if_null
from claimloom.functions.histograms import (
    cdf_gap,
    edge_bin,
    histogram,
    histogram_total,
    score_bin,
    stability_index,
)
from claimloom.functions.risk import is_probability
from claimloom.functions.sketches import merge_salt, merged_quantiles, quantile_sketch
from claimloom.functions.time import utc_day
from claimloom.operators.quantiles import exact_quantiles
from claimloom.schemas import MODEL_INPUTS

SCORE_BINS = 20
FEATURE_BINS = 10
PROFILE_PERCENTS = tuple(range(5, 100, 5))


def score_histograms(
    scored_df: DataFrame, *keys: Column | str, bins: int = SCORE_BINS
) -> DataFrame:
    """Compute score ``counts`` per key in equal-width bins over [0, 1]. Supports streaming."""
    binned_df = scored_df.filter(is_probability()).withColumn(
        "bin", score_bin(col("risk_score"), bins)
    )
    return binned_df.groupBy(*keys).agg(histogram(col("bin"), bins).alias("counts"))


def drift_measures() -> list[Column]:
    """Return the row counts, PSI and CDF gap of the ``baseline`` and ``counts`` histograms."""
    baseline = col("baseline")
    current = col("counts")
    return [
        zero_if_null(histogram_total(baseline)).alias("baseline_rows"),
        histogram_total(current).alias("current_rows"),
        stability_index(baseline, current).alias("psi"),
        cdf_gap(baseline, current).alias("cdf_gap"),
    ]


def score_shares(predictions_df: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Return each model's score histogram with one row per bin, including empty bins."""
    bin_counts_df = score_histograms(predictions_df, "model_uri", bins=bins).select(
        "model_uri", "counts", posexplode("counts").alias("bin", "predictions")
    )
    return bin_counts_df.select(
        "model_uri",
        "bin",
        (col("bin") / bins).alias("bin_start"),
        "predictions",
        (col("predictions") / histogram_total(col("counts"))).alias("share"),
    )


def daily_score_drift(predictions_df: DataFrame, baseline_end: datetime) -> DataFrame:
    """Compute score drift per model and day against the scores before ``baseline_end``."""
    histograms_df = score_histograms(
        predictions_df,
        "model_uri",
        _day_after_baseline("ts", baseline_end).alias("log_day"),
    )
    return _compare_to_baseline(histograms_df, "model_uri", "log_day")


def daily_feature_drift(
    gold_df: DataFrame, baseline_end: datetime, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute drift per feature and day against the values before ``baseline_end``."""
    baseline_df = gold_df.filter(col("event_ts") < lit(baseline_end))
    day = _day_after_baseline("event_ts", baseline_end)
    dated_df = gold_df.dropna(subset="event_ts").withColumn("event_day", day)
    return binned_drift(
        dated_df, "event_day", exact_quantiles(baseline_df, features, FEATURE_BINS)
    )


def served_input_drift(gold_df: DataFrame, served_df: DataFrame) -> DataFrame:
    """Compute training-serving skew per model input and day, with gold as the baseline.

    Nulls are filled with 0 on both sides, as they are for the model. A feature missing from the
    feature store thus shows up as excess zeros, which comparing gold with itself cannot detect.
    """
    training_df = gold_df.select(*MODEL_INPUTS).fillna(0)
    requests_df = served_df.select(
        *MODEL_INPUTS, utc_day("received_ts").alias("request_day")
    ).fillna(0)
    combined_df = requests_df.unionByName(training_df, allowMissingColumns=True)
    return binned_drift(
        combined_df,
        "request_day",
        exact_quantiles(training_df, MODEL_INPUTS, FEATURE_BINS),
    )


def binned_drift(
    df: DataFrame, period_col: str, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute drift per period for each column in ``edges``. A null period marks baseline rows."""
    bin_cols = alias_columns({name: edge_bin(col(name), edges[name]) for name in edges})
    histograms_df = (
        df.select(period_col, *bin_cols)
        .unpivot(period_col, list(edges), "feature", "bin")
        .dropna(subset="bin")
        .groupBy("feature", period_col)
        .agg(histogram(col("bin"), max(map(len, edges.values())) + 1).alias("counts"))
    )
    return _compare_to_baseline(histograms_df, "feature", period_col)


def feature_profile(
    gold_df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    percentiles: Sequence[int] = PROFILE_PERCENTS,
    sketch_size: int = 4_096,
) -> DataFrame:
    """Compute approximate quantiles and exact counts for each feature in a single scan."""

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("values"),
            count_if(isnull(name)).alias("nulls"),
            quantile_sketch(col(name), sketch_size).alias("sketch"),
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        stats = col(name)
        probabilities = [percentile / 100 for percentile in percentiles]
        return struct(
            lit(name).alias("feature"),
            zero_if_null(F.sum(stats["values"])).alias("value_count"),
            zero_if_null(F.sum(stats["nulls"])).alias("null_count"),
            merged_quantiles(
                stats["sketch"], stats["values"], probabilities, sketch_size
            ).alias("found"),
        )

    return (
        gold_df.groupBy(merge_salt())
        .agg(*map(build_partial_stats, features))
        .agg(array(*map(merge_partial_stats, features)).alias("profiles"))
        .select(inline("profiles"))
        .select(
            "*", posexplode(lit(list(percentiles))).alias("place", "quantile_percent")
        )
        .withColumn("estimate", get("found", col("place")))
        .select("feature", "quantile_percent", "value_count", "null_count", "estimate")
    )


def _day_after_baseline(time_col: str, baseline_end: datetime) -> Column:
    """Return the row's UTC day, or null if it falls in the baseline period."""
    return when(col(time_col) >= lit(baseline_end), utc_day(time_col))


def _compare_to_baseline(
    histograms_df: DataFrame, key: str, period_col: str
) -> DataFrame:
    baseline = F.max(when(col(period_col).isNull(), col("counts"))).over(
        Window.partitionBy(key)
    )
    comparison_df = histograms_df.withColumn("baseline", baseline).dropna(
        subset=period_col
    )
    return comparison_df.select(key, period_col, *drift_measures())
