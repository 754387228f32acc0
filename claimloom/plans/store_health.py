"""Online store health metrics: coverage, freshness and training-serving skew."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
)

from claimloom.functions.columns import zero_if_null
from claimloom.functions.time import HOUR, period_number, utc_day
from claimloom.plans.views import MODEL_VIEWS, FeatureView, with_stored_features


def compute_coverage(
    requests: DataFrame, store: DataFrame, views: Sequence[FeatureView] = MODEL_VIEWS
) -> DataFrame:
    """Compute daily store hits, misses and hit rate for each feature and for ``any`` feature."""
    features = {name: col(name) for view in views for name in view.columns}
    features["any"] = coalesce(*features.values())
    counts = [
        struct(
            lit(name).alias("feature"),
            count("*").alias("requests"),
            count(value).alias("hits"),
        )
        for name, value in features.items()
    ]
    return (
        with_stored_features(requests, store, views)
        .groupBy(utc_day("received_ts").alias("request_day"))
        .agg(array(*counts).alias("counts"))
        .select("request_day", inline("counts"))
        .withColumn("misses", col("requests") - col("hits"))
        .withColumn("hit_rate", col("hits") / col("requests"))
    )


def compute_freshness(
    store: DataFrame,
    gold: DataFrame,
    now: datetime,
    views: Sequence[FeatureView] = MODEL_VIEWS,
) -> DataFrame:
    """Count each view's keys by freshness, including keys that lag gold or are missing."""

    def compute_view_freshness(view: FeatureView) -> DataFrame:
        history = view.history(gold).filter(col("event_ts") <= lit(now))
        latest = history.groupBy(view.key).agg(F.max("event_ts").alias("newest"))
        stored_ts = col(view.time_column)
        is_expired = view.is_expired(lit(now))
        is_future = stored_ts > lit(now)
        return latest.join(view.stored(store), view.key, "full").agg(
            lit(view.name).alias("feature_view"),
            count(stored_ts).alias("stored_keys"),
            count_if(~is_expired & ~is_future).alias("fresh_keys"),
            count_if(is_expired).alias("expired_keys"),
            count_if(is_future).alias("future_keys"),
            count_if(col("newest") > stored_ts).alias("behind_keys"),
            count_if(stored_ts.isNull()).alias("absent_keys"),
        )

    return reduce(DataFrame.unionByName, map(compute_view_freshness, views))


def compute_serving_skew(
    gold: DataFrame, views: Sequence[FeatureView] = MODEL_VIEWS
) -> DataFrame:
    """Compute the skew between hourly snapshots and training values, per day and feature.

    The served value is the entity's latest value before the claim's hour, or 0 if the entity
    has no earlier history (cold start).
    """
    return reduce(
        DataFrame.unionByName, (_compute_view_skew(gold, view) for view in views)
    )


def _compute_view_skew(gold: DataFrame, view: FeatureView) -> DataFrame:
    history = view.history(gold).withColumn("hour", period_number("event_ts", HOUR))
    hourly = history.groupBy("hour", view.key).agg(
        F.max(struct(*view.recency)).alias("newest")
    )
    previous = lag("newest").over(Window.partitionBy(view.key).orderBy("hour"))
    snapshots = hourly.select(
        "hour", view.key, previous.dropFields("claim_id").alias("served")
    )

    def build_skew_metrics(name: str) -> Column:
        training_value = col(name)
        served_value = zero_if_null(col("served")[name])
        return struct(
            lit(name).alias("feature"),
            count("*").alias("row_count"),
            count_if(col("served").isNull()).alias("cold_rows"),
            count_if(training_value == served_value).alias("equal_rows"),
            avg(training_value).alias("trained_avg"),
            avg(served_value).alias("served_avg"),
            avg(F.abs(training_value - served_value)).alias("gap_avg"),
        )

    return (
        history.join(snapshots, ["hour", view.key])
        .groupBy(utc_day("event_ts").alias("event_day"))
        .agg(array(*map(build_skew_metrics, view.columns)).alias("features"))
        .select("event_day", inline("features"))
    )
