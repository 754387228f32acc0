"""Approximate distinct member counts per provider over rolling windows of days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, hll_union_agg, unix_date

from claimloom.functions.sketches import distinct_estimate, distinct_sketch
from claimloom.functions.time import utc_day
from claimloom.plans.claims import filter_with_event_time

WINDOW_LENGTHS_IN_DAYS = (1, 30, 90)


def estimate_rolling_distinct_members(
    claims: DataFrame, window_lengths_in_days: Sequence[int] = WINDOW_LENGTHS_IN_DAYS
) -> DataFrame:
    """Estimate distinct members per provider and day for each rolling window ending on that day.

    HyperLogLog sketches are built once per provider and day, then unioned over each window.
    """
    daily_sketches = (
        filter_with_event_time(claims.dropna(subset=["provider_id", "member_id"]))
        .groupBy("provider_id", utc_day("event_ts").alias("event_day"))
        .agg(
            count("*").alias("claims"),
            distinct_sketch(col("member_id")).alias("sketch"),
        )
    )
    provider_window = Window.partitionBy("provider_id").orderBy(unix_date("event_day"))
    rolling_sketches = {
        f"members_{window_days}d": hll_union_agg("sketch").over(
            provider_window.rangeBetween(1 - window_days, 0)
        )
        for window_days in window_lengths_in_days
    }
    estimates = {name: distinct_estimate(col(name)) for name in rolling_sketches}
    return (
        daily_sketches.withColumns(rolling_sketches)
        .withColumns(estimates)
        .drop("sketch")
    )
