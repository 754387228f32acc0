"""Queries that compute features from bronze."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import behaviour, gold, reach, windows
from claimloom.plans.claims import with_event_time
from claimloom.schemas import GOLD_SCHEMA
from claimloom.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    create_isolated_session,
    scratch_folder,
)
from claimloom.sources.replay import ReplaySource, replay, get_state_partition_count
from claimloom.sources.tables import load, read_table, table_path
from claimloom.streaming.claims import read_windows, stream_gold, stream_windows
from claimloom.streaming.runner import await_query

_CLAIM_COLUMNS = ("claim_id", "member_id", "provider_id", "event_ts")
_MEMBER_CLAIM_COLUMNS = ("claim_id", "member_id", "event_ts")


def gold_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold table from all of bronze and return it."""
    output_path = scratch_folder(spark, "gold")
    gold.backfill_gold(spark, table_path(data_dir, "bronze_claims"), output_path)
    return read_table(spark, output_path).select(*GOLD_SCHEMA.names)


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the unconsumed claim messages into gold and return the inserted or updated rows."""
    output_path = scratch_folder(spark, "gold")
    gold.backfill_gold(spark, table_path(data_dir, "bronze_claims"), output_path)
    gold.merge_into_gold(spark, table_path(data_dir, "claim_messages"), output_path)
    changed = read_table(spark, output_path).dropna(subset="merge_action")
    return changed.select(*_CLAIM_COLUMNS, *gold.feature_names(), "merge_action")


def gold_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze in arrival order and return the resulting gold table."""
    work_dir = scratch_folder(spark, "gold-stream")
    source = _bronze_feed(data_dir, work_dir)
    for _ in replay(spark, [source]):
        await_query(
            stream_gold(
                spark, source.path, f"{work_dir}/gold", f"{work_dir}/checkpoint"
            )
        )
    return gold.gold_table(spark, f"{work_dir}/gold").read().select(*GOLD_SCHEMA.names)


def long_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day and 90-day member and provider features for each claim."""
    features = gold.with_trailing_features(
        _load_claims(spark, data_dir), gold.LONG_HORIZONS
    )
    return features.select(*_CLAIM_COLUMNS, *gold.feature_names(gold.LONG_HORIZONS))


def member_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim count, total amount and mean amount per member and sliding window."""
    return windows.aggregate_entity_windows(_load_claims(spark, data_dir), "member")


def provider_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim count and mean amount per provider and sliding window."""
    return windows.aggregate_entity_windows(_load_claims(spark, data_dir), "provider")


def member_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return the closed member windows."""
    return _stream_closed_windows(spark, data_dir, "member")


def provider_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return the closed provider windows."""
    return _stream_closed_windows(spark, data_dir, "provider")


def window_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with the member and provider features of all six windows containing it."""
    aligned = windows.with_aligned_windows(_load_claims(spark, data_dir))
    return aligned.select(
        *_CLAIM_COLUMNS, "window_start", "window_end", *gold.feature_names()
    )


def claim_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute the member's hourly rate and time since their previous claim."""
    features = behaviour.with_velocity(_load_claims(spark, data_dir, "member_id"))
    return features.select(
        *_MEMBER_CLAIM_COLUMNS, "seconds_since_previous", "claims_per_hour"
    )


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute the min, max and stddev of the member's recent amounts."""
    features = behaviour.with_amount_statistics(
        _load_claims(spark, data_dir, "member_id")
    )
    return features.select(
        *_MEMBER_CLAIM_COLUMNS, "amount_min", "amount_max", "amount_stddev"
    )


def attachment_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute the member's recent no-attachment rate and mean attachment count."""
    features = behaviour.with_attachment_pattern(
        _load_claims(spark, data_dir, "member_id")
    )
    return features.select(
        *_MEMBER_CLAIM_COLUMNS, "no_attachment_share", "attachments_avg"
    )


def recent_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's amount with the mean of the member's previous three claims."""
    features = behaviour.with_recent_behaviour(
        _load_claims(spark, data_dir, "member_id")
    )
    return features.select(
        *_MEMBER_CLAIM_COLUMNS, "claim_amount", "previous_avg", "amount_ratio"
    )


def provider_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute the provider's smoothed decline-label rate over earlier claims."""
    features = behaviour.with_provider_risk(
        _load_claims(spark, data_dir, "provider_id")
    )
    count_columns = ("earlier_labelled", "earlier_positives")
    return features.select(
        "claim_id", "provider_id", "event_ts", *count_columns, "provider_risk"
    )


def policy_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute the policy's trailing 30-minute claim count and total amount."""
    features = behaviour.with_policy_activity(
        _load_claims(spark, data_dir, "policy_id")
    )
    return features.select(
        "claim_id",
        "policy_id",
        "event_ts",
        "policy_claim_count_30m",
        "policy_claim_amount_sum_30m",
    )


def rolling_distinct_members_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per provider and day over the trailing 1, 30 and 90 days."""
    return reach.estimate_rolling_distinct_members(_load_claims(spark, data_dir))


def _load_claims(spark: SparkSession, data_dir: str, *known: str) -> DataFrame:
    """Load bronze claims with event times, dropping rows where any ``known`` column is null."""
    return with_event_time(
        load(spark, data_dir, "bronze_claims").dropna(subset=list(known))
    )


def _bronze_feed(data_dir: str, work_dir: str) -> ReplaySource:
    return ReplaySource(
        table_path(data_dir, "bronze_claims"), "ingest_ts", f"{work_dir}/bronze"
    )


def _stream_closed_windows(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    work_dir = scratch_folder(spark, f"{entity}-windows")
    source = _bronze_feed(data_dir, work_dir)
    session = create_isolated_session(spark, PARQUET_TIMESTAMP_SETTINGS)
    output_path = f"{work_dir}/windows"
    session.conf.set("spark.sql.shuffle.partitions", get_state_partition_count(spark))
    for _ in replay(spark, [source]):
        await_query(
            stream_windows(
                session, source.path, entity, output_path, f"{work_dir}/checkpoint"
            )
        )
    return read_windows(spark, entity, output_path)
