"""Queries that populate, read and monitor the online feature store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from claimloom.plans import store, store_health, views
from claimloom.plans.gold import feature_names
from claimloom.queries import AS_OF
from claimloom.session import scratch_folder
from claimloom.sources.tables import load, read_table, table_path
from claimloom.streaming.runner import await_query
from claimloom.streaming.serving import stream_into_store


def online_store_refresh(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Return the online store after one hourly refresh."""
    store_path = scratch_folder(spark, "store")
    store.seed_store(spark, table_path(data_dir, "online_features"), store_path)
    return store.refresh_store(
        spark, table_path(data_dir, "gold_history"), store_path, end
    )


def online_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online store after streaming the entire gold table into it."""
    tmp_dir = scratch_folder(spark, "store-stream")
    gold_path = table_path(data_dir, "gold_history")
    store.seed_store(spark, table_path(data_dir, "online_features"), f"{tmp_dir}/store")
    await_query(
        stream_into_store(spark, gold_path, f"{tmp_dir}/store", f"{tmp_dir}/checkpoint")
    )
    return store.OnlineStore(spark, f"{tmp_dir}/store").read()


def feature_view_snapshots(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Return the latest features for each member, provider and policy."""
    gold_path = table_path(data_dir, "gold_history")
    return store.snapshot_views(spark, gold_path, scratch_folder(spark, "views"), end)


def hourly_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature snapshot for every hourly store refresh in the gold history."""
    gold_path = table_path(data_dir, "gold_history")
    out_path = scratch_folder(spark, "snapshots")
    return store.backfill_snapshots(spark, gold_path, out_path).drop("snapshot_hour")


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the online features that had not expired at request time."""
    requests = load(spark, data_dir, "score_requests")
    enriched = views.with_fresh_features(requests, store.load_store(spark, data_dir))
    return enriched.select(
        "request_id", "member_status", "provider_status", *feature_names()
    )


def policy_view_serving(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Refresh the member, provider and policy views, then look up features for each request."""
    store_path = scratch_folder(spark, "store")
    gold_path = table_path(data_dir, "gold_history")
    store.seed_store(spark, table_path(data_dir, "online_features"), store_path)
    refreshed = store.refresh_store(
        spark, gold_path, store_path, end, with_policies=True
    )
    requests = load(spark, data_dir, "score_requests")
    features = [
        "member_claim_count_30m",
        "provider_claim_count_30m",
        *views.POLICY_VIEW.columns,
    ]
    return views.with_fresh_features(requests, refreshed, views.ALL_VIEWS).select(
        "request_id",
        *(f"{view.entity}_status" for view in views.ALL_VIEWS),
        *features,
        coalesce(*features).isNotNull().alias("any_feature"),
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the gold features that were valid at request time."""
    requests = load(spark, data_dir, "score_requests")
    enriched = views.with_historical_features(requests, _gold(spark, data_dir))
    return enriched.select(
        "request_id", "member_event_ts", "provider_event_ts", *feature_names()
    )


def point_in_time_policy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the policy activity features that were valid at request time."""
    requests = load(spark, data_dir, "score_requests")
    gold = _gold(spark, data_dir)
    enriched = views.with_historical_features(requests, gold, [views.POLICY_VIEW])
    return enriched.select("request_id", "policy_event_ts", *views.POLICY_VIEW.columns)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of requests for which each feature is available in the store."""
    requests = load(spark, data_dir, "score_requests")
    return store_health.compute_coverage(requests, store.load_store(spark, data_dir))


def online_store_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize the keys in each view that are fresh, expired, lagging behind gold or missing."""
    features = store.load_store(spark, data_dir)
    return store_health.compute_freshness(
        features, load(spark, data_dir, "gold_history"), now
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-serving skew per day and feature, assuming hourly store refreshes."""
    return store_health.compute_serving_skew(load(spark, data_dir, "gold_history"))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold table, keeping any partition column to allow partition pruning by day."""
    return read_table(spark, table_path(data_dir, "gold_history"))
