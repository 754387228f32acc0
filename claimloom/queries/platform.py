"""Queries that orchestrate multiple jobs over the unconsumed messages and requests."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.functions.time import DAY, EPOCH, HOUR, period_number
from claimloom.plans.classifier import filter_labelled
from claimloom.plans.gold import backfill_gold, merge_into_gold
from claimloom.plans.registry import copy_registry
from claimloom.plans.store import refresh_store, seed_store
from claimloom.plans.training import RETRAIN_TIME_OF_DAY, train_model
from claimloom.plans.views import MODEL_VIEWS
from claimloom.queries import AS_OF
from claimloom.schemas import GOLD_SCHEMA
from claimloom.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    checkpoint_to_shared_folder,
    create_isolated_session,
    scratch_folder,
)
from claimloom.sources.replay import ReplaySource, replay
from claimloom.sources.tables import load, create_empty_df, read_table, table_path
from claimloom.streaming.claims import ingest_claims, stream_gold
from claimloom.streaming.platform import Platform, get_scheduled_times
from claimloom.streaming.runner import await_query

# Arrival timestamp column for each of the platform's three input tables.
_INPUT_TIME_COLUMNS = {
    "claim_messages": "msg_ts",
    "score_requests": "received_ts",
    "event_messages": "msg_ts",
}


def scheduled_platform_run(
    spark: SparkSession, data_dir: str, start: datetime = AS_OF
) -> DataFrame:
    """Simulate one day of the platform and return a row of jobs, timings and table sizes per cycle.

    The platform is seeded from the stored tables and restarts its streams each cycle. Cycles end
    after the first hour, at the nightly retraining, and before every hour that has a request, so
    requests see a freshly refreshed store. The last cycle ends after a day and processes all
    remaining input.
    """
    work_dir = scratch_folder(spark, "platform")
    sources = [
        ReplaySource(table_path(data_dir, name), time_col, f"{work_dir}/inputs/{name}")
        for name, time_col in _INPUT_TIME_COLUMNS.items()
    ]
    platform = Platform(
        create_isolated_session(spark, PARQUET_TIMESTAMP_SETTINGS),
        *[source.path for source in sources],
        root=work_dir,
        earlier_bronze=table_path(data_dir, "bronze_claims"),
        earlier_gold=table_path(data_dir, "gold_history"),
    )
    seed_store(
        spark, table_path(data_dir, "online_features"), platform.path("online_features")
    )
    copy_registry(spark, data_dir, platform.root)

    received_ts = col("received_ts")
    requests = load(spark, data_dir, "score_requests").filter(
        (received_ts > lit(start + HOUR)) & (received_ts < lit(start + DAY))
    )
    request_hours = (
        requests.select(period_number(received_ts, HOUR)).distinct().collect()
    )
    retrain_times = get_scheduled_times(start, start + DAY, DAY, RETRAIN_TIME_OF_DAY)
    cycle_ends = sorted(
        {
            start + HOUR,
            *retrain_times,
            *(EPOCH + n * HOUR for (n,) in request_hours),
            start + DAY,
        }
    )
    statuses = []
    for cycle_index in replay(spark, sources, cycle_ends[:-1]):
        platform.run_cycle(cycle_ends[cycle_index])
        statuses.append(checkpoint_to_shared_folder(platform.status()))
    return reduce(
        DataFrame.unionByName, statuses, create_empty_df(spark, statuses[0].schema)
    )


def gold_table_lifecycle(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF + DAY
) -> DataFrame:
    """Return a gold table written by a backfill, a stream and a merge of late-arriving claims.

    The table is then used to refresh the online store and train a model. Each row includes the
    online feature timestamps for its member and provider, and the number of rows used in training.
    """
    work_dir = scratch_folder(spark, "gold-lifecycle")
    messages_path = table_path(data_dir, "claim_messages")
    bronze_path, gold_path, store_path, registry_path = (
        f"{work_dir}/{n}" for n in ("bronze", "gold", "store", "registry")
    )
    backfill_gold(spark, table_path(data_dir, "bronze_claims"), gold_path)
    source = ReplaySource(messages_path, "msg_ts", f"{work_dir}/topic")
    for _ in replay(spark, [source]):
        await_query(
            ingest_claims(
                spark, source.path, bronze_path, f"{work_dir}/checkpoints/bronze"
            )
        )
        await_query(
            stream_gold(spark, bronze_path, gold_path, f"{work_dir}/checkpoints/gold")
        )
    merge_into_gold(spark, messages_path, gold_path)

    seed_store(spark, table_path(data_dir, "online_features"), store_path)
    refreshed_store = refresh_store(spark, gold_path, store_path, end)
    copy_registry(spark, data_dir, registry_path)
    gold = read_table(spark, gold_path)
    used_row_count = (
        0
        if filter_labelled(gold).isEmpty()
        else train_model(spark, gold_path, registry_path).count()
    )

    stored_ts_columns = [f"{view.entity}_stored_ts" for view in MODEL_VIEWS]
    for view, name in zip(MODEL_VIEWS, stored_ts_columns):
        timestamps = view.stored(refreshed_store).select(
            view.key, col(view.time_column).alias(name)
        )
        gold = gold.join(timestamps, view.key, "left")
    used_rows_col = lit(used_row_count).cast("long").alias("used_rows")
    return gold.select(
        *GOLD_SCHEMA.names, "loaded_by", *stored_ts_columns, used_rows_col
    )
