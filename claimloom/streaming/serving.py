"""Streaming jobs that update the online feature store and score incoming requests."""

import logging
import time
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.risk import SERVING_THRESHOLDS, Thresholds
from claimloom.plans.events import FEATURES_VERSION
from claimloom.plans.registry import (
    PRODUCTION_URI,
    ModelNotFoundError,
    ModelRegistry,
    parse_model_uri,
    get_production_intervals,
)
from claimloom.plans.scoring import (
    FALLBACK_MODEL,
    RiskModel,
    ScoringOutput,
    build_request_inputs,
    load_serving_model,
)
from claimloom.plans.store import OnlineStore
from claimloom.schemas import GOLD_SCHEMA, REQUEST_SCHEMA
from claimloom.session import cached
from claimloom.sources.tables import read_parquet_stream
from claimloom.streaming.runner import Batch, get_max_batch_bytes, for_each_batch

logger = logging.getLogger(__name__)


def stream_into_store(
    spark: SparkSession,
    gold: str,
    store: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert streaming gold rows into the online store. Rows may arrive out of order."""
    online_store = OnlineStore(spark, store)
    gold_stream = read_parquet_stream(
        spark, gold, GOLD_SCHEMA, get_max_batch_bytes(spark)
    )
    return for_each_batch(
        gold_stream, lambda df, _: online_store.offer(df), checkpoint, every
    )


def stream_scores(
    spark: SparkSession,
    requests: str,
    store: str,
    registry: str,
    output: str,
    checkpoint: str,
    decisions: str | None = None,
    model_uri: str = PRODUCTION_URI,
    features_version: str = FEATURES_VERSION,
    thresholds: Thresholds = SERVING_THRESHOLDS,
    by_promotion_time: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score streaming requests, logging each prediction and publishing each decision.

    The store and registry are read on every micro-batch, so promoting a model needs no restart.
    With ``by_promotion_time``, each request is scored by the version that was in Production when
    it was received, so the choice of model does not depend on processing time.
    """
    sink = ScoringOutput(spark, output, decisions, features_version)
    online_store = OnlineStore(spark, store)
    model_registry = ModelRegistry(spark, registry)
    model_name, _ = parse_model_uri(model_uri)

    def score_batch(requests_df: DataFrame, batch: Batch) -> None:
        start_time = time.monotonic()
        with cached(requests_df):
            inputs = build_request_inputs(
                requests_df, online_store.read_for(requests_df)
            )
            if not by_promotion_time:
                scored = load_serving_model(model_registry, model_uri).decide(
                    inputs, thresholds
                )
                sink.write(requests_df, scored, batch.name, start_time)
                return
            with cached(inputs):
                scored = _decide_by_promotion_time(
                    inputs, model_registry, model_name, thresholds
                )
                sink.write(requests_df, scored, batch.name, start_time)

    stream = read_parquet_stream(
        spark, requests, REQUEST_SCHEMA, get_max_batch_bytes(spark)
    )
    return for_each_batch(stream, score_batch, checkpoint, every)


def _decide_by_promotion_time(
    inputs: DataFrame, registry: ModelRegistry, model_name: str, thresholds: Thresholds
) -> DataFrame:
    """Score each request with the Production version as of ``received_ts``, or the fallback."""
    received_ts = unix_micros("received_ts")
    min_ts, max_ts = inputs.agg(F.min(received_ts), F.max(received_ts)).first()
    since = unix_micros("since")
    until = coalesce(unix_micros("until"), lit(max_ts).cast("long") + 1)
    intervals = get_production_intervals(registry.versions()).filter(
        (col("model_name") == model_name)
        & (since <= lit(max_ts))
        & (until > lit(min_ts))
    )
    active_versions = intervals.select("run_id", "version_no", since, until).collect()
    scored_dfs, unmatched = [], inputs
    for run_id, version_no, start, end in active_versions:
        try:
            ensemble = registry.ensemble(run_id)
        except ModelNotFoundError as error:
            logger.warning(
                "Version %s is replaced by the fallback formula: %s", version_no, error
            )
            continue
        in_interval = received_ts.between(start, end - 1)
        model = RiskModel(
            f"models:/{model_name}/{version_no}", version_no, ensemble.score
        )
        scored_dfs.append(model.decide(inputs.filter(in_interval), thresholds))
        unmatched = unmatched.filter(~in_interval)
    return reduce(
        DataFrame.unionByName, scored_dfs, FALLBACK_MODEL.decide(unmatched, thresholds)
    )
