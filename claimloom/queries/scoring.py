"""Queries that score claims and assign decisions."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimloom.plans import evaluation, scoring
from claimloom.plans.events import FEATURES_VERSION, published_decisions
from claimloom.plans.gold import build_gold
from claimloom.plans.registry import MODEL_NAME, ModelRegistry
from claimloom.plans.store import load_store
from claimloom.schemas import DECISION_SCHEMA
from claimloom.session import scratch_folder, run_concurrently
from claimloom.sources.tables import load, read_repartitioned, table_path
from claimloom.sources.topics import read_messages
from claimloom.streaming.runner import await_query
from claimloom.streaming.serving import stream_scores

_DECISION_COLUMNS = (
    "claim_id",
    "event_ts",
    "member_claim_count_30m",
    "provider_claim_count_30m",
    "risk_score",
    "decision",
)

# Model URI to features version: a pinned version, a staging trial, a rollback and another model.
DEPLOYMENTS = {
    "models:/claim-risk/12": "fv-8",
    "models:/claim-risk/Staging": "fv-8",
    "models:/claim-risk/Archived": "fv-7",
    "models:/claim-risk-lab/Production": FEATURES_VERSION,
}


def fallback_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored claim with the fallback model and assign a decision."""
    gold = build_gold(load(spark, data_dir, "bronze_claims"))
    return scoring.FALLBACK_MODEL.decide(gold).select(*_DECISION_COLUMNS)


def claims_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw claim messages through bronze and gold and return their decisions."""
    messages_path = table_path(data_dir, "claim_messages")
    output_path = scratch_folder(spark, "decisions")
    decisions = scoring.decide_messages(spark, messages_path, data_dir, output_path)
    return decisions.select("message_id", *_DECISION_COLUMNS)


def gold_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on the full gold table with the Production model."""
    gold_path = table_path(data_dir, "gold_history")
    output_path = scratch_folder(spark, "predictions")
    return scoring.predict_gold(spark, gold_path, data_dir, output_path).drop(
        "version_no"
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests and return each with defaults applied and any rejection reason."""
    requests_path = table_path(data_dir, "score_requests")
    output_path = scratch_folder(spark, "requests")
    validated = scoring.split_requests(spark, requests_path, output_path)
    return validated.select(
        "request_id", "claim_id", "channel", "attachments_count", "reject_reason"
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all pending requests in one batch and return the responses."""
    requests_path = table_path(data_dir, "score_requests")
    store_path = table_path(data_dir, "online_features")
    output_path = scratch_folder(spark, "scoring")
    return scoring.score_requests(
        spark, requests_path, store_path, data_dir, output_path, "waiting"
    )


def score_by_model_uri(
    spark: SparkSession, data_dir: str, deployments: Mapping[str, str] = DEPLOYMENTS
) -> DataFrame:
    """Score all requests with each deployment's model URI and return the published decisions."""
    requests_path, store_path = (
        table_path(data_dir, name) for name in ("score_requests", "online_features")
    )

    def run_deployment(uri: str, features_version: str) -> DataFrame:
        output_path = scratch_folder(spark, "deployment")
        serving_options = {"model_uri": uri, "features_version": features_version}
        scoring.score_requests(
            spark,
            requests_path,
            store_path,
            data_dir,
            output_path,
            "waiting",
            **serving_options,
        )
        scoring_output = scoring.ScoringOutput(spark, output_path)
        published = published_decisions(read_messages(spark, scoring_output.decisions))
        # A run uses a single model version, so the messages need not be joined to the log.
        version = scoring_output.log.read().agg(F.max("version_no")).scalar()
        return published.withColumns(
            {"request_id": published.message_id, "version_no": version}
        ).select(
            lit(uri).alias("requested_uri"),
            *(
                "request_id",
                "claim_id",
                "version_no",
                "model_version",
                "features_version",
            ),
            *("risk_score", "decision"),
        )

    jobs = [partial(run_deployment, *deployment) for deployment in deployments.items()]
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream and return the published decisions."""
    scoring_output = _run_scoring_stream(spark, data_dir, by_promotion_time=False)
    published = published_decisions(read_messages(spark, scoring_output.decisions))
    return published.select(
        published.message_id.alias("request_id"), *DECISION_SCHEMA.names
    )


def model_swap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request with the model version in Production at request time."""
    inference_log = _run_scoring_stream(
        spark, data_dir, by_promotion_time=True
    ).log.read()
    return inference_log.select("request_id", "version_no", "risk_score", "decision")


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which decisions would change if the latest version replaced the Production model."""
    registry = ModelRegistry(spark, data_dir)
    requests = load(spark, data_dir, "score_requests")
    inputs = scoring.build_request_inputs(requests, load_store(spark, data_dir))
    challenger = registry.ensemble(registry.highest(MODEL_NAME).run_id)
    return evaluation.decision_changes(inputs, registry.production(), challenger)


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for every claim that the Production model does not approve."""
    model = ModelRegistry(spark, data_dir).production()
    return evaluation.explain_decisions(
        read_repartitioned(spark, table_path(data_dir, "gold_history")), model
    )


def _run_scoring_stream(
    spark: SparkSession, data_dir: str, by_promotion_time: bool
) -> scoring.ScoringOutput:
    work_dir = scratch_folder(spark, "scoring-stream")
    query = stream_scores(
        spark,
        requests=table_path(data_dir, "score_requests"),
        store=table_path(data_dir, "online_features"),
        registry=data_dir,
        output=work_dir,
        checkpoint=f"{work_dir}/checkpoint",
        by_promotion_time=by_promotion_time,
    )
    await_query(query)
    return scoring.ScoringOutput(spark, work_dir)
