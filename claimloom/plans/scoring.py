"""Risk scoring and decisions for scoring requests and batch claim tables."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.functions.columns import first_matching_condition, to_indicator
from claimloom.functions.risk import (
    SERVING_THRESHOLDS,
    Thresholds,
    decide,
    fallback_score,
)
from claimloom.functions.time import MILLISECOND, floor_to
from claimloom.plans.claims import parse_claims
from claimloom.plans.events import EVENT_ORDER, FEATURES_VERSION, encode_decisions
from claimloom.plans.gold import build_gold, with_row_features
from claimloom.plans.registry import PRODUCTION_URI, ModelNotFoundError, ModelRegistry
from claimloom.plans.store import OnlineStore
from claimloom.plans.views import with_stored_features
from claimloom.schemas import (
    CLAIM_ID_COLUMNS,
    INFERENCE_LOG_SCHEMA,
    INT,
    LONG,
    REQUEST_SCHEMA,
    STRING,
    build_schema,
)
from claimloom.session import cached
from claimloom.sources.tables import (
    AppendTable,
    read_repartitioned,
    read_table,
    save,
    table_path,
)
from claimloom.sources.topics import publish_messages

logger = logging.getLogger(__name__)

# Required request fields, and defaults for the optional ones.
REQUIRED_FIELDS = (*CLAIM_ID_COLUMNS, "claim_amount")
REQUEST_DEFAULTS = {"channel": "api", "attachments_count": 0}

RESPONSE_COLUMNS = (
    "request_id",
    "claim_id",
    "decision",
    "risk_score",
    "model_uri",
    "latency_ms",
)


@dataclass(frozen=True)
class RiskModel:
    """A scoring function that adds ``risk_score``, with the model URI and version to log."""

    uri: str
    version_no: int | None
    score: Callable[[DataFrame], DataFrame]

    def decide(
        self, df: DataFrame, thresholds: Thresholds = SERVING_THRESHOLDS
    ) -> DataFrame:
        """Add ``risk_score``, ``decision``, ``model_uri`` and ``version_no``."""
        return self.score(df).withColumns(
            {
                "decision": decide(col("risk_score"), thresholds),
                "model_uri": lit(self.uri),
                "version_no": lit(self.version_no).cast("int"),
            }
        )


FALLBACK_MODEL = RiskModel(
    "fallback", None, lambda df: df.withColumn("risk_score", fallback_score())
)


def load_registered_model(
    registry: ModelRegistry, uri: str = PRODUCTION_URI
) -> RiskModel:
    """Load the model at ``uri``, raising if the version or its trees are missing."""
    version = registry.resolve(uri)
    return RiskModel(uri, version.version_no, registry.ensemble(version.run_id).score)


def load_serving_model(registry: ModelRegistry, uri: str = PRODUCTION_URI) -> RiskModel:
    """Load the model at ``uri``, or the fallback if unavailable, so claims are still scored."""
    try:
        return load_registered_model(registry, uri)
    except (ModelNotFoundError, AnalysisException) as error:
        logger.warning("Scoring with the fallback formula: %s", error)
    except Py4JJavaError as error:
        # Only fall back on read errors. Others, such as a cancelled job, don't imply a bad model.
        if "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning(
            "Scoring with the fallback formula: %s is damaged", registry.folder.path
        )
    return FALLBACK_MODEL


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and add ``reject_reason``, which is null for valid requests."""
    reasons = {f"missing_{field}": col(field).isNull() for field in REQUIRED_FIELDS}
    reasons["bad_amount"] = col("claim_amount") <= -1
    with_defaults = requests.fillna(REQUEST_DEFAULTS)
    return with_defaults.withColumn("reject_reason", first_matching_condition(reasons))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with defaults applied."""
    return (
        validate_requests(requests)
        .filter(col("reject_reason").isNull())
        .drop("reject_reason")
    )


def rejected(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their ``reject_reason``."""
    return validate_requests(requests).dropna(subset="reject_reason")


def build_request_inputs(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the valid requests enriched with the eight model inputs."""
    return with_row_features(
        with_stored_features(filter_valid_requests(requests), store)
    )


class ScoringOutput:
    """Scoring sinks: the prediction log, the decision topic and the rejected requests table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        decisions: str | None = None,
        features_version: str = FEATURES_VERSION,
    ) -> None:
        log_schema = build_schema(INFERENCE_LOG_SCHEMA, request_id=LONG, version_no=INT)
        self.log = AppendTable(
            spark, table_path(path, "inference_logs"), log_schema, EVENT_ORDER, "ts"
        )
        rejected_schema = build_schema(REQUEST_SCHEMA, reject_reason=STRING)
        self.rejected = AppendTable(
            spark, table_path(path, "rejected_requests"), rejected_schema
        )
        self.decisions = decisions or table_path(path, "decision_messages")
        self.features_version = features_version

    def write(
        self, requests: DataFrame, scored: DataFrame, batch_id: str, start_time: float
    ) -> None:
        """Write all outputs for a batch of requests, resuming any partial earlier attempt.

        Messages are built from the persisted log, so a retry publishes the logged results even
        if the model or the store has since changed. Request latency is measured from
        ``start_time`` (monotonic clock) until the whole batch has been scored.
        """
        if not self.log.has(batch_id):
            timestamped = scored.withColumn("ts", floor_to("received_ts", MILLISECOND))
            log_columns = [
                name for name in self.log.schema.names if name != "latency_ms"
            ]
            with cached(timestamped.select(*log_columns)) as predictions:
                predictions.count()
                latency = lit(1000 * (time.monotonic() - start_time))
                self.log.append(predictions.withColumn("latency_ms", latency), batch_id)
        self.rejected.append(rejected(requests), batch_id)
        messages = encode_decisions(
            self.log.read(batch_id),
            col("request_id"),
            features_version=self.features_version,
        )
        publish_messages(messages, self.decisions, batch_id)


def split_requests(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Write accepted and rejected requests to separate tables and return their union."""
    pending = read_table(spark, requests)
    accepted = save(filter_valid_requests(pending), f"{output}/accepted")
    return save(rejected(pending), f"{output}/rejected").unionByName(
        accepted, allowMissingColumns=True
    )


def score_requests(
    spark: SparkSession,
    requests: str,
    store: str,
    registry: str,
    output: str,
    run_name: str,
    decisions: str | None = None,
    model_uri: str = PRODUCTION_URI,
    features_version: str = FEATURES_VERSION,
    thresholds: Thresholds = SERVING_THRESHOLDS,
) -> DataFrame:
    """Score a table of requests, log each prediction and publish each decision.

    Idempotent per ``run_name``: a rerun resumes an interrupted run without writing duplicates.
    """
    start_time = time.monotonic()
    pending = read_repartitioned(spark, requests)
    sink = ScoringOutput(spark, output, decisions, features_version)
    inputs = build_request_inputs(pending, OnlineStore(spark, store).read())
    model = load_serving_model(ModelRegistry(spark, registry), model_uri)
    sink.write(pending, model.decide(inputs, thresholds), run_name, start_time)
    return sink.log.read(run_name).select(*RESPONSE_COLUMNS)


def predict_gold(
    spark: SparkSession,
    gold: str,
    registry: str,
    output: str,
    model_uri: str = PRODUCTION_URI,
    thresholds: Thresholds = SERVING_THRESHOLDS,
) -> DataFrame:
    """Write a registered model's score, predicted class and decision for every gold row."""
    model = load_registered_model(ModelRegistry(spark, registry), model_uri)
    return save(
        _select_predictions(model.decide(read_repartitioned(spark, gold), thresholds)),
        output,
    )


def predict_bronze(
    spark: SparkSession,
    bronze: str,
    registry: str,
    output: str,
    model_uri: str = PRODUCTION_URI,
    thresholds: Thresholds = SERVING_THRESHOLDS,
) -> DataFrame:
    """Compute features for bronze claims and write a registered model's decisions."""
    model = load_registered_model(ModelRegistry(spark, registry), model_uri)
    gold = build_gold(read_table(spark, bronze))
    return save(_select_predictions(model.decide(gold, thresholds)), output)


def _select_predictions(scored: DataFrame) -> DataFrame:
    prediction = to_indicator(col("risk_score") > 0.5).alias("prediction")
    return scored.select(
        "claim_id",
        "event_ts",
        "label",
        "version_no",
        "risk_score",
        prediction,
        "decision",
    )


def decide_messages(
    spark: SparkSession,
    messages: str,
    registry: str,
    output: str,
    model_uri: str = PRODUCTION_URI,
    thresholds: Thresholds = SERVING_THRESHOLDS,
) -> DataFrame:
    """Process raw claim messages through bronze and gold into a decisions table.

    Each stage reads the previous stage's output and overwrites its own table, so the job is
    safe to rerun after an interruption.
    """
    bronze = save(parse_claims(read_repartitioned(spark, messages)), f"{output}/bronze")
    gold = save(build_gold(bronze, "message_id"), f"{output}/gold")
    model = load_serving_model(ModelRegistry(spark, registry), model_uri)
    return save(model.decide(gold, thresholds), f"{output}/decisions")
