"""Schemas for all records exchanged between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


CLAIM_ID_COLUMNS = ("claim_id", "member_id", "provider_id", "policy_id")
_ID_SCHEMA = build_schema(**dict.fromkeys(CLAIM_ID_COLUMNS, STRING))

MESSAGE_SCHEMA = build_schema(
    message_id=LONG, topic=STRING, msg_key=BINARY, msg_value=BINARY, msg_ts=TIMESTAMP
)

CLAIM_SCHEMA = build_schema(
    claim_id=STRING,
    member_id=STRING,
    policy_id=STRING,
    provider_id=STRING,
    claim_amount=DOUBLE,
    currency=STRING,
    diagnosis_code=STRING,
    procedure_code=STRING,
    channel=STRING,
    attachments_count=INT,
    submit_ts=STRING,
    label_should_decline=INT,
)

BRONZE_SCHEMA = build_schema(CLAIM_SCHEMA, ingest_ts=TIMESTAMP)

# Stored trees refer to the model inputs by position, so their order is part of the model format.
_MODEL_INPUT_SCHEMA = build_schema(
    log_claim_amount=DOUBLE,
    is_api=INT,
    no_attachments=INT,
    member_claim_count_30m=LONG,
    member_claim_amount_sum_30m=DOUBLE,
    member_claim_amount_avg_30m=DOUBLE,
    provider_claim_count_30m=LONG,
    provider_claim_amount_avg_30m=DOUBLE,
)
MODEL_INPUTS = tuple(_MODEL_INPUT_SCHEMA.names)

GOLD_SCHEMA = build_schema(
    _ID_SCHEMA,
    build_schema(event_ts=TIMESTAMP, claim_amount=DOUBLE),
    _MODEL_INPUT_SCHEMA,
    label=INT,
)

ONLINE_FEATURES_SCHEMA = build_schema(
    feature_view=STRING,
    entity_id=STRING,
    event_ts=TIMESTAMP,
    claim_count_30m=LONG,
    claim_amount_sum_30m=FLOAT,
    claim_amount_avg_30m=FLOAT,
)

REQUEST_SCHEMA = build_schema(
    build_schema(request_id=LONG, received_ts=TIMESTAMP),
    _ID_SCHEMA,
    claim_amount=DOUBLE,
    channel=STRING,
    attachments_count=INT,
)

INFERENCE_LOG_SCHEMA = build_schema(
    build_schema(ts=TIMESTAMP),
    _ID_SCHEMA,
    risk_score=DOUBLE,
    decision=STRING,
    model_uri=STRING,
    latency_ms=DOUBLE,
)

DECISION_SCHEMA = build_schema(
    build_schema(ts=TIMESTAMP),
    _ID_SCHEMA,
    decision=STRING,
    risk_score=DOUBLE,
    model_version=STRING,
    features_version=STRING,
)

OUTCOME_SCHEMA = build_schema(
    ts=TIMESTAMP, claim_id=STRING, outcome=STRING, payout_amount=DOUBLE
)

MODEL_VERSION_SCHEMA = build_schema(
    run_id=LONG,
    model_name=STRING,
    version_no=INT,
    stage=STRING,
    created_ts=TIMESTAMP,
    promoted_ts=TIMESTAMP,
    max_depth=INT,
    max_iter=INT,
    auc=DOUBLE,
)

TREE_NODE_SCHEMA = build_schema(
    feature=INT, threshold=DOUBLE, left_child=INT, right_child=INT, prediction=DOUBLE
)

MODEL_TREE_SCHEMA = build_schema(
    tree_id=LONG,
    run_id=LONG,
    tree_no=INT,
    weight=DOUBLE,
    nodes=ArrayType(TREE_NODE_SCHEMA),
)

# Input tables for the named queries. Jobs write their output tables under the same names.
TABLE_SCHEMAS = {
    "claim_messages": MESSAGE_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "bronze_claims": BRONZE_SCHEMA,
    "gold_history": GOLD_SCHEMA,
    "online_features": ONLINE_FEATURES_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "inference_logs": INFERENCE_LOG_SCHEMA,
    "decision_events": DECISION_SCHEMA,
    "outcome_events": OUTCOME_SCHEMA,
    "model_versions": MODEL_VERSION_SCHEMA,
    "model_trees": MODEL_TREE_SCHEMA,
}
