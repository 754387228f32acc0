"""Convert decision and outcome events between JSON messages and table rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from claimloom.functions import json
from claimloom.functions.columns import first_matching_condition
from claimloom.functions.time import (
    MILLISECOND,
    floor_to,
    parse_epoch_seconds,
    parse_instant,
)
from claimloom.schemas import (
    CLAIM_ID_COLUMNS,
    DECISION_SCHEMA,
    OUTCOME_SCHEMA,
    STRING,
    build_schema,
)
from claimloom.sources.topics import DECISIONS_TOPIC, OUTCOMES_TOPIC

FEATURES_VERSION = "dev"

# Sort order within event table files, which enables data skipping for lookups by claim.
EVENT_ORDER = ("claim_id", "ts")

# Producers send numbers as strings and IDs as numbers, so every field is first read as a string.
_PAYLOAD_SCHEMA = build_schema(
    **dict.fromkeys([*DECISION_SCHEMA.names, *OUTCOME_SCHEMA.names], STRING)
)

_MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSxxx",
}


@dataclass(frozen=True)
class EventKind:
    """An event type and its table schema: a timestamp, one numeric field and string fields."""

    name: str
    schema: StructType
    number: str

    def columns(self, timestamp: Column) -> list[Column]:
        """Return the table columns from ``payload``; missing strings become "" and numbers 0."""
        typed_columns = {
            "ts": floor_to(timestamp, MILLISECOND),
            self.number: self.number_value(),
        }
        return [
            typed_columns.get(name, coalesce(f"payload.{name}", lit(""))).alias(name)
            for name in self.schema.names
        ]

    def number_value(self) -> Column:
        """Parse the numeric field of a decoded ``payload``, returning null if it is invalid."""
        return json.lenient_number(col("payload")[self.number])


DECISIONS = EventKind("decision", DECISION_SCHEMA, "risk_score")
OUTCOMES = EventKind("outcome", OUTCOME_SCHEMA, "payout_amount")
EVENT_TOPICS = {DECISIONS_TOPIC: DECISIONS, OUTCOMES_TOPIC: OUTCOMES}


def decode_events(
    messages: DataFrame, topics: Mapping[str, EventKind] = EVENT_TOPICS
) -> DataFrame:
    """Add each message's ``kind``, its decoded ``payload``, and any ``reason`` to skip it."""
    value = col("msg_value")
    decode_failed = col("payload").isNull()
    kind_conditions = {
        kind.name: col("topic") == topic for topic, kind in topics.items()
    }
    numeric_values = [
        when(kind_conditions[kind.name], kind.number_value())
        for kind in topics.values()
    ]
    skip_conditions = {
        "other_topic": col("kind").isNull(),
        "empty": value.isNull() | (length(value) == 0),
        "not_utf8": decode_failed & ~json.is_utf8(value),
        "malformed": decode_failed & ~json.is_json(value),
        "not_object": decode_failed,
        "empty_object": json.is_empty_object(value),
        "bad_number": coalesce(*numeric_values).isNull(),
    }
    return (
        _with_payload(messages)
        .withColumn("kind", first_matching_condition(kind_conditions))
        .withColumn("reason", first_matching_condition(skip_conditions))
    )


def accepted_events(decoded: DataFrame, kind: EventKind) -> DataFrame:
    """Return table rows, with their ``message_id``, for the valid messages of one kind.

    Rows use the message timestamp rather than processing time, so replays are deterministic.
    """
    valid_messages = decoded.filter((col("kind") == kind.name) & col("reason").isNull())
    return valid_messages.select("message_id", *kind.columns(col("msg_ts")))


def skipped_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that cannot be loaded, with their skip ``reason``."""
    return decoded.dropna(subset="reason").drop("kind", "payload")


def decode_lines(messages: DataFrame, kind: EventKind, sent_time: bool) -> DataFrame:
    """Decode each payload line into a table row with message metadata and a ``broken`` flag.

    With ``sent_time``, a parseable timestamp in the line overrides the message timestamp.
    """
    timestamp = col("msg_ts")
    if sent_time:
        payload_ts = col("payload.ts")
        timestamp = coalesce(
            parse_instant(payload_ts), parse_epoch_seconds(payload_ts), timestamp
        )
    is_malformed = col("payload").isNull() | kind.number_value().isNull()
    lines = messages.withColumn(
        "msg_value", explode(json.payload_lines(col("msg_value")))
    )
    return _with_payload(lines).select(
        *kind.columns(timestamp), "message_id", "msg_ts", is_malformed.alias("broken")
    )


def encode_decisions(
    prediction_log: DataFrame,
    message_id: Column,
    topic: str = DECISIONS_TOPIC,
    features_version: str = FEATURES_VERSION,
) -> DataFrame:
    """Encode each prediction as a JSON message keyed by claim. NaN is invalid JSON and becomes null."""
    score = col("risk_score")
    payload = struct(
        *CLAIM_ID_COLUMNS,
        "decision",
        when(F.abs(score) < float("inf"), score).alias("risk_score"),
        col("model_uri").alias("model_version"),
        lit(features_version).alias("features_version"),
        "ts",
    )
    return prediction_log.select(
        message_id.alias("message_id"),
        lit(topic).alias("topic"),
        col("claim_id").cast("binary").alias("msg_key"),
        to_json(payload, _MESSAGE_JSON_OPTIONS).cast("binary").alias("msg_value"),
        col("ts").alias("msg_ts"),
    )


def published_decisions(messages: DataFrame) -> DataFrame:
    """Add the payload fields of ``encode_decisions`` messages as columns, exactly as published."""
    payload = col("payload")
    fields = {name: payload[name] for name in DECISION_SCHEMA.names}
    fields.update(
        ts=parse_instant(payload["ts"]), risk_score=payload["risk_score"].cast("double")
    )
    return _with_payload(messages).withColumns(fields).drop("payload")


def _with_payload(messages: DataFrame) -> DataFrame:
    numeric_fields = (DECISIONS.number, OUTCOMES.number)
    return json.with_json_object(
        messages, col("msg_value"), _PAYLOAD_SCHEMA, "payload", numeric_fields
    )
