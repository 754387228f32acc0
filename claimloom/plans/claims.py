"""Claim ingestion: message parsing, event time and rule-based labelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimloom.functions.columns import sum_columns, with_pushdown_barrier, to_indicator
from claimloom.functions.json import with_json_object
from claimloom.functions.time import parse_instant
from claimloom.schemas import CLAIM_SCHEMA
from claimloom.sources.topics import CLAIMS_TOPIC

# The amount threshold and the procedure code that flag a claim as suspicious.
HIGH_AMOUNT = 3000
SUSPECT_PROCEDURE = "P900"


def parse_claims(messages_df: DataFrame, topic: str = CLAIMS_TOPIC) -> DataFrame:
    """Parse each message in the topic into one bronze row with its ``message_id``.

    Nothing is validated or dropped here: a malformed payload yields null claim fields, so that
    bronze records every delivered message.
    """
    raw_df = messages_df.filter(col("topic") == topic)
    fields = [f"claim.{name}" for name in CLAIM_SCHEMA.names]
    parsed_df = with_json_object(raw_df, col("msg_value"), CLAIM_SCHEMA, "claim")
    return parsed_df.select("message_id", *fields, col("msg_ts").alias("ingest_ts"))


def with_event_time(bronze_df: DataFrame) -> DataFrame:
    """Add ``event_ts``, the submission time; null if ``submit_ts`` cannot be parsed."""
    return bronze_df.withColumn("event_ts", parse_instant(col("submit_ts")))


def filter_with_event_time(claims_df: DataFrame) -> DataFrame:
    """Drop claims with a null ``event_ts``."""
    return claims_df.withColumn(
        "event_ts", with_pushdown_barrier(col("event_ts"))
    ).dropna(subset="event_ts")


def suspicion_rules() -> list[Column]:
    """Return predicates for high amounts, the suspect procedure and API claims without attachments."""
    return [
        col("claim_amount") > HIGH_AMOUNT,
        col("procedure_code") == SUSPECT_PROCEDURE,
        (col("channel") == "api") & (col("attachments_count") == 0),
    ]


def with_rule_label(
    claims_df: DataFrame, rules: Sequence[Column] | None = None, min_hits: int = 2
) -> DataFrame:
    """Add ``rule_hits`` and ``rule_label``, a heuristic label for claims without ground truth."""
    hits = sum_columns(to_indicator(rule) for rule in rules or suspicion_rules())
    return claims_df.withColumns(
        {"rule_hits": hits, "rule_label": to_indicator(hits >= min_hits)}
    )
