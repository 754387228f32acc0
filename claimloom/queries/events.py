"""Queries that load, publish and clean decision and outcome events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from claimloom.functions.columns import zero_if_null
from claimloom.plans import housekeeping
from claimloom.plans.events import DECISIONS, OUTCOMES, published_decisions
from claimloom.schemas import DECISION_SCHEMA, OUTCOME_SCHEMA
from claimloom.session import scratch_folder
from claimloom.sources.replay import ReplaySource, replay
from claimloom.sources.tables import load, read_table, table_path
from claimloom.streaming import events
from claimloom.streaming.runner import await_query


def event_loader_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event topics in one stream and return the union of decisions and outcomes."""
    work_dir = scratch_folder(spark, "events")
    source_path = table_path(data_dir, "event_messages")
    await_query(
        events.load_events(spark, source_path, work_dir, f"{work_dir}/checkpoint")
    )
    decisions, outcomes = (
        events.EventTables(spark, work_dir)
        .events(kind)
        .read()
        .withColumn("kind", lit(kind.name))
        for kind in (DECISIONS, OUTCOMES)
    )
    combined = decisions.unionByName(outcomes, allowMissingColumns=True)
    return combined.select(
        "message_id", "kind", *DECISION_SCHEMA.names, "outcome", "payout_amount"
    )


def decision_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decision topic line by line and return the decision table."""
    work_dir = scratch_folder(spark, "decisions")
    source_path = table_path(data_dir, "event_messages")
    await_query(
        events.load_decision_lines(
            spark, source_path, work_dir, f"{work_dir}/checkpoint"
        )
    )
    return (
        events.EventTables(spark, work_dir)
        .events(DECISIONS)
        .read()
        .select(*DECISION_SCHEMA.names)
    )


def outcome_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outcome topic line by line to the existing outcomes and return the result."""
    work_dir = scratch_folder(spark, "outcomes")
    source_path = table_path(data_dir, "event_messages")
    existing_path = table_path(data_dir, "outcome_events")
    await_query(
        events.load_outcome_lines(
            spark, source_path, work_dir, f"{work_dir}/checkpoint", existing_path
        )
    )
    return (
        events.EventTables(spark, work_dir)
        .events(OUTCOMES)
        .read()
        .select(*OUTCOME_SCHEMA.names)
    )


def event_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the event loader skips, with the reason and payload size."""
    messages_path = table_path(data_dir, "event_messages")
    output_path = scratch_folder(spark, "quarantine")
    payload_bytes = (
        zero_if_null(length("msg_value")).cast("long").alias("payload_bytes")
    )
    quarantined = housekeeping.quarantine_messages(spark, messages_path, output_path)
    return quarantined.select("message_id", "topic", "reason", payload_bytes)


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by dropping redelivered messages."""
    work_dir = scratch_folder(spark, "first-deliveries")
    source = ReplaySource(
        table_path(data_dir, "event_messages"), "msg_ts", f"{work_dir}/topics"
    )
    for _ in replay(spark, [source]):
        await_query(
            events.drop_redeliveries(
                spark, source.path, f"{work_dir}/kept", f"{work_dir}/checkpoint"
            )
        )
    deduplicated = events.deduplicated_messages_table(spark, f"{work_dir}/kept").read()
    return deduplicated.select("message_id", "topic", "msg_ts")


def claim_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event topics with the stored events and return each claim's status."""
    work_dir = scratch_folder(spark, "claim-status")
    tables = ("event_messages", "decision_events", "outcome_events")
    input_paths = [table_path(data_dir, name) for name in tables]
    await_query(
        events.track_claim_status(
            spark, *input_paths, f"{work_dir}/status", f"{work_dir}/checkpoint"
        )
    )
    return events.claim_status_table(spark, f"{work_dir}/status").read()


def decision_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated decision table."""
    decisions_path = table_path(data_dir, "decision_events")
    output_path = scratch_folder(spark, "decisions")
    return housekeeping.deduplicate_decisions(spark, decisions_path, output_path)


def decision_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the inference log as decision messages and return them with decoded fields."""
    log_path = table_path(data_dir, "inference_logs")
    topic_path = scratch_folder(spark, "decision-topic")
    housekeeping.republish_decisions(spark, log_path, topic_path, "refill")
    string_columns = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return published_decisions(read_table(spark, topic_path)).select(
        "topic", *string_columns, *DECISION_SCHEMA.names
    )


def inference_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the inference log into sorted daily partitions and return a summary per day."""
    log_path = table_path(data_dir, "inference_logs")
    return housekeeping.compact_log(
        spark, log_path, scratch_folder(spark, "inference-log")
    )


def log_decision_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inference log with the decision table and return the mismatched claims."""
    inference_log = load(spark, data_dir, "inference_logs")
    return housekeeping.reconcile(
        inference_log, load(spark, data_dir, "decision_events")
    )
