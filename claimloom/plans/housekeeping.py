"""Batch maintenance jobs for the prediction log and the event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
)

from claimloom.functions.columns import first_matching_condition, null_if_empty
from claimloom.functions.time import EPOCH, utc_day
from claimloom.plans.events import (
    EVENT_ORDER,
    decode_events,
    encode_decisions,
    skipped_messages,
)
from claimloom.schemas import DECISION_SCHEMA
from claimloom.sources.tables import (
    RewritableTable,
    read_repartitioned,
    read_table,
    save,
)
from claimloom.sources.topics import DECISIONS_TOPIC, publish_messages


def quarantine_messages(
    spark: SparkSession, messages: str, quarantine: str
) -> DataFrame:
    """Quarantine every message the event loader would skip, with its raw bytes and skip reason."""
    return save(
        skipped_messages(decode_events(read_repartitioned(spark, messages))), quarantine
    )


def republish_decisions(
    spark: SparkSession,
    log: str,
    destination: str,
    run_name: str,
    topic: str = DECISIONS_TOPIC,
) -> None:
    """Replay the prediction log to the decision topic. Folder writes are idempotent per run name."""
    messages = encode_decisions(
        read_repartitioned(spark, log), monotonically_increasing_id(), topic
    )
    publish_messages(messages, destination, run_name)


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Deduplicate decisions on every field except ``ts``, counting occurrences in ``copies``.

    The earliest valid timestamp is kept. The Unix epoch is a sentinel for a missing timestamp.
    """
    dedup_keys = [name for name in DECISION_SCHEMA.names if name != "ts"]
    earliest_ts = coalesce(F.min(nullif("ts", lit(EPOCH))), lit(EPOCH))
    deduplicated = decisions.groupBy(*dedup_keys).agg(
        earliest_ts.alias("ts"), count("*").alias("copies")
    )
    return deduplicated.select(*DECISION_SCHEMA.names, "copies")


def deduplicate_decisions(
    spark: SparkSession, decisions: str, output: str
) -> DataFrame:
    """Write the decision table without the duplicates caused by message redelivery."""
    return save(
        distinct_decisions(read_table(spark, decisions)), output, sort_by=EVENT_ORDER
    )


def compact_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Compact the prediction log into sorted day partitions and return per-day statistics.

    Only the partitions for days present in ``log`` are overwritten.
    """
    table = RewritableTable(spark, output, partition_by="log_day", sort_by=EVENT_ORDER)
    table.update(read_table(spark, log).withColumn("log_day", utc_day("ts")))
    compacted = table.read()
    daily_stats = compacted.groupBy("log_day").agg(
        count("*").alias("predictions"),
        count_distinct(null_if_empty("claim_id")).alias("claims"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return daily_stats.withColumn(
        "total_predictions", compacted.select(count("*")).scalar()
    )


def reconcile(log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Find and classify per-claim mismatches between the prediction log and the decision table."""
    compare_columns = ["claim_id", "decision", "risk_score", "model_version"]
    predictions = log.withColumnRenamed("model_uri", "model_version")
    combined = predictions.select(
        *compare_columns, lit(True).alias("in_log")
    ).unionByName(decisions.select(*compare_columns, lit(False).alias("in_log")))
    log_rows = col("log_rows")
    event_rows = col("event_rows")
    claim_counts = (
        combined.filter(col("claim_id") != "")
        .groupBy(*compare_columns)
        .agg(
            count_if("in_log").alias("log_rows"),
            count_if(~col("in_log")).alias("event_rows"),
        )
        .groupBy("claim_id")
        .agg(
            F.sum(log_rows).alias("log_rows"),
            F.sum(event_rows).alias("event_rows"),
            bool_or(least(log_rows, event_rows) == 0).alias("one_sided"),
        )
    )
    mismatch_conditions = {
        "no_log": log_rows == 0,
        "no_event": event_rows == 0,
        "answers_differ": col("one_sided"),
        "counts_differ": log_rows != event_rows,
    }
    classified = claim_counts.withColumn(
        "finding", first_matching_condition(mismatch_conditions)
    )
    return classified.dropna(subset="finding").drop("one_sided")
