"""Queries that ingest claims into bronze and validate them."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.claims import with_rule_label
from claimloom.plans.current_claims import merge_current_claims
from claimloom.plans.quality import build_lateness_report, validate_bronze
from claimloom.schemas import BRONZE_SCHEMA
from claimloom.session import scratch_folder
from claimloom.sources.tables import load, table_path
from claimloom.streaming.claims import ingest_claims
from claimloom.streaming.runner import await_query


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw claim topic as a stream and return the bronze table."""
    work_dir = scratch_folder(spark, "ingest")
    source_path = table_path(data_dir, "claim_messages")
    await_query(
        ingest_claims(
            spark, source_path, f"{work_dir}/bronze", f"{work_dir}/checkpoint"
        )
    )
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{work_dir}/bronze")


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and report failed checks and duplicates per ingestion day."""
    work_dir = scratch_folder(spark, "quality")
    bronze_path = table_path(data_dir, "bronze_claims")
    return validate_bronze(
        spark, bronze_path, f"{work_dir}/valid", f"{work_dir}/quarantine"
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily claim count and amount that each lateness threshold would drop."""
    return build_lateness_report(load(spark, data_dir, "bronze_claims"))


def current_claims_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert unconsumed messages into the stored claims and return one current row per claim."""
    bronze_path = table_path(data_dir, "bronze_claims")
    messages_path = table_path(data_dir, "claim_messages")
    return merge_current_claims(
        spark, bronze_path, messages_path, scratch_folder(spark, "current-claims")
    )


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's rule-based label alongside its original label."""
    claims = with_rule_label(load(spark, data_dir, "bronze_claims"))
    return claims.select(
        "claim_id", "ingest_ts", "rule_hits", "rule_label", "label_should_decline"
    )
